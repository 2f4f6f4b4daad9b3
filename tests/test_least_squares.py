"""Tests for distributed QR least squares against direct solutions on the full matrix."""

from fractions import Fraction

import numpy as np
import pytest

from tallyfit.models.least_squares import LeastSquares, LeastSquaresModel
from tallyfit.plans.exams.baselines import linear_baseline
from tests.exams import make_features_df, load_train_test_splits


def solve_exactly(x, y):
    """Solve the normal equations in rational arithmetic for coefficients and standard errors."""
    to_fractions = np.vectorize(lambda value: Fraction(float(value)), otypes=[object])
    x = to_fractions(np.column_stack([np.ones(len(y)), x]))
    y = to_fractions(y)
    n_terms = x.shape[1]
    augmented = np.hstack([x.T @ x, to_fractions(np.eye(n_terms))])
    for pivot in range(n_terms):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented = augmented - np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    inverse = augmented[:, n_terms:]
    coefficients = inverse @ (x.T @ y)
    variance = (y @ y - coefficients @ (x.T @ y)) / (len(y) - n_terms)
    return coefficients.astype(float), np.sqrt(
        (variance * inverse.diagonal()).astype(float)
    )


def test_baseline_matches_exact_solution(spark, awkward_dir):
    train, test = load_train_test_splits(awkward_dir)
    coefficients, std_errors = solve_exactly(train.full, train.y)
    terms = linear_baseline(spark, awkward_dir).collect()
    assert [term[:2] for term in terms[:3]] == [
        ("intercept", 0),
        ("age", 0),
        ("sex", 2),
    ]
    assert [term.coefficient for term in terms] == pytest.approx(
        coefficients, rel=1e-9, abs=0
    )
    assert [term.std_error for term in terms] == pytest.approx(
        std_errors, rel=1e-9, abs=0
    )
    correct = (coefficients[0] + test.full @ coefficients[1:] >= 0.5) == test.y
    assert [term.accuracy for term in terms] == pytest.approx(
        [correct.mean()] * len(terms)
    )


def test_drops_collinear_but_keeps_nearly_collinear_features(spark, tmp_path):
    a, b, noise, y = np.random.default_rng(0).normal(size=(4, 300))
    constant, zero = np.full(300, 3.0), np.zeros(300)
    x = np.column_stack(
        [constant, a, zero, a + 1e-6 * noise, a + 1e-9 * b, 2 * a - 5, b]
    )
    df = make_features_df(spark, x, np.round(100 * y)).repartition(5)
    model = LeastSquares(predictionCol="fitted").fit(df)
    assert list(model.coefficients) == [0, 2, 4, 7]
    coefficients, std_errors = solve_exactly(x[:, [1, 3, 6]], np.round(100 * y))
    assert list(model.coefficients.values()) == pytest.approx(coefficients, rel=1e-7)
    assert list(model.std_errors.values()) == pytest.approx(std_errors, rel=1e-8)

    model.save(str(tmp_path / "model"))
    loaded = LeastSquaresModel.load(str(tmp_path / "model"))
    assert loaded == model
    fitted = [row.fitted for row in sorted(loaded.transform(df).collect())]
    assert fitted == pytest.approx(
        coefficients[0] + x[:, [1, 3, 6]] @ coefficients[1:], abs=1e-6
    )


def test_handles_underdetermined_and_empty_input(spark):
    df = make_features_df(spark, [[1, 5, 2], [1, 7, 9]], [0, 1])
    model = LeastSquares().fit(df)
    assert model.coefficients == pytest.approx({0: -2.5, 2: 0.5})
    assert model.std_errors == {0: None, 2: None}
    assert LeastSquares().fit(df.limit(0)).transform(df).first().prediction is None
