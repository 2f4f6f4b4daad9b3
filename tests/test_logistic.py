"""Tests for logistic regression against MLlib and a reference Newton solver."""

import math

import numpy as np
import pytest

from tallyfit.models.encoding import learn_encoding
from tallyfit.plans.exams import logistic
from tallyfit.plans.exams.prepare import SELECTED_PREDICTORS
from tallyfit.sources.tables import literal_table
from tallyfit.streaming.exams import stream_score_patients
from tests import brute_force
from tests.compare import assert_same_rows, run_sql, collect_tuples
from tests.exams import compute_resample_weights, load_train_test_splits


def probabilities(train_x, train_y, x, weights=1):
    intercept, *slopes = brute_force.fit_logistic_regression(train_x, train_y, weights)
    return 1 / (1 + np.exp(-intercept - x @ slopes))


def test_predictions_and_confusion_matrix_match_reference(spark, awkward_dir):
    train, test = load_train_test_splits(awkward_dir)
    p = probabilities(train.x, train.y, test.x)
    predicted = (p >= 0.5).astype(int)
    expected = zip(
        test.keys, test.y.tolist(), p.tolist(), predicted.tolist(), strict=True
    )
    assert_same_rows(logistic.logistic_predictions(spark, awkward_dir), expected)
    expected_cells = [
        (
            a,
            b,
            int(np.sum((predicted == a) & (test.y == b))),
            float(np.mean(predicted == test.y)),
        )
        for a in (0, 1)
        for b in (0, 1)
    ]
    assert_same_rows(logistic.confusion_matrix(spark, awkward_dir), expected_cells)


def test_bootstrap_accuracy_matches_reference(spark, awkward_dir):
    train, _ = load_train_test_splits(awkward_dir)
    expected = []
    for resample, weights in enumerate(compute_resample_weights(awkward_dir), start=1):
        oob_mask = weights == 0
        correct = (
            probabilities(train.x, train.y, train.x[oob_mask], weights) >= 0.5
        ) == train.y[oob_mask]
        expected.append(
            (resample, int(weights.sum()), int(oob_mask.sum()), float(correct.mean()))
        )
    assert_same_rows(logistic.logistic_bootstrap_accuracy(spark, awkward_dir), expected)


def test_predictor_set_comparison_matches_reference(spark, awkward_dir):
    train, test = load_train_test_splits(awkward_dir)
    expected = []
    for n_predictors, train_x, test_x in (
        (7, train.x, test.x),
        (13, train.full, test.full),
    ):
        p = probabilities(train_x, train.y, test_x)
        loss = -np.log(np.where(test.y == 1, p, 1 - p)).mean()
        expected.append(
            (
                n_predictors,
                train_x.shape[1],
                float(np.mean((p >= 0.5) == test.y)),
                float(loss),
            )
        )
    assert_same_rows(
        logistic.predictor_set_comparison(spark, awkward_dir), expected, 1e-7
    )


def test_batch_and_streaming_scores_match_for_new_visits(spark, awkward_dir, tmp_path):
    train, _ = load_train_test_splits(awkward_dir)
    predictor_levels = [
        (0, 1),
        (1, 2, 3, 4),
        None,
        (0, 1),
        (1, 2, 3),
        (0, 1, 2, 3),
        (3, 6, 10),
    ]
    visits_sql = f"SELECT DISTINCT visit_id, {', '.join(SELECTED_PREDICTORS)} FROM patient_intake"
    expected = []
    for visit_id, *values in collect_tuples(run_sql(visits_sql, awkward_dir)):
        pairs = list(zip(values, predictor_levels, strict=True))
        if not all(value is not None and math.isfinite(value) for value in values):
            expected.append((visit_id, "incomplete", None, None))
        elif any(levels and value not in levels for value, levels in pairs):
            expected.append((visit_id, "unseen_level", None, None))
        else:
            x = np.hstack(
                [np.equal(v, levels[1:]) if levels else v for v, levels in pairs]
            )
            p = float(probabilities(train.x, train.y, x))
            expected.append((visit_id, "scored", p, int(p >= 0.5)))
    assert {row[1] for row in expected} == {"incomplete", "unseen_level", "scored"}
    assert_same_rows(logistic.score_new_patients(spark, awkward_dir), expected)

    scored = [
        (visit_id, p, label)
        for visit_id, status, p, label in expected
        if status == "scored"
    ]
    assert_same_rows(stream_score_patients(spark, awkward_dir, str(tmp_path)), scored)
    sink_df = spark.read.parquet(str(tmp_path / "table")).select("visit_id", "status")
    assert_same_rows(sink_df, [row[:2] for row in expected])


def test_single_level_category_produces_no_features(spark):
    df = literal_table(
        spark, [(5.0, 10.0, 0.5), (5.0, 9.0, 0.7)], "a double, b double, c double"
    )
    encoding = learn_encoding(df, ["a", "b", "c"], ["a", "b"])
    assert collect_tuples(df.select(encoding.features())) == [
        ([1.0, 0.5],),
        ([0.0, 0.7],),
    ]


def test_rejects_high_cardinality_categorical_column(spark):
    with pytest.raises(ValueError, match="levels"):
        learn_encoding(spark.range(2001), ["id"], ["id"])
