"""Tests for rating model correctness and shuffle cost when users exceed the broadcast limit."""

import re
from dataclasses import replace

import numpy as np
import pytest

from tallyfit.models.effects import EffectsModel
from tallyfit.models.ridge import fit_joint_ridge
from tallyfit.models.shrinkage import refine_penalties, sweep_penalty
from tallyfit.models.trials import Trials
from tallyfit.operators.joins import lookup, semi_join
from tallyfit.plans.ratings.effects import make_effects_estimator
from tallyfit.plans.ratings.genres import clustered_genre_model
from tallyfit.session import BROADCAST_BYTES_KEY
from tallyfit.sources.scratch import measure
from tallyfit.sources.tables import literal_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.costs import cost_of

FACTORS = ["item", "user", "week", "genre"]
NUM_ROWS = 12_000


@pytest.fixture
def ratings(spark, set_limits):
    """Return synthetic ratings with null levels and one hot user key covering 20% of rows."""
    set_limits(broadcast_bytes=30_000, task_rows=5000)
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "nullif(pmod(hash(id, 1), 40), 0) AS item",
        "IF(id % 5 = 0, NULL, pmod(hash(id, 2), 3000)) AS user",
        "pmod(hash(id, 3), 4) AS week",
        "string(item % 3) AS genre",
        "double(pmod(hash(id, 4), 3) + coalesce(item % 2, 0) + (hash(id, 2) & 1)) AS rating",
    )


def test_joint_ridge_shuffles_rows_once(spark, ratings, set_limits):
    initial_model = make_effects_estimator(FACTORS, regParam=5).fit(ratings)
    args = ratings, "rating", initial_model, {"item": ["genre"]}, 1e-12, 2
    with cost_of(spark) as cost:
        fit = fit_joint_ridge(*args)
    assert fit.iterations == 2 and cost.rows < 1.5 * NUM_ROWS
    set_limits(broadcast_bytes=300)
    shuffle_join_fit = fit_joint_ridge(*args)
    assert fit.gap == pytest.approx(shuffle_join_fit.gap)
    assert_same_rows(fit.model.levels(), shuffle_join_fit.model.levels())


def divided(df):
    return df.filter("id % 7 != 0"), df.filter("id % 7 = 0")


def fit_reference_model(df, penalties):
    train, test = (split_df.toArrow().to_pylist() for split_df in divided(df))
    mu = np.mean([row["rating"] for row in train])
    fitted = brute_force.effects(train, FACTORS, penalties, mu)
    return fitted, np.sqrt(
        np.mean(brute_force.compute_residuals(test, fitted, mu) ** 2)
    )


def test_refine_penalties_does_not_shuffle_ratings_or_users(spark, ratings):
    sweep = sweep_penalty(*divided(ratings), "rating", FACTORS, [0.0, 2.0, 9.0])
    with cost_of(spark) as cost:
        penalties, rmse = refine_penalties(*divided(ratings), sweep)
    assert rmse == pytest.approx(fit_reference_model(ratings, penalties)[1], rel=1e-10)
    assert cost.rows < NUM_ROWS / 10


def test_sweep_model_shuffles_one_sum_per_user(spark, ratings):
    with cost_of(spark) as cost:
        model = sweep_penalty(*divided(ratings), "rating", FACTORS).model(2.5)
    expected, _ = fit_reference_model(ratings, [2.5] * len(FACTORS))
    for factor in FACTORS:
        assert_same_rows(model.tables[factor].frame.drop("n"), expected[factor].items())
    assert cost.bytes < 80 * NUM_ROWS


def test_genre_models_look_up_users_and_items_once(spark, small_dir, monkeypatch):
    lookup_factors = []
    original_transform = EffectsModel._transform

    def spy_transform(model, df):
        lookup_factors.extend(model.tables)
        return original_transform(model, df)

    monkeypatch.setattr(EffectsModel, "_transform", spy_transform)
    assert clustered_genre_model(spark, small_dir).count() == 5
    assert lookup_factors.count("user_id") == lookup_factors.count("item_id") == 1


def test_user_lookup_input_has_only_join_key_and_one_value(ratings, monkeypatch):
    column_counts = []

    def spy_lookup(fact_df, table, keys, **kwargs):
        column_counts.extend([len(fact_df.columns)] * (keys == ["user"]))
        return lookup(fact_df, table, keys, **kwargs)

    monkeypatch.setattr("tallyfit.models.effects.lookup", spy_lookup)
    model = make_effects_estimator(FACTORS, regParam=5).fit(ratings)
    expected = brute_force.effects(
        ratings.toArrow().to_pylist(), FACTORS, [5] * 4, model.mu
    )
    for factor in FACTORS:
        assert_same_rows(model.tables[factor].frame.drop("n"), expected[factor].items())
    assert column_counts == [2]


def test_semi_join_shuffles_few_unmatched_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_KEY, 5000)
    with cost_of(session) as cost:
        matched_df = semi_join(
            session.range(NUM_ROWS), session.range(0, NUM_ROWS, 30), ["id"]
        )
        assert_same_rows(matched_df, [(i,) for i in range(0, NUM_ROWS, 30)])
    assert cost.rows < NUM_ROWS / 4


def test_sweep_shuffles_rows_once(spark, ratings):
    with cost_of(spark) as cost:
        sweep = sweep_penalty(*divided(ratings), "rating", FACTORS)
    for penalty in (0.0, sweep.best, 10.0):
        assert sweep.errors[penalty] == pytest.approx(
            fit_reference_model(ratings, [penalty] * 4)[1], rel=1e-10
        )
    assert cost.bytes < 70 * NUM_ROWS


def test_sweep_counts_cooccurrences_without_rescanning_ratings(ratings):
    trials = Trials.of(*divided(ratings), "rating", FACTORS)
    fail_on_read_df = trials.train.filter("assert_true(week < 0) IS NULL")
    candidates = [(0.0,) * 4, (2.0,) * 4]
    _, errors = replace(trials, train=fail_on_read_df).run(candidates)
    for candidate in candidates:
        assert errors[candidate] == pytest.approx(
            fit_reference_model(ratings, candidate)[1], rel=1e-10
        )


@pytest.mark.parametrize("known", [[0], [None], [0, None, -(2**63), 2**63 - 1]])
def test_integer_lookup_uses_single_join_key_and_distinguishes_null_from_zero(
    spark, capsys, known
):
    keys = [0, None, None, 7, -(2**63), 2**63 - 1]
    values = {key: str(key) for key in known}
    dim_table = measure(
        literal_table(spark, values.items(), "key bigint, value string")
    )
    joined_df = lookup(
        literal_table(spark, zip(keys), "key bigint"), dim_table, ["key"]
    )
    assert_same_rows(joined_df, [(key, values.get(key)) for key in keys])
    joined_df.explain("formatted")
    assert set(re.findall(r"Left keys \[(\d+)\]", capsys.readouterr().out)) == {"1"}
