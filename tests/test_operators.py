"""Tests for joins, running totals, quantiles, row keys and metrics."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id
from tallyfit.operators.joins import anti_join, find_hot_keys, lookup, semi_join
from tallyfit.operators.metrics import accuracy, confusion_counts, log_loss, rmse
from tallyfit.operators.quantiles import order_statistics, compute_quantiles
from tallyfit.operators.row_keys import with_content_keys
from tallyfit.operators.running import with_running_totals
from tallyfit.plans.ratings.effects import make_effects_estimator
from tallyfit.plans.ratings.prepare import content_row_keys
from tallyfit.plans.ratings.sql import VALID_RATINGS
from tallyfit.sources.scratch import measure
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows, run_sql, collect_tuples


@pytest.fixture
def unadaptive(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_max_partition_fraction(df):
    sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_joins_are_null_safe(spark, set_limits, broadcast_bytes):
    set_limits(broadcast_bytes, task_rows=1000)
    keys = [(None, "x")] * 500 + [(1, None), (1, "x"), (1, "x"), (0, "x"), (1, "")]
    values = {(None, "x"): 1, (1, None): 2, (1, "x"): None, (7, "y"): 4}
    fact_df = literal_table(spark, keys, "a int, b string")
    dim_df = literal_table(
        spark, [(*k, v) for k, v in values.items()], "a int, b string, v int"
    )
    assert_same_rows(
        lookup(fact_df, measure(dim_df), ["a", "b"]),
        [(*k, values.get(k)) for k in keys],
    )
    assert_same_rows(
        semi_join(fact_df, dim_df, ["a", "b"]), [k for k in keys if k in values]
    )
    assert_same_rows(
        anti_join(fact_df, dim_df, ["a", "b"]), [k for k in keys if k not in values]
    )


def test_lookup_distributes_hot_key_across_partitions(unadaptive):
    fact_df = unadaptive.range(0, 200_000, 1, 64).selectExpr(
        "IF(id % 2 = 0, 7, id) AS key"
    )
    dim_table = measure(
        unadaptive.range(200_000).selectExpr("id AS key", "-id AS value")
    )
    joined_df = lookup(fact_df, dim_table, ["key"])
    assert joined_df.filter("value = -key").count() == 200_000
    assert get_max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize(("width", "copied"), [(10, False), (5000, True)])
def test_lookup_salts_hot_keys_when_values_are_too_wide_to_broadcast(
    unadaptive, monkeypatch, width, copied
):
    monkeypatch.setattr("tallyfit.operators.joins._HOT_BROADCAST_BYTES", 1000)
    fact_df = unadaptive.range(0, 40_000, 1, 16).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key"
    )
    keys_df = unadaptive.range(30_000).selectExpr("nullif(id, 0) AS key")
    value_expr = f"coalesce(string(key), repeat('x', {width}))"
    joined_df = lookup(
        fact_df, measure(keys_df.selectExpr("key", f"{value_expr} AS value")), ["key"]
    )
    assert (
        "_lane" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == copied
    matches_df = joined_df.groupBy(
        expr(f"value <=> IF(key >= 30000, NULL, {value_expr})")
    ).count()
    assert joined_df.columns == ["key", "value"] and collect_tuples(matches_df) == [
        (True, 40_000)
    ]
    assert get_max_partition_fraction(joined_df.selectExpr("length(value)")) < 0.35


def test_skew_handling_does_not_cap_hot_key_count(unadaptive):
    unadaptive.conf.set("spark.sql.shuffle.partitions", 4000)
    counts_df = unadaptive.range(12_000).selectExpr("id AS key", "1000000 - id AS n")
    hot_keys_df = find_hot_keys(counts_df, ["key"], total=12 * 10**9)
    assert hot_keys_df.count() == 12_000
    unadaptive.conf.set("spark.sql.shuffle.partitions", 8)
    fact_df = unadaptive.range(0, 64_000, 1, 64).selectExpr(
        "greatest(id - 60000, 11999) AS key"
    )
    joined_df = lookup(fact_df, measure(counts_df), ["key"], hot=hot_keys_df)
    assert joined_df.filter("n = 988001").count() == 64_000
    assert get_max_partition_fraction(joined_df) < 0.25


def test_effect_lookups_do_not_sample_for_hot_keys(unadaptive, monkeypatch):
    df = unadaptive.range(0, 60_000, 1, 32).selectExpr(
        "id % 701 AS item", "IF(id % 2 = 0, 0, id) AS user", "double(id % 5) AS rating"
    )
    monkeypatch.setattr(
        type(df), "sample", lambda *_: pytest.fail("a sample was drawn")
    )
    scored_df = make_effects_estimator(["item", "user"]).fit(df).transform(df)
    assert scored_df.filter("prediction IS NOT NULL").count() == 60_000
    assert get_max_partition_fraction(scored_df) < 0.25


def test_running_totals_carry_across_partitions(unadaptive):
    df = unadaptive.range(1000).selectExpr(
        "int(id >= 900) AS g", "-id AS x", "id % 7 AS v"
    )
    expected_df = df.selectExpr(
        "*", "sum(v) OVER (PARTITION BY g ORDER BY x)", "sum(v) OVER (PARTITION BY g)"
    )
    assert_same_rows(with_running_totals(df, ["g"], ["x"], ["v"]), expected_df)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=30)
)
def test_order_statistics_match_sorted_values(spark, values):
    df = literal_table(spark, [(value,) for value in values], "x double")
    [stats] = order_statistics(df, "x", [], lambda count: range(1, count + 1)).values()
    assert [stats.values[rank + 1] for rank in range(stats.count)] == sorted(values)


def test_group_quantiles_match_numpy_for_closely_spaced_values(spark):
    rng = random.Random(1)
    groups = {
        "packed": [1000 + rng.random() * 1e-9 for _ in range(9000)] + [1001.0],
        "signed": [rng.gauss(0, 1) for _ in range(5000)],
        None: [2.0],
    }
    df = literal_table(
        spark, [(g, x) for g in groups for x in groups[g]], "g string, x double"
    )
    probs = [0, 0.25, 0.5, 0.9, 1]
    actual = compute_quantiles(df, "x", ["g"], probs)
    for group, values in groups.items():
        assert actual[(group,)] == pytest.approx(
            np.quantile(values, probs), rel=1e-15, abs=1e-15
        )


def test_content_keys_are_unique_and_independent_of_other_rows(spark):
    rows = [(1, None), (None, 1), (None, None), (1, 1), (1, 1), (11, None)]
    keyed_rows = collect_tuples(
        with_content_keys(literal_table(spark, rows, "a int, b int"))
    )
    assert Counter(row[:2] for row in keyed_rows) == Counter(rows)
    assert sorted(row[2] for row in keyed_rows) == [1, 1, 1, 1, 1, 2]
    assert len({row[3] for row in keyed_rows}) == len(rows)
    extended_df = literal_table(
        spark, [(5, 5), *reversed(rows)], "a int, b int"
    ).repartition(3)
    assert set(keyed_rows) < set(collect_tuples(with_content_keys(extended_df)))


def test_every_valid_rating_has_unique_content_key(spark, awkward_dir):
    keyed_df = content_row_keys(spark, awkward_dir)
    columns = "user_id, item_id, rating, ts"
    query = f"SELECT {columns}, row_number() OVER (PARTITION BY {columns}) FROM ({VALID_RATINGS})"
    assert_same_rows(keyed_df.drop("content_key"), run_sql(query, awkward_dir))
    assert (
        keyed_df.select("content_key").dropna().distinct().count() == keyed_df.count()
    )


def test_duplicate_numbering_is_distributed_across_partitions(unadaptive):
    unadaptive.conf.set("spark.tallyfit.taskRows", 100)
    keyed_df = with_content_keys(unadaptive.range(10_050).selectExpr("1 AS a"))
    assert sorted(keyed_df.toArrow()["copy_no"].to_pylist()) == list(range(1, 10_051))
    assert get_max_partition_fraction(keyed_df) < 0.25


def test_metrics_match_hand_computed_values(spark):
    df = literal_table(
        spark, [(1, 1), (1, 0), (0, 0), (0, 0)], "label int, prediction int"
    )
    assert tuple(df.agg(accuracy(), rmse("label", "prediction")).first()) == (0.75, 0.5)
    expected = [(0, 0, 2, 0.75), (0, 1, 1, 0.75), (1, 0, 0, 0.75), (1, 1, 1, 0.75)]
    assert_same_rows(confusion_counts(df), expected)
    assert df.agg(log_loss("label", "1000")).first()[0] == 500


def test_metrics_are_null_when_any_prediction_is_null(spark):
    df = literal_table(spark, [(1, 1), (1, None)], "label int, prediction int")
    assert tuple(df.agg(accuracy(), rmse("label", "prediction")).first()) == (
        None,
        None,
    )
