"""Tests that holdout splits have exact sizes and are independent of partitioning."""

import hashlib
import math
from collections import Counter

import pytest

from tallyfit.operators import holdout
from tallyfit.operators.holdout import (
    with_holdout,
    with_quartile_strata,
    with_three_way_split,
    with_unseen,
)
from tallyfit.plans.ratings.prepare import load_ratings
from tallyfit.plans.ratings.splits import approx_stratified_holdout
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows, collect_tuples


def select_keys_by_hash(keys, count, seed):
    return set(
        sorted(keys, key=lambda k: hashlib.md5(f"{seed}:{k}".encode()).hexdigest())[
            :count
        ]
    )


def get_holdout_keys(df, fraction, seed):
    split_df = with_holdout(df, "stratum", "id", fraction, seed)
    return {row.id for row in split_df.filter("holdout").collect()}


def test_holdout_size_is_rounded_up_per_stratum(spark):
    df = spark.range(15).selectExpr("id", "IF(id < 11, 'a', NULL) AS stratum")
    expected = select_keys_by_hash(range(11), 3, 20) | select_keys_by_hash(
        range(11, 15), 1, 20
    )
    assert (
        get_holdout_keys(df, 0.2, 20)
        == get_holdout_keys(df.repartition(5), 0.2, 20)
        == expected
    )


@pytest.mark.parametrize(
    ("count", "share", "quota"), [(100, 0.07, 7), (9, 1, 9), (10**5, 0.5, 50_000)]
)
def test_holdout_size_is_exact(spark, count, share, quota):
    df = spark.range(count).selectExpr("id", "1 AS stratum")
    assert get_holdout_keys(df, share, 3) == select_keys_by_hash(range(count), quota, 3)


def test_holds_out_one_row_from_each_small_stratum(spark):
    strata = [[key] for key in range(8)] + [[8, 9, 10]]
    rows = [(key, stratum) for stratum, keys in enumerate(strata) for key in keys]
    expected = set().union(*(select_keys_by_hash(keys, 1, 1) for keys in strata))
    assert (
        get_holdout_keys(literal_table(spark, rows, "id int, stratum int"), 0.1, 1)
        == expected
    )


def test_resolves_hash_prefix_collisions(spark, monkeypatch):
    monkeypatch.setattr(holdout, "_PREFIX_DIGITS", 1)
    df = spark.range(500).selectExpr("id", "1 AS stratum")
    assert get_holdout_keys(df, 0.1, 1) == select_keys_by_hash(range(500), 50, 1)


def test_holdout_fraction_must_be_positive(spark):
    with pytest.raises(ValueError, match="share"):
        with_holdout(spark.range(1), "id", "id", 0, 1)


@pytest.mark.parametrize(
    ("values", "strata"),
    [
        ([3, 3, 3], [1, 1, 1]),
        ([1, 2], [1, 4]),
        ([1, 1, 1, 2, 5], [1, 1, 1, 1, 2]),
        ([], []),
    ],
)
def test_strata_use_distinct_quartile_boundaries(spark, values, strata):
    df = with_quartile_strata(
        literal_table(spark, [(v,) for v in values], "y int"), "y"
    )
    assert [row.stratum for row in df.collect()] == strata


def test_unseen_levels_are_checked_per_column(spark):
    train = [(1, 20, False), (3, 10, False), (None, 10, False)]
    seen = [(3, 20, True), (None, 20, True)]
    unseen = [(9, 10, True), (1, None, True)]
    df = literal_table(
        spark, train + seen + unseen, "user int, item int, holdout boolean"
    )
    expected = [(*row, row in unseen) for row in train + seen + unseen]
    assert_same_rows(with_unseen(df, ["user", "item"]), expected)


def test_approx_holdout_samples_about_ten_percent_per_group(spark, medium_dir):
    ratings_df = load_ratings(spark, medium_dir).drop("rating")
    split_df = approx_stratified_holdout(spark, medium_dir).join(ratings_df, "row_key")
    assert split_df.count() == ratings_df.count()
    for group_expr in ("1", "rating", "user_id", "item_id", "row_key div 5000"):
        rows = collect_tuples(split_df.selectExpr(group_expr, "holdout"))
        holdout_counts = Counter(level for level, is_holdout in rows if is_holdout)
        for level, group_size in Counter(level for level, _ in rows).items():
            assert (
                abs(holdout_counts[level] - group_size / 10)
                <= 2 * math.sqrt(group_size) + 3
            )


def test_three_way_split_computes_cutoffs_from_materialized_hashes(
    spark, monkeypatch, capsys
):
    order_statistics = holdout.order_statistics

    def spy_order_statistics(offsets, value, groups, ranks):
        offsets.select(*groups, value).explain()
        return order_statistics(offsets, value, groups, ranks)

    monkeypatch.setattr(holdout, "order_statistics", spy_order_statistics)
    df = spark.range(1000).selectExpr("id", "1 AS user", "3D AS y")
    split_by_id = dict(
        collect_tuples(
            with_three_way_split(df, "y", "id", ["user"], 0.1, 1)["id", "split"]
        )
    )
    validation_keys = select_keys_by_hash(range(1000), 100, 1)
    test_keys = select_keys_by_hash(set(range(1000)) - validation_keys, 90, 2)
    assert {
        key for key in split_by_id if split_by_id[key] == "validation"
    } == validation_keys
    assert {key for key in split_by_id if split_by_id[key] == "test"} == test_keys
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "conv(" not in plans
