"""Tests for range joins, overlap joins and interval sums against brute-force references."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tallyfit.operators.intervals import Span, overlap_join, range_join, range_totals
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows

LOWEST, HIGHEST = -(2**63), 2**63 - 1
POINT_SCHEMA = "key int, at bigint, value double"
SPAN = Span("low", "high")


def generate_points(rng):
    def sample_position():
        return rng.choice(
            [5, 5, None, LOWEST, HIGHEST, *(rng.randint(-n, n) for n in (40, 9000))]
        )

    return [
        (rng.choice([1, 1, 1, 2, None]), sample_position(), rng.random())
        for _ in range(900)
    ]


def generate_intervals(rng):
    starts = [rng.randint(-n, n) for n in (20, 300, 9000) * 15]
    spans = [
        (low, low + rng.choice([-1, 0, 1, 15, 16, 255, 256, 5000])) for low in starts
    ]
    spans += [
        (LOWEST, HIGHEST),
        (LOWEST, -1),
        (HIGHEST, HIGHEST),
        (0, 255),
        (None, 9),
        (0, None),
    ]
    return [
        (rng.choice([1, 1, 2, None]), *span, n)
        for n, span in enumerate(spans + spans[-9:])
    ]


def make_intervals_df(spark, rows, suffix=""):
    schema = f"key int, low{suffix} bigint, high{suffix} bigint, id{suffix} int"
    return literal_table(spark, rows, schema)


def holds(interval, point):
    key, low, high, _ = interval
    return (
        None not in (key, low, high, point[1])
        and key == point[0]
        and low <= point[1] <= high
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [None, 0], ids=["broadcast", "hot bins in lanes"]
)
def test_range_join_finds_each_pair_once(spark, set_limits, broadcast_bytes):
    set_limits(broadcast_bytes=broadcast_bytes, task_rows=100)
    rng = random.Random(0)
    points = generate_points(rng)
    intervals = generate_intervals(rng)
    input_dfs = literal_table(spark, points, POINT_SCHEMA), make_intervals_df(
        spark, intervals
    )
    expected = [
        (*point, *interval[1:])
        for point in points
        for interval in intervals
        if holds(interval, point)
    ]
    assert_same_rows(range_join(*input_dfs, ["key"], "at", SPAN), expected)


def test_overlap_join_finds_each_pair_once(spark):
    rng = random.Random(1)
    left = generate_intervals(rng)
    right = generate_intervals(rng)
    expected = [
        (left_row[3], right_row[3])
        for left_row in left
        for right_row in right
        if any(
            holds(left_row, start) and holds(right_row, start)
            for start in (left_row, right_row)
        )
    ]
    input_dfs = make_intervals_df(spark, left), make_intervals_df(spark, right, "2")
    pairs_df = overlap_join(*input_dfs, ["key"], SPAN, Span("low2", "high2"))
    assert_same_rows(pairs_df.select("id", "id2"), expected)


@pytest.mark.parametrize(("longest", "broadcast_bytes"), [(2**64, None), (255, 0)])
def test_range_totals_match_brute_force(spark, set_limits, longest, broadcast_bytes):
    set_limits(broadcast_bytes=broadcast_bytes, task_rows=100)
    rng = random.Random(2)
    points = [*generate_points(rng), (1, -30, 1e300)]
    intervals = [
        i for i in generate_intervals(rng) if None in i or i[2] - i[1] <= longest
    ]
    matched_values = (
        [p[2] for p in points if holds(interval, p)] for interval in intervals
    )
    sums = [
        (len(values), sum(values)) if values else (None, None)
        for values in matched_values
    ]
    input_dfs = literal_table(spark, points, POINT_SCHEMA), make_intervals_df(
        spark, intervals
    )
    totals_df = range_totals(
        *input_dfs, ["key"], "at", SPAN, {"n": lit(1), "total": col("value")}
    )
    assert_same_rows(
        totals_df, [(*i, *s) for i, s in zip(intervals, sums, strict=True)]
    )


def test_range_join_without_intervals_returns_no_rows(spark):
    points_df = literal_table(spark, [(1, 1, 1.0)], POINT_SCHEMA)
    assert (
        range_join(
            points_df, make_intervals_df(spark, []), ["key"], "at", SPAN
        ).collect()
        == []
    )
