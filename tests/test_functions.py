"""Tests for column expressions against hand-computed expected values."""

import hashlib
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import struct, timestamp_micros

from tallyfit.functions.dates import nearest_week, utc_date, year_start
from tallyfit.functions.draws import bootstrap_weights, splitmix64_mix, poisson_counts
from tallyfit.functions.literals import double, quoted, text
from tallyfit.functions.numbers import all_finite
from tallyfit.functions.titles import parse_genres, extract_title_name, title_year
from tallyfit.sources.tables import literal_table


def evaluate(spark, column, sql_type, values):
    df = literal_table(spark, [(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.select(column).collect()]


def test_nearest_week_rolls_over_at_wednesday_noon(spark):
    cases = {
        1_704_585_600: date(2024, 1, 7),
        1_704_887_999: date(2024, 1, 7),
        1_704_888_000: date(2024, 1, 14),
        1_705_190_399: date(2024, 1, 14),
        -43_201: date(1969, 12, 28),
        -43_200: date(1970, 1, 4),
        None: None,
    }
    assert evaluate(spark, nearest_week("x"), "bigint", cases) == list(cases.values())


def test_nearest_week_is_null_only_outside_date_range(spark):
    cases = {
        -62_135_078_400: "0001-01-07",
        -62_135_596_800: "0000-12-31",
        253_402_300_799: "+10000-01-02",
        1_567_879_049_000: "+51654-02-08",
        86_400 * (2**31 - 6): "+5881580-07-06",
        86_400 * (2**31 + 1): None,
        2**63 - 1: None,
        -(2**63): None,
    }
    weeks = evaluate(spark, nearest_week("x").cast("string"), "bigint", cases)
    assert weeks == list(cases.values())


def test_year_start_supports_year_zero(spark):
    starts = evaluate(spark, year_start("x").cast("string"), "int", [1987, 0, None])
    assert starts == ["1987-01-01", "0000-01-01", None]


def test_utc_date_rolls_over_at_utc_midnight(spark):
    timestamps_df = spark.range(-1, 1).select(timestamp_micros("id").alias("x"))
    dates = [row[0] for row in timestamps_df.select(utc_date("x")).collect()]
    assert dates == [date(1969, 12, 31), date(1970, 1, 1)]


@pytest.mark.parametrize(
    ("title", "name", "year"),
    [
        ("Long Road, The (1987)", "Long Road, The", 1987),
        ("Baker's Dozen (1993)  ", "Baker's Dozen", 1993),
        ("Night 9 (1911) (1961)", "Night 9 (1911)", 1961),
        (" (1961)", "", 1961),
        ("Night(1961)", None, None),
        ("Night (1961)\n", None, None),
        ("Night (١٩٦١)", None, None),
        (None, None, None),
    ],
)
def test_extracts_title_name_and_year(spark, title, name, year):
    parts = struct(extract_title_name("x"), title_year("x"))
    assert evaluate(spark, parts, "string", [title]) == [(name, year)]


def test_parses_titles_with_custom_pattern(spark):
    pattern = r"(\w+), (\d{4})"
    parts = struct(extract_title_name("x", pattern), title_year("x", pattern))
    assert evaluate(spark, parts, "string", ["Harbor, 1987"]) == [("Harbor", 1987)]


def test_parse_genres_lowercases_sorts_and_deduplicates(spark):
    genres = evaluate(
        spark, parse_genres("x"), "string", ["Road| drama ||ROAD", "", None]
    )
    assert genres == [["drama", "road"], [], []]


def test_all_finite_rejects_null_nan_and_infinity(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate(spark, all_finite("x"), "double", values) == [True, True] + [False] * 4
    )


def test_bootstrap_weights_match_inverse_poisson_cdf(spark):
    def compute_weight(resample, key):
        u = (
            int(hashlib.md5(f"20:{resample}:{key}".encode()).hexdigest()[:8], 16)
            / 2**32
        )
        pmf = [math.exp(-1) / math.factorial(w) for w in range(20)]
        return next(w for w in range(20) if sum(pmf[: w + 1]) > u)

    keys = range(-5, 400)
    expected = [
        [compute_weight(resample, key) for resample in range(1, 26)] for key in keys
    ]
    assert evaluate(spark, bootstrap_weights(20, "x", 25), "bigint", keys) == expected


@pytest.mark.parametrize("rows", [0, 1, 40, 10**9])
def test_bootstrap_counts_have_poisson_moments(rows):
    counts = poisson_counts(np.full(20_000, rows), splitmix64_mix(np.arange(20_000)))
    mean, variance = counts.mean(), counts.var()
    assert np.mean(counts == 0) == pytest.approx(math.exp(-rows), abs=0.01)
    assert mean == pytest.approx(rows, abs=4 * math.sqrt(rows / 20_000))
    assert variance == pytest.approx(rows, rel=0.05)


def test_literals_round_trip_through_sql(spark):
    values = [0.1 + 0.2, 5e-324, -math.inf, None, "it's \\ `odd`"]
    literals = [
        *map(double, values[:-1]),
        f"{text(values[-1])} AS {quoted(values[-1])}",
    ]
    result = spark.range(1).selectExpr(*literals)
    assert list(result.first()) == values
    assert result.columns[-1] == values[-1]
