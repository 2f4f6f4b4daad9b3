"""Exploratory rating aggregates by movie, user, time and genre, used for the report's charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from tallyfit.functions.dates import nearest_week, year_start
from tallyfit.functions.literals import array_sql, double
from tallyfit.functions.numbers import all_finite
from tallyfit.operators.distributions import histogram
from tallyfit.operators.levels import (
    summarize_coverage,
    compute_level_means,
    level_text,
    summarize_means,
)
from tallyfit.operators.smoothing import trend, trend_with_band
from tallyfit.operators.subtotals import Measure, rollup, compute_subtotals
from tallyfit.plans.ratings.prepare import FACTORS, load_facts, load_ratings
from tallyfit.sources.tables import read_table

HISTOGRAM_FACTORS = ("item_id", "user_id", "genres")
TIME_FACTORS = ("week", "year")
PERCENTS = (1, 5, 25, 50, 75, 95, 99)

_DISTINCT_COUNTS = {"n_users": "user_id", "n_items": "item_id"}
# HyperLogLog (HLL) sketches with 2^14 registers have a standard error of at most 0.8%.
_SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with the rating count, distinct user and movie counts, and mean rating."""
    totals = summarize_coverage(ratings, _DISTINCT_COUNTS, "rating")
    return totals.selectExpr("n AS n_ratings", *_DISTINCT_COUNTS, "mean AS mean_rating")


def build_histograms(means: DataFrame) -> DataFrame:
    """Build histograms of movie, user and genre means from a table of level means."""
    return histogram(
        means.filter(col("factor").isin(*HISTOGRAM_FACTORS)), "factor", "mean"
    )


def build_time_series(means: DataFrame) -> DataFrame:
    """Build weekly and release-year time series, with baselines, from a table of level means."""
    period_means = (
        means.filter(col("factor").isin(*TIME_FACTORS))
        .groupBy("factor", coalesce("week", year_start("year")).alias("period"))
        .agg(expr("sum(n) AS n"), expr("sum(mean * n) / sum(n) AS mean_rating"))
    )
    return period_means.selectExpr(
        "*", "avg(mean_rating) OVER (PARTITION BY factor) AS baseline"
    )


def fit_trends(series: DataFrame) -> DataFrame:
    """Fit smoothed trends to the output of :func:`build_time_series`."""
    return trend(series.withColumnRenamed("mean_rating", "value"))


def fit_trends_with_bands(series: DataFrame) -> DataFrame:
    """Fit trends with 95% confidence bands to the output of :func:`build_time_series`."""
    return trend_with_band(series.withColumnRenamed("mean_rating", "value"))


def rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of stored ratings, users and movies, and the mean rating."""
    return summarize_ratings(load_ratings(spark, data_dir))


def factor_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating for each movie, user, week, genre combination and release year."""
    means = _load_level_means(spark, data_dir, FACTORS)
    return means.select("factor", level_text(FACTORS), "n", expr("mean AS mean_rating"))


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rating counts and means by genres, release year and week, up to the grand total.

    ``depth`` is the number of dimensions a row is grouped by. It is the only way to distinguish a
    subtotal from a group whose year or week is null.
    """
    dimensions = ("genres", "year", "week")
    mean = Measure("avg", "rating")
    totals = compute_subtotals(
        load_facts(spark, data_dir), rollup(*dimensions), mean_rating=mean
    )
    return totals.select("depth", *dimensions, "n", "mean_rating")


def mean_of_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's mean of level means, weighting rare and common levels equally."""
    return summarize_means(_load_level_means(spark, data_dir, FACTORS))


def group_mean_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 30-bin histograms of the mean ratings of movies, users and genre combinations."""
    return build_histograms(_load_level_means(spark, data_dir, HISTOGRAM_FACTORS))


def mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ratings by rating week and by release year; null dates form one row in each."""
    return build_time_series(_load_level_means(spark, data_dir, TIME_FACTORS))


def smooth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit local regression trends to the weekly and release-year means, evaluated at 80 points."""
    return fit_trends(mean_series(spark, data_dir))


def trend_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weekly and release-year trends with 95% confidence bands."""
    return fit_trends_with_bands(mean_series(spark, data_dir))


def archive_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the long-term trend of the archive's weekly mean ratings, with a 95% confidence band."""
    ratings = read_table(spark, data_dir, "rating_archive").filter(all_finite("rating"))
    by_week = ratings.groupBy(
        lit("week").alias("factor"), nearest_week("ts").alias("period")
    )
    return trend_with_band(by_week.agg(avg("rating").alias("value"))).drop("factor")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per week and overall using mergeable HLL sketches."""
    id_cols = _DISTINCT_COUNTS.values()
    weekly_sketches = (
        load_ratings(spark, data_dir)
        .groupBy(nearest_week("ts").alias("week"))
        .agg(
            expr("count(*) AS n"),
            *(
                expr(f"hll_sketch_agg({key}, {_SKETCH_BITS}) AS {key}_sketch")
                for key in id_cols
            ),
            *(expr(f"bool_or({key} IS NULL) AS {key}_missing") for key in id_cols),
        )
    )
    # HLL sketches ignore nulls, so count null as one extra distinct value when present.
    estimates = [expr("coalesce(sum(n), 0) AS n")] + [
        expr(
            f"coalesce(hll_sketch_estimate(hll_union_agg({key}_sketch))"
            f" + int(bool_or({key}_missing)), 0) AS {name}"
        )
        for name, key in _DISTINCT_COUNTS.items()
    ]
    by_week = (
        weekly_sketches.groupBy("week")
        .agg(*estimates)
        .selectExpr("'week' AS scope", "*")
    )
    overall = weekly_sketches.agg(*estimates).selectExpr("'all' AS scope", "*")
    return by_week.unionByName(overall, allowMissingColumns=True)


def approx_group_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the mean rating and rating count per user or movie."""
    probabilities = array_sql(double(percent / 100) for percent in PERCENTS)

    def percentiles_sql(value_expr: str) -> str:
        return (
            f"percentile_approx({value_expr}, {probabilities}, {_PERCENTILE_ACCURACY})"
        )

    means = compute_level_means(
        load_ratings(spark, data_dir), ["item_id", "user_id"], "rating"
    )
    summaries = means.groupBy("factor").agg(
        expr("count(*) AS n_levels"),
        expr(f"{percentiles_sql('mean')} AS mean_rating"),
        expr(f"{percentiles_sql('double(n)')} AS support"),
    )
    return (
        summaries.unpivot(
            ["factor", "n_levels"], ["mean_rating", "support"], "measure", "values"
        )
        .selectExpr("*", "posexplode(values) AS (index, value)")
        .withColumn("percent", expr(f"{array_sql(map(str, PERCENTS))}[index]"))
        .select("factor", "measure", "percent", "n_levels", "value")
    )


def _load_level_means(
    spark: SparkSession, data_dir: str, factors: Sequence[str]
) -> DataFrame:
    return compute_level_means(load_facts(spark, data_dir), factors, "rating")
