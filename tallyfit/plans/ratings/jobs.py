"""End-to-end rating jobs, from the raw rating and catalog files to output tables.

The inputs are DataFrames of numbered lines from :func:`tallyfit.sources.text_files.read_lines`.
Each job writes its tables to ``output_dir`` in a single commit and returns them by name.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tallyfit.functions.dates import nearest_week
from tallyfit.functions.numbers import all_finite
from tallyfit.operators.levels import compute_level_means, summarize_means
from tallyfit.plans.ratings.evaluate import ModelSelectionResult, run_model_selection
from tallyfit.plans.ratings.explore import (
    fit_trends_with_bands,
    build_histograms,
    build_time_series,
    fit_trends,
)
from tallyfit.plans.ratings.prepare import (
    CONTENT_COLUMNS,
    FACTORS,
    TIDY_COLUMNS,
    with_movie_attributes,
)
from tallyfit.plans.ratings.splits import describe_splits, with_split
from tallyfit.session import run_concurrently
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.delimited import parse_movies, parse_ratings
from tallyfit.sources.scratch import scratch_path, scratch_scope, materialize
from tallyfit.sources.tables import literal_table, read_table

PREVIEW_ROWS = 6


def ingest_ratings(
    rating_lines: DataFrame, movie_lines: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write the ``ratings`` fact table, ``movies`` and the malformed lines from both files.

    Ratings are keyed by line number. Catalog lines are deduplicated by id, keeping the first.
    Rating lines are parsed once, into ``ratings/status=accepted`` and ``ratings/status=malformed``;
    only the latter keeps the raw text. The two partitions are returned as separate tables.
    """
    parsed_movies = parse_movies(movie_lines)
    deduped_movies = (
        parsed_movies.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(expr("min(struct(line_no, title, genres)) AS entry"))
    )
    movies = materialize(deduped_movies.select("item_id", "entry.*")).frame
    facts = with_movie_attributes(parse_ratings(rating_lines), movies).withColumn(
        "week", nearest_week("ts")
    )
    tables = {
        "ratings": facts.selectExpr(
            "line_no AS row_key",
            *TIDY_COLUMNS,
            "IF(ok, NULL, line) AS line",
            "IF(ok, 'accepted', 'malformed') AS status",
        ),
        "movies": movies,
        "malformed_movie_lines": parsed_movies.filter("item_id IS NULL").select(
            "line_no", "line"
        ),
    }
    folder = CommitFolder(rating_lines.sparkSession, output_dir)
    committed = folder.commit(tables, {"ratings": "status"})
    malformed = committed["ratings"].filter("status = 'malformed'")
    return committed | {
        "ratings": committed["ratings"]
        .filter("status = 'accepted'")
        .drop("line", "status"),
        "malformed_rating_lines": malformed.selectExpr("row_key AS line_no", "line"),
    }


def train_rating_model(
    rating_lines: DataFrame, movie_lines: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Ingest, split, tune and refit; write the model, ``lambda_curve`` and the eight ``results``.

    Load the model from ``output_dir`` with ``EffectsModel.published``. The ingested tables go to
    the ``ingested`` subdirectory, and ``line_counts`` records the line count per destination table.
    """
    spark = rating_lines.sparkSession
    ingested = ingest_ratings(rating_lines, movie_lines, f"{output_dir}/ingested")
    selection = run_model_selection(_split_facts(ingested["ratings"]))
    # These counts are read from Parquet footer metadata.
    counts = (
        ingested[name].agg(lit(name).alias("destination"), count("*").alias("n"))
        for name in ("ratings", "malformed_rating_lines", "malformed_movie_lines")
    )
    tables = {
        **selection.model.as_tables(),
        "line_counts": reduce(DataFrame.union, counts),
        "lambda_curve": selection.curve,
        "results": selection.results,
    }
    return CommitFolder(spark, output_dir).commit(tables)


def write_rating_report(
    rating_lines: DataFrame, movie_lines: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write previews, chart data, split sizes, model results and the ``headline`` metrics."""
    spark = rating_lines.sparkSession
    ingested = ingest_ratings(rating_lines, movie_lines, f"{output_dir}/ingested")
    facts = _split_facts(ingested["ratings"])
    selection, means, sizes, previews = run_concurrently(
        spark,
        [
            lambda: run_model_selection(facts),
            lambda: materialize(compute_level_means(facts, FACTORS, "rating")).frame,
            lambda: materialize(describe_splits(facts)).frame,
            lambda: _build_previews(
                rating_lines, ingested["movies"], ingested["ratings"]
            ),
        ],
    )
    tables = {
        **previews,
        "histograms": build_histograms(means),
        "mean_series": build_time_series(means),
        "trends": fit_trends(build_time_series(means)),
        "trend_bands": fit_trends_with_bands(build_time_series(means)),
        "split_sizes": sizes,
        "lambda_curve": selection.curve,
        "results": selection.results,
        "headline": _build_report_summary(means, sizes, selection),
    }
    return CommitFolder(spark, output_dir).commit(tables)


def rating_ingest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw rating and movie lines in ``data_dir`` and return the committed fact table."""
    output_dir = output_dir or scratch_path(spark, "rating-ingest")
    return ingest_ratings(*_read_raw_lines(spark, data_dir), output_dir)["ratings"]


def rating_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the rating model on the raw lines in ``data_dir`` and return the eight RMSE results."""
    output_dir = output_dir or scratch_path(spark, "rating-model")
    return train_rating_model(*_read_raw_lines(spark, data_dir), output_dir)["results"]


def rating_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rating report for the raw lines in ``data_dir`` and return its summary metrics."""
    output_dir = output_dir or scratch_path(spark, "rating-report")
    return write_rating_report(*_read_raw_lines(spark, data_dir), output_dir)[
        "headline"
    ]


def _read_raw_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "rating_lines"), read_table(
        spark, data_dir, "movie_lines"
    )


def _parse_valid_ratings(rating_lines: DataFrame) -> DataFrame:
    return (
        parse_ratings(rating_lines)
        .filter("ok")
        .selectExpr("line_no AS row_key", *CONTENT_COLUMNS)
    )


def _split_facts(ratings: DataFrame) -> DataFrame:
    with scratch_scope() as scope:
        facts = with_split(ratings.filter(all_finite("rating")).drop("title"))
        return scope.keep(materialize(facts, partition_by=["split"])).frame


def _build_previews(
    rating_lines: DataFrame, movies: DataFrame, ratings: DataFrame
) -> dict[str, DataFrame]:
    """Return the first catalog rows, and the first ratings before and after rounding to weeks."""
    preview_keys = [
        row.row_key for row in ratings.orderBy("row_key").take(PREVIEW_ROWS)
    ]
    preview_lines = rating_lines.filter(col("line_no").isin(preview_keys))
    return {
        "movies_preview": movies.orderBy("line_no").limit(PREVIEW_ROWS),
        "joined_preview": with_movie_attributes(
            _parse_valid_ratings(preview_lines), movies
        ),
        "tidy_preview": ratings.filter(col("row_key").isin(preview_keys)),
    }


def _build_report_summary(
    means: DataFrame, sizes: DataFrame, selection: ModelSelectionResult
) -> DataFrame:
    """Combine the report's summary tables into a single row of metrics."""
    factor_stats = {
        row.factor: row.asDict() for row in summarize_means(means).collect()
    }
    split_counts = {row.split: row.n for row in sizes.collect()}
    baseline, *_, regularized, validation = selection.results.collect()

    def get_stat(factor: str, statistic: str) -> float | None:
        return factor_stats.get(factor, {}).get(statistic)

    metrics = {
        "n_ratings bigint": sum(split_counts.values()),
        "n_users bigint": get_stat("user_id", "n_levels") or 0,
        "n_items bigint": get_stat("item_id", "n_levels") or 0,
        "mean_rating double": get_stat("item_id", "overall_mean"),
        **{
            f"n_{split} bigint": split_counts[split]
            for split in ("train", "test", "validation")
        },
        **{
            f"{f.removesuffix('_id')}_mu double": get_stat(f, "mean_of_means")
            for f in FACTORS
        },
        "best_lambda double": regularized.lam,
        "baseline_rmse double": baseline.rmse,
        "regularized_rmse double": regularized.rmse,
        "validation_rmse double": validation.rmse,
    }
    return literal_table(
        means.sparkSession, [tuple(metrics.values())], ", ".join(metrics)
    )
