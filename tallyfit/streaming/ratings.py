"""Streaming tables built from the raw rating files and the live feed.

The feed has at-least-once delivery and unbounded lateness; every event is counted exactly once.

In stream-static joins, ``history`` is a table of earlier events. It is used to detect hot movie
keys when the catalogue is too large to broadcast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.functions.dates import nearest_week, utc_date
from tallyfit.functions.literals import double
from tallyfit.functions.numbers import all_finite
from tallyfit.models.effects import EffectsModel
from tallyfit.plans.ratings.effects import LAMBDA, publish_model
from tallyfit.plans.ratings.prepare import (
    CONTENT_COLUMNS,
    load_ratings,
    build_fact_table,
    with_factors,
)
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.delimited import parse_ratings
from tallyfit.sources.scratch import scratch_path
from tallyfit.sources.tables import read_table, stream_table
from tallyfit.streaming.redelivery import deduplicate_by_key
from tallyfit.streaming.sinks import AppendSink, AggregateSink, process_available


def ingest_rating_stream(lines: DataFrame, output_dir: str) -> AppendSink:
    """Parse raw lines into the partitions ``status=accepted`` and ``status=quarantined``.

    Both partitions are written in one commit, so their row counts always add up to the number of
    lines read. Only quarantined rows keep the raw line.
    """
    parsed = parse_ratings(lines).select(
        "line_no",
        *CONTENT_COLUMNS,
        nearest_week("ts").alias("week"),
        expr("IF(ok, NULL, line) AS line"),
        expr("IF(ok, 'accepted', 'quarantined') AS status"),
    )
    return AppendSink(parsed, output_dir, partition_by=["status"])


def build_tidy_ratings_sink(
    feed: DataFrame, history: DataFrame, movies: DataFrame, output_dir: str
) -> AppendSink:
    """Build a sink that appends deduplicated rating events with their movie attributes and week."""
    return AppendSink(
        build_fact_table(
            _deduplicate_rated_events(feed, *CONTENT_COLUMNS),
            movies,
            "event_id",
            history,
        ),
        output_dir,
    )


def build_weekly_means_sink(feed: DataFrame, output_dir: str) -> AggregateSink:
    """Build a sink that maintains the count and mean rating per event-time week."""
    events_by_week = _deduplicate_rated_events(feed, "rating", "ts").groupBy(
        nearest_week("ts").alias("week")
    )
    weekly_means = events_by_week.agg(
        expr("count(*) AS n"), expr("avg(rating) AS mean_rating")
    )
    return AggregateSink(weekly_means, output_dir, "week")


def build_item_effects_sink(
    feed: DataFrame, ratings: DataFrame, output_dir: str
) -> AggregateSink:
    """Build a sink that maintains each movie's regularized effect, seeded from ``ratings``.

    The global mean is fixed at the mean of ``ratings``. The first run stores the per-movie totals
    and loads them into the streaming state, so later batches update only the movies they contain.
    """
    spark = feed.sparkSession
    seed_folder = CommitFolder(spark, f"{output_dir}/origin")
    totals = ratings.groupBy("item_id").agg(
        expr("count(*) AS n"), expr("sum(rating) AS total")
    )
    if seed_folder.is_empty():
        seed_folder.commit({"totals": totals})
    [mu] = seed_folder.read("totals").selectExpr("sum(total) / sum(n)").first()
    seed_stream = spark.readStream.schema(totals.schema).parquet(
        seed_folder.table_path("totals")
    )
    events = _deduplicate_rated_events(feed, "item_id", "rating")
    effects = (
        seed_stream.withColumn("n_new", expr("0L"))
        .unionByName(
            events.selectExpr("item_id", "1L AS n", "rating AS total", "1L AS n_new")
        )
        .groupBy("item_id")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n_new) AS n_new"),
            expr(
                f"sum(total - n * {double(mu)}) / (sum(n) + {double(LAMBDA)}) AS effect"
            ),
        )
    )
    return AggregateSink(effects, output_dir, "item_id", max_pending=16)


def build_model_error_sink(
    feed: DataFrame,
    history: DataFrame,
    movies: DataFrame,
    model: EffectsModel,
    output_dir: str,
) -> AggregateSink:
    """Build a sink that tracks a frozen model's error and unseen levels per UTC arrival date."""
    events = with_factors(
        _deduplicate_rated_events(feed, *CONTENT_COLUMNS, "received_at"),
        movies,
        like=history,
    )
    scored = model.transform(events)
    daily_metrics = scored.groupBy(utc_date("received_at").alias("day")).agg(
        expr("count(*) AS n"),
        expr("count_if(prediction IS NULL) AS n_missing"),
        expr("sqrt(avg(pow(rating - prediction_filled, 2))) AS rmse"),
        expr("avg(rating - prediction_filled) AS bias"),
    )
    return AggregateSink(daily_metrics, output_dir, "day")


def stream_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the available raw rating lines and return the accepted rows."""
    lines = stream_table(spark, data_dir, "rating_lines")
    table = process_available(
        ingest_rating_stream(lines, output_dir or scratch_path(spark, "rating-lines"))
    )
    return table.filter("status = 'accepted'").drop("line", "status")


def stream_tidy_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the feed's tidy fact table."""
    history, movies = (
        read_table(spark, data_dir, name) for name in ("rating_feed", "movies")
    )
    output_dir = output_dir or scratch_path(spark, "tidy-feed")
    return process_available(
        build_tidy_ratings_sink(
            _read_rating_feed(spark, data_dir), history, movies, output_dir
        )
    )


def stream_weekly_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the feed's mean rating per week, including late events."""
    output_dir = output_dir or scratch_path(spark, "weekly-means")
    return process_available(
        build_weekly_means_sink(_read_rating_feed(spark, data_dir), output_dir)
    )


def stream_item_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the movie effects computed from the stored ratings and the feed."""
    feed = _read_rating_feed(spark, data_dir)
    ratings = load_ratings(spark, data_dir)
    output_dir = output_dir or scratch_path(spark, "item-effects")
    return process_available(build_item_effects_sink(feed, ratings, output_dir))


def stream_rmse_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the daily error metrics of the model in ``<output_dir>/model``.

    The first run publishes a model fitted on the stored ratings to that directory.
    """
    output_dir = output_dir or scratch_path(spark, "model-error")
    model_dir = f"{output_dir}/model"
    if CommitFolder(spark, model_dir).is_empty():
        publish_model(spark, data_dir, model_dir)
    model = EffectsModel.published(spark, model_dir)
    history, movies = (
        read_table(spark, data_dir, name) for name in ("rating_feed", "movies")
    )
    return process_available(
        build_model_error_sink(
            _read_rating_feed(spark, data_dir), history, movies, model, output_dir
        )
    )


def _read_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_feed")


def _deduplicate_rated_events(feed: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_by_key(
        feed.filter(all_finite("rating")).select("event_id", *columns), "event_id"
    )
