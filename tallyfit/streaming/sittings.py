"""Sessionization of the live rating feed, by event time and by arrival time.

Event-time sessions are never final: an event that is weeks late may extend a session or merge two.
They are stored in a table that each batch merges into. Arrival-time sessions are finalized by a
watermark and then evicted from the streaming state along with their event ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyfit.functions.dates import ceil_epoch_seconds
from tallyfit.functions.numbers import all_finite
from tallyfit.operators.sessions import Sessionizer
from tallyfit.plans.ratings.history import SESSION_GAP_SECONDS
from tallyfit.plans.ratings.prepare import load_ratings
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import scratch_path
from tallyfit.sources.tables import stream_table
from tallyfit.streaming.progress import state_report
from tallyfit.streaming.redelivery import (
    deduplicate_by_key,
    deduplicate_within_watermark,
)
from tallyfit.streaming.sinks import AppendSink, SessionSink, process_available

# An event is late if it arrives more than this many seconds after its event time.
LATE_THRESHOLD_SECONDS = 1800
# Files may arrive up to this many seconds out of order, relative to the collector's receipt time.
WATERMARK_DELAY_SECONDS = 86_400

_RATING_SESSIONS = Sessionizer(
    ["user_id"], "ts", SESSION_GAP_SECONDS, ["n", "n_late", "total"]
)


def build_sessions_sink(
    feed: DataFrame, ratings: DataFrame, output_dir: str
) -> SessionSink:
    """Build a session sink over ``ratings`` and the feed, with ``n``, ``n_late`` and ``total``."""
    valid_events = feed.filter(all_finite("rating")).filter(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    is_late = ceil_epoch_seconds("received_at") - LATE_THRESHOLD_SECONDS > col("ts")
    columns = ["user_id", "ts", lit(1).alias("n"), col("rating").alias("total")]
    events = valid_events.select(
        "event_id", *columns, is_late.cast("int").alias("n_late")
    )
    history = ratings.select(*columns, lit(0).alias("n_late"))
    return SessionSink(
        deduplicate_by_key(events, "event_id"), history, _RATING_SESSIONS, output_dir
    )


def build_closed_sessions_sink(
    feed: DataFrame, output_dir: str, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> AppendSink:
    """Build a sink that appends each ``received_at`` session once the watermark passes its end.

    The watermark trails the latest arrival by ``delay_seconds``. It uses the collector's clock,
    since one user's clock running ahead would make everyone else's rows late. Rows behind the
    watermark are excluded from all sessions; :func:`state_report` counts them.
    """
    valid_events = feed.filter(all_finite("rating")).filter("user_id IS NOT NULL")
    valid_events = valid_events.select("event_id", "user_id", "rating", "received_at")
    events = deduplicate_within_watermark(
        valid_events, "event_id", "received_at", f"{delay_seconds:d} seconds"
    )
    session_window = F.session_window("received_at", f"{SESSION_GAP_SECONDS} seconds")
    sessions = events.groupBy("user_id", session_window).agg(
        expr("min(unix_micros(received_at)) AS first_micros"),
        expr("max(unix_micros(received_at)) AS last_micros"),
        expr("count(*) AS n"),
        expr("avg(rating) AS mean_rating"),
    )
    return AppendSink(sessions.drop("session_window"), output_dir)


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return all event-time sessions of the stored ratings and the feed.

    A session ends after more than 30 minutes without a rating. Every event is counted once, however
    late it is, and ``n_late`` counts those that arrived more than 30 minutes after their event time.
    """
    feed = stream_table(spark, data_dir, "rating_feed")
    ratings = load_ratings(spark, data_dir)
    sink = build_sessions_sink(
        feed, ratings, output_dir or scratch_path(spark, "sittings")
    )
    return (
        process_available(sink)
        .withColumn("mean_rating", expr("total / n"))
        .drop("total")
    )


def stream_closed_sittings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's newly closed arrival-time sessions and return all closed sessions.

    The streaming state covers only about the last day. Each run writes its late-row count and state
    size per batch to ``<output_dir>/progress``.
    """
    output_dir = output_dir or scratch_path(spark, "closed-sittings")
    sink = build_closed_sessions_sink(
        stream_table(spark, data_dir, "rating_feed"), output_dir
    )
    query = sink.start()
    query.awaitTermination()
    CommitFolder(spark, f"{output_dir}/progress").commit(
        {"batches": state_report(spark, query)}
    )
    return sink.read()
