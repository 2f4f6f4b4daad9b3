"""Time-based rating analysis: point-in-time catalog joins, user history and sessionization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit

from tallyfit.functions.dates import ceil_epoch_seconds
from tallyfit.functions.numbers import all_finite
from tallyfit.functions.titles import title_year
from tallyfit.operators import frames
from tallyfit.operators.asof import asof_join
from tallyfit.operators.intervals import Span, range_totals
from tallyfit.operators.joins import lookup
from tallyfit.operators.merges import find_new_rows
from tallyfit.operators.sessions import Sessionizer
from tallyfit.plans.ratings.prepare import (
    CONTENT_COLUMNS,
    load_feed_events,
    load_ratings,
)
from tallyfit.sources.scratch import measure, materialize
from tallyfit.sources.tables import read_table

# A session ends after this many seconds of inactivity.
SESSION_GAP_SECONDS = 1800
# The impact of a catalog update is measured over this many seconds before and after it.
IMPACT_WINDOW_SECONDS = 7 * 86_400
MOVING_MEAN_ROWS = 10


def with_catalog_as_of(
    ratings: DataFrame, movies: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the movie's ``title``, ``year`` and ``genres`` as of each rating's ``ts``.

    If the movie had been updated by then, ``source`` is "update" and ``update_id`` identifies the
    update; timestamp ties go to the last one delivered. Otherwise, or if ``ts`` is null, ``source``
    is "catalog" when the movie is in ``movies`` and "unknown" when it is not.
    """
    versions = updates.select(
        "item_id",
        ceil_epoch_seconds("changed_at").alias("edited_from"),
        "changed_at",
        "update_id",
        expr("struct('update' AS source, title, genres) AS edited"),
    )
    base_catalog = movies.selectExpr(
        "item_id", "title AS first_title", "genres AS first_genres", "true AS listed"
    )
    versioned = asof_join(
        ratings, versions, ["item_id"], "ts", "edited_from", ["changed_at", "update_id"]
    )
    fallback_sql = (
        "struct(IF(listed, 'catalog', 'unknown') AS source,"
        " first_title AS title, first_genres AS genres)"
    )
    joined = lookup(versioned, measure(base_catalog), ["item_id"], like=ratings)
    return joined.withColumn("entry", expr(f"coalesce(edited, {fallback_sql})")).select(
        *ratings.columns,
        "entry.source",
        "update_id",
        "entry.title",
        title_year("entry.title").alias("year"),
        "entry.genres",
    )


def feed_catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feed ratings to the catalog as of their event time, so later updates cannot leak in."""
    events = materialize(
        load_feed_events(spark, data_dir).filter(all_finite("rating"))
    ).frame
    movies, updates = (
        read_table(spark, data_dir, name) for name in ("movies", "movie_updates")
    )
    return with_catalog_as_of(events, movies, updates)


def catalog_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a movie's rating count and mean for the week before and after each catalog update.

    Uses the stored ratings plus new ratings from the feed. A rating at the exact time of an update
    counts as after it, and a rating counts toward every update within a week of it.
    """
    stored = load_ratings(spark, data_dir).select(*CONTENT_COLUMNS)
    incoming = materialize(
        load_feed_events(spark, data_dir)
        .filter(all_finite("rating"))
        .select(*CONTENT_COLUMNS)
    ).frame
    ratings = stored.unionByName(find_new_rows(stored, incoming, CONTENT_COLUMNS))
    offsets_sql = f"explode(map('before', {-IMPACT_WINDOW_SECONDS}, 'after', 0)) AS (side, offset)"
    windows = (
        read_table(spark, data_dir, "movie_updates")
        .selectExpr("update_id", "item_id", "changed_at", offsets_sql)
        .withColumn("first_ts", ceil_epoch_seconds("changed_at") + col("offset"))
        .withColumn("last_ts", col("first_ts") + IMPACT_WINDOW_SECONDS - 1)
    )
    measures = {"n": lit(1), "total": col("rating")}
    totals = range_totals(
        ratings, windows, ["item_id"], "ts", Span("first_ts", "last_ts"), measures
    )
    agg_exprs = (
        expr(f"max({metric_sql}) FILTER (WHERE side = '{side}') AS {name}_{side}")
        for side in ("before", "after")
        for name, metric_sql in (("n", "coalesce(n, 0)"), ("mean", "total / n"))
    )
    return totals.groupBy("update_id", "item_id").agg(*agg_exprs)


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each user's ratings by time, adding time gaps and rolling means to show drift.

    ``moving_mean`` covers the current and nine preceding ratings; ``prior_mean`` covers all
    preceding ones. Gaps are in seconds, and null at either end of a history or on 64-bit overflow.
    """
    ratings = load_ratings(spark, data_dir).select("row_key", "user_id", "ts", "rating")
    windowed = frames.with_window_frames(
        ratings.filter("user_id IS NOT NULL AND ts IS NOT NULL"),
        ["user_id"],
        ["ts", "row_key"],
        position=frames.position(),
        previous_ts=frames.lag("ts"),
        next_ts=frames.lead("ts"),
        moving_mean=frames.sliding(avg("rating"), before=MOVING_MEAN_ROWS - 1),
        prior_mean=frames.running_mean("rating", skip=1),
    )
    return windowed.selectExpr(
        *ratings.columns,
        "position",
        "try_subtract(ts, previous_ts) AS gap_before",
        "try_subtract(next_ts, ts) AS gap_after",
        "moving_mean",
        "prior_mean",
    )


def rating_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's stored ratings, splitting on gaps longer than 30 minutes."""
    ratings = load_ratings(spark, data_dir).withColumn("n", lit(1))
    sessions = Sessionizer(["user_id"], "ts", SESSION_GAP_SECONDS, ["n", "rating"]).of(
        ratings
    )
    return sessions.selectExpr(
        "user_id", "first_ts", "last_ts", "n", "rating / n AS mean_rating"
    )
