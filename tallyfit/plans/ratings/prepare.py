"""Parsing, enrichment and data quality checks for the ratings fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tallyfit.functions.dates import nearest_week, year_start
from tallyfit.functions.numbers import all_finite, all_finite_sql
from tallyfit.functions.titles import extract_title_name, title_year
from tallyfit.operators.joins import lookup, semi_join, split_by_hot_keys
from tallyfit.operators.row_keys import with_content_keys
from tallyfit.session import task_count
from tallyfit.sources.delimited import parse_movies, parse_ratings
from tallyfit.sources.scratch import measure
from tallyfit.sources.tables import read_table

# The columns of a rating in the source data.
CONTENT_COLUMNS = ("user_id", "item_id", "rating", "ts")
# The factors of the rating model, in fitting order.
FACTORS = ("item_id", "user_id", "week", "genres", "year")
TIDY_COLUMNS = ("user_id", "item_id", "rating", "title", "year", "genres", "week")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored ratings that have a finite value, including duplicates."""
    return read_table(spark, data_dir, "ratings").filter(all_finite("rating"))


def load_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the feed events; redeliveries are exact duplicates."""
    return (
        read_table(spark, data_dir, "rating_feed")
        .select("event_id", *CONTENT_COLUMNS)
        .distinct()
    )


def movie_factors(movies: DataFrame) -> DataFrame:
    """Select the movie-level model factors: ``genres``, unchanged, and ``year``."""
    return movies.select("item_id", "genres", title_year("title").alias("year"))


def with_movie_attributes(
    ratings: DataFrame, movies: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``title`` without its year, ``year`` and ``genres``; null for an unknown movie."""
    title = extract_title_name("title").alias("title")
    year = title_year("title").alias("year")
    catalog = measure(movies.select("item_id", title, year, "genres"))
    return lookup(ratings, catalog, ["item_id"], like)


def with_factors(
    ratings: DataFrame, movies: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace ``ts`` with ``week`` and add ``genres`` and ``year``, but not ``title``."""
    with_week = ratings.withColumn("week", nearest_week("ts")).drop("ts")
    return lookup(with_week, measure(movie_factors(movies)), ["item_id"], like)


def build_fact_table(
    ratings: DataFrame, movies: DataFrame, key_col: str, like: DataFrame | None = None
) -> DataFrame:
    """Build the fact table by enriching each rating with movie attributes and its nearest week."""
    facts = with_movie_attributes(ratings, movies, like).withColumn(
        "week", nearest_week("ts")
    )
    return facts.select(key_col, *TIDY_COLUMNS)


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored ratings as model input: the five factors and ``rating``."""
    facts = with_factors(
        load_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    return facts.select(*FACTORS, "rating")


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw rating lines into typed columns; malformed lines get nulls and a false ``ok``."""
    return parse_ratings(read_table(spark, data_dir, "rating_lines")).drop("line")


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw catalog lines into id, title and genres; extra fields remain part of the genres."""
    return parse_movies(read_table(spark, data_dir, "movie_lines")).drop("line")


def extract_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's name, release year and release date (January 1) from its title.

    The year and date are null if the title has no trailing year. "(0000)" is a placeholder for an
    unknown date, so it yields year 0 and a null ``release_date``.
    """
    parsed_titles = read_table(spark, data_dir, "movies").select(
        "item_id",
        extract_title_name("title").alias("name"),
        title_year("title").alias("year"),
    )
    return parsed_titles.withColumn(
        "release_date", when(col("year") > 0, year_start("year"))
    )


def tidy_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ratings enriched with title, release year, genres and nearest week."""
    return build_fact_table(
        load_ratings(spark, data_dir), read_table(spark, data_dir, "movies"), "row_key"
    )


def rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, unmatched movies and duplicates across all stored ratings.

    Rows are aggregated by content, then by user-item pair, then by movie, so one scan yields every
    count and the catalog joins to one row per movie. Duplicates are rare, so rows are shuffled into
    bounded-size partitions before aggregation; only hot keys are pre-aggregated map-side.
    """
    ratings = read_table(spark, data_dir, "ratings").select(*CONTENT_COLUMNS)
    pair_cols = CONTENT_COLUMNS[:2]
    regular_rows, hot_rows = split_by_hot_keys(ratings, pair_cols)
    pair_counts = _aggregate_user_item_pairs(
        regular_rows.repartition(task_count(spark, ratings.count()), *pair_cols)
    )
    if hot_rows is not None:
        pair_counts = pair_counts.union(_aggregate_user_item_pairs(hot_rows))
    item_counts = pair_counts.groupBy("item_id").agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("n", "contents", "untimed", "unrated")
        ),
        expr("sum(IF(user_id IS NULL, n, 0)) AS anonymous"),
        expr("count(user_id) AS pairs"),
    )
    catalog = movie_factors(read_table(spark, data_dir, "movies")).withColumn(
        "known", lit(1)
    )
    measures = {
        "rows": "n",
        "missing_user": "anonymous",
        "missing_item": "IF(item_id IS NULL, n, 0)",
        "missing_ts": "untimed",
        "missing_rating": "unrated",
        "unknown_movie": "IF(item_id IS NOT NULL AND known IS NULL, n, 0)",
        "no_year": "IF(known IS NOT NULL AND year IS NULL, n, 0)",
        "repeated_content": "n - contents",
        "repeated_pair": "IF(item_id IS NOT NULL, n - anonymous - pairs, 0)",
    }
    totals = item_counts.join(catalog, "item_id", "left").selectExpr(
        *(
            f"coalesce(sum({count_sql}), 0) AS {name}"
            for name, count_sql in measures.items()
        )
    )
    return totals.unpivot([], list(measures), "measure", "n")


def content_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating a unique, deterministic key based on content rather than row position."""
    return with_content_keys(load_ratings(spark, data_dir).select(*CONTENT_COLUMNS))


def known_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed ratings whose user and movie each appear in the stored ratings."""
    stored = load_ratings(spark, data_dir)
    events = load_feed_events(spark, data_dir).filter(all_finite("rating"))
    return semi_join(semi_join(events, stored, ["item_id"]), stored, ["user_id"])


def _aggregate_user_item_pairs(ratings: DataFrame) -> DataFrame:
    content_counts = ratings.groupBy(*CONTENT_COLUMNS).count()
    return content_counts.groupBy("user_id", "item_id").agg(
        expr("sum(count) AS n"),
        expr("count(*) AS contents"),
        expr("sum(IF(ts IS NULL, count, 0)) AS untimed"),
        expr(f"sum(IF({all_finite_sql('rating')}, 0, count)) AS unrated"),
    )
