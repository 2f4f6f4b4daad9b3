"""Train, test and validation splits of the ratings."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.draws import bernoulli
from tallyfit.operators.holdout import (
    with_holdout,
    with_quartile_strata,
    with_three_way_split,
    with_unseen,
)
from tallyfit.operators.levels import summarize_coverage
from tallyfit.plans.ratings.prepare import FACTORS, load_ratings, with_factors
from tallyfit.sources.scratch import scratch_scope, materialize
from tallyfit.sources.tables import literal_table, read_table, spread

SEED = 1
HOLDOUT_SHARE = 0.1
SPLITS = ("train", "test", "validation", "dropped")
# An evaluation row's user and movie must both appear in the training data.
_KNOWN_FACTORS = ("user_id", "item_id")


def with_split(ratings: DataFrame) -> DataFrame:
    """Add ``split``: 10% for validation, 10% of the rest for test, stratified by rating quartile."""
    return with_three_way_split(
        ratings, "rating", "row_key", _KNOWN_FACTORS, HOLDOUT_SHARE, SEED
    )


def split_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the stored ratings and their factors, partitioned by split for training scans."""
    with scratch_scope() as scope:
        ratings = with_split(load_ratings(spark, data_dir))
        facts = with_factors(ratings, read_table(spark, data_dir, "movies"))
        facts = spread(facts.select("row_key", *FACTORS, "rating", "split"))
        return scope.keep(materialize(facts, partition_by=["split"])).frame


def describe_splits(ratings: DataFrame) -> DataFrame:
    """Return each split's row count, distinct users and movies, and mean rating, even if empty."""
    split_names = literal_table(
        ratings.sparkSession, [(name,) for name in SPLITS], "split string"
    )
    stats = summarize_coverage(
        ratings, {"n_users": "user_id", "n_items": "item_id"}, "rating", ["split"]
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}" for name in ("n", "n_users", "n_items")
    )
    return split_names.join(stats, "split", "left").selectExpr(
        "split", *count_exprs, "mean AS mean_rating"
    )


def split_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic holdout of exactly 10% of each rating quartile, rounded up."""
    return _draw_initial_holdout(spark, data_dir).select(
        "row_key", "stratum", "holdout"
    )


def holdout_return_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a validation split; rows with an unseen user or movie move to train as ``returned``."""
    return with_unseen(
        _draw_initial_holdout(spark, data_dir), _KNOWN_FACTORS
    ).selectExpr(
        "row_key",
        *_KNOWN_FACTORS,
        "IF(holdout AND NOT unseen, 'validation', 'train') AS split",
        "unseen AS returned",
    )


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a split; test rows whose user or movie is not in train are "dropped"."""
    return with_split(load_ratings(spark, data_dir).drop("ts")).select(
        "row_key", "split"
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, coverage and mean rating of the four splits of the stored ratings."""
    return describe_splits(with_split(load_ratings(spark, data_dir).drop("ts")))


def approx_stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 10% of any group by Bernoulli sampling that is stable as rows are added."""
    ratings = load_ratings(spark, data_dir).select("row_key", "rating")
    return ratings.withColumn("holdout", bernoulli(SEED, "row_key", HOLDOUT_SHARE))


def _draw_initial_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    stratified = with_quartile_strata(load_ratings(spark, data_dir), "rating")
    return with_holdout(stratified, "stratum", "row_key", HOLDOUT_SHARE, SEED)
