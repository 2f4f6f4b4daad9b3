"""Incremental updates to the stored ratings and the catalog, and model refresh.

Each job maintains its target in ``output_dir``, separate from the inputs. Rerunning a job against
the same directory resumes from the existing state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.functions.numbers import all_finite
from tallyfit.functions.titles import title_year
from tallyfit.models.effects import EffectsModel, fit_grid
from tallyfit.operators.merges import AppendTarget, UpsertTarget
from tallyfit.plans.ratings.effects import publish_model
from tallyfit.plans.ratings.prepare import (
    CONTENT_COLUMNS,
    FACTORS,
    load_feed_events,
    load_ratings,
    with_factors,
)
from tallyfit.session import run_concurrently
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import scratch_path, materialize
from tallyfit.sources.tables import literal_table, read_table


def append_new_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append feed events that do not duplicate a stored rating, and return the combined table."""
    folder = CommitFolder(spark, output_dir or scratch_path(spark, "all-ratings"))
    target = AppendTarget(folder, CONTENT_COLUMNS)
    target.start_from(_load_stored_rows(spark, data_dir))
    target.merge(_load_feed_rows(spark, data_dir))
    return target.read()


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed events and return the latest rating for each user and movie.

    The latest ``ts`` wins regardless of arrival order. Ties go to the feed, then the higher source key.
    """
    merge_keys = ["user_id", "item_id"]

    def prepare_for_merge(ratings: DataFrame) -> DataFrame:
        return ratings.dropna(subset=merge_keys).withColumn(
            "from_feed", expr("source = 'feed'")
        )

    folder = CommitFolder(spark, output_dir or scratch_path(spark, "latest-ratings"))
    target = UpsertTarget(
        folder, merge_keys, precedence=["ts", "from_feed", "source_key"]
    )
    target.start_from(prepare_for_merge(_load_stored_rows(spark, data_dir)))
    target.merge(prepare_for_merge(_load_feed_rows(spark, data_dir)))
    return target.read().select(*CONTENT_COLUMNS, "source", "source_key")


def upsert_movie_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert movie updates into the catalog. A movie's latest update replaces its entire row."""
    movies = read_table(spark, data_dir, "movies")
    folder = CommitFolder(spark, output_dir or scratch_path(spark, "catalogue"))
    target = UpsertTarget(folder, ["item_id"], precedence=["changed_at", "update_id"])
    target.start_from(
        movies.selectExpr(
            "bigint(NULL) AS update_id", "*", "timestamp(NULL) AS changed_at"
        )
    )
    target.merge(read_table(spark, data_dir, "movie_updates"))
    year = title_year("title").alias("year")
    return target.read().select("item_id", "title", year, "genres", "update_id")


def refresh_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the published model with new ratings and catalog updates, and compare the effects.

    The old model is the one last published in ``<output_dir>/model``; if there is none, one fitted
    on the stored ratings is published first. The new model reuses its mean and penalties, and is
    committed atomically alongside it with a reference to the ``base`` commit. Later refreshes
    compare against that same base, so reruns are idempotent.
    """
    output_dir = output_dir or scratch_path(spark, "refresh")
    model_store = CommitFolder(spark, f"{output_dir}/model")

    def get_or_create_base_commit() -> str:
        if model_store.is_empty():
            publish_model(spark, data_dir, model_store.path)
        latest = model_store.latest()
        return (
            model_store.read("base").first().commit
            if model_store.holds(latest, "base")
            else latest
        )

    base_commit, ratings, movies = run_concurrently(
        spark,
        [
            get_or_create_base_commit,
            lambda: append_new_ratings(spark, data_dir, f"{output_dir}/ratings"),
            lambda: upsert_movie_catalog(spark, data_dir, f"{output_dir}/movies"),
        ],
    )
    old_model = EffectsModel.published(spark, model_store.path, base_commit)
    facts = materialize(with_factors(ratings, movies).select(*FACTORS, "rating")).frame
    penalties = tuple(old_model.penalties.values())
    new_model = fit_grid(
        facts, "rating", list(old_model.tables), [penalties], old_model.mu
    ).model(penalties)
    model_store.commit(
        {
            **new_model.as_tables(),
            "base": literal_table(spark, [(base_commit,)], "commit string"),
        }
    )
    return _compare_models(old_model, new_model)


def _load_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = load_ratings(spark, data_dir)
    return ratings.selectExpr(
        "'stored' AS source", "row_key AS source_key", *CONTENT_COLUMNS
    )


def _load_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load_feed_events(spark, data_dir).filter(all_finite("rating"))
    return events.selectExpr(
        "'feed' AS source", "event_id AS source_key", *CONTENT_COLUMNS
    )


def _compare_models(old_model: EffectsModel, new_model: EffectsModel) -> DataFrame:
    """Return each level's count and effect in both models; 0 and null where a model lacks it."""
    join_condition = expr("old.factor = new.factor AND old.level <=> new.level")
    joined = (
        old_model.levels()
        .alias("old")
        .join(new_model.levels().alias("new"), join_condition, "full")
    )
    return joined.selectExpr(
        "coalesce(old.factor, new.factor) AS factor",
        "coalesce(old.level, new.level) AS level",
        "coalesce(old.n, 0) AS old_n",
        "old.effect AS old_effect",
        "coalesce(new.n, 0) AS new_n",
        "new.effect AS new_effect",
    )
