"""Movie, user, time and genre effects, fitted on all stored ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from tallyfit.functions.dates import year_start
from tallyfit.models.effects import AdditiveEffects, EffectsModel, fit_grid
from tallyfit.models.ridge import fit_joint_ridge
from tallyfit.operators.smoothing import smooth
from tallyfit.operators.top import top_per_group
from tallyfit.plans.ratings.prepare import FACTORS, load_facts, load_ratings
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import scratch_path, materialize
from tallyfit.sources.tables import literal_table, read_table

# Default regularization strength for models that are not tuned.
LAMBDA = 5.0
TOP_COUNT = 10


def make_effects_estimator(
    factors: Sequence[str] = FACTORS, **params
) -> AdditiveEffects:
    """Create an additive effects estimator for ``factors`` with ``rating`` as the label."""
    return AdditiveEffects(labelCol="rating", factorCols=factors, **params)


def fit_stored_ratings(
    spark: SparkSession, data_dir: str, penalty: float = LAMBDA
) -> EffectsModel:
    """Fit the five-factor model on all stored ratings."""
    return make_effects_estimator(regParam=penalty, stashed=True).fit(
        load_facts(spark, data_dir)
    )


def publish_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> str:
    """Fit the model on the stored ratings, save it and return its directory."""
    model_dir = model_dir or scratch_path(spark, "rating-model")
    fit_stored_ratings(spark, data_dir).publish(model_dir)
    return model_dir


def time_effect_series(model: EffectsModel) -> DataFrame:
    """Return the week and year effects as time series of ``factor``, ``period`` and ``value``."""
    weeks = model.tables["week"].frame.selectExpr(
        "'week' AS factor", "week AS period", "effect"
    )
    years = model.tables["year"].frame.select(lit("year"), year_start("year"), "effect")
    return weeks.union(years).withColumnRenamed("effect", "value")


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's unregularized effect, its deviation from the global mean ``mu``."""
    model = make_effects_estimator(["item_id"]).fit(load_ratings(spark, data_dir))
    return model.tables["item_id"].frame.withColumn("mu", lit(model.mu).cast("double"))


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's unregularized rating bias, controlling for movie effects."""
    model = make_effects_estimator(["item_id", "user_id"]).fit(
        load_ratings(spark, data_dir)
    )
    return model.tables["user_id"].frame


def context_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unregularized week, genre and release-year effects, net of movie and user effects."""
    model = fit_stored_ratings(spark, data_dir, penalty=0.0)
    return model.restricted_to(["week", "genres", "year"]).levels()


def regularized_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and read back the five regularized effects, with the global mean as a "mu" row."""
    model = EffectsModel.published(spark, publish_model(spark, data_dir, output_dir))
    schema = "factor string, level string, n bigint, effect double"
    return model.levels().union(
        literal_table(spark, [("mu", None, model.n, model.mu)], schema)
    )


def joint_ridge_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the five effects jointly by minimizing the ridge objective.

    The model is saved together with a ``convergence`` table.
    """
    facts = materialize(load_facts(spark, data_dir)).frame
    initial_model = make_effects_estimator(regParam=LAMBDA).fit(facts)
    fit = fit_joint_ridge(
        facts, "rating", initial_model, attributes={"item_id": ("genres", "year")}
    )
    convergence = literal_table(
        spark,
        [(fit.converged, fit.iterations, fit.gap)],
        "converged boolean, iterations int, gap double",
    )
    folder = CommitFolder(spark, output_dir or scratch_path(spark, "ridge-model"))
    folder.commit({**fit.model.as_tables(), "convergence": convergence})
    return fit.model.levels()


def smooth_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized week and release-year effects with their smoothed values."""
    smoothed = smooth(time_effect_series(fit_stored_ratings(spark, data_dir)))
    return smoothed.withColumnsRenamed({"value": "effect", "smooth": "smooth_effect"})


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten movies by effect, with and without regularization.

    Without regularization, the extremes are mostly movies with one or two ratings.
    """
    grid = fit_grid(
        load_ratings(spark, data_dir), "rating", ["item_id"], [(0.0,), (LAMBDA,)]
    )
    unregularized, regularized = (
        grid.model(candidate).tables["item_id"].frame for candidate in grid.candidates
    )
    effects = (
        unregularized.selectExpr("false AS shrunk", "*")
        .union(regularized.selectExpr("true AS shrunk", "*"))
        .filter("item_id IS NOT NULL")
        .selectExpr("*", "explode(map('best', -1, 'worst', 1)) AS (side, direction)")
    )
    sort_keys = [expr("direction * round(effect, 9)"), "item_id"]
    top = materialize(
        top_per_group(effects, ["shrunk", "side"], sort_keys, TOP_COUNT)
    ).frame
    # Broadcast the rankings (at most 4 * TOP_COUNT rows) to filter movies with a semi join.
    titles = read_table(spark, data_dir, "movies").join(
        broadcast(top), "item_id", "left_semi"
    )
    return top.join(titles, "item_id", "left").select(
        "shrunk", "side", "position", "item_id", "title", "n", "effect"
    )
