"""Cluster similar genre combinations and evaluate rating models with pooled effects."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyfit.functions.literals import double
from tallyfit.functions.titles import parse_genres
from tallyfit.models.clusters import with_set_clusters
from tallyfit.models.effects import EffectsModel, fit_grid
from tallyfit.operators.joins import lookup
from tallyfit.operators.metrics import rmse
from tallyfit.operators.smoothing import smooth
from tallyfit.plans.ratings.effects import LAMBDA, time_effect_series
from tallyfit.plans.ratings.evaluate import get_train_test_splits
from tallyfit.plans.ratings.splits import split_facts
from tallyfit.session import run_concurrently
from tallyfit.sources.scratch import materialize
from tallyfit.sources.tables import literal_table, read_table

_FACTORS = ("item_id", "user_id", "week", "cluster", "genres", "year")
# Replace a week or year effect with its smoothed value, or shrink it toward that instead of 0.
_SMOOTHED_EFFECT_EXPR = "coalesce(smooth, effect)"
_SHRUNK_TO_TREND_EXPR = (
    f"effect + coalesce(smooth, 0) * {double(LAMBDA)} / (n + {double(LAMBDA)})"
)
# Model variants as (name, genre factors, time effect SQL expression).
_MODELS = (
    ("original", ("genres",), None),
    ("smooth time", ("genres",), _SMOOTHED_EFFECT_EXPR),
    ("clustered genres", ("cluster",), None),
    ("clustered genres and smooth time", ("cluster",), _SMOOTHED_EFFECT_EXPR),
    ("shrunk toward clusters and curves", ("cluster", "genres"), _SHRUNK_TO_TREND_EXPR),
)


def genre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies into ten clusters by genre overlap; movies without genres get a null cluster."""
    movies = _cluster_movies(spark, data_dir)
    return movies.selectExpr("item_id", "size(names) AS n_genres", "cluster")


def clustered_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regularized model's test RMSE with variants that pool genre and time effects.

    Three variants use one effect per genre cluster, smoothed week and release-year effects, or
    both. The last keeps per-level effects but shrinks rare levels toward their cluster or trend.
    ``rmse_change`` is the difference from the original model, so negative values are improvements.
    """
    facts, movies = run_concurrently(
        spark,
        [
            partial(split_facts, spark, data_dir),
            partial(_cluster_movies, spark, data_dir),
        ],
    )
    clusters = materialize(movies.select("genres", "cluster").distinct())
    facts = lookup(facts, clusters, ["genres"])
    train, test = get_train_test_splits(
        facts if clusters.fits_broadcast else materialize(facts).frame
    )
    candidates = list(
        dict.fromkeys(_penalties(genre_factors) for _, genre_factors, _ in _MODELS)
    )
    grid = fit_grid(train, "rating", _FACTORS, candidates)
    # Movie and user effects are identical across variants, so join them to the test set only once.
    shared_factors = _FACTORS[:2]
    variant_factors = _FACTORS[2:]
    residual_expr = " - ".join(
        ["rating", *(f"coalesce(b_{factor}, 0)" for factor in shared_factors)]
    )
    test = grid.model(candidates[0]).restricted_to(shared_factors).transform(test)
    test = materialize(
        test.selectExpr(*variant_factors, f"{residual_expr} AS rating")
    ).frame

    def evaluate_variant(
        name: str, genre_factors: tuple[str, ...], time_effect_expr: str | None
    ) -> tuple:
        model = grid.model(_penalties(genre_factors)).restricted_to(variant_factors)
        if time_effect_expr:
            model = _with_time_effects(model, time_effect_expr)
        metrics = model.transform(test).agg(
            count("*"), rmse("rating", "prediction_filled")
        )
        n_genre_effects = model.restricted_to(genre_factors).levels().count()
        return name, n_genre_effects, time_effect_expr is not None, *metrics.first()

    rows = run_concurrently(
        spark, [partial(evaluate_variant, *variant) for variant in _MODELS]
    )
    schema = "model string, n_genre_effects bigint, smooth_time boolean, n bigint, rmse double"
    rmse_change_expr = f"rmse - {double(rows[0][-1])} AS rmse_change"
    return literal_table(spark, rows, schema).selectExpr("*", rmse_change_expr)


def _cluster_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = read_table(spark, data_dir, "movies").select("item_id", "genres")
    return with_set_clusters(
        movies.withColumn("names", parse_genres("genres")), "names"
    )


def _penalties(genre_factors: tuple[str, ...]) -> tuple[float, ...]:
    omitted = {"cluster", "genres"} - set(genre_factors)
    return tuple(math.inf if factor in omitted else LAMBDA for factor in _FACTORS)


def _with_time_effects(model: EffectsModel, time_effect_expr: str) -> EffectsModel:
    """Recompute week and year effects from their smoothed curves; null levels are unchanged."""
    curves = materialize(smooth(time_effect_series(model))).frame
    for factor, level_expr in (("week", "period"), ("year", "year(period)")):
        curve = curves.filter(f"factor = '{factor}'").selectExpr(
            f"{level_expr} AS {factor}", "smooth"
        )
        joined = model.tables[factor].frame.join(curve, factor, "left")
        effects = joined.selectExpr(factor, "n", f"{time_effect_expr} AS effect")
        model = model.with_effects(factor, effects)
    return model
