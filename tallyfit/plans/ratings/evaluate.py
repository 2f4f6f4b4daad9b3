"""Holdout evaluation of the rating model: stepwise RMSE, penalty tuning and final validation."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, struct

from tallyfit.functions.literals import double
from tallyfit.functions.numbers import all_finite
from tallyfit.models.backtest import backtest_effects
from tallyfit.models.effects import EffectsModel, fit_grid
from tallyfit.models.shrinkage import PenaltySweep, refine_penalties, sweep_penalty
from tallyfit.operators.metrics import rmse
from tallyfit.plans.ratings.effects import LAMBDA, make_effects_estimator
from tallyfit.plans.ratings.prepare import FACTORS, with_factors
from tallyfit.plans.ratings.splits import split_facts
from tallyfit.session import run_concurrently
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import scratch_path, scratch_scope, materialize
from tallyfit.sources.tables import literal_table, read_table

# Method names for the eight rows of the results table.
METHODS = (
    "Average Model",
    "Movie Effect Model",
    "Movie + User Effect Model",
    "Movie + User + Time Effect Model",
    "Movie + User + Time + Genre Effect Model",
    "Movie + User + Time + Genre + Publish Effect Model",
    "Regularized Movie + User + Time + Genre + Year Effect Model",
    "Final RMSE on Validation Set",
)


@dataclass(frozen=True)
class ModelSelectionResult:
    """Model selection output: the final model, the lambda curve and the eight RMSE results."""

    model: EffectsModel
    curve: DataFrame
    results: DataFrame


def get_train_test_splits(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test splits; validation is held out from model selection."""
    return facts.filter("split = 'train'"), facts.filter("split = 'test'")


def compute_stepwise_rmse(model: EffectsModel, test: DataFrame) -> DataFrame:
    """Compute test RMSE for the mean-only baseline and after each added effect, in one scan."""
    steps = []
    prediction_expr = double(model.mu)
    unseen_expr = "false"
    for step, term in enumerate(["mu", *model.tables], start=1):
        if step > 1:
            prediction_expr += f" + coalesce(b_{term}, 0)"
            unseen_expr += f" OR b_{term} IS NULL"
        count_exprs = ["count(*) AS n", f"count_if({unseen_expr}) AS n_unseen"]
        fields = map(expr, [f"{step} AS step", f"'{term}' AS added", *count_exprs])
        steps.append(struct(*fields, rmse("rating", prediction_expr).alias("rmse")))
    return (
        model.transform(test)
        .agg(array(*steps).alias("steps"))
        .selectExpr("inline(steps)")
    )


def lambda_curve(spark: SparkSession, sweep: PenaltySweep) -> DataFrame:
    """Return the test RMSE for each lambda, flagging the best one."""
    rows = [
        (step, lam, error, error is not None and lam == sweep.best)
        for step, (lam, error) in enumerate(sweep.errors.items())
    ]
    return literal_table(spark, rows, "step int, lam double, rmse double, best boolean")


def refit(facts: DataFrame, sweep: PenaltySweep) -> EffectsModel:
    """Refit with the best lambda on all non-validation rows, reusing the training mean."""
    non_validation = facts.filter("split != 'validation'")
    return make_effects_estimator(regParam=sweep.best, mean=sweep.grid.mu).fit(
        non_validation
    )


def run_model_selection(facts: DataFrame) -> ModelSelectionResult:
    """Add effects stepwise, tune lambda on the test set, refit, and score the validation set."""
    spark = facts.sparkSession
    train, test = get_train_test_splits(facts)
    sweep = sweep_penalty(train, test, "rating", FACTORS)
    steps, model = run_concurrently(
        spark,
        [
            compute_stepwise_rmse(sweep.model(0.0), test).collect,
            lambda: refit(facts, sweep),
        ],
    )
    metrics = [(0.0, step.n, step.rmse) for step in steps]
    metrics.append((sweep.best, steps[0].n, sweep.errors[sweep.best]))
    metrics.append((sweep.best, *_count_and_rmse(_score_validation(facts, model))))
    rows = [(i + 1, method, *metrics[i]) for i, method in enumerate(METHODS)]
    schema = "step int, method string, lam double, n bigint, rmse double"
    return ModelSelectionResult(
        model, lambda_curve(spark, sweep), literal_table(spark, rows, schema)
    )


def effect_ladder_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE as each of the five unregularized effects is added to the global mean."""
    train, test = get_train_test_splits(split_facts(spark, data_dir))
    return compute_stepwise_rmse(make_effects_estimator().fit(train), test)


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE for lambda values 0, 0.25, ..., 10, flagging the best one."""
    train, test = get_train_test_splits(split_facts(spark, data_dir))
    return lambda_curve(spark, sweep_penalty(train, test, "rating", FACTORS))


def refit_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's prediction for each validation rating, with the overall RMSE."""
    facts = split_facts(spark, data_dir)
    sweep = sweep_penalty(*get_train_test_splits(facts), "rating", FACTORS)
    scored = materialize(_score_validation(facts, refit(facts, sweep))).frame
    _, error = _count_and_rmse(scored)
    return scored.selectExpr(
        "*", f"{double(sweep.best)} AS lam", f"{double(error)} AS rmse"
    )


def rating_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight RMSE results on the stored ratings, from baseline to final validation."""
    return run_model_selection(split_facts(spark, data_dir)).results


def rmse_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE with and without regularization, by movie or user training row count.

    Counts are bucketed by powers of ten; ``min_support`` is the lower bound of each bucket.
    """
    train, test = get_train_test_splits(split_facts(spark, data_dir))
    grid = fit_grid(
        train, "rating", FACTORS, [(lam,) * len(FACTORS) for lam in (0.0, LAMBDA)]
    )
    support_map = "map('item_id', n_item_id, 'user_id', n_user_id)"
    bucket_expr = "bigint(rpad('1', length(string(support)), '0')) AS min_support"
    squared_error = "pow(rating - prediction, 2)"
    return (
        grid.transform(test)
        .selectExpr(
            "*",
            "candidate = 1 AS shrunk",
            f"explode({support_map}) AS (factor, support)",
        )
        .groupBy("factor", expr(bucket_expr))
        .agg(
            expr("count_if(shrunk) AS n"),
            expr(f"sqrt(avg({squared_error}) FILTER (WHERE NOT shrunk)) AS rmse_plain"),
            expr(f"sqrt(avg({squared_error}) FILTER (WHERE shrunk)) AS rmse_shrunk"),
        )
    )


def factor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE of the regularized model refitted with each factor omitted in turn."""
    train, test = get_train_test_splits(split_facts(spark, data_dir))
    candidates = {
        omitted: tuple(math.inf if factor == omitted else LAMBDA for factor in FACTORS)
        for omitted in ("none", *FACTORS)
    }
    errors = fit_grid(train, "rating", FACTORS, list(candidates.values())).rmse(test)
    n_test = test.count()
    rows = [
        (omitted, n_test, errors[candidate])
        for omitted, candidate in candidates.items()
    ]
    return literal_table(spark, rows, "omitted string, n bigint, rmse double")


def tune_factor_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune per-factor lambdas by coordinate search; compare RMSE with the best shared lambda."""
    train, test = get_train_test_splits(split_facts(spark, data_dir))
    sweep = sweep_penalty(train, test, "rating", FACTORS)
    penalties, error = refine_penalties(train, test, sweep)
    shared_error = sweep.errors[sweep.best]
    rows = [
        (factor, i + 1, penalties[i], error, shared_error)
        for i, factor in enumerate(FACTORS)
    ]
    schema = "factor string, position int, lam double, rmse double, shared_rmse double"
    return literal_table(spark, rows, schema)


def rating_backtest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a yearly expanding-window backtest on the rating archive and write the error metrics.

    A rating's ``period`` is the calendar year of its week. Unlike a random holdout, this captures
    the cold-start error from new users, new movies and unseen weeks.
    """
    folder = CommitFolder(spark, output_dir or scratch_path(spark, "rating-backtest"))
    archive = read_table(spark, data_dir, "rating_archive").filter(all_finite("rating"))
    with scratch_scope():
        facts = with_factors(archive, read_table(spark, data_dir, "movies"))
        facts = materialize(
            facts.selectExpr(*FACTORS, "rating", "year(week) AS period")
        ).frame
        errors = backtest_effects(
            facts, "rating", FACTORS, "period", LAMBDA
        ).selectExpr(
            "period",
            "n_train",
            "mu",
            "n",
            "n_new_user_id AS n_new_user",
            "n_new_item_id AS n_new_item",
            "rmse",
            "bias",
            "rmse_baseline",
        )
        return folder.commit({"errors": errors})["errors"]


def _score_validation(facts: DataFrame, model: EffectsModel) -> DataFrame:
    scored = model.transform(facts.filter("split = 'validation'"))
    return scored.selectExpr("row_key", "rating", "prediction_filled AS prediction")


def _count_and_rmse(scored: DataFrame) -> tuple[int, float | None]:
    return tuple(scored.agg(count("*"), rmse("rating", "prediction")).first())
