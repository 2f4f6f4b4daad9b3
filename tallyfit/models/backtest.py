"""Expanding-window backtesting for the additive-effects model.

Each fold trains on all earlier rows and tests on one period. Folds share scans in the same way as
the penalties in a sweep: each effect table holds an array with one entry per fold, and a row
contributes to the entries of the folds after its own period.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, isnull

from tallyfit.functions.literals import array_sql, double, quoted
from tallyfit.operators.joins import find_hot_keys, lookup
from tallyfit.operators.levels import select_factor_levels, stack_factors
from tallyfit.operators.metrics import rmse
from tallyfit.sources.scratch import Measured, materialize, materialize_result
from tallyfit.sources.tables import literal_table


class _Fold(NamedTuple):
    period: int
    n_train: int
    mu: float


def backtest_effects(
    rows: DataFrame,
    outcome_col: str,
    factors: Sequence[str],
    period_col: str,
    penalty: float,
    folds_per_pass: int = 32,
) -> DataFrame:
    """Compute error metrics for each value of the integer ``period_col`` except the earliest.

    Each output row has ``period``, the training row count ``n_train`` and mean ``mu``, the test
    row count ``n``, ``rmse``, ``bias`` (outcome minus prediction), and the ``rmse_baseline`` of
    predicting ``mu``. ``n_new_<factor>`` counts rows with a level unseen in training, whose effect
    is 0. Rows with a null period are dropped. ``rows`` should be cheap to rescan.
    """
    rows = rows.selectExpr(
        *map(quoted, factors),
        f"{quoted(outcome_col)} AS _outcome",
        f"int({quoted(period_col)}) AS _period",
    ).filter("_period IS NOT NULL")
    folds = list(_build_folds(rows))
    fold_batches = (
        folds[i : i + folds_per_pass] for i in range(0, len(folds), folds_per_pass)
    )
    metrics = [
        materialize_result(_evaluate_folds, rows, factors, batch, penalty).frame
        for batch in fold_batches
    ]
    unseen_fields = "".join(
        f"{quoted(f'n_new_{factor}')} bigint, " for factor in factors
    )
    schema = (
        f"period int, n_train bigint, mu double, n bigint, {unseen_fields}"
        "rmse double, bias double, rmse_baseline double"
    )
    return reduce(
        DataFrame.unionByName, metrics, literal_table(rows.sparkSession, [], schema)
    )


def _build_folds(rows: DataFrame) -> Iterator[_Fold]:
    period_stats = rows.groupBy("_period").agg(count("*"), F.sum("_outcome"))
    n_train, total = 0, 0.0
    for period, n, subtotal in sorted(period_stats.collect()):
        if n_train:
            yield _Fold(period, n_train, total / n_train)
        n_train, total = n_train + n, total + subtotal


def _evaluate_folds(
    rows: DataFrame, factors: Sequence[str], folds: Sequence[_Fold], penalty: float
) -> DataFrame:
    effect_tables = _effects(
        rows.filter(f"_period < {folds[-1].period}"), factors, folds, penalty
    )
    fold_rows = [(i, *fold) for i, fold in enumerate(folds)]
    schema = "_fold int, _period int, _n_train bigint, _mu double"
    scored = rows.join(
        broadcast(literal_table(rows.sparkSession, fold_rows, schema)), "_period"
    )
    test_df = scored
    effect_cols = [f"_effect_{i}" for i in range(len(factors))]
    for factor, table, effect_col in zip(
        factors, effect_tables, effect_cols, strict=True
    ):
        fold_effect = expr("IF(_since < _period, _effects[_fold], NULL)")
        joined = lookup(scored, table, [factor], like=test_df)
        scored = joined.withColumn(effect_col, fold_effect).drop(
            "n", "_since", "_effects"
        )
    prediction = " + ".join(
        ["_mu", *(f"coalesce({effect_col}, 0)" for effect_col in effect_cols)]
    )
    fold_cols = (col(f"_{name}").alias(name) for name in _Fold._fields)
    return scored.groupBy(*fold_cols).agg(
        count("*").alias("n"),
        *(
            count_if(isnull(effect_col)).alias(f"n_new_{factor}")
            for factor, effect_col in zip(factors, effect_cols, strict=True)
        ),
        rmse("_outcome", prediction).alias("rmse"),
        expr(f"avg(_outcome - ({prediction})) AS bias"),
        rmse("_outcome", "_mu").alias("rmse_baseline"),
    )


def _effects(
    train_df: DataFrame, factors: Sequence[str], folds: Sequence[_Fold], penalty: float
) -> Iterator[Measured]:
    """Yield per-factor tables of level count ``n``, first period ``_since`` and fold ``_effects``.

    Residual sums are aggregated per level up front. After each factor is fitted, one scan
    subtracts its effects from the residual sums of the remaining factors.
    """

    def per_fold_sql(template: str) -> str:
        return array_sql(
            template.format(i=i, mu=double(fold.mu), past=f"_period < {fold.period}")
            for i, fold in enumerate(folds)
        )

    level_stats = materialize(
        stack_factors(train_df, factors, ["_period", "_outcome"])
        .groupBy("factor", *factors)
        .agg(
            count("*").alias("n"),
            F.min("_period").alias("_since"),
            expr(per_fold_sql("count_if({past})")).alias("_counts"),
            expr(per_fold_sql("sum(IF({past}, _outcome - {mu}, 0))")).alias("_sums"),
        ),
        ["factor"],
    ).frame
    residual_adjustments = []
    for position, factor in enumerate(factors):
        stats = select_factor_levels(
            level_stats, factor, ["n", "_since", "_counts", "_sums"]
        )
        for adjustment in residual_adjustments:
            stats = stats.unionByName(
                select_factor_levels(adjustment, factor, ["_sums"]), True
            )
        effect_template = (
            f"try_divide(sum(_sums[{{i}}]), sum(_counts[{{i}}]) + {double(penalty)})"
        )
        table = materialize(
            stats.groupBy(factor).agg(
                F.sum("n").alias("n"),
                F.min("_since").alias("_since"),
                expr(per_fold_sql(effect_template)).alias("_effects"),
            )
        )
        yield table
        if remaining_factors := factors[position + 1 :]:
            hot_keys = find_hot_keys(table.frame, [factor], folds[-1].n_train)
            joined = lookup(train_df, table, [factor], hot=hot_keys)
            stacked = stack_factors(joined, remaining_factors, ["_period", "_effects"])
            grouped = stacked.groupBy("factor", *remaining_factors)
            adjustment_sums = expr(
                per_fold_sql("sum(IF({past}, -_effects[{i}], 0))")
            ).alias("_sums")
            residual_adjustments.append(
                materialize(grouped.agg(adjustment_sums), ["factor"]).frame
            )
