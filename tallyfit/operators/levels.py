"""Per-level statistics for multiple factors, computed in a single scan.

A stacked table has a ``factor`` column holding the factor name, and one typed column per factor
that is null except in that factor's rows. Null is treated as a regular level.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from tallyfit.functions.literals import array_sql, quoted, text
from tallyfit.sources.scratch import Measured, materialize

# monotonically_increasing_id() stores the row number within a partition in this many low bits, and
# the partition ID in the bits above.
_ROW_BITS = 33


def stack_factors(
    df: DataFrame, factors: Sequence[str], value_exprs: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per factor, also selecting the SQL in ``value_exprs``."""
    exploded_df = df.selectExpr(
        "*", f"explode({array_sql(map(text, factors))}) AS factor"
    )
    key_exprs = [
        f"IF(factor = {text(f)}, {quoted(f)}, NULL) AS {quoted(f)}" for f in factors
    ]
    return exploded_df.selectExpr("factor", *key_exprs, *value_exprs)


def select_factor_levels(
    stacked_df: DataFrame, factor: str, value_exprs: Sequence[str]
) -> DataFrame:
    """Filter a stacked table to one factor and select its key column and ``value_exprs``."""
    return stacked_df.filter(f"factor = {text(factor)}").selectExpr(
        quoted(factor), *value_exprs
    )


def materialize_with_index(levels_df: DataFrame) -> Measured:
    """Materialize a table with ``_number``, a consecutive 0-based row index in arbitrary order."""
    materialized = materialize(
        levels_df.withColumn("_number", monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_number, {_ROW_BITS}))"
    row_counts = (
        dict(materialized.frame.groupBy(expr(partition_id)).count().collect())
        if materialized.rows
        else {}
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    index_expr = f"{array_sql(f'{offset}L' for offset in offsets)}[{partition_id}] + (_number & {2**_ROW_BITS - 1})"
    return materialized.narrowed_to(
        materialized.frame.withColumn("_number", expr(index_expr))
    )


def level_text(factors: Sequence[str]) -> Column:
    """Return the level of a stacked row as the string column ``level``."""
    return expr(
        f"coalesce({', '.join(f'string({quoted(f)})' for f in factors)}) AS level"
    )


def compute_level_means(
    df: DataFrame, factors: Sequence[str], outcome: str
) -> DataFrame:
    """Return a stacked table with the row count ``n`` and the outcome's ``mean`` per level."""
    stacked_df = stack_factors(df, factors, [f"{quoted(outcome)} AS outcome"])
    return stacked_df.groupBy("factor", *factors).agg(
        expr("count(*) AS n"), expr("avg(outcome) AS mean")
    )


def summarize_means(means_df: DataFrame) -> DataFrame:
    """Return the unweighted mean and range of each factor's level means, and the overall mean."""
    return means_df.groupBy("factor").agg(
        expr("count(*) AS n_levels"),
        expr("avg(mean) AS mean_of_means"),
        expr("min(mean) AS min_mean"),
        expr("max(mean) AS max_mean"),
        expr("sum(mean * n) / sum(n) AS overall_mean"),
    )


def summarize_coverage(
    df: DataFrame,
    count_columns: dict[str, str],
    outcome: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the row count ``n``, exact distinct level counts and outcome ``mean`` per group.

    ``count_columns`` maps each output column to the factor whose levels it counts.
    """
    factors = list(count_columns.values())
    stacked_df = stack_factors(
        df, factors, [*map(quoted, group_by), f"{quoted(outcome)} AS outcome"]
    )
    levels_df = stacked_df.groupBy(*group_by, "factor", *factors).agg(
        expr("count(*) AS n"), expr("sum(outcome) AS total")
    )
    first_factor_filter = f"FILTER (WHERE factor = {text(factors[0])})"
    return levels_df.groupBy(*group_by).agg(
        expr(f"coalesce(sum(n) {first_factor_filter}, 0) AS n"),
        *(
            expr(f"count_if(factor = {text(f)}) AS {quoted(name)}")
            for name, f in count_columns.items()
        ),
        expr(
            f"sum(total) {first_factor_filter} / sum(n) {first_factor_filter} AS mean"
        ),
    )
