"""Cumulative sums over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tallyfit.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<c>`` and the group total ``total_<c>``.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    evenly, each range is summed independently, and only one subtotal per range is accumulated
    across the group. Group columns must not be null.
    """
    if not groups:
        single_group = df.withColumn("_group", lit(0))
        return with_running_totals(single_group, ["_group"], order_by, columns).drop(
            "_group"
        )
    partitioned = df.repartitionByRange(*groups, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned).frame
    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(*groups, "_range").agg(
        *(F.sum(c).alias(c) for c in columns)
    )
    offsets = subtotals.select(
        *groups,
        "_range",
        *(
            coalesce(F.sum(c).over(preceding_window), lit(0)).alias(f"running_{c}")
            for c in columns
        ),
        *(F.sum(c).over(group_window).alias(f"total_{c}") for c in columns),
    )
    running_window = (
        Window.partitionBy(*groups, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{c}": col(f"running_{c}") + F.sum(c).over(running_window)
        for c in columns
    }
    return (
        partitioned.join(offsets, [*groups, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )
