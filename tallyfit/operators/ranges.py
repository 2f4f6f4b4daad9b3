"""Range partitioning of very large ordered groups for parallel processing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import spark_partition_id

from tallyfit.session import shuffle_partitions
from tallyfit.sources.scratch import materialize

RANGE_COLUMN = "_range"


def with_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add :data:`RANGE_COLUMN`, a partition ID that increases with each key's sort order.

    Ranges are roughly equal in size. Spark samples the data to choose their boundaries, so the
    result is materialized to keep them stable across later passes and task retries.
    """
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    return materialize(partitioned.withColumn(RANGE_COLUMN, spark_partition_id())).frame


def preceding_ranges_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a key's preceding ranges. Assumes one row per key and range."""
    return (
        Window.partitionBy(*keys)
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
