"""Top-N rows per group and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, struct


def top_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number as ``position``.

    Spark applies the limit in every map task before the shuffle (up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives an entire large group.
    """
    position = row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {limit:d}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)
