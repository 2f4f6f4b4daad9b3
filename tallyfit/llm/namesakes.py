"""Handle rows with a duplicate or null ``doc_id``.

Work is partitioned by id, so any number of these rows could land in a single task and cause skew.
They are detected by scanning only the id column, and only they incur the cost of disambiguation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull

from tallyfit.operators.joins import lookup
from tallyfit.operators.running import with_running_totals
from tallyfit.sources.scratch import materialize


def split_by_id_uniqueness(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique id and rows with a duplicate id; null counts as one id."""
    duplicate_ids = materialize(
        df.groupBy("doc_id").agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    if not duplicate_ids.rows:
        duplicate_ids.release()
        return df, df.limit(0)
    joined_df = lookup(df, duplicate_ids, ["doc_id"])
    is_unique = isnull("_rows")
    return joined_df.filter(is_unique).drop("_rows"), joined_df.filter(~is_unique).drop(
        "_rows"
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like ``df.distinct()``, but without shuffling the rows whose id is unique."""
    unique_id_df, duplicate_id_df = split_by_id_uniqueness(df)
    return unique_id_df.union(duplicate_id_df.distinct())


def with_row_number_per_id(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add ``serial``, a zero-based row number within each id, in the given order.

    The numbering is deterministic across runs, except among rows that tie in that order.
    """
    unique_id_df, duplicate_id_df = split_by_id_uniqueness(df)
    numbered_df = unique_id_df.withColumn("serial", expr("0L"))
    if duplicate_id_df.isEmpty():
        return numbered_df
    # Materialize so that the generated tiebreaker ids stay stable across task retries.
    with_tiebreaker = materialize(
        duplicate_id_df.selectExpr(
            "*",
            "struct(doc_id) AS _id",
            "monotonically_increasing_id() AS _arrival",
            "1 AS _one",
        )
    )
    running_counts_df = with_running_totals(
        with_tiebreaker.frame, ["_id"], [*order_by, "_arrival"], ["_one"]
    )
    with_tiebreaker.release()
    return numbered_df.union(
        running_counts_df.select(*df.columns, col("running__one") - 1)
    )
