"""Deterministic surrogate keys for sources without row IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, struct, to_json

from tallyfit.session import task_rows


def with_content_keys(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, which numbers duplicate rows from 1, and a unique ``content_key``.

    The key depends only on the row's values and copy number. Instead of being ranked, duplicates
    are counted and then regenerated in batches distributed across tasks, so a heavily duplicated
    row does not cause skew.
    """
    batch_size = task_rows(df.sparkSession)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    overflow_batches = (
        counts.filter(f"_copies > {batch_size}")
        .withColumn(
            "_first",
            expr(f"explode(sequence({batch_size + 1}L, _copies, {batch_size}L))"),
        )
        .repartition(num_partitions, *df.columns, "_first")
    )
    batches = counts.withColumn("_first", expr("1L")).unionByName(overflow_batches)
    copy_no = expr(
        f"explode(sequence(_first, least(_copies, _first + {batch_size - 1}))) AS copy_no"
    )
    row_json = to_json(struct(*df.columns, "copy_no"), {"timeZone": "UTC"})
    return batches.select(*df.columns, copy_no).withColumn(
        "content_key", sha2(row_json, 256)
    )
