"""Read raw text files into DataFrames of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.operators.joins import lookup
from tallyfit.operators.running import with_running_totals
from tallyfit.sources.scratch import materialize

_FILE_SPLIT_KEYS = ["file", "offset"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of files in name order, as ``line_no`` and ``line``.

    The raw files have no row IDs, so the line number is the key for seeded train/test splits. It
    starts at 1 and is independent of input partitioning: lines are numbered within each file
    split, then offset by the line count of all preceding splits.
    """
    lines_df = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS offset",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    ).frame
    split_stats_df = lines_df.groupBy(*_FILE_SPLIT_KEYS).agg(
        expr("count(*) AS n"), expr("max(serial) AS last")
    )
    line_offsets_df = with_running_totals(
        split_stats_df, [], _FILE_SPLIT_KEYS, ["n"]
    ).selectExpr(*_FILE_SPLIT_KEYS, "running_n - last AS shift")
    return lookup(lines_df, materialize(line_offsets_df), _FILE_SPLIT_KEYS).selectExpr(
        "serial + shift AS line_no", "line"
    )
