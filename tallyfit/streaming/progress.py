"""Watermark metrics for streaming queries: late rows dropped and state rows evicted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyfit.sources.tables import literal_table

_REPORT_SCHEMA = (
    "batch bigint, watermark string, n_rows bigint, n_late bigint,"
    " state_rows bigint, evicted_rows bigint"
)


def state_report(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """Return one row per recent micro-batch, with metrics summed across stateful operators."""
    rows = [
        (
            progress.batchId,
            progress.eventTime.get("watermark"),
            progress.numInputRows,
            sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ),
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            sum(operator.numRowsRemoved for operator in progress.stateOperators),
        )
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
    return literal_table(spark, rows, _REPORT_SCHEMA)
