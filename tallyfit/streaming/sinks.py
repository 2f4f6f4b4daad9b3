"""Streaming sinks that write to a directory and resume from its checkpoint.

A stream stores its table in ``<output_dir>/table`` and its progress and state in
``<output_dir>/checkpoint``. When restarted on the same directory, it resumes without losing or
duplicating rows. With a trigger ``interval`` such as "1 minute" it runs until it is stopped;
without one it processes the available data and terminates.
"""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfit.operators.merges import UpsertTarget
from tallyfit.operators.sessions import Sessionizer, SessionTable
from tallyfit.sources.commits import CommitFolder

# Streaming defaults, applied unless already set on the Spark session.
_DEFAULT_STREAM_CONF = {
    # Duplicates may arrive at any time, so deduplication state grows. Keep it on disk, not on heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The rows of a hot key are merged into session windows before they are shuffled.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_query_start_lock = threading.Lock()


class AppendSink:
    """A sink that appends each row to a Parquet table exactly once."""

    def __init__(
        self, rows: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
    ):
        self._rows = rows
        self._output_dir = output_dir
        self._partition_by = partition_by

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        writer = self._rows.writeStream.format("parquet").partitionBy(
            *self._partition_by
        )
        writer = writer.option("path", f"{self._output_dir}/table")
        return _start(self._rows.sparkSession, writer, self._output_dir, interval)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        reader = self._rows.sparkSession.read.schema(self._rows.schema)
        return reader.parquet(f"{self._output_dir}/table")


class AggregateSink:
    """A sink that upserts the latest row per key of a streaming aggregate with a count ``n``.

    Each batch merges only the keys that changed. Counts never decrease, so the row with the higher
    ``n`` is newer, and replaying a batch after a restart is idempotent. A running stream deletes
    the superseded table versions that it wrote itself.
    """

    def __init__(
        self, totals: DataFrame, output_dir: str, key: str, max_pending: int = 0
    ):
        self._totals = totals
        self._output_dir = output_dir
        folder = CommitFolder(totals.sparkSession, f"{output_dir}/table")
        self._target = UpsertTarget(folder, [key], ["n"], max_pending)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        writer = self._totals.writeStream.outputMode("update").foreachBatch(self._merge)
        return _start(self._totals.sparkSession, writer, self._output_dir, interval)

    def read(self) -> DataFrame:
        """Return the aggregates as of the last committed batch."""
        if self._target.folder.is_empty():
            return self._totals.sparkSession.createDataFrame([], self._totals.schema)
        return self._target.read()

    def _merge(self, updates: DataFrame, _batch_id: int) -> None:
        # A merge may read the micro-batch twice; persist it so the state is updated only once.
        updates.persist()
        try:
            self._target.merge(updates)
            self._target.expire()
        finally:
            updates.unpersist()


class SessionSink:
    """A sink that seeds a session table from ``history`` and merges streaming events into it."""

    def __init__(
        self,
        events: DataFrame,
        history: DataFrame,
        sessionizer: Sessionizer,
        output_dir: str,
    ):
        self._events = events
        self._earlier = history
        self._output_dir = output_dir
        folder = CommitFolder(events.sparkSession, f"{output_dir}/table")
        self._table = SessionTable(folder, sessionizer)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        self._table.start_from(self._earlier)
        writer = self._events.writeStream.foreachBatch(self._table.merge)
        return _start(self._events.sparkSession, writer, self._output_dir, interval)

    def read(self) -> DataFrame:
        """Return the sessions as of the last committed batch."""
        return self._table.read()


def process_available(sink: AppendSink | AggregateSink | SessionSink) -> DataFrame:
    """Process all available input and return the sink's table."""
    sink.start().awaitTermination()
    return sink.read()


def _start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        **trigger
    )
    # A query copies the session config at startup, so the defaults can be unset afterwards.
    with _query_start_lock:
        unset_keys = [
            key for key in _DEFAULT_STREAM_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _DEFAULT_STREAM_CONF[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
