"""Gap-based sessionization and an incrementally updated session table.

A session consists of a span, ``first_ts`` to ``last_ts``, and summed columns. An event is a
zero-length session, so the same interval merge builds new sessions and extends or merges stored ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, shiftright, try_add

from tallyfit.operators.intervals import Span, overlap_join
from tallyfit.operators.joins import lookup, split_by_hot_keys
from tallyfit.operators.merges import UpsertTarget
from tallyfit.operators.ranges import (
    RANGE_COLUMN,
    preceding_ranges_window,
    with_range_partitions,
)
from tallyfit.session import task_count
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import scratch_scope, materialize

SESSION_SPAN = Span("first_ts", "last_ts")

_PADDED_SPAN = Span("_from", "_to")


@dataclass(frozen=True)
class Sessionizer:
    """Groups events by ``keys`` into sessions that end after more than ``gap`` of inactivity.

    ``time`` names an integer column that may hold any bigint. Each column in ``sums`` is summed
    per session. Session length is unbounded. Events with a null key or time are dropped.
    """

    keys: Sequence[str]
    time: str
    gap: int
    sums: Sequence[str]

    def of(self, events: DataFrame) -> DataFrame:
        """Return each session's keys, span and sums. ``events`` should be cheap to rescan."""
        bounds = (col(self.time).cast("bigint").alias(name) for name in SESSION_SPAN)
        valid_events = events.dropna(subset=[*self.keys, self.time])
        return self.merged(valid_events.select(*self.keys, *bounds, *self.sums))

    def merged(self, spans: DataFrame) -> DataFrame:
        """Merge arbitrarily overlapping spans into sessions."""
        regular_spans, hot_spans = split_by_hot_keys(spans, self.keys)
        # Each task sorts its spans and buffers its sessions, so scale the task count to bound task size.
        regular_spans = regular_spans.repartition(
            task_count(spans.sparkSession, spans.count()), *self.keys
        )
        sessions = self._chained(regular_spans, self.keys).drop("_session")
        return (
            sessions
            if hot_spans is None
            else sessions.unionByName(self._merged_by_ranges(hot_spans))
        )

    def within_gap(self, spans: DataFrame) -> DataFrame:
        """Return each span's keys and gap-padded bounds, within which another span merges with it."""
        return spans.selectExpr(
            *self.keys,
            f"coalesce(try_subtract(first_ts, {self.gap:d}), {-(2**63)}L) AS {_PADDED_SPAN.first}",
            f"coalesce(try_add(last_ts, {self.gap:d}), {2**63 - 1}L) AS {_PADDED_SPAN.last}",
        )

    def _merged_by_ranges(self, spans: DataFrame) -> DataFrame:
        """Merge per range partition; only its first and last sessions can cross its boundaries."""
        # Pre-aggregate: spans starting in the same gap-sized bucket always share a session.
        time_bucket = shiftright("first_ts", (self.gap + 1).bit_length() - 1).alias(
            "_stretch"
        )
        aggregated = self._combined(spans.groupBy(*self.keys, time_bucket)).drop(
            "_stretch"
        )
        partitioned = with_range_partitions(aggregated, self.keys, ["first_ts"])
        range_keys = [*self.keys, RANGE_COLUMN]
        ends = partitioned.groupBy(*range_keys).agg(F.max("last_ts").alias("_end"))
        prior_ends = ends.select(
            *range_keys,
            F.max("_end").over(preceding_ranges_window(self.keys)).alias("_end"),
        )
        partials = self._chained(
            lookup(partitioned, materialize(prior_ends), range_keys),
            range_keys,
            col("_end"),
        )
        last_session_id = F.max("_session").over(Window.partitionBy(*range_keys))
        partials = materialize(
            partials.withColumn("_edge", col("_session").isin(lit(0), last_session_id))
        ).frame
        boundary_sessions = self._chained(partials.filter("_edge"), self.keys).drop(
            "_session"
        )
        return boundary_sessions.unionByName(
            partials.filter("NOT _edge").select(*boundary_sessions.columns)
        )

    def _chained(
        self, spans: DataFrame, groups: Sequence[str], prior_end: Column | None = None
    ) -> DataFrame:
        """Merge each group in one window. ``_session`` 0 continues the session ending at ``prior_end``."""
        window = Window.partitionBy(*groups).orderBy("first_ts")
        max_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        max_end = max_end if prior_end is None else greatest(max_end, prior_end)
        is_new_session = max_end.isNull() | (
            col("first_ts") > try_add(max_end, lit(self.gap))
        )
        session_id = count_if("_opens").over(window)
        numbered = spans.withColumn("_opens", is_new_session).withColumn(
            "_session", session_id
        )
        return self._combined(numbered.groupBy(*groups, "_session"))

    def _combined(self, spans: GroupedData) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self.sums)
        bounds = (
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        return spans.agg(*bounds, *sums)


class SessionTable:
    """A persisted table of each session's current state that accepts late and out-of-order events.

    A batch rewrites only the sessions it affects. If a session is merged into an earlier one or
    its start moves earlier, the row keyed by its old start is deleted.
    """

    def __init__(
        self, folder: CommitFolder, sessionizer: Sessionizer, max_pending: int = 16
    ):
        self._sessions = sessionizer
        self._key = [*sessionizer.keys, SESSION_SPAN.first]
        self._target = UpsertTarget(
            folder, self._key, ["delivery"], max_pending, "absorbed"
        )

    def start_from(self, events: DataFrame) -> None:
        """Initialize the table with the sessions in ``events``, unless it already exists."""
        if self._target.folder.is_empty():
            with scratch_scope():
                self._target.start_from(
                    _with_delivery_metadata(self._sessions.of(events), -1), unique=True
                )

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Merge a batch of events into an initialized table, reading them exactly once.

        Batch IDs increase from 0 and are stored in ``delivery``. A batch whose ID was already
        processed is treated as a replay after a restart and is a no-op.
        """
        sessionizer = self._sessions
        with scratch_scope():
            # Adaptive query execution is disabled in a stream's SparkSession, so use the table's.
            reader = self._target.folder.spark.read.schema(events.schema)
            incoming = materialize(
                sessionizer.of(reader.parquet(materialize(events).path))
            )
            (last_batch_id,) = (
                self._target.last_written().agg(F.max("delivery")).first()
            )
            if not incoming.rows or (
                last_batch_id is not None and batch_id <= last_batch_id
            ):
                return
            padded_spans = sessionizer.within_gap(incoming.frame)
            candidates = materialize(self._amid(padded_spans)).frame
            overlaps = overlap_join(
                candidates, padded_spans, sessionizer.keys, SESSION_SPAN, _PADDED_SPAN
            )
            affected = materialize(
                overlaps.select(*candidates.columns).distinct()
            ).frame
            merged = materialize(
                sessionizer.merged(affected.unionByName(incoming.frame))
            ).frame
            tombstones = _with_delivery_metadata(
                affected.join(merged, self._key, "anti"), batch_id, absorbed=True
            )
            self._target.merge(
                materialize(
                    _with_delivery_metadata(merged, batch_id).unionByName(tombstones)
                ).frame
            )
            self._target.expire()

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self._target.read().select(
            *self._sessions.keys, *SESSION_SPAN, *self._sessions.sums
        )

    def _amid(self, padded_spans: DataFrame) -> DataFrame:
        """Return stored sessions that overlap the overall time range of their key's padded spans."""
        keys, (start_col, end_col) = self._sessions.keys, _PADDED_SPAN
        bounds = padded_spans.groupBy(*keys).agg(
            F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)
        )
        joined = lookup(self.read(), materialize(bounds), keys)
        return joined.filter(f"last_ts >= {start_col} AND first_ts <= {end_col}").drop(
            start_col, end_col
        )


def _with_delivery_metadata(
    sessions: DataFrame, batch_id: int, absorbed: bool = False
) -> DataFrame:
    return sessions.selectExpr(
        "*", f"{batch_id:d}L AS delivery", f"{absorbed} AS absorbed"
    )
