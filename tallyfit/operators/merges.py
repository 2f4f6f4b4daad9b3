"""Incremental merges of batches into stored tables, at a cost that scales with the batch size.

Both append and upsert merges are idempotent, so an interrupted job can simply be rerun.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyfit.operators.joins import anti_join, lookup, semi_join, with_bloom_match
from tallyfit.operators.top import latest_per_key
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import Measured, measure

_ROWS_TABLE = "rows"
_CHANGES_TABLE = "changes"


def find_new_rows(
    target_df: DataFrame, batch_df: DataFrame, match_columns: Sequence[str]
) -> DataFrame:
    """Return the batch rows that match no target row on ``match_columns``."""
    # Filter the target to the matching rows first to avoid shuffling the whole table.
    return anti_join(
        batch_df, semi_join(target_df, batch_df, match_columns), match_columns
    )


@dataclass(frozen=True)
class AppendTarget:
    """An append-only table. Each merge writes only the new rows."""

    folder: CommitFolder
    content: Sequence[str]

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, preserving duplicates, unless it already exists."""
        if self.folder.is_empty():
            self.folder.commit({_ROWS_TABLE: df})

    def merge(self, batch_df: DataFrame) -> None:
        """Insert the batch rows that match no existing row on the ``content`` columns."""
        self.folder.commit(
            {_ROWS_TABLE: find_new_rows(self.read(), batch_df, self.content)}
        )

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self.folder.read(_ROWS_TABLE, list(self.folder.history()))


@dataclass(frozen=True)
class UpsertTarget:
    """A merge-on-read table that keeps the row with the highest ``precedence`` for each key.

    A merge writes only its deduplicated batch as a delta, and reads apply the deltas to the latest
    snapshot. The table is compacted into a new snapshot when there would be more than
    ``max_pending`` deltas, or when their keys are too large to broadcast, so that reads never
    shuffle the table.

    A key is deleted if the boolean ``tombstone`` column of its latest row is true. Compaction drops
    tombstones, so a table with deletes must receive its batches in precedence order.
    """

    folder: CommitFolder
    keys: Sequence[str]
    precedence: Sequence[str]
    max_pending: int = 16
    tombstone: str | None = None

    def start_from(self, df: DataFrame, unique: bool = False) -> None:
        """Initialize the table with the latest row per key in ``df``, unless it already exists.

        Set ``unique`` to write the rows as is when they have unique keys and no tombstones.
        """
        if self.folder.is_empty():
            self.folder.commit({_ROWS_TABLE: df if unique else self._winners(df)})

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch. Batch order does not matter unless the table has deletes."""
        if self.folder.is_empty():
            self.folder.commit({_ROWS_TABLE: self._winners(batch_df)})
            return
        snapshot, deltas = self._current_commits()
        changes_df = (
            self.folder.read(_CHANGES_TABLE, deltas).unionByName(batch_df)
            if deltas
            else batch_df
        )
        if (
            len(deltas) < self.max_pending
            and self._changed_keys(changes_df).fits_broadcast
        ):
            self.folder.commit(
                {_CHANGES_TABLE: latest_per_key(batch_df, self.keys, self.precedence)}
            )
            return
        self.folder.commit(
            {
                _ROWS_TABLE: self._overlay(
                    self.folder.read(_ROWS_TABLE, [snapshot]), changes_df
                )
            }
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot, deltas = self._current_commits()
        snapshot_df = self.folder.read(_ROWS_TABLE, [snapshot])
        return (
            self._overlay(snapshot_df, self.folder.read(_CHANGES_TABLE, deltas))
            if deltas
            else snapshot_df
        )

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest merge, a superset of the rows it changed."""
        commit = self.folder.latest()
        return self.folder.read(
            _ROWS_TABLE if self.folder.holds(commit, _ROWS_TABLE) else _CHANGES_TABLE,
            [commit],
        )

    def expire(self) -> None:
        """Delete the commits this instance wrote before the last two snapshots.

        The previous snapshot is retained because a reader may still be using it.
        """
        snapshots = (
            commit
            for commit in self.folder.history()
            if self.folder.holds(commit, _ROWS_TABLE)
        )
        for previous_snapshot in islice(snapshots, 1, 2):
            self.folder.expire_before(previous_snapshot)

    def _current_commits(self) -> tuple[str, list[str]]:
        """Return the latest snapshot commit and the delta commits written since."""
        deltas = []
        for commit in self.folder.history():
            if self.folder.holds(commit, _ROWS_TABLE):
                return commit, deltas
            deltas.append(commit)
        raise FileNotFoundError(f"{self.folder.path} holds no table")

    def _changed_keys(self, changes_df: DataFrame) -> Measured:
        return measure(changes_df.select(*self.keys).withColumn("_changed", lit(True)))

    def _overlay(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys = self._changed_keys(changes_df)
        if not changed_keys.fits_broadcast:
            flagged_df = with_bloom_match(snapshot_df, changed_keys, self.keys)
            candidates_df = flagged_df.filter("_possible").drop("_possible")
            unchanged_df = flagged_df.filter("NOT _possible").drop("_possible")
        else:
            flagged_df = lookup(
                snapshot_df,
                changed_keys.narrowed_to(changed_keys.frame.distinct()),
                self.keys,
            )
            candidates_df = flagged_df.filter("_changed").drop("_changed")
            unchanged_df = flagged_df.filter("_changed IS NULL").drop("_changed")
        return unchanged_df.unionByName(
            self._winners(candidates_df.unionByName(changes_df))
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(df, self.keys, self.precedence)
        return latest_df.filter(~col(self.tombstone)) if self.tombstone else latest_df
