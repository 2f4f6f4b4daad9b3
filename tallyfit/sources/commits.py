"""Versioned job output, stored as numbered directories of Parquet tables.

A commit is visible only once its marker file exists, and nothing is overwritten or renamed.
Commits are therefore atomic, even on object stores, and a job that fails partway through can
simply be rerun. Only one job may write to an output directory at a time.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import run_concurrently
from tallyfit.sources.folders import Folder

_COMMIT_PREFIX = "commit-"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class CommitFolder:
    """An output folder laid out as ``commit-00000001/<table>/``, ``commit-00000002/...``."""

    spark: SparkSession
    path: str
    _written: list[str] = field(default_factory=list, init=False, compare=False)

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
        models: Mapping[str, MLWritable] | None = None,
    ) -> dict[str, DataFrame]:
        """Write the tables as one new commit and return DataFrames backed by the written files.

        ``partition_by`` optionally maps table names to their partition column.
        ``models`` are saved in the same commit, each at the :meth:`table_path` for its name.
        """
        last_id = max(
            (int(name.removeprefix(_COMMIT_PREFIX)) for name in self._attempts()),
            default=0,
        )
        commit = f"{_COMMIT_PREFIX}{last_id + 1:08d}"
        paths = {name: self.table_path(name, commit) for name in tables}
        partition_cols = partition_by or {}
        table_writes = [
            partial(_write_table, tables[name], paths[name], partition_cols.get(name))
            for name in tables
        ]
        model_writes = [
            partial(model.save, self.table_path(name, commit))
            for name, model in (models or {}).items()
        ]
        run_concurrently(self.spark, table_writes + model_writes)
        self._written.append(commit)
        Folder(self.spark, self.path).touch(f"{commit}/{_COMMIT_MARKER}")
        return {
            name: self.spark.read.schema(df.schema).parquet(paths[name])
            for name, df in tables.items()
        }

    def expire_before(self, cutoff_commit: str) -> None:
        """Delete commits older than ``cutoff_commit``, but only those written by this instance."""
        while self._written and self._written[0] < cutoff_commit:
            Folder(self.spark, f"{self.path}/{self._written.pop(0)}").delete()

    def history(self) -> Iterator[str]:
        """Return the names of completed commits, newest first."""
        folder = Folder(self.spark, self.path)
        return (
            name
            for name in reversed(self._attempts())
            if folder.has(f"{name}/{_COMMIT_MARKER}")
        )

    def is_empty(self) -> bool:
        """Return whether there are no completed commits."""
        return next(self.history(), None) is None

    def latest(self) -> str:
        """Return the name of the latest completed commit."""
        for commit in self.history():
            return commit
        raise FileNotFoundError(f"{self.path} holds no finished commit")

    def holds(self, commit: str, table: str) -> bool:
        """Return whether the commit contains the named table."""
        return Folder(self.spark, self.path).has(f"{commit}/{table}")

    def read(self, table: str, commits: Sequence[str] | None = None) -> DataFrame:
        """Read a table across the given commits, defaulting to the latest commit."""
        return self.spark.read.parquet(
            *(self.table_path(table, c) for c in commits or [None])
        )

    def table_path(self, table: str, commit: str | None = None) -> str:
        """Return a table's path in the given commit, defaulting to the latest commit."""
        return f"{self.path}/{commit or self.latest()}/{table}"

    def _attempts(self) -> list[str]:
        names = Folder(self.spark, self.path).names()
        return [
            name for name in names if re.fullmatch(f"{_COMMIT_PREFIX}[0-9]{{8}}", name)
        ]


def _write_table(table: DataFrame, path: str, partition_by: str | None) -> None:
    """Write a table as Parquet, coalescing local DataFrames to one file to preserve row order."""
    (table.coalesce(1) if table.isLocal() else table).write.parquet(
        path, partitionBy=partition_by
    )
