"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, protects it from executor loss, and records its size,
which later determines whether to broadcast or shuffle. A table is retained until it is released
or the application exits. Only tables written by this process can be released.
"""

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from tallyfit.functions.literals import quoted
from tallyfit.session import broadcast_limit
from tallyfit.sources.folders import Folder


class _ScratchRegistry:
    """Registry of this process's per-application scratch directories, tables and open scopes."""

    def __init__(self):
        self.lock = threading.Lock()
        self.folders: dict[tuple[str, str], str] = {}
        self.tables: set[str] = set()
        self.scopes: ContextVar[tuple[ScratchScope, ...]] = ContextVar(
            "scratch_scopes", default=()
        )

    def __reduce__(self):
        """Pickle as an empty registry, since a task that captures it owns no tables."""
        return _ScratchRegistry, ()


_registry = _ScratchRegistry()


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    size: int
    path: str | None = None

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= broadcast_limit(self.frame.sparkSession)

    def narrowed_to(self, df: DataFrame) -> "Measured":
        """Reuse these bounds for a filter or projection of this table that does not widen rows."""
        return replace(self, frame=df)

    def release(self) -> None:
        """Delete the table if :func:`materialize` wrote it. No plan may read it afterwards."""
        with _registry.lock:
            if self.path not in _registry.tables:
                return
            _registry.tables.remove(self.path)
        Folder(self.frame.sparkSession, self.path).delete()


def measure(df: DataFrame) -> Measured:
    """Compute row count and size in one pass. Intended for DataFrames that are cheap to reread."""
    return Measured(df, *df.agg(*_size_metrics(df)).first())


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> Measured:
    """Write a DataFrame to the scratch directory, collecting size metrics, and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    observation = Observation()
    writer = df.observe(observation, *_size_metrics(df)).write.partitionBy(
        *partition_by
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    if partition_by:
        materialized_df = materialized_df.selectExpr(*map(quoted, df.columns))
    table = Measured(materialized_df, **observation.get, path=path)
    with _registry.lock:
        _registry.tables.add(path)
    for scope in _registry.scopes.get():
        scope.tables[path] = table
    return table


def materialize_result(build_fn: Callable[..., DataFrame], *args) -> Measured:
    """Materialize ``build_fn(*args)`` and release the intermediate tables it created."""
    with scratch_scope() as scope:
        return scope.keep(materialize(build_fn(*args)))


class ScratchScope:
    """The tables materialized within a :func:`scratch_scope`, keyed by path."""

    def __init__(self):
        self.tables: dict[str, Measured] = {}

    def keep(self, table: Measured) -> Measured:
        """Exclude a table from this scope's cleanup. Enclosing scopes still release it."""
        self.tables.pop(table.path, None)
        return table


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Release tables materialized within the block on exit, except those passed to ``keep``."""
    scope = ScratchScope()
    token = _registry.scopes.set((*_registry.scopes.get(), scope))
    try:
        yield scope
    finally:
        _registry.scopes.reset(token)
        for table in scope.tables.values():
            table.release()


def live_tables() -> frozenset[str]:
    """Return the paths of materialized tables that have not been released."""
    with _registry.lock:
        return frozenset(_registry.tables)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in a directory that is deleted when the Spark application exits."""
    root = _checkpoint_root(spark)
    folder_key = (spark.sparkContext.applicationId, root)
    with _registry.lock:
        if folder_key not in _registry.folders:
            folder = f"{root}/tallyfit-{uuid.uuid4().hex}"
            Folder(spark, folder).create_temporary()
            _registry.folders[folder_key] = folder
    return f"{_registry.folders[folder_key]}/{prefix}-{uuid.uuid4().hex}"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file://{os.path.abspath(tempfile.gettempdir())}"


def row_bytes_sql(df: DataFrame) -> str:
    """Build SQL for an upper bound on a row's uncompressed size in bytes."""
    fields = df.schema.fields
    return " + ".join(
        [f"{8 * (len(fields) + 1)}L", *filter(None, map(_variable_width_sql, fields))]
    )


def _size_metrics(df: DataFrame) -> list[Column]:
    return [
        expr("count(*) AS rows"),
        expr(f"coalesce(sum({row_bytes_sql(df)}), 0) AS size"),
    ]


def _variable_width_sql(field: StructField) -> str | None:
    """Build SQL for a value's size beyond its 8-byte slot, or return None if it is fixed-width."""
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({name}), 0)"
    if isinstance(data_type, AtomicType):
        return None
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"coalesce(16 + 8 * array_size({name}), 0)"
    return f"coalesce(octet_length(to_json({name})), 0)"
