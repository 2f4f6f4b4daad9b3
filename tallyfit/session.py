"""Spark session setup and session-configured size limits."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tallyfit.broadcastBytes"
TASK_ROWS_KEY = "spark.tallyfit.taskRows"

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_TASK_ROWS = 500_000
_MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder tuned for these jobs, leaving cluster settings to the caller.

    Model fitting runs many similar queries, so it benefits from a larger codegen cache and from
    not capturing a Python call site for every column expression.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that can be broadcast.

    Defaults to 0 if the session has automatic broadcast joins disabled.
    """
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default = 0 if broadcast_disabled else _DEFAULT_BROADCAST_BYTES
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(default)))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows for a task to hold in memory at once."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(_DEFAULT_TASK_ROWS)))


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return a task count that uses every core, with at most about :func:`task_rows` rows each."""
    return max(spark.sparkContext.defaultParallelism, -(-num_rows // task_rows(spark)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
