"""Tree reduction of per-partition summaries into one small summary of a table."""

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyfit.sources.scratch import scratch_scope, materialize

Summary = TypeVar("Summary")

_SUMMARY_SCHEMA = "part bigint, summary binary"


def reduce_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    fan_in: int = 64,
) -> Summary | None:
    """Summarize all batches in one scan and merge the results. Return None for an empty table.

    Use this for summaries that no SQL aggregate can merge, such as matrix factors. Summaries must
    be bounded in size and consist of arrays and plain containers. Each task and the driver receive
    at most ``fan_in`` of them. They are merged in partition order, so floating-point rounding does
    not depend on task completion order.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = map(summarize, filter(len, batches))
        for first in summaries:
            serialized = pickle.dumps(reduce(merge, summaries, first))
            yield pa.record_batch(
                {"part": [TaskContext.get().partitionId()], "summary": [serialized]}
            )

    def merge_summaries(partials: pa.Table) -> Summary:
        return reduce(
            merge, map(pickle.loads, partials.sort_by("part")["summary"].to_pylist())
        )

    def reduce_branch(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": partials["branch"][:1],
                "summary": [pickle.dumps(merge_summaries(partials))],
            }
        )

    with scratch_scope():
        level = materialize(df.mapInArrow(summarize_partition, _SUMMARY_SCHEMA))
        while level.rows > fan_in:
            branches = level.frame.withColumn("branch", expr(f"part div {fan_in:d}"))
            level = materialize(
                branches.groupBy("branch").applyInArrow(reduce_branch, _SUMMARY_SCHEMA)
            )
        return merge_summaries(level.frame.toArrow()) if level.rows else None
