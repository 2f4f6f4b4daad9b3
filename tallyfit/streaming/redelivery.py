"""Deduplication for streaming sources with at-least-once delivery."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each non-null key, however late its duplicates arrive.

    There is no watermark, so late rows are always kept and late duplicates are always dropped.
    """
    return _deduplicate_within_batch(stream, key).dropDuplicates([key])


def deduplicate_within_watermark(
    stream: DataFrame, key: str, time_column: str, delay: str
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_by_key`, but evict state behind the watermark.

    The watermark trails the latest ``time_column`` value by ``delay``. Duplicates must have the
    same timestamp. Rows behind the watermark are dropped, whether or not they are duplicates.
    """
    return (
        _deduplicate_within_batch(stream, key)
        .withWatermark(time_column, delay)
        .dropDuplicates([key, time_column])
    )


def _deduplicate_within_batch(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key within each Arrow batch of a task.

    Streaming deduplication has no map-side step of its own; without this one, all duplicates of
    a frequently redelivered row would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema)
