"""Pack tokenized documents into fixed-length sequences using first-fit decreasing.

Documents longer than a sequence are split into full-length pieces and a remainder. The pieces are
hash-partitioned into groups, and each group is packed independently: longest piece first, each
into the first sequence with enough space, which a tournament tree finds in logarithmic time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyfit.llm.arrays import as_binary, concat_ranges
from tallyfit.llm.corpus import estimate_text_bytes
from tallyfit.llm.namesakes import with_row_number_per_id
from tallyfit.llm.texts import group_batch_slices
from tallyfit.llm.tokens import TextEncoder

_PIECE_SCHEMA = "doc_id bigint, serial bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_ENCODE_BATCH_BYTES = 2**24
_GROUP_SHIFT = 32


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    capacity: int = 2048,
    group_bytes: int = 2**24,
    seed: int = 0,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, and assign each token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id``, and
    ``offset`` in the sequence, with no gaps from 0. A document that fits a sequence is never split.
    A group covers about ``group_bytes`` of text; sequence ids are unique but not consecutive.

    A null or empty text yields only the end id. Every row is packed, including duplicates and null
    ids; ``serial`` numbers the rows of each id from 0. Ties in piece length are broken by row and
    start, so the result depends on the rows and the seed but not on the input partitioning.
    Long texts span as many sequences as needed, and an empty table returns no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    num_groups = max(1, math.ceil(estimate_text_bytes(documents) / group_bytes))
    group_id = pmod(xxhash64(lit(seed), "doc_id", "serial", "start"), lit(num_groups))
    return (
        with_row_number_per_id(
            documents.select(col("doc_id").cast("bigint"), "text"), xxhash64("text")
        )
        .mapInArrow(
            partial(_tokenize_and_split, encoder, end_id, capacity), _PIECE_SCHEMA
        )
        .withColumn("group", group_id.cast("int"))
        .repartitionById(num_groups, "group")
        .sortWithinPartitions(desc("length"), "doc_id", "serial", "start")
        .mapInArrow(
            partial(_pack_group, capacity),
            f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, piece ``lengths`` and ``ids``.

    A sequence is padded to ``capacity``, unless its length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("used")
    )
    pad_length = when(bit_count("used") == 1, 0).otherwise(capacity - col("used"))
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return sequences.select(
        "sequence_id",
        col("pieces.length").alias("lengths"),
        concat(token_ids, padding).alias("ids"),
    )


class BinPacker:
    """First-fit packer for unlimited equal-size bins, using a max tournament tree of free space."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._levels = [[capacity]]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it; return the bin index and the item's offset."""
        if self._levels[-1][0] < size:
            self._double()
        node = 0
        for level in self._levels[-2::-1]:
            node = 2 * node + (level[2 * node] < size)
        bin_index, child_level = node, self._levels[0]
        offset = self._capacity - child_level[node]
        child_level[node] -= size
        for level in self._levels[1:]:
            node //= 2
            level[node] = max(child_level[2 * node], child_level[2 * node + 1])
            child_level = level
        return bin_index, offset

    def _double(self) -> None:
        for level in self._levels:
            level.extend([self._capacity] * len(level))
        self._levels.append([self._capacity])


def _tokenize_and_split(
    encoder: TextEncoder, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slices in group_batch_slices(batches, _ENCODE_BATCH_BYTES):
        encoded = encoder.encode([batch["text"] for batch in slices])
        for batch, (token_ids, offsets) in zip(slices, encoded, strict=True):
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            yield _build_piece_batch(
                batch, token_ids, offsets + np.arange(len(offsets)), capacity
            )


def _build_piece_batch(
    batch: pa.RecordBatch, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    token_counts = np.diff(offsets)
    piece_counts = -(-token_counts // capacity)
    row_indices = np.repeat(np.arange(len(batch)), piece_counts)
    starts = concat_ranges(0, piece_counts) * capacity
    piece_offsets = np.append(offsets[row_indices] + starts, len(token_ids))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "serial": batch["serial"].take(row_indices),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": token_counts[row_indices],
            "ids": as_binary(token_ids, piece_offsets).cast(pa.binary()),
        }
    )


def _pack_group(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition in a streaming pass. It must hold one group, sorted by descending length."""
    packer = BinPacker(capacity)
    for batch in batches:
        bin_indices, offsets = np.array(
            [packer.place(size) for size in batch["length"].tolist()]
        ).T
        sequence_ids = (
            batch["group"].to_numpy().astype(np.int64) << _GROUP_SHIFT
        ) | bin_indices
        packed = batch.drop_columns("group").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield packed.append_column("offset", pa.array(offsets))
