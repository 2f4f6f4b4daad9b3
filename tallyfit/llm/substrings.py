"""Remove duplicate substrings using a suffix tree partitioned by variable-length prefixes.

1. Count the prefixes of the suffixes, and extend hot prefixes that would overload a task.
2. Shuffle each suffix to its prefix's group, and build that group's subtree.
3. Find duplicates at the deep internal nodes, and remove all but the first occurrence.

Hashes are only used to partition suffixes. Equality is checked on the words themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, flatten, struct, xxhash64

from tallyfit.llm.arrays import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    find_sequence_indices,
    runs,
    sums,
    find_true_runs,
)
from tallyfit.llm.corpus import ROW_KEY
from tallyfit.llm.namesakes import split_by_id_uniqueness
from tallyfit.llm.suffix_tree import WindowShape, Windows, mark_duplicate_windows
from tallyfit.llm.texts import Words, ngram_starts, slice_batches
from tallyfit.operators.joins import lookup
from tallyfit.sources.scratch import materialize, materialize_result

# A prefix is hot if it would fill this fraction of a group, which corresponds to this many hits
# among the sampled windows. Sampling affects the partition layout but never the result.
_HOT_PREFIX_FRACTION = 1 / 16
_HOT_PREFIX_HITS = 32
_MAX_BITMAP_WORDS = 2**22
_GROUPS_PER_TASK = 4
_PAYLOAD_SLICE_BYTES = 4 * 2**20
_LEAF_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("tag", "<i8"),
        ("start", "<i4"),
        ("lead", "<i2"),
        ("terminated", "?"),
    ]
)
_SPAN_BITS = 32

_PAYLOAD_SCHEMA = "part int, leaves binary, words binary"
_MATCH_SCHEMA = "doc_id bigint, tag bigint, spans array<bigint>, passage binary"
_REMOVED_FIELD = "removed array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = (
    f"doc_id bigint, text string, n_words bigint, n_removed bigint, {_REMOVED_FIELD}"
)


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 20,
    anchor_words: int = 5,
    group_windows: int = 750_000,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier.

    An occurrence is earlier if, in the original input, it has a smaller document id or starts at a
    lower position in the same document. Words are split on ASCII whitespace and compared without
    normalization. Each subtree covers about ``group_windows`` windows, at roughly 200 bytes each.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words joined by one space),
    ``n_words``, ``n_removed`` and ``removed``, the maximal ranges of removed word positions.
    Null or blank texts have no words, and no words are removed from texts shorter than the window.
    Rows with a null id are excluded from deduplication. Among rows that share an id, only a window
    at a lower position counts as earlier, so duplicate rows alone do not cause removals. Texts are
    never truncated, and empty input produces an empty result.
    """
    if not 1 <= anchor_words < window < 2**15:
        raise ValueError("Expected 1 <= anchor_words < window < 32768")
    shape = WindowShape(window, anchor_words)
    unique_id_docs, shared_id_docs = split_by_id_uniqueness(
        documents.select(col("doc_id").cast("bigint"), "text")
    )
    # Every leaf stores its row's tag, and a constant tag compresses to almost nothing.
    unique_id_docs = unique_id_docs.withColumn("tag", expr("0L"))
    shared_id_docs = shared_id_docs.withColumn("tag", xxhash64("text"))
    keyed_docs = unique_id_docs.union(shared_id_docs.distinct()).filter(
        "doc_id IS NOT NULL"
    )
    layout = PrefixLayout.fit(keyed_docs, shape, group_windows)
    duplicate_ranges = materialize_result(_find_duplicate_ranges, keyed_docs, layout)
    return lookup(
        unique_id_docs.union(shared_id_docs), duplicate_ranges, ROW_KEY
    ).mapInArrow(_remove_word_ranges, _RESULT_SCHEMA)


@dataclass(frozen=True)
class PrefixLayout:
    """A partition layout that assigns each window to a group by its shortest non-hot prefix.

    ``crowded`` is a bitmap of hot prefixes, at most 32 MB. A false positive only extends a prefix.
    """

    shape: WindowShape
    groups: int
    crowded: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, shape: WindowShape, group_windows: int
    ) -> "PrefixLayout":
        """Count sampled prefixes of all lengths in one pass; the empty prefix gives the total."""
        stride = max(1.0, group_windows * _HOT_PREFIX_FRACTION / _HOT_PREFIX_HITS)
        hot_prefixes = materialize(
            documents.mapInArrow(
                partial(_sample_prefixes, shape, stride), "level int, hash bigint"
            )
            .groupBy("level", "hash")
            .count()
            .filter(col("count") * stride > group_windows * _HOT_PREFIX_FRACTION)
        )
        hits = dict(hot_prefixes.frame.groupBy("level").sum("count").collect())
        # A window partitioned by its full text is shuffled separately, sharing no words with others.
        n_isolated = max(
            0, hits.get(shape.anchor_words, 0) - hits.get(shape.whole_level, 0)
        )
        load = stride * (hits.get(0, 0) + n_isolated * shape.window / 3)
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        n_groups = max(math.ceil(load / group_windows), parallelism)
        return cls(
            shape, n_groups, _build_prefix_bitmap(hot_prefixes.frame, hot_prefixes.rows)
        )

    def place(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's group id and whether its prefix was salted with the terminator."""
        prefixes = np.zeros(len(windows), np.uint64)
        is_salted = np.zeros(len(windows), bool)
        pending = np.arange(len(windows))
        for level in self.shape.levels:
            prefixes[pending] = hashes = windows.prefixes(level, pending)
            bits = self.crowded[
                ((hashes >> 6) & (len(self.crowded) - 1)).view(np.int64)
            ]
            pending = pending[(bits >> (hashes & 63)) & 1 == 1]
            if level == self.shape.whole_level:
                is_salted[pending] = True
        return (((prefixes >> 32) * self.groups) >> 32).astype(np.int32), is_salted


def _find_duplicate_ranges(documents: DataFrame, layout: PrefixLayout) -> DataFrame:
    """Return the merged word ranges to remove from each document that contains duplicates."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    shape = layout.shape
    matches = materialize(
        documents.mapInArrow(partial(_partition_suffixes, layout), _PAYLOAD_SCHEMA)
        .repartitionById(max(layout.groups // _GROUPS_PER_TASK, parallelism), "part")
        .groupBy("part")
        .applyInArrow(lambda payloads: _search_subtree(payloads, shape), _MATCH_SCHEMA)
    ).frame
    duplicates = matches.filter("passage IS NULL").unionByName(
        _find_cross_group_duplicates(matches)
    )
    spans = duplicates.groupBy(*ROW_KEY).agg(
        flatten(collect_list("spans")).alias("spans")
    )
    return spans.mapInArrow(
        _merge_spans, f"doc_id bigint, tag bigint, {_REMOVED_FIELD}"
    )


def _sample_prefixes(
    shape: WindowShape, stride: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        windows = Windows(batch, shape)
        rng = np.random.default_rng(windows.ids.view(np.uint64)[:1])
        sample = rng.choice(len(windows), rng.binomial(len(windows), 1 / stride), False)
        prefixes = (windows.prefixes(level, sample) for level in shape.levels)
        hashes = np.concatenate([np.zeros(len(sample), np.uint64), *prefixes])
        levels = np.repeat(np.array([0, *shape.levels], np.int32), len(sample))
        yield pa.record_batch({"level": levels, "hash": hashes.view(np.int64)})


def _build_prefix_bitmap(prefixes: DataFrame, n_prefixes: int) -> np.ndarray:
    bitmap = np.zeros(
        min(2 ** (4 * n_prefixes).bit_length(), _MAX_BITMAP_WORDS), np.int64
    )
    nonzero_words = (
        prefixes.groupBy(
            expr(f"shiftrightunsigned(hash, 6) & {len(bitmap) - 1} AS word")
        )
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
        .toArrow()
    )
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _partition_suffixes(
    layout: PrefixLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a compressed payload of leaves per group. A leaf covers the windows of one anchor."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches, _PAYLOAD_SLICE_BYTES):
        windows = Windows(batch, layout.shape)
        words = windows.words
        groups, is_salted = layout.place(windows)
        run_offsets = runs(windows.anchors, groups, is_salted)
        order = np.argsort(groups[run_offsets[:-1]], kind="stable")
        first = run_offsets[:-1][order]
        last = run_offsets[1:][order] - 1
        starts = windows.starts[first]
        rows = windows.rows[first]
        leaves = np.zeros(len(first), _LEAF_DTYPE)
        leaves["doc_id"], leaves["tag"] = windows.ids[rows], windows.tags[rows]
        leaves["start"] = starts - words.offsets[rows]
        leaves["lead"] = windows.anchors[first] - starts
        leaves["terminated"] = is_salted[first]
        byte_starts = words.bounds[starts].tolist()
        byte_ends = (
            words.bounds[windows.starts[last] + layout.shape.window] - 1
        ).tolist()
        data = words.data.tobytes()
        fragments = [
            data[start:end] for start, end in zip(byte_starts, byte_ends, strict=True)
        ]
        group_offsets = runs(groups[first])
        group_slices = list(map(slice, group_offsets[:-1], group_offsets[1:]))
        leaf_payloads = pa.array(
            [compress(leaves[part].tobytes()) for part in group_slices], pa.binary()
        )
        word_payloads = pa.array(
            [compress(b"\n".join(fragments[part])) for part in group_slices],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "part": groups[first][group_offsets[:-1]],
                "leaves": leaf_payloads,
                "words": word_payloads,
            }
        )


def _search_subtree(payloads: pa.Table, shape: WindowShape) -> pa.Table:
    """Return a group's duplicate spans and its first occurrence of each salted window.

    Salted windows can also occur in other groups, so they need cross-group deduplication.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    leaves = np.frombuffer(
        b"".join(map(decompress, payloads["leaves"].to_pylist())), _LEAF_DTYPE
    )
    lines = b"\n".join(map(decompress, payloads["words"].to_pylist())).split(b"\n")
    order = np.lexsort((leaves["start"] + leaves["lead"], leaves["doc_id"]))
    leaves, fragments = leaves[order], Words.of(
        pa.array(lines, pa.large_binary()).take(order)
    )
    del lines
    tie_counts = np.diff(runs(leaves["doc_id"], leaves["start"] + leaves["lead"]))
    ranks = np.repeat(np.arange(len(tie_counts)), tie_counts)
    is_duplicate = mark_duplicate_windows(fragments, leaves["lead"], ranks, shape)

    def pack_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row keys and packed word ranges for the given runs of window starts."""
        leaf_indices = find_sequence_indices(fragments.offsets, starts)
        shift = leaves["start"][leaf_indices] - fragments.offsets[leaf_indices]
        packed = ((starts + shift) << _SPAN_BITS) | (ends + shift + shape.window - 1)
        return leaves["doc_id"][leaf_indices], leaves["tag"][leaf_indices], packed

    ids, tags, duplicate_spans = pack_spans(*find_true_runs(is_duplicate))
    row_offsets = runs(ids, tags)
    null_passages = pa.nulls(len(row_offsets) - 1, pa.binary())
    duplicates = [
        ids[row_offsets[:-1]],
        tags[row_offsets[:-1]],
        as_lists(duplicate_spans, row_offsets),
        null_passages,
    ]

    starts, offsets = ngram_starts(fragments.offsets, shape.window)
    starts = starts[
        np.repeat(leaves["terminated"], np.diff(offsets)) & ~is_duplicate[starts]
    ]
    ids, tags, first_spans = pack_spans(starts, starts + 1)
    byte_ranges = zip(
        fragments.bounds[starts], fragments.bounds[starts + shape.window], strict=True
    )
    passages = pa.array(
        [fragments.data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
    )
    first_occurrences = [
        ids,
        tags,
        as_lists(first_spans, np.arange(len(ids) + 1)),
        passages,
    ]
    columns = [*ROW_KEY, "spans", "passage"]
    return pa.concat_tables(
        [pa.table(duplicates, columns), pa.table(first_occurrences, columns)]
    )


def _find_cross_group_duplicates(matches: DataFrame) -> DataFrame:
    """Return the per-group first occurrences of each salted window, except the earliest overall."""
    first_occurrences = matches.filter("passage IS NOT NULL")
    position = struct("doc_id", col("spans")[0].alias("span"))
    earliest = materialize(
        first_occurrences.groupBy("passage").agg(F.min(position).alias("earliest"))
    )
    return (
        lookup(first_occurrences, earliest, ["passage"])
        .filter(position > col("earliest"))
        .drop("earliest")
    )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Put the row index in the high bits so that a single sort handles all rows.
        row_offsets = np.arange(len(batch) + 1) << _SPAN_BITS
        span_offsets = np.repeat(row_offsets[:-1], batch["spans"].value_lengths())
        starts, ends = np.sort(
            np.divmod(batch["spans"].flatten().to_numpy(), 2**_SPAN_BITS) + span_offsets
        )
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.r_[True, has_gap]]
        ends = ends[np.r_[has_gap, True]]
        ranges = pa.record_batch(
            {"start": starts % 2**_SPAN_BITS, "end": ends % 2**_SPAN_BITS}
        )
        removed = as_lists(
            ranges.to_struct_array(), np.searchsorted(starts, row_offsets)
        )
        yield batch.select(ROW_KEY).append_column("removed", removed)


def _remove_word_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, ranges = Words.of(batch["text"]), batch["removed"].flatten()
        range_counts = batch["removed"].value_lengths().fill_null(0).to_numpy()
        rows = np.repeat(np.arange(len(batch)), range_counts)
        start_counts, end_counts = (
            np.bincount(
                words.offsets[rows] + np.minimum(endpoints, words.counts[rows]),
                minlength=len(words) + 1,
            )
            for endpoints in map(np.asarray, ranges.flatten())
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

        lengths = np.diff(words.bounds)
        output_offsets = lengths_to_offsets(sums(lengths * ~is_removed, words.offsets))
        output_texts = as_binary(
            words.data[np.repeat(~is_removed, lengths)], output_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.ascii_rtrim(output_texts.view(pa.large_string()), " ").cast(
                    pa.string()
                ),
                "n_words": words.counts,
                "n_removed": sums(is_removed, words.offsets),
                "removed": as_lists(ranges, lengths_to_offsets(range_counts)),
            }
        )
