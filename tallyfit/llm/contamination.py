"""Detect benchmark items in documents with a size-partitioned MinHash containment search.

A short item inside a long document has very low Jaccard similarity with it, so plain MinHash would
miss it. Items are therefore partitioned by size, and for each partition the text is split into
blocks of that size. Every candidate is verified against the actual shingles.

Items often share a question stem, which would make any document with that stem a candidate for all
of them. Signatures therefore use only an item's ``r`` rarest shingles. A leak lacks at most ``m``
of the item's shingles. Wherever the rest occur, some block contains the item's minimum hash with
probability at least ``(r - m) / (r + block - 1)``. This bound determines the number of hash
functions used for each partition.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    xxhash64,
)

from tallyfit.llm.arrays import (
    lengths_to_offsets,
    find_sequence_indices,
    concat_ranges,
    runs,
)
from tallyfit.llm.corpus import (
    ROW_KEY,
    to_keyed_rows,
    expand_row_columns,
    join_on_row_key,
)
from tallyfit.llm.screen import Screen
from tallyfit.llm.texts import (
    LOWERCASE_NO_PUNCT_TABLE,
    Words,
    encode_utf8,
    ngram_hashes,
    ngram_starts,
    permutations,
    slice_batches,
)
from tallyfit.operators.joins import inner_join
from tallyfit.sources.scratch import Measured, materialize, materialize_result

_LEAK_SCHEMA = "doc_id bigint, tag bigint, item_id bigint, containment double"
_INDEX_ENTRY_SCHEMA = "item bigint, width bigint, number bigint, block bigint, address bigint, mask bigint"
_PREFILTER_SLOTS_PER_ITEM = 8
# Maximum number of item shingle sets that a task caches per index.
_CACHED_ITEMS = 4096
# Maximum number of candidate items verified per joined document row.
_ITEMS_PER_ROW = 256


@dataclass(frozen=True)
class ContainmentSearch:
    """Find leaks: documents containing at least ``threshold`` of an item's distinct shingles.

    Text is tokenized on ASCII whitespace and punctuation, with A-Z lowercased. The false negative
    probability is below ``miss_rate``. A benchmark of up to ``index_bytes`` is sent to every task
    as an in-memory index. A larger one is joined to the documents on MinHash values.

    An item shorter than ``shingle_words`` is treated as one shingle of its own width. Documents
    and items that are null or have no words never match. Each row is evaluated on its full text,
    regardless of id or length, and duplicate items count once. An empty corpus gives an empty
    result, and an empty benchmark leaves all documents clean.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    index_bytes: int = 2**24
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Expected shingle_words >= 1, 0 < threshold <= 1, 0 < miss_rate < 1"
            )

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``item_id`` and exact ``containment`` of every leak."""
        return self._search(documents, benchmark).drop("tag").distinct()

    def mark(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``n_items`` and the maximum ``containment`` (0 for clean rows)."""
        leak_stats = materialize(
            self._search(documents, benchmark)
            .distinct()
            .groupBy(*ROW_KEY)
            .agg(count("*").alias("n_items"), F.max("containment").alias("containment"))
        )
        output_columns = expand_row_columns(
            documents,
            contaminated=col("n_items").isNotNull(),
            n_items=coalesce("n_items", lit(0)),
            containment=coalesce("containment", lit(0.0)),
        )
        return join_on_row_key(to_keyed_rows(documents), leak_stats).select(
            *output_columns
        )

    def keep_clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that contain no benchmark item, unchanged."""
        contaminated_keys = materialize(
            self._search(documents, benchmark).select(*ROW_KEY).distinct()
        )
        return join_on_row_key(
            to_keyed_rows(documents), contaminated_keys, "anti"
        ).select("row.*")

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes in order, and each text's offset into them."""
        words = Words.of(texts, LOWERCASE_NO_PUNCT_TABLE)
        starts, offsets = ngram_starts(words.offsets, self.shingle_words)
        return ngram_hashes(words.hashes(), self.shingle_words)[starts], offsets

    def shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        """Return the shingles of one text as tuples of words."""
        words = text.translate(LOWERCASE_NO_PUNCT_TABLE).split()
        return zip(
            *(words[offset:] for offset in range(self.shingle_words)), strict=False
        )

    def _search(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = materialize(
            benchmark.select(col("item_id").cast("bigint"), "text").distinct()
        )
        texts = to_keyed_rows(documents).drop("row")
        if items.size > self.index_bytes:
            return materialize_result(self._search_by_join, texts, items).frame
        indexes = list(self._indexes(items.frame.toArrow()))
        return materialize(
            texts.mapInArrow(partial(_search_batches, indexes), _LEAK_SCHEMA)
        ).frame

    def _search_by_join(self, texts: DataFrame, items: Measured) -> DataFrame:
        """Hash the texts once and join to the items on MinHash values that pass the prefilter.

        The join keys for texts and items are hashes, so collisions can only add candidates.
        """

        def build_index_entries(partition: pa.Table) -> pa.Table:
            return pa.concat_tables(
                t for index in self._indexes(partition) for t in index.filed()
            )

        nonempty_items_df = items.frame.filter(col("text").rlike(r"[^\s\p{Punct}]"))
        partition_id = pmod(
            xxhash64("text"), lit(math.ceil(items.size / self.index_bytes))
        )
        partitioned_df = nonempty_items_df.select(
            partition_id.alias("part"), xxhash64("text").alias("item_id"), "text"
        )
        index_entries = materialize(
            partitioned_df.groupBy("part").applyInArrow(
                build_index_entries, _INDEX_ENTRY_SCHEMA
            )
        )
        prefilter = texts.sparkSession.sparkContext.broadcast(Screen.of(index_entries))
        probes = {}
        for index_key in sorted(
            index_entries.frame.select("width", "number", "block").distinct().collect()
        ):
            by_permutation = probes.setdefault(
                replace(self, shingle_words=index_key.width), {}
            )
            by_permutation.setdefault(index_key.number, {})[index_key.block] = (
                _MinHashProbe(prefilter, tuple(index_key))
            )
        probe_hits_df = texts.mapInArrow(
            partial(_probe_batches, probes), "tag bigint, address bigint"
        )
        pairs = (
            inner_join(materialize(probe_hits_df).frame, index_entries, ["address"])
            .select("tag", "item")
            .distinct()
        )

        row_number = F.row_number().over(Window.partitionBy("tag").orderBy("item"))
        pairs = materialize(
            pairs.withColumn("turn", floor(row_number / _ITEMS_PER_ROW))
        ).frame
        item_lookup = materialize(
            nonempty_items_df.selectExpr("xxhash64(text) AS item", "struct(*) AS entry")
        )
        candidate_lists = inner_join(pairs, item_lookup, ["item"]).groupBy(
            "tag", "turn"
        )
        candidate_lists = materialize(
            candidate_lists.agg(collect_list("entry").alias("items"))
        )
        return inner_join(texts, candidate_lists, ["tag"]).mapInArrow(
            self._verify_lists, _LEAK_SCHEMA
        )

    def _verify_lists(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def compute_containment(
            item_text: str, get_doc_shingles: Callable[[int], set]
        ) -> float:
            width = min(
                len(item_text.encode().translate(LOWERCASE_NO_PUNCT_TABLE).split()),
                self.shingle_words,
            )
            item_shingles = build_shingle_set(item_text, width)
            return len(item_shingles & get_doc_shingles(width)) / len(item_shingles)

        def build_shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
            return set(replace(self, shingle_words=width).shingles(text.encode()))

        for batch in slice_batches(batches):
            containments = []
            for row in batch.select(["text", "items"]).to_pylist():
                get_doc_shingles = lru_cache(
                    partial(build_shingle_set, row["text"] or "")
                )
                containments += [
                    compute_containment(item["text"], get_doc_shingles)
                    for item in row["items"]
                ]
            rows = np.repeat(np.arange(len(batch)), batch["items"].value_lengths())
            pairs = batch.select(ROW_KEY).take(rows)
            pairs = pairs.append_column(
                "item_id", batch["items"].flatten().field("item_id")
            )
            pairs = pairs.append_column("containment", pa.array(containments))
            yield pairs.filter(np.array(containments) >= self.threshold)

    def _indexes(self, items: pa.Table) -> Iterator["_Index"]:
        """Yield one index per shingle width."""
        counts = Words.of(
            items["text"].combine_chunks(), LOWERCASE_NO_PUNCT_TABLE
        ).counts
        widths = np.minimum(counts, self.shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            yield _Index(
                replace(self, shingle_words=width), items.filter(widths == width)
            )


class _MinHashIndex:
    """Index of one partition's items, keyed by their MinHash value for one permutation."""

    def __init__(self, minhashes: np.ndarray, items: np.ndarray):
        order = np.argsort(minhashes)
        self.minima = minhashes[order]
        self.items = items[order].astype(np.int32)
        self._screen = np.zeros(
            2 ** (_PREFILTER_SLOTS_PER_ITEM * len(items)).bit_length(), bool
        )
        self._screen[minhashes & (len(self._screen) - 1)] = True

    def matches(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``minhashes`` and the items they match."""
        blocks = np.flatnonzero(self._screen.take(minhashes & (len(self._screen) - 1)))
        starts = np.searchsorted(self.minima, minhashes[blocks])
        is_match = self.minima.take(starts, mode="clip") == minhashes[blocks]
        blocks = blocks[is_match]
        starts = starts[is_match]
        counts = np.searchsorted(self.minima, minhashes[blocks], side="right") - starts
        return np.repeat(blocks, counts), self.items[concat_ranges(starts, counts)]


@dataclass(frozen=True)
class _MinHashProbe:
    """Join-based substitute for the :class:`_MinHashIndex` of one width, permutation and block."""

    screen: Broadcast
    shape: tuple[int, int, int]

    def matches(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``minhashes`` that pass the prefilter, and their join keys."""
        keys = _keys(self.shape, minhashes)
        blocks = np.flatnonzero(self.screen.value.passes(keys))
        return blocks, Screen.marks(keys[blocks])[0]


class _Index:
    """Benchmark item index by permutation and block size (item size rounded up to a power of 2)."""

    def __init__(self, settings: ContainmentSearch, items: pa.Table):
        self._settings = settings
        self._ids = items["item_id"].combine_chunks()
        self._texts = encode_utf8(items["text"].combine_chunks())
        sizes = np.array([len(self.shingles_of(item)) for item in range(len(items))])
        max_missing = np.minimum(
            ((1 - settings.threshold + 1e-9) * sizes).astype(np.int64), sizes - 1
        )
        hashes, hash_counts = _select_rarest_hashes(
            *settings.shingle_hashes(self._texts), max_missing + max_missing // 4 + 1
        )
        block_sizes = 2 ** np.ceil(np.log2(hash_counts)).astype(np.int64)
        miss_probs = 1 - np.maximum(hash_counts - max_missing, 1) / (
            hash_counts + block_sizes - 1
        )
        required_perms = math.log(settings.miss_rate) / np.log(
            np.maximum(miss_probs, settings.miss_rate)
        )

        self._tables = []
        for perm_index, multiplier in enumerate(
            permutations(math.ceil(required_perms.max()), settings.seed)
        ):
            permuted = hashes.astype(np.uint32) * multiplier
            minhashes = np.minimum.reduceat(
                permuted, lengths_to_offsets(hash_counts)[:-1]
            )
            self._tables.append(
                {
                    block_size: _MinHashIndex(
                        minhashes[block_sizes == block_size],
                        np.flatnonzero(block_sizes == block_size),
                    )
                    for block_size in np.unique(
                        block_sizes[required_perms > perm_index]
                    ).tolist()
                }
            )

    def shingles_of(self, item: int) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles of an item."""
        return set(self._settings.shingles(self._texts[item].as_py()))

    def search(
        self, batch: pa.RecordBatch, get_item_shingles: Callable[[int], set]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the verified leaks in a batch of documents."""
        leaks = list(self._verified(encode_utf8(batch["text"]), get_item_shingles))
        if leaks:
            rows, items, containments = map(pa.array, zip(*leaks, strict=True))
            matches = batch.select(ROW_KEY).take(rows)
            matches = matches.append_column("item_id", self._ids.take(items))
            yield matches.append_column("containment", containments)

    def _verified(
        self, texts: pa.Array, get_item_shingles: Callable[[int], set]
    ) -> Iterator[tuple[int, int, float]]:
        iter_shingles = self._settings.shingles
        for row, pairs in groupby(sorted(self.candidates(texts)), itemgetter(0)):
            shingles_by_item = {item: get_item_shingles(item) for _, item in pairs}
            shared_shingles = (
                set()
                .union(*shingles_by_item.values())
                .intersection(iter_shingles(texts[row].as_py()))
            )
            for item, item_shingles in shingles_by_item.items():
                containment = len(item_shingles & shared_shingles) / len(item_shingles)
                if containment >= self._settings.threshold:
                    yield row, item, containment

    def candidates(self, texts: pa.Array) -> set[tuple[int, int]]:
        """Return the (row, item) pairs that share a MinHash value."""
        return _find_candidate_matches(self._settings, self._tables, texts)

    def filed(self) -> Iterator[pa.Table]:
        """Yield the index entries as joinable tables, with one row per item and MinHash value."""
        for perm_index, partitions in enumerate(self._tables):
            for block_size, table in partitions.items():
                index_key = {
                    "width": self._settings.shingle_words,
                    "number": perm_index,
                    "block": block_size,
                }
                address, mask = Screen.marks(
                    _keys(tuple(index_key.values()), table.minima)
                )
                key_columns = {
                    name: np.full(len(mask), value) for name, value in index_key.items()
                }
                item_ids = self._ids.take(table.items)
                yield pa.table(
                    {"item": item_ids, **key_columns, "address": address, "mask": mask}
                )


def _keys(index_key: tuple[int, int, int], minhashes: np.ndarray) -> np.ndarray:
    width, perm_index, block_size = index_key
    return minhashes.astype(np.int64) ^ (
        width << 56 | perm_index << 38 | block_size.bit_length() << 32
    )


def _find_candidate_matches(
    settings: ContainmentSearch,
    tables: Sequence[Mapping[int, _MinHashIndex | _MinHashProbe]],
    texts: pa.Array,
) -> set[tuple[int, int]]:
    """Return (row, match) pairs by looking up MinHash values per permutation and block size.

    A block may span rows, in which case it is attributed to the row containing its minimum hash.
    """
    hashes, offsets = settings.shingle_hashes(texts)
    hashes = hashes.astype(np.uint32)
    permuted = np.full(
        len(hashes) + -len(hashes) % max(tables[0]), 2**32 - 1, np.uint32
    )
    pairs = set()
    for multiplier, by_block_size in zip(
        permutations(len(tables), settings.seed), tables, strict=True
    ):
        np.multiply(hashes, multiplier, out=permuted[: len(hashes)])
        minhashes, width = permuted, 1
        for block_size, table in by_block_size.items():
            while width < block_size:
                minhashes = np.minimum(minhashes[0::2], minhashes[1::2])
                width = 2 * width
            hits, items = table.matches(minhashes)
            hit_indices, offsets_in_block = np.nonzero(
                permuted.reshape(-1, block_size)[hits] == minhashes[hits, None]
            )
            positions = np.minimum(
                hits[hit_indices] * block_size + offsets_in_block, len(hashes) - 1
            )
            rows = find_sequence_indices(offsets, positions)
            pairs.update(zip(rows.tolist(), items[hit_indices].tolist(), strict=True))
    return pairs


def _select_rarest_hashes(
    hashes: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each item's ``min_counts`` distinct hashes that occur in the fewest items, plus ties.

    Returns the hashes grouped by item, and the number selected for each item.
    """
    items = np.repeat(np.arange(len(min_counts)), np.diff(offsets))
    order = np.lexsort((items, hashes))
    distinct = order[runs(hashes[order], items[order])[:-1]]
    hashes, items = hashes[distinct], items[distinct]
    frequencies = np.diff(runs(hashes))
    frequencies = np.repeat(frequencies, frequencies)
    order = np.lexsort((frequencies, items))
    item_offsets = runs(items[order])
    frequency_cutoffs = frequencies[
        order[np.minimum(item_offsets[:-1] + min_counts, item_offsets[1:]) - 1]
    ]
    selected = order[frequencies[order] <= frequency_cutoffs[items[order]]]
    return hashes[selected], np.bincount(items[selected])


def _search_batches(
    indexes: Sequence[_Index], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shingle_caches = [lru_cache(_CACHED_ITEMS)(index.shingles_of) for index in indexes]
    for batch in slice_batches(batches):
        for index, get_item_shingles in zip(indexes, shingle_caches, strict=True):
            yield from index.search(batch, get_item_shingles)


def _probe_batches(
    probes: Mapping[ContainmentSearch, Mapping[int, Mapping[int, _MinHashProbe]]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for settings, by_permutation in probes.items():
            pairs = _find_candidate_matches(
                settings, list(by_permutation.values()), batch["text"]
            )
            rows, addresses = np.array(list(pairs), np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {"tag": batch["tag"].take(rows), "address": addresses}
            )
