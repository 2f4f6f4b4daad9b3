"""Apriori candidate generation for frequent phrases, with no false negatives.

An n-gram can be frequent only if both of its (n-1)-grams are (Agrawal and Srikant, 1994).
Self-joining those would be quadratic, so candidates are generated from the text instead and pruned
by hashing (Park et al., 1995): a bucket's count is an upper bound on the count of each phrase in
it. Each phrase length takes one scan, which skips phrases already pruned at shorter lengths.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tallyfit.functions.draws import splitmix64_mix
from tallyfit.llm.arrays import as_binary, find_sequence_indices, runs, tally
from tallyfit.llm.corpus import estimate_text_bytes
from tallyfit.llm.parcels import serialize_arrays, deserialize_arrays
from tallyfit.llm.screen import Screen
from tallyfit.llm.texts import (
    LOWERCASE_TABLE,
    Words,
    group_batch_slices,
    encode_utf8,
    slice_batches,
    to_utf8_buffer,
)
from tallyfit.sources.scratch import materialize

# Phrases never span these punctuation marks or a line break.
_PUNCTUATION = b".,;:!?"
_IS_CLAUSE_DELIMITER = np.isin(np.arange(256), list(_PUNCTUATION + b"\n\v\f\r"))
_NORMALIZATION_TABLE = LOWERCASE_TABLE.translate(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
)
_NEWLINE = ord("\n")

_BATCH_GROUP_BYTES = 2**22
# Bucket counts are aggregated by partition, with one partition of 2^26 buckets per this much text.
_PARTITION_BYTES = 2**23
_PARTITION_BITS = 26


@dataclass(frozen=True)
class Clauses:
    """Lowercased words from a batch of texts, split into clauses at punctuation and line breaks.

    Word ``i`` has language ``languages[language[i]]``. ``left[i]`` is the number of words
    remaining in its clause, including word ``i`` itself.
    """

    words: Words
    left: np.ndarray
    language: np.ndarray
    languages: pa.Array

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Clauses"]:
        """Parse ``lang`` and ``text`` rows into chunks of whole clauses, a few megabytes each."""
        for batch_group in group_batch_slices(
            map(_split_at_punctuation, slice_batches(batches)), _BATCH_GROUP_BYTES
        ):
            table = pa.Table.from_batches(batch_group)
            words = Words.of(table["text"].combine_chunks(), _NORMALIZATION_TABLE)
            labels = table["lang"].combine_chunks().dictionary_encode()
            counts = words.counts
            remaining = (
                np.repeat(words.offsets[1:], counts) - np.arange(len(words))
            ).astype(np.int32)
            yield cls(
                words,
                remaining,
                np.repeat(labels.indices.to_numpy(), counts),
                labels.dictionary,
            )

    def lines(
        self, starts: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return newline-terminated bytes and offsets for the ``num_words``-grams at ``starts``."""
        words = self.words.strings()
        word_columns = (words.take(starts + i) for i in range(num_words))
        data, offsets = to_utf8_buffer(
            pc.binary_join_element_wise(*word_columns, pa.scalar(b"", words.type))
        )
        data = data.copy()
        data[offsets[1:] - 1] = _NEWLINE
        return data, offsets


@dataclass(frozen=True)
class Sieve:
    """Hash-based candidate filter with one broadcast :class:`Screen` per phrase length.

    Each one holds the buckets with at least ``min_count`` hits. ``frequent`` is the total number
    of such buckets, which approximates the number of candidates.
    """

    min_count: int
    parts: int
    screens: tuple[Broadcast, ...] = ()
    frequent: int = 0

    @classmethod
    def fit(cls, texts: DataFrame, max_words: int, min_count: int) -> "Sieve":
        """Build the filters by hashing phrases. Rows need a non-null ``lang`` and a ``text``."""
        sc = texts.sparkSession.sparkContext
        num_partitions = max(
            math.ceil(estimate_text_bytes(texts) / _PARTITION_BYTES),
            4 * sc.defaultParallelism,
        )
        candidate_filter = cls(min_count, num_partitions)
        for _ in range(max_words):
            hits = texts.mapInArrow(
                candidate_filter._hits, "part bigint, parcel binary"
            )
            masks = materialize(_build_frequent_bucket_masks(hits, min_count))
            bucket_filters = (*candidate_filter.screens, sc.broadcast(Screen.of(masks)))
            candidate_filter = replace(
                candidate_filter,
                screens=bucket_filters,
                frequent=candidate_filter.frequent + masks.rows,
            )
            masks.release()
        return candidate_filter

    def candidates(self, texts: DataFrame) -> DataFrame:
        """Return the distinct ``lang`` and binary ``phrase`` pairs that pass the filters."""
        serialized = texts.mapInArrow(
            self._spelled, "lang string, part bigint, parcel binary"
        )
        return serialized.groupBy("lang", "part").applyInArrow(
            _deduplicate_phrases, "lang string, phrase binary"
        )

    def candidates_in(self, clauses: Clauses) -> pa.Table:
        """Compute :meth:`candidates` locally for the clauses in a single task."""
        tables = []
        for num_words, starts, _ in self._distinct_passing(clauses):
            phrases = _strip_trailing_newline(
                as_binary(*clauses.lines(starts, num_words))
            )
            languages = clauses.languages.take(clauses.language[starts])
            tables.append(pa.table({"lang": languages, "phrase": phrases}))
        return pa.concat_tables(tables)

    def _sift(
        self, clauses: Clauses, max_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and buckets of unpruned phrases of 1 to ``max_words`` words."""
        word_hashes = clauses.words.hashes()
        seeds = np.fromiter(
            map(xxh3_64_intdigest, encode_utf8(clauses.languages).tolist()), np.uint64
        )
        starts = np.arange(len(word_hashes))
        hashes = seeds[clauses.language]
        for level in range(max_words):
            hashes = splitmix64_mix(hashes + word_hashes[starts + level])
            buckets = (hashes % (self.parts << _PARTITION_BITS)).view(np.int64)
            if level < len(self.screens):
                passed = np.flatnonzero(self.screens[level].value.passes(buckets))
                starts = starts[passed]
                hashes = hashes[passed]
                buckets = buckets[passed]
            yield starts, buckets
            # Extend a phrase only if the phrase starting one word later also passed the filter.
            extendable = np.flatnonzero(
                (np.diff(starts) == 1) & (clauses.left[starts[:-1]] > level + 1)
            )
            starts = starts[extendable]
            hashes = hashes[extendable]

    def _distinct_passing(
        self, clauses: Clauses
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each phrase length with one start position and partition per distinct candidate.

        Candidates are deduplicated by their words rather than by hash.
        """
        word_ids = clauses.words.strings().dictionary_encode().indices.to_numpy()
        phrase_ids = clauses.language.astype(np.int64)
        for level, (starts, buckets) in enumerate(
            self._sift(clauses, len(self.screens))
        ):
            phrase_ids[starts], uniques = pd.factorize(
                (phrase_ids[starts] << 32) | word_ids[starts + level]
            )
            unique_indices = np.empty(len(uniques), np.int64)
            unique_indices[phrase_ids[starts]] = np.arange(len(starts))
            yield level + 1, starts[unique_indices], buckets[
                unique_indices
            ] >> _PARTITION_BITS

    def _hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for clauses in Clauses.of(batches):
            *_, (_, buckets) = self._sift(clauses, len(self.screens) + 1)
            partitions, local_buckets = np.divmod(
                _cap_hits_per_bucket(buckets, self.min_count), 2**_PARTITION_BITS
            )
            offsets = runs(partitions)
            deltas = np.diff(local_buckets, prepend=0).astype(np.uint32)
            deltas[offsets[:-1]] = local_buckets[offsets[:-1]]
            yield pa.record_batch(
                {
                    "part": partitions[offsets[:-1]],
                    "parcel": serialize_arrays(deltas, offsets),
                }
            )

    def _spelled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for clauses in Clauses.of(batches):
            for num_words, starts, partitions in self._distinct_passing(clauses):
                group_ids = (
                    partitions * len(clauses.languages) + clauses.language[starts]
                )
                order = np.argsort(group_ids)
                data, offsets = clauses.lines(starts[order], num_words)
                boundaries = runs(group_ids[order])
                partitions, languages = np.divmod(
                    group_ids[order[boundaries[:-1]]], len(clauses.languages)
                )
                keys = {"lang": clauses.languages.take(languages), "part": partitions}
                yield pa.record_batch(
                    keys | {"parcel": serialize_arrays(data, offsets[boundaries])}
                )


def _split_at_punctuation(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = to_utf8_buffer(batch["text"])
    is_boundary = np.append(_IS_CLAUSE_DELIMITER[data], True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    languages = batch["lang"].take(find_sequence_indices(offsets, boundaries[:-1]))
    return pa.record_batch({"lang": languages, "text": as_binary(data, boundaries)})


def _build_frequent_bucket_masks(
    serialized_hits: DataFrame, min_count: int
) -> DataFrame:
    def build_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(0, np.int64)
        for batch in batches:
            base_bucket = batch["part"][0].as_py() << _PARTITION_BITS
            local_buckets = [
                deltas.cumsum(dtype=np.int64)
                for deltas in deserialize_arrays(batch["parcel"], np.uint32)
            ]
            hits = _cap_hits_per_bucket(
                np.append(hits, base_bucket + np.concatenate(local_buckets)), min_count
            )
        buckets, counts = tally(hits)
        addresses, masks = Screen.marks(buckets[counts == min_count])
        yield pa.record_batch({"address": addresses, "mask": masks})

    return serialized_hits.groupBy("part").applyInArrow(
        build_masks, "address bigint, mask bigint"
    )


def _cap_hits_per_bucket(hits: np.ndarray, min_count: int) -> np.ndarray:
    """Sort the hits and keep at most ``min_count`` per bucket, enough to mark it as frequent."""
    sorted_hits = np.sort(hits)
    keep_mask = np.ones(len(hits), bool)
    keep_mask[min_count:] = sorted_hits[min_count:] != sorted_hits[:-min_count]
    return sorted_hits[keep_mask]


def _deduplicate_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each phrase within one language and partition."""
    seen = pa.array([], pa.large_binary())
    for batch in batches:
        data = np.concatenate(list(deserialize_arrays(batch["parcel"], np.uint8)))
        lines = as_binary(data, np.flatnonzero(np.append(True, data == _NEWLINE)))
        num_seen = len(seen)
        seen = pc.unique(pa.chunked_array([seen, lines]))
        new_phrases = _strip_trailing_newline(seen[num_seen:])
        yield pa.record_batch(
            {
                "lang": pa.repeat(batch["lang"][0], len(new_phrases)),
                "phrase": new_phrases,
            }
        )


def _strip_trailing_newline(lines: pa.Array) -> pa.Array:
    return pc.binary_slice(lines, 0, -1).cast(pa.binary())
