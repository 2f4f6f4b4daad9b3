"""Min-max hash signatures and exact Jaccard similarity for word shingles.

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates
per hash evaluation. They are negatively correlated, so the bounds below that assume independence
still hold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_128_digest

from tallyfit.functions.draws import splitmix64_mix
from tallyfit.llm.arrays import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    concat_ranges,
    runs,
    sums,
    tally,
)
from tallyfit.llm.linking import PairPredicate
from tallyfit.llm.texts import (
    LOWERCASE_TABLE,
    Words,
    ngram_hashes,
    ngram_starts,
    permutations,
    slice_batches,
    to_utf8_buffer,
)

SIGNATURE_SCHEMA = (
    "doc_id bigint, tag bigint, n_shingles bigint, n_bytes bigint, set_digest binary,"
    " buckets array<bigint>, sketch binary"
)
_HASH_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class MinMaxHasher:
    """Shingle, hash and compare texts for near-duplicate detection.

    The false negative rate is below ``miss_rate`` for pairs exactly at the similarity
    ``threshold``, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_permutations: int = 64
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("Expected shingle_words >= 1 and 0 < threshold <= 1")
        if self._band_miss(1) > self.miss_rate / 2:
            raise ValueError("Too few permutations for this threshold and miss rate")

    @property
    def width(self) -> int:
        """The number of values in a signature."""
        return 2 * self.n_permutations

    @property
    def band_rows(self) -> int:
        """The largest (most selective) LSH band size within half of the ``miss_rate`` budget."""
        band_sizes = range(1, self.width + 1)
        return max(
            band_size
            for band_size in band_sizes
            if self._band_miss(band_size) <= self.miss_rate / 2
        )

    @property
    def least_agreement(self) -> int:
        """The minimum count of matching signature values, using the other half of ``miss_rate``."""
        n, p = self.width, self.threshold
        tail_probs = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(tail_prob <= self.miss_rate / 2 for tail_prob in tail_probs)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's signature: its minima under all permutations, then its maxima."""
        signatures = np.zeros((self.width, len(offsets) - 1), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        hashes32 = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        for i, multiplier in enumerate(permutations(self.n_permutations, self.seed)):
            permuted = hashes32 * multiplier
            signatures[i, non_empty] = np.minimum.reduceat(permuted, starts)
            signatures[i + self.n_permutations, non_empty] = np.maximum.reduceat(
                permuted, starts
            )
        return signatures.T

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute :data:`SIGNATURE_SCHEMA` rows from ``doc_id``, ``tag`` and ``text``.

        ``buckets`` holds one hash per LSH band, and ``sketch`` the low byte of each signature
        value. ``n_shingles`` is exact, but equal ``set_digest`` values only guarantee equal
        signatures.
        """
        band_size = self.band_rows
        n_bands = self.width // band_size
        for batch in slice_batches(batches, _HASH_BATCH_BYTES):
            shingle_sets = self._hashed_sets(batch["text"])
            sizes = np.array(list(map(len, shingle_sets)))
            signatures = self.signatures(
                np.concatenate(shingle_sets), lengths_to_offsets(sizes)
            )
            buckets = splitmix64_mix(np.arange(1, n_bands + 1))
            for row in range(band_size):
                buckets = splitmix64_mix(
                    buckets + signatures[:, row : n_bands * band_size : band_size]
                )
            row_offsets = np.arange(len(batch) + 1)
            sketches = as_binary(
                signatures.astype(np.uint8).ravel(), row_offsets * self.width
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tag": batch["tag"],
                    "n_shingles": np.diff(self._numbered_sets(batch["text"])[1]),
                    "n_bytes": np.diff(to_utf8_buffer(batch["text"])[1]),
                    "set_digest": pa.array(
                        map(xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": as_lists(
                        buckets.ravel().view(np.int64), row_offsets * n_bands
                    ),
                    "sketch": sketches.cast(pa.binary()),
                }
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode ``text`` into one row per distinct ``shingle`` hash, adding ``n_shingles``."""
        for batch in slice_batches(batches, _HASH_BATCH_BYTES):
            shingle_sets = self._hashed_sets(batch["text"])
            sizes = np.array(list(map(len, shingle_sets)))
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            exploded = with_counts.take(np.repeat(np.arange(len(batch)), sizes))
            yield exploded.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    def compare_sketches(self, sketches: pa.Array) -> PairPredicate:
        """Build a predicate that filters out pairs with too few matching sketch values."""
        values = to_utf8_buffer(sketches)[0].reshape(-1, self.width)
        min_matches = self.least_agreement
        return (
            lambda left, right: (values[left] == values[right]).sum(axis=1)
            >= min_matches
        )

    def compare_texts(self, texts: pa.Array) -> PairPredicate:
        """Build an exact Jaccard predicate over full sets of collision-free shingle ids."""
        shingle_ids, offsets = self._numbered_sets(texts)
        sizes = np.diff(offsets)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        in_left_set = np.zeros(len(shingle_ids), bool)

        def meets_threshold(intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
            return (intersection > 0) & (
                intersection * threshold.denominator >= union * threshold.numerator
            )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            intersection = np.zeros(len(left), np.int64)
            candidates = np.flatnonzero(
                meets_threshold(*np.sort([sizes[left], sizes[right]], axis=0))
            )
            for start, end in pairwise(runs(left[candidates])):
                pairs = candidates[start:end]
                left_row = left[pairs[0]]
                right_rows = right[pairs]
                left_shingles = shingle_ids[offsets[left_row] : offsets[left_row + 1]]
                in_left_set[left_shingles] = True
                is_shared = in_left_set[
                    shingle_ids[concat_ranges(offsets[right_rows], sizes[right_rows])]
                ]
                intersection[pairs] = sums(
                    is_shared, lengths_to_offsets(sizes[right_rows])
                )
                in_left_set[left_shingles] = False
            return meets_threshold(
                intersection, sizes[left] + sizes[right] - intersection
            )

        return is_match

    def _band_miss(self, band_size: int) -> float:
        return (1 - self.threshold**band_size) ** (self.width // band_size)

    def _shingled(self, tokens: np.ndarray, words: Words) -> tuple[np.ndarray, ...]:
        """Pad short, non-empty texts to one shingle; return tokens, shingle starts and offsets."""
        counts = words.counts
        padding = np.maximum(self.shingle_words - counts, 0) * (counts > 0)
        padded = np.insert(tokens, np.repeat(words.offsets[1:], padding), 0)
        return padded, *ngram_starts(
            lengths_to_offsets(counts + padding), self.shingle_words
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts, LOWERCASE_TABLE)
        hashes, starts, offsets = self._shingled(words.hashes(), words)
        shingles = ngram_hashes(hashes, self.shingle_words)[starts]
        return [tally(shingles[start:end])[0] for start, end in pairwise(offsets)]

    def _numbered_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, LOWERCASE_TABLE)
        word_ids = (
            words.strings().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )
        word_ids, starts, offsets = self._shingled(word_ids, words)
        shingle_ids = np.zeros(len(starts), np.int64)
        for step in range(self.shingle_words):
            shingle_ids, _ = pd.factorize((shingle_ids << 32) | word_ids[starts + step])
        rows = np.arange(len(offsets))
        packed_keys, _ = tally(
            (np.repeat(rows[:-1], np.diff(offsets)) << 32) | shingle_ids
        )
        return packed_keys & 0xFFFFFFFF, np.searchsorted(packed_keys, rows << 32)
