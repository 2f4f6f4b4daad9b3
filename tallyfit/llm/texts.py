"""Vectorized byte, word and n-gram operations on Arrow text columns."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyfit.functions.draws import splitmix64_mix
from tallyfit.llm.arrays import as_binary, lengths_to_offsets, concat_ranges, runs

SPACE = ord(" ")
# Text is processed in slices of this size to bound the memory used by intermediate arrays.
SLICE_BYTES = 2**20

_NON_SPACE_WHITESPACE = "\t\n\v\f\r"
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _build_translation_table(separators: str, lower: bool) -> bytes:
    letters = ascii_lowercase if lower else ascii_uppercase
    return bytes.maketrans(
        (ascii_uppercase + separators).encode(),
        (letters + " " * len(separators)).encode(),
    )


# Normalization modes: preserve case, lowercase A-Z, or lowercase and split on ASCII punctuation.
CASE_PRESERVING_TABLE = _build_translation_table(_NON_SPACE_WHITESPACE, lower=False)
LOWERCASE_TABLE = _build_translation_table(_NON_SPACE_WHITESPACE, lower=True)
LOWERCASE_NO_PUNCT_TABLE = _build_translation_table(
    _NON_SPACE_WHITESPACE + punctuation, lower=True
)


def encode_utf8(texts: pa.Array) -> pa.LargeBinaryArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def to_utf8_buffer(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return a flat byte buffer and offsets."""
    column = encode_utf8(texts)
    if before or after:
        prefix, suffix, separator = (
            pa.scalar(part, column.type) for part in (before, after, b"")
        )
        column = pc.binary_join_element_wise(prefix, column, suffix, separator)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into non-empty slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        bounds = runs(lengths_to_offsets(lengths)[:-1] // target_bytes)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.slice(start, end - start)


def group_batch_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group :func:`slice_batches` output into lists of about ``target_bytes``, across batches."""
    slices, buffered_bytes = [], 0
    for batch_slice in slice_batches(batches):
        slices.append(batch_slice)
        buffered_bytes += batch_slice.nbytes
        if buffered_bytes >= target_bytes:
            yield slices
            slices, buffered_bytes = [], 0
    if slices:
        yield slices


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A flat buffer of the words in a batch of texts, each followed by one space.

    Word ``j`` is ``data[bounds[j]:bounds[j + 1]]``, and text ``i`` has the words from
    ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = CASE_PRESERVING_TABLE
    ) -> "Words":
        """Normalize texts and split them on ASCII whitespace. A null text has no words."""
        data, text_offsets = to_utf8_buffer(texts, after=b" ")
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        is_space = data == SPACE
        is_extra_space = is_space & np.concatenate([[True], is_space[:-1]])
        if is_extra_space.any():
            text_offsets = text_offsets - np.searchsorted(
                np.flatnonzero(is_extra_space), text_offsets
            )
            data = data[~is_extra_space]
            is_space = data == SPACE
        bounds = np.flatnonzero(np.concatenate([[True], is_space]))
        return cls(data, bounds, np.searchsorted(bounds, text_offsets))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.LargeBinaryArray:
        """Return each word, including its trailing space."""
        return as_binary(self.data, self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        blocks = sliding_uint64_view(self.data)
        hashes = splitmix64_mix(
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64_mix(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxh3_64_intdigest(
                self.data[starts[index] : self.bounds[index + 1]]
            )
        return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= _NGRAM_HASH_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return splitmix64_mix(ngrams)


def ngram_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of n-grams within a single text, and per-text offsets into them."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def permutations(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each defining a permutation of the 32-bit hash space."""
    draws = splitmix64_mix(
        splitmix64_mix(np.full(count, seed)) + np.arange(1, count + 1, dtype=np.uint64)
    )
    return draws.astype(np.uint32) | 1
