"""Hash indexes for repeated exact lookups of integer or word positions within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.texts import Words, encode_utf8, to_utf8_buffer

_MULTIPLIER = 0x9E3779B97F4A7C15
_SLOTS_PER_KEY = 4


class KeyIndex:
    """Hash index of 64-bit integers that uses vectorized linear probing."""

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.int64)
        bits = (_SLOTS_PER_KEY * len(keys) + 1).bit_length()
        self._keys = np.append(keys, 0)
        self._shift = 64 - bits
        self._positions = np.full(2**bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._slots(keys)
        while len(pending):
            is_free = self._positions[slots] < 0
            self._positions[slots[is_free]] = pending[is_free]
            collisions = np.flatnonzero(keys[self._positions[slots]] != keys[pending])
            pending = pending[collisions]
            slots = self._next(slots[collisions])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position, or -1 if absent. A duplicate gets one of its positions."""
        keys = np.asarray(keys, np.int64)
        slots = self._slots(keys)
        positions = self._positions.take(slots).astype(np.int64)
        pending = np.flatnonzero(self._keys.take(positions) != keys)
        while len(pending := pending[positions[pending] >= 0]):
            slots[pending] = next_slots = self._next(slots[pending])
            positions[pending] = probed_positions = self._positions.take(next_slots)
            pending = pending[self._keys.take(probed_positions) != keys[pending]]
        return positions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * _MULTIPLIER
        slots >>= self._shift
        return slots.view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._positions) - 1)


class WordIndex:
    """Hash index of words that verifies each hash match by comparing bytes."""

    def __init__(self, words: pa.Array):
        words = encode_utf8(words)
        hashes = _hashes(words)
        self._words = words
        self._by_hash = KeyIndex(hashes)
        collisions = np.flatnonzero(self._by_hash.find(hashes) != np.arange(len(words)))
        self._shadowed_words = words.take(collisions)
        self._shadowed = np.append(collisions, -1)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's position, or -1 if absent."""
        words = encode_utf8(words)
        positions = self._by_hash.find(_hashes(words))
        stored_words = self._words.take(pa.array(positions, mask=positions < 0))
        mismatches = pc.indices_nonzero(pc.not_equal(stored_words, words))
        if len(mismatches):
            collision_indices = pc.index_in(
                words.take(mismatches), self._shadowed_words
            ).fill_null(-1)
            positions[mismatches.to_numpy()] = self._shadowed[
                collision_indices.to_numpy()
            ]
        return positions


def _hashes(words: pa.Array) -> np.ndarray:
    data, bounds = to_utf8_buffer(words)
    # Pad with one byte so that a trailing empty word has a valid start offset.
    return (
        Words(np.pad(data, (0, 1)), bounds, np.array([0, len(words)]))
        .hashes()
        .view(np.int64)
    )
