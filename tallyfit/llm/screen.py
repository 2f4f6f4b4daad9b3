"""A Bloom filter over 64-bit keys, built with Spark and probed on executors with NumPy."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql.functions import bit_or, expr

from tallyfit.functions.draws import splitmix64_mix
from tallyfit.sources.scratch import Measured

# Maximum filter size in 64-bit words (16 MB), and the number of bits set per key.
_PREFILTER_WORDS = 2**21
_PREFILTER_PROBES = 4


@dataclass(frozen=True)
class Screen:
    """A size-bounded Bloom filter. Saturation adds false positives but never false negatives."""

    bits: np.ndarray

    @classmethod
    def of(cls, key_masks: Measured) -> "Screen":
        """Build a Bloom filter from a table of the addresses and masks given by :meth:`marks`."""
        n_words = min(2 ** (key_masks.rows // 2).bit_length(), _PREFILTER_WORDS)
        masks_by_word = key_masks.frame.groupBy(
            expr(f"address & {n_words - 1} AS word")
        )
        nonzero_words = masks_by_word.agg(bit_or("mask").alias("bits")).toArrow()
        bits = np.zeros(n_words, np.int64)
        bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(bits)

    @staticmethod
    def marks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word ``address`` and its bit ``mask`` within that word."""
        hashes = splitmix64_mix(keys).view(np.int64)
        bits = (
            1 << ((hashes >> (58 - 6 * probe)) & 63)
            for probe in range(_PREFILTER_PROBES)
        )
        return hashes, reduce(np.bitwise_or, bits)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that might be in the filter."""
        addresses, masks = self.marks(keys)
        return self.bits[addresses & (len(self.bits) - 1)] & masks == masks
