"""Serialize array slices as compressed blobs, which are far cheaper to shuffle than a row per value."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from zstandard import ZstdCompressor, ZstdDecompressor


def serialize_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Compress each slice ``values[offsets[i]:offsets[i + 1]]`` into a zstd blob."""
    compress = ZstdCompressor(level=1).compress
    return pa.array(
        (compress(values[start:end]) for start, end in pairwise(offsets)), pa.binary()
    )


def deserialize_arrays(blobs: pa.Array, dtype: type) -> Iterator[np.ndarray]:
    """Decompress each blob into a NumPy array of ``dtype``."""
    decompress = ZstdDecompressor().decompress
    return (np.frombuffer(decompress(blob), dtype) for blob in blobs.tolist())
