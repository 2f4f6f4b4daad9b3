"""Build and search one partition of a sparse, word-level suffix tree.

Every window of ``window`` words has an *anchor*, or minimizer: the position of its n-gram of
``anchor_words`` words with the smallest hash. Identical windows have the same anchor offset, and
adjacent windows usually share an anchor. Indexing only the suffixes that start at anchors (about
one in eight) therefore finds every duplicate window, provided that each includes its left context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyfit.functions.draws import splitmix64_mix
from tallyfit.llm.texts import Words, ngram_hashes, ngram_starts

# Each suffix ends in a terminator of random digits, a salt that distinguishes identical suffixes.
_TERMINATOR_DIGITS = 7
_DIGIT_BITS = 5


@dataclass(frozen=True)
class WindowShape:
    """Window and anchor lengths, in words.

    The *path* of a window has one level for each word of the anchor, one for the whole window,
    and one for each digit of the terminator. Identical windows differ only at terminator levels.
    """

    window: int
    anchor_words: int

    @property
    def whole_level(self) -> int:
        """The level at which a path covers the whole window."""
        return self.anchor_words + 1

    @property
    def levels(self) -> range:
        """All levels, from the shortest prefix to the longest."""
        return range(1, self.whole_level + _TERMINATOR_DIGITS + 1)


class Windows:
    """The sliding windows of a text batch, as parallel ``rows``, ``starts`` and ``anchors`` arrays."""

    def __init__(self, batch: pa.RecordBatch, shape: WindowShape):
        self.shape = shape
        self.ids = batch["doc_id"].to_numpy()
        self.tags = batch["tag"].to_numpy()
        self.words = Words.of(batch["text"])
        self.starts, offsets = ngram_starts(self.words.offsets, shape.window)
        self.rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
        self._hashes = self.words.hashes()
        ngrams = ngram_hashes(self._hashes, shape.anchor_words)
        self.anchors = _sliding_argmin(ngrams, shape.window - shape.anchor_words + 1)[
            self.starts
        ]

    def __len__(self) -> int:
        return len(self.starts)

    def prefixes(self, level: int, indices: np.ndarray) -> np.ndarray:
        """Hash the path prefix up to ``level`` for each window in ``indices``."""
        shape, anchors = self.shape, self.anchors[indices]
        if level < shape.whole_level:
            return self._hash_words(anchors, level)
        if level == shape.whole_level:
            return self._hash_words(self.starts[indices], shape.window)
        rows = self.rows[indices]
        positions = (anchors - self.words.offsets[rows]).astype(np.uint64)
        modulus = 2 ** (_DIGIT_BITS * (level - shape.whole_level))
        salts = (
            splitmix64_mix(splitmix64_mix(self.ids[rows] ^ self.tags[rows]) + positions)
            % modulus
        )
        return splitmix64_mix(
            self._hash_words(anchors, shape.anchor_words) + modulus + salts
        )

    def _hash_words(self, starts: np.ndarray, n_words: int) -> np.ndarray:
        hashes = self._hashes[starts]
        for offset in range(1, n_words):
            hashes = splitmix64_mix(3 * hashes + self._hashes[starts + offset])
        return hashes


def mark_duplicate_windows(
    fragments: Words, context_lengths: np.ndarray, ranks: np.ndarray, shape: WindowShape
) -> np.ndarray:
    """Return a boolean mask of the words that start a window also found in a leaf of lower rank.

    Each fragment is a leaf: ``context_lengths[i]`` words of left context followed by its suffix.
    The tree is built top-down. Leaves under an internal node at depth ``d`` share ``d`` words, and
    those that also share the preceding ``window - d`` words contain a duplicate window.
    """
    words = fragments.strings()
    anchors = fragments.offsets[:-1] + context_lengths
    suffix_lengths = fragments.offsets[1:] - anchors
    root = np.arange(len(anchors)), np.zeros(len(anchors), np.int64)
    tree = list(_descend(words, anchors, 1, suffix_lengths, root, shape.window))
    anchor_level = tree[shape.anchor_words]
    is_duplicate = np.zeros(len(fragments), bool)
    contexts = _descend(
        words,
        anchors - 1,
        -1,
        context_lengths,
        anchor_level,
        shape.window - shape.anchor_words,
    )
    for context_depth, (context_leaves, context_nodes) in enumerate(contexts):
        context_ids = np.full(len(anchors), -1)
        context_ids[context_leaves] = context_nodes
        leaves, nodes = tree[shape.window - context_depth]
        shares_context = context_ids[leaves] >= 0
        leaves = leaves[shares_context]
        window_ids, unique_keys = pd.factorize(
            nodes[shares_context] * len(anchors) + context_ids[leaves]
        )
        min_ranks = np.full(len(unique_keys), len(anchors))
        np.minimum.at(min_ranks, window_ids, ranks[leaves])
        is_duplicate[
            anchors[leaves[ranks[leaves] > min_ranks[window_ids]]] - context_depth
        ] = True
    return is_duplicate


def _descend(
    words: pa.Array,
    starts: np.ndarray,
    direction: int,
    lengths: np.ndarray,
    start_level: tuple[np.ndarray, np.ndarray],
    max_depth: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf indices and their internal node ids at each depth, from ``start_level`` down."""
    leaves, nodes = start_level
    yield leaves, nodes
    for depth in range(max_depth):
        has_next = lengths[leaves] > depth
        leaves = leaves[has_next]
        labels = words.take(starts[leaves] + direction * depth).dictionary_encode()
        nodes, _ = pd.factorize(
            nodes[has_next] * len(labels.dictionary) + labels.indices.to_numpy()
        )
        is_internal = np.bincount(nodes)[nodes] > 1
        leaves = leaves[is_internal]
        nodes = nodes[is_internal]
        yield leaves, nodes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes."""
    packed_minima = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & 0xFFFFFFFF).view(np.int64)
