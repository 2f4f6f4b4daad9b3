"""Word segmentation lattices over a fixed vocabulary, with forward-backward inference."""

import base64
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyfit.llm.texts import to_utf8_buffer

# Maps (word index, piece id) pairs to probabilities: one row per pair, one column per model.
WeightFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """Trie of byte pieces. The edge into node ``i + 1`` is ``edges[i] = parent * 256 + byte``."""

    size: int
    edges: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "Vocabulary":
        """Build a vocabulary, prepending all 256 single bytes so any text can be segmented."""
        pieces = dict.fromkeys(
            [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
        )
        nodes, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(nodes) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(len(pieces), np.fromiter(nodes, np.int64), piece_at)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one base64-encoded piece and its rank per line."""
        with open(path, "rb") as lines:
            return cls.of(
                base64.b64decode(line.split()[0]) for line in lines if line.strip()
            )

    def children(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the child for each (node, byte label) pair, or 0 if there is no such edge."""
        return self._index.get_indexer(nodes * 256 + labels) + 1

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.edges)


class Lattice:
    """Segmentation lattice for non-empty words, which must be sorted by descending length.

    Probabilities are multiplied directly, which is fast but can underflow for long words.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_utf8_buffer(words)
        lengths = np.diff(offsets)
        # _reach[i] is the number of words with at least i bytes.
        self._reach = np.searchsorted(
            -lengths, -np.arange(lengths[0] + 2), side="right"
        )
        self._arcs = []
        for start in range(lengths[0]):
            rows = np.arange(self._reach[start + 1])
            nodes = np.zeros(len(rows), np.int64)
            end = start
            while len(rows):
                nodes = vocabulary.children(nodes, data[offsets[rows] + end])
                end += 1
                pieces = vocabulary.piece_at[nodes]
                matches = np.flatnonzero(pieces >= 0)
                self._arcs.append((start, end, rows[matches], pieces[matches]))
                active = np.flatnonzero(
                    nodes[: np.searchsorted(rows, self._reach[end + 1])]
                )
                rows, nodes = rows[active], nodes[active]

    def likelihoods(self, weight_fn: WeightFn, n_models: int) -> np.ndarray:
        """Return each word's probability under each model, summed over all segmentations."""
        return self._at_word_ends(self._forward(weight_fn, n_models))

    def log_likelihoods(self, weight_fn: WeightFn, n_models: int) -> np.ndarray:
        """Return the natural log of :meth:`likelihoods`."""
        return np.log(self.likelihoods(weight_fn, n_models))

    def expected_uses(self, weight_fn: WeightFn) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the word indices, piece ids and posteriors of all arcs under a single model."""
        forward = self._forward(weight_fn, 1)
        word_probs = self._at_word_ends(forward)
        backward = [np.zeros_like(column) for column in forward]
        for end, column in enumerate(backward):
            column[self._reach[end + 1] :] = 1
        for start, end, rows, pieces in reversed(self._arcs):
            suffix_probs = weight_fn(rows, pieces) * backward[end][rows]
            backward[start][rows] += suffix_probs
            yield rows, pieces, (
                forward[start][rows] * suffix_probs / word_probs[rows]
            ).ravel()

    def _forward(self, weight_fn: WeightFn, n_models: int) -> list[np.ndarray]:
        """Compute the forward probability of each word's prefix, indexed by prefix length."""
        forward = [np.zeros((count, n_models)) for count in self._reach[:-1]]
        forward[0][:] = 1
        for start, end, rows, pieces in self._arcs:
            prefix_probs = forward[start].take(rows, axis=0) * weight_fn(rows, pieces)
            forward[end][rows] = forward[end].take(rows, axis=0) + prefix_probs
        return forward

    def _at_word_ends(self, forward: list[np.ndarray]) -> np.ndarray:
        ends = reversed(range(len(forward)))
        return np.concatenate([forward[end][self._reach[end + 1] :] for end in ends])
