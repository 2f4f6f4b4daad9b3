"""A double-array trie (Aoe, 1989) with vectorized construction and traversal.

The transition from ``state`` on ``label`` leads to ``base[state] + label``, provided that ``check``
at that slot equals ``state``. Symbols are word ids. They are split into hexadecimal digits, which
keeps the children of any node within 16 slots and makes the arrays easy to pack densely.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyfit.llm.arrays import lengths_to_offsets, runs

DEAD_STATE = 0
ROOT_STATE = 1

_DIGIT_BITS = 4
_NUM_LABELS = 2**_DIGIT_BITS


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie of non-negative integer sequences. Key ``i`` ends in state ``accepting[i]``."""

    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray
    alphabet: int

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> "DoubleArrayTrie":
        """Build a trie from the keys ``symbols[offsets[i]:offsets[i + 1]]``."""
        alphabet_size = int(symbols.max(initial=0)) + 1
        lengths = np.diff(offsets)
        # Nodes are initially numbered in breadth-first order: edge i leads to node i + 1.
        nodes = np.zeros(len(lengths), np.int64)
        edges = [np.zeros(0, np.int64)]
        num_nodes = 1
        for position in range(lengths.max(initial=0)):
            active_keys = np.flatnonzero(lengths > position)
            for labels in _split_into_digits(
                symbols[offsets[active_keys] + position], alphabet_size
            ):
                level_edges, children = np.unique(
                    nodes[active_keys] * _NUM_LABELS + labels, return_inverse=True
                )
                nodes[active_keys] = num_nodes + children
                num_nodes += len(level_edges)
                edges.append(level_edges)
        parents, labels = np.divmod(np.concatenate(edges), _NUM_LABELS)
        slots = np.concatenate([[ROOT_STATE], _place_children(parents, labels)]).astype(
            np.int32
        )
        base = np.zeros(slots.max() + _NUM_LABELS, np.int32)
        check = np.full(len(base), -1, np.int32)
        base[slots[parents]] = slots[1:] - labels
        check[slots[1:]] = slots[parents]
        return cls(base, check, slots[nodes], alphabet_size)

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each symbol, or ``DEAD_STATE`` if there is no transition."""
        states = states * ((symbols >= 0) & (symbols < self.alphabet))
        for labels in _split_into_digits(symbols, self.alphabet):
            slots = self.base.take(states) + labels
            states = slots * (self.check.take(slots) == states)
        return states


def _split_into_digits(symbols: np.ndarray, alphabet_size: int) -> Iterator[np.ndarray]:
    for shift in reversed(
        range(0, max((alphabet_size - 1).bit_length(), 1), _DIGIT_BITS)
    ):
        yield (symbols >> shift) & (_NUM_LABELS - 1)


def _place_children(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign a free slot to each edge, spacing siblings by the difference between their labels.

    Groups of two or more siblings are placed consecutively, then single children fill the gaps.
    The first slots stay empty, so any transition from a leaf or ``DEAD_STATE`` fails its check.
    """
    group_offsets = runs(parents)
    sizes = np.diff(group_offsets)
    min_labels = labels[group_offsets[:-1]]
    max_labels = labels[group_offsets[1:] - 1]
    starts = _NUM_LABELS + lengths_to_offsets(
        (max_labels - min_labels + 1) * (sizes > 1)
    )
    slots = np.repeat(starts[:-1] - min_labels, sizes) + labels
    is_singleton = np.repeat(sizes == 1, sizes)
    is_free = np.ones(starts[-1] + is_singleton.sum(), bool)
    is_free[:_NUM_LABELS] = False
    is_free[slots[~is_singleton]] = False
    slots[is_singleton] = np.flatnonzero(is_free)[: is_singleton.sum()]
    return slots
