"""Log-space segmentation lattices for words long enough that probabilities could underflow.

The forward recursion runs in log space and needs only its last few values. To keep the step count
low even for megabyte-long words, each word is split into chunks that are processed together. The
recursion is linear, so a transfer matrix can first be computed for each chunk. Chaining these
matrices gives each chunk's exact initial state, including segmentations across chunk boundaries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyfit.llm.arrays import find_sequence_indices, concat_ranges
from tallyfit.llm.lattice import Vocabulary, WeightFn
from tallyfit.llm.texts import to_utf8_buffer

_STRETCH_BYTES = 512
# Limits the size of the array that holds the transfer matrices for one batch of chunks.
_SOLVE_BATCH_CELLS = 2**19


class _DirectionalScan(NamedTuple):
    """Words scanned in one direction, with the pieces that end at each byte.

    ``longest`` holds the longest such piece, whose row in ``nested`` lists all of them. ``nested``
    has one column per matched piece length, with -1 where no piece of that length matches.
    """

    offsets: np.ndarray
    words: np.ndarray
    longest: np.ndarray
    nested: np.ndarray


class LongLattice:
    """Segmentation lattice for non-empty words of any length."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_utf8_buffer(words)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        # Row 0 tracks pieces that end at each byte; row 1 tracks pieces that start there.
        longest = np.full((2, len(data)), -1, np.int32)
        next_shorter = np.full((2, vocabulary.size + 1), -1, np.int32)
        lengths = np.zeros(vocabulary.size + 1, np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = vocabulary.children(nodes, data[starts + length])
            matches = np.flatnonzero(vocabulary.piece_at[nodes] >= 0)
            pieces = vocabulary.piece_at[nodes[matches]]
            for direction, positions in enumerate(
                (starts[matches] + length, starts[matches])
            ):
                next_shorter[direction, pieces], longest[direction, positions] = (
                    longest[direction, positions],
                    pieces,
                )
            length += 1
            lengths[pieces] = length
            active = (nodes > 0) & (starts + length < word_ends[starts])
            starts, nodes = starts[active], nodes[active]

        self._lengths = np.unique(lengths)[1:]
        rows = np.arange(len(words))
        suffix_table, prefix_table = (
            self._nested(chain, lengths) for chain in next_shorter
        )
        self._forward = _DirectionalScan(offsets, rows, longest[0], suffix_table)
        self._backward = _DirectionalScan(
            len(data) - offsets[::-1], rows[::-1], longest[1, ::-1], prefix_table
        )

    def log_likelihoods(self, weight_fn: WeightFn, n_models: int) -> np.ndarray:
        """Return each word's log probability per model, marginalised over all segmentations."""
        return self._log_sums(self._forward, weight_fn, n_models)[
            self._forward.offsets[1:] - 1
        ]

    def expected_uses(self, weight_fn: WeightFn) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the word indices, piece ids and posteriors of all arcs under a single model."""
        offsets, _, longest, nested = self._forward
        log_forward = self._log_sums(self._forward, weight_fn, 1).ravel()
        log_backward = self._log_sums(self._backward, weight_fn, 1).ravel()[::-1]
        log_prefix = np.roll(log_forward, 1)
        log_suffix = np.roll(log_backward, -1)
        log_prefix[offsets[:-1]] = log_suffix[offsets[1:] - 1] = 0
        word_log_probs = log_forward[offsets[1:] - 1]
        for length, column in zip(self._lengths, nested.T, strict=True):
            end_positions = np.flatnonzero(column[longest] >= 0)
            rows = find_sequence_indices(offsets, end_positions)
            pieces = column[longest[end_positions]]
            log_context = (
                log_prefix[end_positions - length + 1]
                + log_suffix[end_positions]
                - word_log_probs[rows]
            )
            yield rows, pieces, np.exp(log_context) * weight_fn(rows, pieces).ravel()

    def _nested(self, next_shorter: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        nested = np.full((len(lengths), len(self._lengths)), -1, np.int32)
        outer = inner = np.flatnonzero(lengths)
        while len(inner):
            nested[outer, np.searchsorted(self._lengths, lengths[inner])] = inner
            inner = next_shorter[inner]
            outer = outer[inner >= 0]
            inner = inner[inner >= 0]
        return nested

    def _log_sums(
        self, scan: _DirectionalScan, weight_fn: WeightFn, n_models: int
    ) -> np.ndarray:
        """Compute each model's log probability of the word up to and including each byte."""
        offsets = scan.offsets
        max_piece_len = self._lengths[-1]
        chunk_counts = -(np.diff(offsets) // -_STRETCH_BYTES)
        chunk_starts = np.repeat(
            offsets[:-1], chunk_counts
        ) + _STRETCH_BYTES * concat_ranges(0, chunk_counts)
        # State axes: recent log sums (newest first), chunk, initial basis state, model.
        log_identity = np.where(np.eye(max_piece_len, dtype=bool), 0, -np.inf)[
            :, None, :, None
        ]
        initial_states = np.tile(
            log_identity[:, :, :1], (1, len(chunk_starts), 1, n_models)
        )
        non_final_chunks = np.flatnonzero(
            chunk_starts + _STRETCH_BYTES < np.repeat(offsets[1:], chunk_counts)
        )
        batch_size = max(
            _SOLVE_BATCH_CELLS // (max_piece_len * max_piece_len * n_models), 1
        )
        for chunks in np.split(
            non_final_chunks, range(batch_size, len(non_final_chunks), batch_size)
        ):
            transfer_matrices = np.tile(log_identity, (1, len(chunks), 1, n_models))
            for _, state in self._steps(
                scan, weight_fn, chunk_starts[chunks], transfer_matrices
            ):
                transfer_matrices = state
            for chunk, matrix in zip(
                chunks, transfer_matrices.swapaxes(0, 1), strict=True
            ):
                initial_states[:, chunk + 1, 0] = np.logaddexp.reduce(
                    matrix + initial_states[:, chunk, 0], 1
                )
        log_probs = np.empty((offsets[-1], n_models))
        for positions, state in self._steps(
            scan, weight_fn, chunk_starts, initial_states
        ):
            log_probs[positions] = state[0, :, 0]
        return log_probs

    def _steps(
        self,
        scan: _DirectionalScan,
        weight_fn: WeightFn,
        positions: np.ndarray,
        state: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan the chunks starting at ``positions``, yielding each step's positions and state."""
        word_indices = find_sequence_indices(scan.offsets, positions)
        for _ in range(_STRETCH_BYTES):
            in_bounds = positions < scan.offsets[word_indices + 1]
            if not in_bounds.all():
                positions = positions[in_bounds]
                word_indices = word_indices[in_bounds]
                state = state[:, in_bounds]
            if not len(positions):
                return
            pieces = scan.nested[scan.longest[positions]].T
            piece_probs = weight_fn(
                np.tile(scan.words[word_indices], len(pieces)), pieces.ravel()
            )
            arc_log_probs = np.log(piece_probs, dtype=np.float64).reshape(
                *pieces.shape, 1, -1
            )
            arc_log_probs[pieces < 0] = -np.inf
            log_probs = np.logaddexp.reduce(
                state[self._lengths - 1] + arc_log_probs, keepdims=True
            )
            state = np.concatenate([log_probs, state[:-1]])
            yield positions, state
            positions = positions + 1
