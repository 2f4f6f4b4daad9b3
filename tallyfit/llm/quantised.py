"""Exact top-k cosine similarity search within one task, prefiltered by int8 dot products.

A unit vector ``u`` is quantised as ``u' = scale * codes``, with error ``e = |u - u'|``. By the
Cauchy-Schwarz inequality, ``u' . v'`` lies within ``e_u + e_v + e_u * e_v`` of the cosine. A pair
whose upper bound is below a query's k-th best score cannot be in its top k, so it is pruned
without being scored at full precision.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.arrays import as_binary, concat_ranges, runs

_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_MAX_CODE = 127
# Covers single-precision rounding error in the scaled dot products and their bounds.
_ROUNDING_TOLERANCE = 1e-6
_RESCORE_BATCH_CELLS = 2**20


@dataclass(frozen=True)
class Vectors:
    """Double-precision vectors of the same dimension, with their quantised int8 codes."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        """Quantise the rows of a matrix, dropping those that are zero or not finite."""
        max_abs = np.abs(values).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
        max_abs, exponents = np.frexp(max_abs[is_valid].astype(np.float64))
        values = np.ldexp(values[is_valid].astype(np.float64), -exponents[:, None])
        norms = np.sqrt((values * values).sum(axis=1))
        step_sizes = max_abs[:, None] / _MAX_CODE
        codes = np.rint(values / step_sizes)
        errors = (
            np.linalg.norm(values - step_sizes * codes, axis=1) / norms
            + _ROUNDING_TOLERANCE
        )
        scales_and_errors = (
            column.astype(np.float32) for column in (step_sizes[:, 0] / norms, errors)
        )
        return cls(
            ids[is_valid], values, norms, codes.astype(np.int8), *scales_and_errors
        )

    @classmethod
    def by_length(cls, rows: pa.Table | pa.RecordBatch) -> Iterator["Vectors"]:
        """Yield valid vectors by dimension, from rows of ``vec_id`` and a non-empty ``embedding``."""
        dims = pc.list_value_length(rows["embedding"]).to_numpy()
        for dim in np.unique(dims):
            group = rows.filter(dims == dim)
            values = pc.list_flatten(group["embedding"]).to_numpy(zero_copy_only=False)
            yield cls.of(group["vec_id"].to_numpy(), values.reshape(-1, dim))

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(*(column[rows] for column in vars(self).values()))

    @property
    def length(self) -> int:
        """The vector dimension."""
        return self.values.shape[1]

    def without_spare_copies(self, k: int) -> "Vectors":
        """Drop duplicate vectors that cannot be in any query's top ``k``.

        Keeps the ``k + 1`` smallest ids of each vector, since one id may be the query's own.
        """
        serialized = as_binary(
            self.values.ravel(), np.arange(len(self) + 1) * self.length
        )
        group_ids = serialized.dictionary_encode().indices.to_numpy()
        order = np.lexsort((self.ids, group_ids))
        run_offsets = runs(group_ids[order], self.ids[order])
        id_ranks = np.repeat(
            _rank_within_runs(group_ids[order][run_offsets[:-1]]), np.diff(run_offsets)
        )
        return self[
            order[(id_ranks <= k) & (concat_ranges(0, np.diff(run_offsets)) < k)]
        ]


def estimate_cosines(
    queries: Vectors, candidates: Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's approximate cosine, computed from the int8 codes, and its error bound."""
    # NumPy has no fast integer matmul, so use a float type that represents these integers exactly.
    dtype = np.float32 if queries.length * _MAX_CODE**2 <= 2**24 else np.float64
    cosines = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    cosines *= queries.scales[:, None]
    cosines *= candidates.scales
    return cosines, np.outer(1 + queries.errors, 1 + candidates.errors) - 1


class TopKNeighbors:
    """Tracks the ``k`` nearest candidates seen so far, in one min-heap per query."""

    def __init__(self, queries: Vectors, k: int):
        self._queries, self._k = queries, k
        # Entries are (score, -id), so the root of a heap is the next entry to evict.
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(queries))]
        self._floors = np.full(len(queries), -np.inf)

    def offer(self, candidates: Vectors) -> None:
        """Compare the candidates with all queries, one tile at a time, and update the heaps."""
        candidates = candidates.without_spare_copies(self._k)
        for candidate_start in range(0, len(candidates), _TILE_CANDIDATES):
            candidate_tile = candidates[
                candidate_start : candidate_start + _TILE_CANDIDATES
            ]
            for query_start in range(0, len(self._queries), _TILE_QUERIES):
                query_slice = slice(query_start, query_start + _TILE_QUERIES)
                query_tile = self._queries[query_slice]
                rows, columns = select_candidate_pairs(
                    query_tile, candidate_tile, self._floors[query_slice], self._k
                )
                scores = _compute_exact_cosines(
                    query_tile, candidate_tile, rows, columns
                )
                self._push(query_start + rows, candidate_tile.ids[columns], scores)

    def pairs(self) -> pa.RecordBatch:
        """Return ``query_id``, ``vec_id`` and ``score`` for all heap entries."""
        entries = [entry for heap in self._heaps for entry in heap]
        sizes = np.fromiter(map(len, self._heaps), np.int64)
        return pa.record_batch(
            {
                "query_id": np.repeat(self._queries.ids, sizes),
                "vec_id": pa.array(
                    [-negated_id for _, negated_id in entries], pa.int64()
                ),
                "score": pa.array([score for score, _ in entries], pa.float64()),
            }
        )

    def _push(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        eligible = np.flatnonzero(scores >= self._floors[rows])
        order = eligible[np.lexsort((ids[eligible], -scores[eligible], rows[eligible]))]
        top_k = order[_rank_within_runs(rows[order]) < self._k]
        entries = (column[top_k].tolist() for column in (rows, ids, scores))
        for row, vec_id, score in zip(*entries, strict=True):
            heap = self._heaps[row]
            push = heapq.heappush if len(heap) < self._k else heapq.heappushpop
            push(heap, (score, -vec_id))
            if len(heap) == self._k:
                self._floors[row] = heap[0][0]


def select_candidate_pairs(
    queries: Vectors, candidates: Vectors, min_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of pairs that may reach a query's min score and top ``k``."""
    cosines, errors = estimate_cosines(queries, candidates)
    mask = (cosines + errors >= min_scores[:, None]) & (
        queries.ids[:, None] != candidates.ids
    )
    rows_over_k = np.flatnonzero(np.count_nonzero(mask, axis=1) > k)
    mask[rows_over_k] = _prune_to_top_k_candidates(
        mask[rows_over_k], cosines[rows_over_k], errors[rows_over_k], k
    )
    # Int8 codes cannot separate a large group of near-duplicates. One double-precision matmul can,
    # and is cheaper than rescoring more than a few percent of a row pair by pair.
    dense_rows = rows_over_k[
        np.count_nonzero(mask[rows_over_k], axis=1) > max(k, len(candidates) // 32)
    ]
    precise_cosines = queries.values[dense_rows] @ candidates.values.T
    precise_cosines /= np.outer(queries.norms[dense_rows], candidates.norms)
    rounding_error = 4 * (queries.length + 2) * np.finfo(np.float64).eps
    mask[dense_rows] = _prune_to_top_k_candidates(
        mask[dense_rows], precise_cosines, rounding_error, k
    )
    return np.nonzero(mask)


def _prune_to_top_k_candidates(
    mask: np.ndarray, cosines: np.ndarray, errors: np.ndarray | float, k: int
) -> np.ndarray:
    """Mask out pairs whose upper bound is below their row's k-th largest lower bound.

    Each row of ``mask`` is expected to select more than ``k`` pairs.
    """
    if not len(mask):
        return mask
    kth_lower_bounds = np.partition(
        np.where(mask, cosines - errors, -np.inf), -k, axis=1
    )[:, -k]
    return mask & (cosines + errors >= kth_lower_bounds[:, None])


def _compute_exact_cosines(
    queries: Vectors, candidates: Vectors, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine separately, so that scores do not depend on the tiling."""
    dot_products = np.empty(len(rows))
    batch_size = max(_RESCORE_BATCH_CELLS // queries.length, 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (
            queries.values[rows[batch]] * candidates.values[columns[batch]]
        ).sum(axis=1)
    return dot_products / (queries.norms[rows] * candidates.norms[columns])


def _rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return concat_ranges(0, np.diff(runs(sorted_values)))
