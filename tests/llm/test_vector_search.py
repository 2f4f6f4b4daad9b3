"""Tests for block-matrix vector search against a double-precision brute-force reference."""

import math

import numpy as np
import pytest

from tallyfit.llm.quantised import (
    TopKNeighbors,
    Vectors,
    estimate_cosines,
    select_candidate_pairs,
)
from tallyfit.llm.vector_search import nearest_vectors
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import add_conflicting_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [math.nan] * 8,
    [1.0] * 7 + [math.inf],
]


def brute_force(queries, candidates, k):
    def normalize(rows):
        valid = [
            (i, np.array(v))
            for i, v in rows
            if i is not None and v not in INVALID_VECTORS
        ]
        scaled = [(i, v / np.abs(v).max()) for i, v in valid]
        return [(i, v / math.sqrt(math.fsum(v * v))) for i, v in scaled]

    unit_candidates = normalize(candidates)
    results = []
    for query_id, query in normalize(queries):
        eligible = [
            (i, v) for i, v in unit_candidates if i != query_id and len(v) == len(query)
        ]
        nearest = sorted((-math.fsum(query * v), i) for i, v in eligible)[:k]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(nearest, start=1)
        ]
    return results


def table(spark, data):
    data = literal_table(spark, data, "vec_id bigint, embedding array<double>")
    return (
        add_conflicting_columns(data)
        .selectExpr("*", "0 AS lane", "0 AS turn", "0 AS rank")
        .repartition(3)
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = np.random.default_rng(0)
    base_vector = rng.normal(size=8)
    vectors = [
        *rng.normal(size=(300, 8)),
        *[base_vector] * 150,
        *(base_vector + 1e-4 * rng.normal(size=(150, 8))),
        *rng.normal(size=(3, 5)),
        *(rng.normal(size=(2, 8)) * [[1e300], [1e-300]]),
        *rng.normal(size=(3, 20_000)),
    ]
    ids = (rng.permutation(len(vectors)) - 50).tolist()
    rows = [(i, vector.tolist()) for i, vector in zip(ids, vectors, strict=True)]
    return [
        *rows,
        *enumerate(INVALID_VECTORS, start=1000),
        (None, rows[0][1]),
        (-(2**63), rows[7][1]),
    ]


@pytest.mark.parametrize(
    "block_bytes", [2**26, 100_000], ids=["broadcast", "blocks by lanes"]
)
def test_nearest_neighbors_match_brute_force(spark, odd_rows, block_bytes):
    queries = odd_rows[:600:7] + odd_rows[600:]
    candidates = odd_rows + odd_rows[295:310]
    result = nearest_vectors(
        table(spark, queries * 2), table(spark, candidates), 5, block_bytes
    )
    assert_same_rows(result, brute_force(queries, candidates, 5), tolerance=1e-14)


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_empty_input_returns_no_rows(spark, odd_rows, set_limits, broadcast_bytes):
    set_limits(broadcast_bytes=broadcast_bytes)
    vectors_df = table(spark, odd_rows[:3])
    empty_df = table(spark, [])
    assert nearest_vectors(vectors_df, empty_df, 5).collect() == []
    assert nearest_vectors(empty_df, vectors_df, 5).collect() == []


@pytest.mark.parametrize("length", [1, 2, 64, 3000])
def test_cosine_estimates_are_within_error_bounds(length):
    values = np.random.default_rng(length).standard_cauchy(size=(200, length))
    vectors = Vectors.of(np.arange(200), values)
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    cosines, error_bounds = estimate_cosines(vectors, vectors)
    assert vectors.codes.dtype == np.int8
    assert (np.abs(cosines - unit_vectors @ unit_vectors.T) <= error_bounds).all()


@pytest.mark.parametrize("noise", [100, 1e-4], ids=["spread out", "near copies"])
def test_candidate_selection_prunes_most_pairs_in_tile(noise):
    values = 1 + noise * np.random.default_rng(1).normal(size=(2000, 64))
    vectors = Vectors.of(np.arange(2000), values)
    query_indices, _ = select_candidate_pairs(
        vectors[:100], vectors, np.full(100, -np.inf), 5
    )
    assert 500 <= len(query_indices) < 0.01 * 100 * 2000


def test_top_k_accumulates_across_tiles():
    values = np.random.default_rng(2).normal(size=(7000, 16))
    vectors = Vectors.of(np.arange(7000), values)
    top_k = TopKNeighbors(vectors[:600], 3)
    top_k.offer(vectors[:5000])
    top_k.offer(vectors[5000:])
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    cosines = unit_vectors[:600] @ unit_vectors.T
    np.fill_diagonal(cosines, -2)
    expected = [
        (q, c, cosines[q, c]) for q in range(600) for c in np.argsort(-cosines[q])[:3]
    ]
    assert_same_rows(
        collect_tuples(top_k.pairs()), [(q, int(c), float(s)) for q, c, s in expected]
    )
