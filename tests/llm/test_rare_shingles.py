"""Test rare-shingle blocking of large candidate groups against an all-pairs comparison."""

import numpy as np
import pytest

from tallyfit.llm.minmax import MinMaxHasher
from tallyfit.llm.rare_shingles import by_rare_shingles
from tallyfit.sources.tables import literal_table
from tests.llm.samples import generate_templated_pages, generate_words


def compute_overlap_matrix(sets):
    column_indices = {member: n for n, member in enumerate(set().union(*sets))}
    incidence = np.zeros((len(sets), len(column_indices)), np.float32)
    for row, members in enumerate(sets):
        incidence[row, [column_indices[member] for member in members]] = 1
    return incidence @ incidence.T


def compute_adjacency_matrix(pages):
    overlap = compute_overlap_matrix(
        [set(zip(w, w[1:], w[2:], w[3:])) for w in map(str.split, pages)]
    )
    return np.triu(
        5 * overlap >= 4 * (np.add.outer(*[overlap.diagonal()] * 2) - overlap), 1
    )


def count_pair_cooccurrences(spark, pages, chunk_rows):
    """Return an upper-triangular matrix counting the groups shared by each pair of pages."""
    texts_df = literal_table(spark, enumerate(pages), "doc_id bigint, text string")
    texts_df = texts_df.selectExpr("doc_id", "0L AS tag", "text")
    members_df = texts_df.selectExpr(
        "doc_id", "tag", "doc_id component_id", f"1D / {chunk_rows} load"
    )
    groups_by_doc = [set() for _ in pages]
    for row in by_rare_shingles(texts_df, MinMaxHasher(4), members_df).collect():
        groups_by_doc[row.doc_id].add(row.group)
    return np.triu(compute_overlap_matrix(groups_by_doc), 1)


def test_templated_pages_are_grouped_by_value_combinations(spark):
    pages = generate_templated_pages(1200, fields=8)
    adjacency = compute_adjacency_matrix(pages)
    cooccurrences = count_pair_cooccurrences(spark, pages, chunk_rows=4)
    assert adjacency.sum() > 1000
    assert cooccurrences[adjacency].all()
    # Blocking on single values would need about as many comparisons as checking all pairs.
    assert cooccurrences.sum() < 0.2 * len(pages) ** 2 / 2


@pytest.mark.parametrize("broadcast", [None, 0])
def test_finds_all_matches_with_varying_lengths_and_duplicates(
    spark, set_limits, broadcast
):
    set_limits(broadcast_bytes=broadcast)
    tokenized_pages = enumerate(map(str.split, generate_templated_pages(400, fields=5)))
    pages = [
        " ".join(words[n % 7 :] + generate_words(n, n % 3))
        for n, words in tokenized_pages
    ]
    pages += pages[:20]
    adjacency = compute_adjacency_matrix(pages)
    assert adjacency.sum() > 100
    assert count_pair_cooccurrences(spark, pages, chunk_rows=8)[adjacency].all()
