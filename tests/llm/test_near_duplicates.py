"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyfit.llm import linking
from tallyfit.llm.components import EDGE_SCHEMA, connected_components
from tallyfit.llm.corpus import ROW_KEY
from tallyfit.llm.minmax import MinMaxHasher
from tallyfit.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    to_ascii_lowercase,
    generate_words,
    words_of,
)


def brute_force_components(ids, edges):
    components = {i: {i} for i in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {i: min(component) for i, component in components.items()}


def brute_force(rows, width):
    def extract_shingles(text):
        words = words_of(to_ascii_lowercase(text))
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        >= Fraction(4, 5)
    ]
    roots = brute_force_components(shingles, edges)
    return [(i, len(shingles[i]), roots[i], roots[i] == i) for i in shingles]


def make_borderline_rows():
    """Build near-threshold variants, a transitive chain, exact copies and a pair at Jaccard 0.8."""
    original = generate_words("original", 100)
    chain_words = generate_words("chain", 260)
    threshold_words = generate_words("tie", 23)
    texts = [apply_random_edits(original, n, n % 5) for n in range(90)]
    texts += [chain_words[start : start + 100] for start in range(0, 160, 8)]
    texts += [
        threshold_words,
        threshold_words[:19],
        *(generate_words(n, 30) for n in range(20)),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]
    return list(
        zip(random.Random(2).sample(range(-500, 500), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize(
    ("width", "chunk_rows", "broadcast"), [(5, 256, None), (4, 6, 0)]
)
def test_groups_match_brute_force_regardless_of_chunk_size(
    spark, set_limits, width, chunk_rows, broadcast
):
    set_limits(broadcast_bytes=broadcast)
    rows = make_borderline_rows()
    groups_df = near_duplicate_groups(
        documents(spark, rows), MinMaxHasher(width), chunk_rows
    )
    assert_same_rows(groups_df, brute_force(rows, width))


def test_hash_collisions_do_not_cause_false_matches(spark):
    class CollidingHasher(MinMaxHasher):
        def _hashed_sets(self, texts):
            return [
                np.unique(hashes % 16 + 1)
                for hashes in MinMaxHasher._hashed_sets(self, texts)
            ]

    colliding_rows = [
        *enumerate(COLLIDING_WORDS, start=1000),
        (1002, " a b c ".join(COLLIDING_WORDS)),
    ]
    colliding_rows.append((1003, f" {COLLIDING_WORDS[0].upper()}\n"))
    groups_df = near_duplicate_groups(documents(spark, colliding_rows), MinMaxHasher(1))
    assert_same_rows(groups_df, brute_force(colliding_rows, 1))
    rows = make_borderline_rows()
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), CollidingHasher()),
        brute_force(rows, 5),
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    template = generate_words("template", 100)
    texts = [template + generate_words(n, 4 + n % 60) for n in range(480)]
    rows = list(enumerate(map(" ".join, texts + [text[1:] for text in texts[::7]])))
    tile_row_counts = []
    original_straggler_tiles = linking._straggler_tiles

    def spy_straggler_tiles(members_df):
        tile_row_counts.append(original_straggler_tiles(members_df).count())
        return original_straggler_tiles(members_df)

    monkeypatch.setattr(linking, "_straggler_tiles", spy_straggler_tiles)
    groups_df = near_duplicate_groups(documents(spark, rows), chunk_rows=16)
    assert_same_rows(groups_df, brute_force(rows, 5))
    assert sum(tile_row_counts[-2:]) < len(rows)


def test_keeps_one_document_per_group_with_duplicate_and_null_ids(spark):
    words = generate_words(1, 200)
    text = " ".join(words)
    near_duplicate = " ".join(apply_random_edits(words, 1, 1))
    docs_df = documents(
        spark,
        [(7, text), (7, text), (3, near_duplicate), (None, text), (8, None), (9, None)],
    )
    expected = [(7, 3), (7, 3), (3, 3), (None, None), (8, 8), (9, 9)]
    assert_same_rows(
        near_duplicate_groups(docs_df).select("doc_id", "component_id"), expected
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df, docs_df.filter("NOT doc_id <=> 7"))


def test_rows_with_same_id_are_not_paired(spark, monkeypatch):
    words = generate_words(1, 200)
    original_link_groups = linking.link_groups
    rows = [
        (3, " ".join(apply_random_edits(words, 1, 1))),
        (9, " ".join(generate_words(2, 200)[1:])),
    ]
    rows += [(7, " ".join(words))] * 1000 + [
        (7, " ".join(generate_words(n, 200))) for n in range(2, 500)
    ]

    def spy_link_groups(members_df, payloads_df, *args):
        assert (
            members_df.join(payloads_df, list(ROW_KEY)).count()
            == members_df.count()
            <= 32 * 501
        )
        return original_link_groups(members_df, payloads_df, *args)

    monkeypatch.setattr("tallyfit.llm.near_duplicates.link_groups", spy_link_groups)
    groups_df = near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df, [(doc_id, 3) for doc_id, _ in rows])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hashes = np.random.default_rng(3).integers(0, 2**63, (400, 50))
    flattened_sets = np.hstack([hashes[:, :40], hashes[:, 10:]]).ravel()
    signatures = MinMaxHasher().signatures(
        flattened_sets, np.arange(0, len(flattened_sets) + 1, 40)
    )
    matches = signatures[0::2] == signatures[1::2]
    assert [matches[:, :64].mean(), matches[:, 64:].mean()] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert matches.mean(axis=1).var() < 0.6 * matches[:, :64].mean(axis=1).var()


def test_rejects_too_few_permutations_for_threshold():
    with pytest.raises(ValueError, match="permutations"):
        MinMaxHasher(threshold=0.1, n_permutations=8)


def test_connected_components_span_multiple_tasks(spark, set_limits):
    set_limits(task_rows=100)
    ids = random.Random(4).sample(range(1000), 400)
    edges = [*pairwise(ids[:150]), *((ids[150], leaf) for leaf in ids[150:300])]
    edges += zip(ids[300::2], ids[301::2], strict=True)
    components_df = connected_components(literal_table(spark, edges, EDGE_SCHEMA)).frame
    assert_same_rows(
        components_df,
        [
            (i, root)
            for i, root in brute_force_components(ids, edges).items()
            if i != root
        ],
    )
