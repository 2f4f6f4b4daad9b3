"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from tallyfit.llm.corpus import to_keyed_rows
from tallyfit.llm.substrings import PrefixLayout, remove_duplicate_substrings
from tallyfit.llm.suffix_tree import WindowShape, Windows
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    words_of,
)

COLUMNS = ["doc_id", "text", "n_words", "n_removed"]


def brute_force(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results.append((doc_id, deduped_text, len(words), len(removed)))
    return results


def make_skewed_rows():
    """Build a mix of exact duplicates, shared lines, near duplicates and two-word vocabularies."""
    rng = random.Random(1)
    line = generate_words("line", 12)
    original = generate_words("original", 70)
    texts = [original] * 60
    texts += [
        generate_words(n, 15) + line + generate_words(-n - 1, 15) for n in range(60)
    ]
    texts += [apply_random_edits(original, n, 2) for n in range(30)]
    texts += [rng.choices(["a", "b"], [9, 1], k=80) for _ in range(30)]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    return [
        (i, rng.choice([" ", "\n ", "\t"]).join(t))
        for i, t in zip(ids, texts, strict=True)
    ]


@pytest.mark.parametrize(
    ("window", "anchor_words", "group_windows"),
    [(20, 5, 750_000), (20, 5, 1500), (3, 1, 3000)],
)
def test_removes_later_duplicates_for_any_partitioning(
    spark, window, anchor_words, group_windows
):
    rows = make_skewed_rows() + list(enumerate(EDGE_CASE_TEXTS, start=1))
    result = remove_duplicate_substrings(
        documents(spark, rows), window, anchor_words, group_windows
    )
    assert_same_rows(result.select(COLUMNS), brute_force(rows, window))


def test_group_sizes_stay_below_target(spark):
    rows = make_skewed_rows() + [(1, "again " * 3000)]
    shape = WindowShape(20, 5)
    rows += [
        (2, " ".join([*generate_words("shared", 20), str(n)])) for n in range(1200)
    ]
    texts_df = to_keyed_rows(documents(spark, rows)).drop("row")
    [batch] = texts_df.toArrow().combine_chunks().to_batches()
    groups, terminated = PrefixLayout.fit(texts_df, shape, 1000).place(
        Windows(batch, shape)
    )
    assert max(Counter(groups.tolist()).values()) < 1000
    assert 0 < terminated.mean() < 1


def test_removed_ranges_are_maximal_and_null_or_duplicate_ids_are_preserved(spark):
    passage = generate_words("passage", 30)
    first = " ".join(passage)
    second = " ".join(["new", *passage, "words", *passage[:19]])
    rows = [(1, first), (1, first), (2, second), (2, second), (None, first)]
    result = remove_duplicate_substrings(documents(spark, rows)).select(
        "doc_id", "n_removed", "removed"
    )
    deduped_row = (2, 30, [{"start": 1, "end": 31}])
    assert_same_rows(
        result, [(1, 0, []), (1, 0, []), deduped_row, deduped_row, (None, 0, [])]
    )


@pytest.mark.parametrize("broadcast", [None, 0])
def test_removals_apply_per_text_when_ids_are_shared(spark, set_limits, broadcast):
    set_limits(broadcast_bytes=broadcast, task_rows=1000)
    copied, unique = (
        " ".join(generate_words(seed, 30)) for seed in ("copied", "fresh")
    )
    rows = [(1, copied), (2, unique), *[(2, copied), (None, copied)] * 150]
    expected = [(1, copied), (2, unique), *[(2, ""), (None, copied)] * 150]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
