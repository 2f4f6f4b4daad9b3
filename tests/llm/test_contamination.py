"""Test containment search against a brute-force comparison of all document-item pairs."""

import random
from string import punctuation

import pyarrow as pa
import pytest

from tallyfit.llm.contamination import ContainmentSearch
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    to_ascii_lowercase,
    generate_words,
    words_of,
)

ITEM_SCHEMA = "item_id bigint, text string"


def shingles(text, widths=None):
    words = words_of(
        to_ascii_lowercase(text).translate(dict.fromkeys(map(ord, punctuation), " "))
    )
    widths = widths or [min(len(words), 5) or 1]
    return {tuple(words[i : i + n]) for n in widths for i in range(len(words) - n + 1)}


@pytest.mark.parametrize(("threshold", "index_bytes"), [(0.8, 2**24), (0.3, 3000)])
def test_finds_all_leaks_regardless_of_position(spark, threshold, index_bytes):
    rng = random.Random(7)
    items = [
        generate_words(f"item {size}", size)
        for size in (3, 5, 6, 9, 14, 20, 21, 40, 90, 400)
    ]
    texts = []
    for n in range(120):
        item = apply_random_edits(items[n % len(items)], n, rng.randint(0, 2))
        split_at = rng.randrange(len(item))
        gap = generate_words(f"gap {n}", rng.choice([0, 500]))
        texts.append(
            generate_words(n, rng.choice([0, 3000]))
            + item[: split_at + 4]
            + gap
            + item[split_at:]
        )
    rows = list(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS]))
    items = list(enumerate([*map(", ".join, items), None, "", "Again " * 9]))
    shingles_by_item = {
        item_id: shingles(item) for item_id, item in items if shingles(item)
    }
    containment_scores = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingles(text, [3, 5])) for doc_id, text in rows
        )
        for item_id, item_shingles in shingles_by_item.items()
    ]
    search = ContainmentSearch(threshold=threshold, index_bytes=index_bytes)
    leaks_df = search.leaks(
        documents(spark, rows), literal_table(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(
        leaks_df, [row for row in containment_scores if row[2] >= threshold]
    )


def test_shared_prefix_does_not_make_every_item_a_candidate():
    prefix = generate_words("stem", 10)
    items = [" ".join(prefix + generate_words(n, 4 + n % 20)) for n in range(8000)]
    [index] = ContainmentSearch()._indexes(
        pa.table({"item_id": range(8000), "text": items})
    )
    clean_texts = [
        " ".join(generate_words(f"clean {n}", 300) + prefix) for n in range(40)
    ]
    assert len(index.candidates(pa.array(clean_texts))) < 0.001 * 40 * 8000
    # Each text omits as many of its item's rarest shingles as the threshold allows.
    borderline_texts = [item.rsplit(" ", len(shingles(item)) // 5)[0] for item in items]
    assert index.candidates(pa.array(borderline_texts)) >= {(n, n) for n in range(8000)}


@pytest.mark.parametrize("index_bytes", [2**24, 1], ids=["broadcast", "joined"])
def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark, index_bytes):
    search = ContainmentSearch(index_bytes=index_bytes)
    item = "what is the sum of two and two"
    leak = f"Quiz: {item.upper()}?"
    docs_df = documents(
        spark, [(1, leak), (1, leak), (1, "clean"), (None, leak), (None, None)]
    )
    benchmark_df = literal_table(
        spark, [(5, item), (5, item), (None, item), (6, "?\v")], ITEM_SCHEMA
    )
    marked_df = search.mark(docs_df, benchmark_df)
    expected = [(leak, True, 2, 1.0)] * 3 + [
        ("clean", False, 0, 0.0),
        (None, False, 0, 0.0),
    ]
    assert_same_rows(
        marked_df.select("text", "contaminated", "n_items", "containment"), expected
    )
    clean_df = search.keep_clean(docs_df, benchmark_df)
    assert_same_rows(clean_df, docs_df.filter(~docs_df.text.eqNullSafe(leak)))


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "a b c d e")]),
        ([(1, "a b c d e")], []),
        ([(1, "a")], [(1, "a b c d e")]),
    ],
)
def test_handles_empty_inputs_and_no_matches(spark, rows, items):
    benchmark_df = literal_table(spark, items, ITEM_SCHEMA)
    assert ContainmentSearch().keep_clean(
        documents(spark, rows), benchmark_df
    ).count() == len(rows)
    marked_df = ContainmentSearch().mark(documents(spark, rows), benchmark_df)
    assert [row.contaminated for row in marked_df.collect()] == [False] * len(rows)
