"""Test exact deduplication against a reference that groups by full text."""

import pytest

from tallyfit.llm import exact_duplicates
from tallyfit.llm.exact_duplicates import (
    BASE,
    MODULUS,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tallyfit.session import shuffle_partitions
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force(rows):
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max((i for i in ids if i is not None), default=None)
        yield doc_id, keep_id, len(ids), doc_id == keep_id


@pytest.mark.parametrize("chunk_bytes", [3, 1000])
def test_chunk_hashes_combine_to_full_text_hash(spark, chunk_bytes):
    texts = ["", "abc", "naïve 🙂 " * 9]
    fingerprints_df = compute_fingerprints(
        documents(spark, enumerate(texts)), chunk_bytes
    )
    expected = [
        (n, len(data), sum(byte * BASE**i for i, byte in enumerate(data)) % MODULUS)
        for n, data in enumerate(map(str.encode, texts))
    ]
    assert_same_rows(
        fingerprints_df.select("doc_id", "length", "fingerprint"), expected
    )


def test_deduplicates_edge_cases_and_skewed_data(spark, set_limits):
    set_limits(broadcast_bytes=0)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[3:], "x" * 69_999 + "y", *["hot"] * 200]
        )
    )
    rows += [
        (None, "one"),
        (None, "nameless"),
        (900, "twice"),
        (900, "twice"),
        (900, "other"),
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(
        mark_exact_duplicates(docs_df).select(RESULT_COLUMNS), brute_force(rows)
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {
        row for row, result in zip(rows, brute_force(rows), strict=True) if result[-1]
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_resolves_fingerprint_collisions(spark):
    rows = list(
        enumerate(["aaaa", "aaad", "daaa", "aaaa", "aaab", "aaad", "daaa", "aaaa"])
    )
    docs_df = documents(spark, rows)
    assert (
        compute_fingerprints(docs_df, 2, 3).select("fingerprint").distinct().count()
        <= 2
    )
    assert_same_rows(
        mark_exact_duplicates(docs_df, 2, 3).select(RESULT_COLUMNS), brute_force(rows)
    )


def test_large_group_is_fully_compared_with_bounded_parallelism(spark, monkeypatch):
    lane_counts = []
    original_unequal = exact_duplicates._unequal

    def spy_unequal(candidates_df, chunk_bytes):
        lane_counts.extend(candidates_df.selectExpr("coalesce(max(lanes), 0)").first())
        return original_unequal(candidates_df, chunk_bytes)

    monkeypatch.setattr(exact_duplicates, "_unequal", spy_unequal)
    monkeypatch.setattr(exact_duplicates, "_LANE_DOCUMENTS", 1)
    rows = list(enumerate(["aaad", *["aaaa"] * 300]))
    marked_df = mark_exact_duplicates(documents(spark, rows), 2, 3)
    assert_same_rows(marked_df.select(RESULT_COLUMNS), brute_force(rows))
    assert max(lane_counts) == 4 * shuffle_partitions(spark)


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
