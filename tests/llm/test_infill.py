"""Test fill-in-the-middle against a string-slicing reference and verify the round trip."""

import hashlib
import re

import pytest

from tallyfit.llm.infill import FillInMiddle, Sentinels
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
)

COLUMNS = ("doc_id", "text", "form", "n_units", "prefix_chars", "middle_chars")
SENTINEL_EDGE_CASES = [
    "a <P> b",
    "<M>",
    "x < P> <S <",
    "> <",
    " lead and trail \n",
    "é 🙂 é 🙂 é",
]


def compute_expected_infill(fim, doc_id, text):
    text = text or ""
    pattern = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
    units = re.findall(pattern, text) if fim.unit == "token" else text
    digest = hashlib.sha256(f"{fim.seed}:{doc_id}".encode()).hexdigest()
    split_draw_a, split_draw_b, sample_draw, order_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    has_sentinel = any(sentinel in text for sentinel in fim.sentinels)
    if doc_id is None or not text or has_sentinel or sample_draw % 100 >= fim.percent:
        return doc_id, text, "plain", len(units), None, None
    start, end = sorted(
        draw % (len(units) + 1) for draw in (split_draw_a, split_draw_b)
    )
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    prefix, middle, suffix = map("".join, zip(fim.sentinels, parts, strict=True))
    is_spm = order_draw % 100 < fim.spm_percent
    output = (suffix + prefix if is_spm else prefix + suffix) + middle
    return (
        doc_id,
        output,
        "spm" if is_spm else "psm",
        len(units),
        len(parts[0]),
        len(parts[1]),
    )


def check(spark, fim, rows):
    transformed_df = fim.transform(documents(spark, rows))
    assert_same_rows(
        transformed_df.select(*COLUMNS),
        [compute_expected_infill(fim, *row) for row in rows],
    )
    restored_df = fim.restore(transformed_df.select("doc_id", "text", "form")).drop(
        "form"
    )
    assert_same_rows(restored_df, [(doc_id, text or "") for doc_id, text in rows])


@pytest.mark.parametrize(
    "settings",
    [
        FillInMiddle(),
        FillInMiddle(percent=100, spm_percent=50, seed=1),
        FillInMiddle(100, 50, "character", Sentinels("⟦before⟧", "⟦gap⟧", "⟦after⟧")),
    ],
    ids=["default", "always", "by characters"],
)
def test_transform_matches_reference_and_round_trips(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        *SENTINEL_EDGE_CASES,
        *(" ".join(generate_words(n, n)) for n in range(30)),
    ]
    rows = list(enumerate(texts * 6, start=-20))
    check(
        spark,
        settings,
        [*rows, *rows[:40], (None, "no id at all"), (2**63 - 1, "a b c")],
    )


def test_transforms_multi_megabyte_texts_without_truncation(spark):
    long_text = " ".join(generate_words("long", 1000)) * 400
    check(
        spark,
        FillInMiddle(100, 50),
        [(1, "short one"), (2, long_text), (3, long_text), (4, "last")],
    )


def test_restore_returns_null_for_malformed_rows(spark):
    # These outputs are intentionally malformed.
    malformed_rows = [
        ("<P>a<S>b", "psm"),
        ("<P>a<S>b<M>c", "spm"),
        ("x<P><S><M>", "psm"),
        (None, "spm"),
    ]
    rows = [
        *malformed_rows,
        ("a", None),
        ("<S><P><M>", "other"),
        ("<S>c<P>a<M>b", "spm"),
        (None, "plain"),
    ]
    restored_df = FillInMiddle().restore(
        literal_table(spark, rows, "text string, form string")
    )
    assert [row.text for row in restored_df.coalesce(1).collect()] == [None] * 6 + [
        "abc",
        "",
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    fim = FillInMiddle()
    docs_df = documents(spark, [(1, "a b")]).selectExpr(
        "*", "1 AS form", "2 AS draws", "3 AS moved"
    )
    [row] = fim.restore(fim.transform(docs_df)).collect()
    assert [row[name] for name in (*CONFLICTING_COLUMNS, "draws", "moved", "text")] == [
        *CONFLICTING_COLUMNS,
        2,
        3,
        "a b",
    ]
    assert fim.restore(fim.transform(documents(spark, []))).collect() == []


@pytest.mark.parametrize(
    "marks", [("aa", "b", "c"), ("ab", "bc", "d"), ("<", "<x>", "y"), ("",)]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="Sentinels"):
        FillInMiddle(sentinels=Sentinels(*marks))
