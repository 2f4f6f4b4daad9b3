"""Test queries and stages on multi-megabyte texts with the relevant content at the end."""

import hashlib
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyfit.llm import queries
from tallyfit.llm.corpus import resolve_tokenizer_path
from tests.llm.samples import generate_words
from tests.llm.test_pipeline import ITEM, write_data_dir

WORDS = generate_words("long", 300_000)
BODY = " ".join(WORDS)
# Fake token used only for testing.
SECRET = "0123456789abcdef0"
TEXTS = {
    1: BODY,
    2: BODY,
    3: f"{BODY} token={SECRET}",
    4: " ".join(WORDS[::-1] + ITEM),
}
WORD_COUNTS = [len(text.split()) for text in TEXTS.values()]
CHECKSUMS = [zlib.crc32(text.encode()) for text in TEXTS.values()]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("long"), TEXTS.items())


def hash_expected_secret_spans():
    end = len(TEXTS[3])
    spans = f"assign:{len(BODY) + 1}:{end},hex:{end - len(SECRET)}:{end}"
    return [
        hashlib.sha256(doc_spans.encode()).hexdigest()
        for doc_spans in ("", "", spans, "")
    ]


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (queries.substring_dedup, "n_removed", [0, len(WORDS), len(WORDS), 0]),
        (queries.language_id, "lang_pred", ["aa"] * 4),
        (queries.lm_scoring, "n_tokens", [count + 1 for count in WORD_COUNTS]),
        (queries.near_dedup, "n_shingles", [count - 3 for count in WORD_COUNTS]),
        (queries.exact_dedup, "keep_id", [2, 2, 3, 4]),
        (queries.decontamination, "contaminated", [False, False, False, True]),
        (queries.secret_scan, "base_sha256", hash_expected_secret_spans()),
    ],
)
def test_query_processes_long_texts_without_truncation(
    spark, folder, query, column, expected
):
    assert len(BODY.encode()) > 2 * 2**20
    assert [row[column] for row in sorted(query(spark, folder).collect())] == expected


def test_pipeline_deduplicates_decontaminates_and_packs_long_texts(spark, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    token_count = len(tokenizer.encode(BODY, add_special_tokens=False)) + 1
    packed_lengths_df = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    )
    assert packed_lengths_df.collect() == [(2, token_count)]
