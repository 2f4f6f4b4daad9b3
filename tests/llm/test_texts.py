"""Property-based tests for vectorised splitting and tokenization against per-text references."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfit.llm.corpus import resolve_tokenizer_path
from tallyfit.llm.texts import LOWERCASE_TABLE, Words, slice_batches
from tallyfit.llm.tokens import TextEncoder
from tests.llm.samples import EDGE_CASE_TEXTS, to_ascii_lowercase, words_of

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\0",
    "'s",
    "'",
    ".",
]
TEXT_FRAGMENTS += [
    "a",
    "Ab",
    "é",
    "я",
    "語",
    "🙂",
    "7",
    "abcdefgh",
    "q" * 33,
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_and_hashed_by_content(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], LOWERCASE_TABLE)
    decoded = [word[:-1].decode() for word in words.strings().tolist()]
    words_by_text = [decoded[start:end] for start, end in pairwise(words.offsets)]
    assert words_by_text == [words_of(to_ascii_lowercase(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(decoded))
        == len(set(hashes))
        == len(set(zip(decoded, hashes, strict=True)))
    )


def test_slice_batches_yields_each_row_once():
    batches = list(slice_batches([pa.record_batch({"text": EDGE_CASE_TEXTS})], 20))
    assert len(batches) > 2
    assert [
        text for batch in batches for text in batch["text"].tolist()
    ] == EDGE_CASE_TEXTS


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    path = resolve_tokenizer_path(name)
    encoder = TextEncoder.load(path)
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = True

    @given(TEXTS)
    @settings(deadline=None, max_examples=300)
    def check_token_ids(texts):
        encoded = encoder.encode(
            [pa.array(batch, pa.string()) for batch in (texts[:2], texts[2:])]
        )
        actual = [
            ids[start:end].tolist()
            for ids, offsets in encoded
            for start, end in pairwise(offsets)
        ]
        assert actual == [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    check_token_ids()
