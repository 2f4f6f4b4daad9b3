"""Test key and word index lookups against set membership."""

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm.indexes import KeyIndex, WordIndex
from tallyfit.llm.texts import Words
from tests.llm.samples import COLLIDING_WORDS, generate_words

COLLIDING_KEYS = [f"{word} ".encode() for word in COLLIDING_WORDS]
# Synthetic words; the first three also have colliding hashes.
WORDS = [b"\0", b"\0\0", b"", b"x" * 500, b"x" * 501, *COLLIDING_KEYS]
WORDS += [word.encode() for word in generate_words(0, 300)]


def assert_lookup_matches(positions, lookup_keys, indexed_keys):
    key_set = set(indexed_keys)
    assert [None if pos == -1 else indexed_keys[pos] for pos in positions] == [
        key if key in key_set else None for key in lookup_keys
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_key_index_finds_only_indexed_keys(count):
    random_keys = (
        np.random.default_rng(count).integers(-(2**63), 2**63, 2 * count).tolist()
    )
    lookup_keys = [-1, 0, 2**63 - 1, -(2**63), *random_keys]
    indexed_keys = lookup_keys[:count] * 2
    assert_lookup_matches(
        KeyIndex(np.array(indexed_keys, np.int64)).find(np.array(lookup_keys)),
        lookup_keys,
        indexed_keys,
    )


def test_key_index_handles_collisions_in_last_slot(monkeypatch):
    monkeypatch.setattr("tallyfit.llm.indexes._MULTIPLIER", 2**64 - 1)
    indexed_keys = np.arange(1, 60)
    lookup_keys = np.arange(-5, 70)
    assert_lookup_matches(
        KeyIndex(indexed_keys).find(lookup_keys), lookup_keys, indexed_keys
    )


@pytest.mark.parametrize(
    "held", [[], [b""], COLLIDING_KEYS[:1], WORDS[::2], WORDS, WORDS * 2]
)
def test_word_index_resolves_hash_collisions_by_comparing_bytes(held):
    assert len(set(Words.of(pa.array(COLLIDING_WORDS)).hashes())) == 1
    index = WordIndex(pa.array(held, pa.binary()))
    for lookup_keys in ([], [b""], [*WORDS, b"absent", b""]):
        assert_lookup_matches(
            index.find(pa.array(lookup_keys, pa.binary())), lookup_keys, held
        )
