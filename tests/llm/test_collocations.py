"""Test phrase counts and collocations against a brute-force, in-memory reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfit.llm.arrays import lengths_to_offsets
from tallyfit.llm.collocations import mine_collocations, score_phrases
from tallyfit.llm.double_array import DEAD_STATE, ROOT_STATE, DoubleArrayTrie
from tallyfit.llm.phrases import PhraseCounter
from tallyfit.sources.scratch import measure
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    to_ascii_lowercase,
    add_conflicting_columns,
    words_of,
)

RANKED_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "uses",
    "left_uses",
    "right_uses",
    "lang_words",
    "score",
)


def brute_force_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for words in map(
            words_of, re.split(r"[.,;:!?\x0A-\x0D]", to_ascii_lowercase(text))
        ):
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang, tuple(words[start:end])] += 1
    return counts


def brute_force_ranking(rows, counter, top_k):
    counts = brute_force_ngram_counts(rows, counter.max_words)
    frequent = {
        key: n
        for key, n in counts.items()
        if n >= counter.min_count and len(key[1]) > 1
    }
    max_enclosing_count = Counter()
    for (lang, words), n in frequent.items():
        for width in range(2, len(words)):
            for subphrase in (
                (lang, words[i : i + width]) for i in range(len(words) - width + 1)
            ):
                max_enclosing_count[subphrase] = max(max_enclosing_count[subphrase], n)
    entries_by_lang = {}
    for (lang, words), n in frequent.items():
        if 2 * max_enclosing_count[lang, words] < n:
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            scores = [10**6 * n * n // (left * right) for left, right in split_counts]
            entry = (
                -min(scores),
                -n,
                " ".join(words).encode(),
                *split_counts[scores.index(min(scores))],
            )
            entries_by_lang.setdefault(lang, []).append(entry)
    return [
        (lang, rank, phrase.decode(), -n, left, right, counts[lang, ()], -score)
        for lang, entries in entries_by_lang.items()
        for rank, (score, n, phrase, left, right) in enumerate(
            sorted(entries)[:top_k], start=1
        )
    ]


def table(spark, rows):
    texts = add_conflicting_columns(
        literal_table(spark, rows, "lang string, text string")
    )
    return texts.selectExpr("*", "0 AS phrase", "0 AS uses", "0 AS hash").repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    words = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "🙂",
        "ﬀ",
        "en",
        "new york",
        "a b c d",
        *"stuvwxyz",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r", "\v", "?!", " "]

    def generate_text():
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 80))
        )

    random_rows = [
        (rng.choice(["en", "en", "fr", None, "und", ""]), generate_text())
        for _ in range(300)
    ]
    word_a, word_b = COLLIDING_WORDS
    collision_rows = [("en", f"{word_a} {word_b}")] * 5 + [
        ("en", f"{word_b} {word_a}")
    ] * 3
    return [
        *random_rows,
        *random_rows[:20],
        *collision_rows,
        *(("en", text) for text in EDGE_CASE_TEXTS),
        ("rare", "a b"),
    ]


@pytest.mark.parametrize(
    "counter",
    [
        PhraseCounter(3, 4),
        PhraseCounter(4, 4, shard_bytes=20_000),
        PhraseCounter(3, 4, 1, 0),
    ],
    ids=["one trie", "several shards", "tries per task"],
)
def test_counts_are_exact(spark, rows, counter):
    counts = brute_force_ngram_counts(rows, counter.max_words).items()
    expected = [
        (lang, " ".join(w), len(w), n)
        for (lang, w), n in counts
        if n >= counter.min_count
    ]
    assert_same_rows(counter.count(table(spark, rows)).frame, expected)


@pytest.mark.parametrize(("max_words", "broadcast_bytes"), [(3, None), (4, 0)])
def test_ranking_equals_brute_force(
    spark, rows, set_limits, max_words, broadcast_bytes
):
    set_limits(broadcast_bytes=broadcast_bytes)
    counter = PhraseCounter(max_words, min_count=3)
    collocations = mine_collocations(table(spark, rows), 150, counter)
    assert_same_rows(
        collocations.select(*RANKED_COLUMNS), brute_force_ranking(rows, counter, 150)
    )


def test_counts_multi_megabyte_text_without_truncation(spark):
    rows = [("en", "to and fro " * 500_000), ("fr", "va et vient. " * 500_000)]
    counts_df = PhraseCounter().count(table(spark, rows)).frame
    counts = {(row.lang, row.phrase): row.uses for row in counts_df.collect()}
    assert counts["en", "fro to and"] == 499_999
    assert counts["fr", "va et vient"] == 500_000
    assert counts["en", ""] == counts["fr", ""] == 1_500_000
    assert len(counts) == 10 + 7


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "too few words")]])
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    assert mine_collocations(table(spark, rows)).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    frequency = 3 * 10**14
    counts = [
        ("", 0, 10**16),
        ("a", 1, frequency),
        ("b", 1, frequency + 1),
        ("a b", 2, frequency),
    ]
    counts = literal_table(spark, counts, "phrase string, n_words int, uses bigint")
    [row] = score_phrases(measure(counts.selectExpr("'en' AS lang", "*"))).collect()
    assert row.score == 999_999


@given(
    st.sets(
        st.lists(st.sampled_from([0, 1, 15, 16, 300, 70_000]), max_size=4).map(tuple)
    )
)
def test_trie_accepts_only_its_keys(keys):
    def traverse(key):
        states = np.array([ROOT_STATE])
        for symbol in key:
            states = trie.advance(states, np.array([symbol]))
        return states[0]

    keys = list(keys)
    symbols = np.array([symbol for key in keys for symbol in key], np.int32)
    trie = DoubleArrayTrie.of(
        symbols, lengths_to_offsets(np.array(list(map(len, keys)), np.int64))
    )
    assert list(map(traverse, keys)) == trie.accepting.tolist()
    assert len(set(trie.accepting) - {DEAD_STATE}) == len(keys)
    prefixes = {key[:end] for key in keys for end in range(len(key) + 1)}
    extended_prefixes = {
        (*key, symbol) for key in prefixes for symbol in (-1, 0, 2, 16, 256, 2**20)
    }
    assert all(
        traverse(absent_key) == DEAD_STATE
        for absent_key in extended_prefixes - prefixes
    )
