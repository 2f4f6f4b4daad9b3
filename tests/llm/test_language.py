"""Test language ID likelihoods against exhaustive enumeration and check held-out accuracy."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyfit.llm.corpus import read_corpus
from tallyfit.llm.language import LanguageModel
from tallyfit.llm.lattice import Lattice, Vocabulary
from tallyfit.llm.long_lattice import LongLattice
from tallyfit.llm.queries import language_id
from tallyfit.sources.tables import literal_table
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, add_conflicting_columns

PIECES = [b"ab", b"ba", b"aba", b"abab", b"bbb", b" a", b" ab"]
PIECE_IDS = {
    piece: n for n, piece in enumerate([bytes([byte]) for byte in range(256)] + PIECES)
}
WORDS = [b"abababbbba", b" ababa", b"bbbb", b"abab", b"bb", b"c"]
PIECE_PROBABILITIES = np.random.default_rng(0).uniform(0.01, 0.3, (len(PIECE_IDS), 2))
LABELLED_SCHEMA = "text string, lang string"


def enumerate_segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in PIECE_IDS:
            yield from (
                [PIECE_IDS[word[:end]], *rest]
                for rest in enumerate_segmentations(word[end:])
            )


def compute_likelihood(word):
    return sum(
        PIECE_PROBABILITIES[pieces].prod(axis=0)
        for pieces in enumerate_segmentations(word)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("abab aba ab", "aa"),
        ("xyz zy Zyx", "zz"),
        ("xyz", None),
        (None, "no"),
        (" ", "no"),
    ]
    labelled_df = add_conflicting_columns(
        literal_table(spark, rows * 2, LABELLED_SCHEMA)
    )
    return LanguageModel.fit(labelled_df, Vocabulary.of(PIECES))


def test_forward_algorithm_sums_over_all_segmentations():
    lattice = Lattice(pa.array(WORDS), Vocabulary.of(PIECES))
    likelihoods = lattice.likelihoods(lambda _, pieces: PIECE_PROBABILITIES[pieces], 2)
    assert np.allclose(
        likelihoods, [compute_likelihood(word) for word in WORDS], rtol=1e-12, atol=0
    )


@pytest.mark.parametrize("kind", [Lattice, LongLattice])
def test_expected_counts_are_weighted_by_segmentation_probability(monkeypatch, kind):
    monkeypatch.setattr("tallyfit.llm.long_lattice._STRETCH_BYTES", 3)
    expected, actual = Counter(), Counter()
    for row, word in enumerate(WORDS):
        for pieces in enumerate_segmentations(word):
            for piece in pieces:
                expected[row, piece] += (
                    PIECE_PROBABILITIES[pieces, 0].prod() / compute_likelihood(word)[0]
                )
    lattice = kind(pa.array(WORDS), Vocabulary.of(PIECES))
    for arcs in lattice.expected_uses(
        lambda _, pieces: PIECE_PROBABILITIES[pieces, :1]
    ):
        for row, piece, posterior in zip(*arcs, strict=True):
            actual[row, piece] += posterior
    assert actual == pytest.approx(expected)


def test_scores_full_text_even_without_whitespace():
    scorer = LanguageModel(Vocabulary.of(PIECES), ("aa", "zz"), PIECE_PROBABILITIES)
    scores, _ = scorer.log_likelihoods(pa.array(["c" * 5000, None, "ABab\n bb"]))
    space_log_prob, letter_log_prob = np.log(PIECE_PROBABILITIES[[ord(" "), ord("c")]])
    expected = [
        space_log_prob + 5000 * letter_log_prob,
        [0, 0],
        np.log(compute_likelihood(b" abab") * compute_likelihood(b" bb")),
    ]
    assert np.allclose(scores, expected)


def test_long_words_include_segmentations_across_chunk_boundaries():
    def compute_log_likelihood(word):
        log_alpha = [np.zeros(2)]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(end - 4, 0), end)
                if word[start:end] in PIECE_IDS
            ]
            path_log_probs = [
                log_alpha[start]
                + np.log(PIECE_PROBABILITIES[PIECE_IDS[word[start:end]]])
                for start in starts
            ]
            log_alpha.append(np.logaddexp.reduce(path_log_probs))
        return log_alpha[-1]

    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab", k=n)) for n in (35, 36, 37, 511, 512, 1500, 100_000)
    ]
    scorer = LanguageModel(Vocabulary.of(PIECES), ("aa", "zz"), PIECE_PROBABILITIES)
    scores, word_counts = scorer.log_likelihoods(pa.array(texts))
    assert np.allclose(
        scores,
        [compute_log_likelihood(f" {text}".encode()) for text in texts],
        rtol=1e-7,
        atol=0,
    )
    assert word_counts.tolist() == [1] * len(texts)


def test_assigns_language_only_to_texts_containing_letters(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ABA"), (50, "zyx"), (50, "zyx")]
    docs_df = documents(spark, rows)
    predictions = model.predict(docs_df).collect()
    assert model.languages == ("aa", "zz")
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert {r.text: r.lang_pred for r in predictions}.items() >= {
        ("ABA", "aa"),
        ("zyx", "zz"),
    }
    identified_df = model.keep_identified(docs_df, min_score=0.9)
    assert identified_df.schema == docs_df.schema
    assert identified_df.count() == sum(row.score >= 0.9 for row in predictions)


def test_filters_out_unknown_language(spark, model):
    docs_df = documents(
        spark, [(1, "aba abab " * 50), (2, "совсем другой язык " * 50), (3, "xyz")]
    )
    assert sorted(row.doc_id for row in model.keep_identified(docs_df).collect()) == [
        1,
        3,
    ]


def test_ties_resolve_to_first_language(spark):
    labelled_df = literal_table(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    prediction = (
        LanguageModel.fit(labelled_df, Vocabulary.of([]), iterations=1)
        .predict(labelled_df)
        .first()
    )
    assert prediction.lang_pred == "a" and prediction.score == pytest.approx(0.5)


def test_handles_empty_training_and_prediction_inputs(spark, model):
    empty_model = LanguageModel.fit(
        literal_table(spark, [], LABELLED_SCHEMA), Vocabulary.of(PIECES)
    )
    docs_df = documents(spark, [(1, "text"), (2, "42")])
    assert {
        (row.lang_pred, row.score) for row in empty_model.predict(docs_df).collect()
    } == {("und", 0)}
    assert [row.doc_id for row in empty_model.keep_identified(docs_df).collect()] == [1]
    assert model.predict(documents(spark, [])).collect() == []


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    predictions_df = language_id(spark, medium_dir).join(
        read_corpus(spark, medium_dir), "doc_id"
    )
    held_out_df = predictions_df.filter("held_out AND lang_pred <> 'und'")
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert count > 200 and accuracy > 0.98


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    rows = table.to_pylist()
    held_out = {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in rows
    }
    relabelled = [
        row | {"lang": "xx"} if held_out[row["doc_id"]] else row for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled, table.schema), tmp_path / "documents.parquet"
    )
    predictions = language_id(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in predictions} == held_out
    assert_same_rows(predictions, language_id(spark, small_dir), tolerance=1e-5)
