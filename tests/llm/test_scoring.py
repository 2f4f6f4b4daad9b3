"""Test the unigram and PPM models against symbol-by-symbol reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyfit.llm.corpus import read_corpus
from tallyfit.llm.ppm import PpmModel
from tallyfit.llm.queries import lm_scoring
from tallyfit.llm.scoring import score_documents
from tallyfit.llm.unigram import UnigramModel
from tests.compare import assert_same_rows
from tests.llm.samples import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    to_ascii_lowercase,
    generate_words,
    words_of,
)

TRAINING_TEXTS = [" ".join(generate_words(n, 40)) for n in range(12)] + [
    "The cat, the hat",
    "one",
    None,
]
TRAINING_TEXTS.append(COLLIDING_WORDS[0])


class ReferencePpmScorer:
    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.successors[context[start:]][symbol] += 1

    def events(self, text):
        data = b"\xff" * self.order + to_ascii_lowercase(text).encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.successors.get(context[start:]):
                total = sum(
                    n for successor, n in counts.items() if successor not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def scores(self, text):
        event_counts = Counter(self.events(text))
        log_prob = sum(
            n * math.log10(self.probability(*event))
            for event, n in event_counts.items()
        )
        return log_prob, -log_prob * math.log2(10) / event_counts.total()


def tokenize(text):
    return [*words_of(to_ascii_lowercase(text)), None]


def compute_unigram_scores(counts, text):
    tokens = tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def test_ppm_probabilities_sum_to_one_with_exclusion():
    reference = ReferencePpmScorer(TRAINING_TEXTS, 3)
    for context in (b"the", b"\xff\xff\xff", b"zhe", b"???"):
        assert sum(
            reference.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("training", "order"), [(TRAINING_TEXTS, 0), (TRAINING_TEXTS, 6), ([], 4)]
)
def test_edge_case_scores_match_reference(spark, monkeypatch, training, order):
    monkeypatch.setattr("tallyfit.llm.ppm._STEP_BYTES", 1001)
    training_df = documents(spark, enumerate(training))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TRAINING_TEXTS, "the Cat that"]),
        (None, "the"),
        (3, "one"),
    ]
    rows.append((99, COLLIDING_WORDS[1]))
    models = [UnigramModel.fit(training_df), PpmModel.fit(training_df, order)]
    counts = Counter(t for x in training for t in tokenize(x))
    reference = ReferencePpmScorer(training, order)
    expected = [
        (i, *compute_unigram_scores(counts, text), *reference.scores(text))
        for i, text in rows
    ]
    assert_same_rows(score_documents(documents(spark, rows), models, 9000), expected)
    assert score_documents(documents(spark, []), models).collect() == []


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs_df = documents(spark, [(7, "the same text")] * 3000)
    scored_df = score_documents(docs_df, [UnigramModel.fit(docs_df)], 9000)
    partition_counts = (
        scored_df.groupBy(spark_partition_id(), "n_known").count().collect()
    )
    assert sum(row["count"] for row in partition_counts if row.n_known == 4) == 3000
    assert max(row["count"] for row in partition_counts) < 400


def test_query_fits_only_on_training_fold(spark, small_dir):
    texts = dict(read_corpus(spark, small_dir).select("doc_id", "text").collect())
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    training = [text for i, text in texts.items() if not held_out[i]]
    counts = Counter(t for x in training for t in tokenize(x))
    reference = ReferencePpmScorer(training, 4)
    scored_rows = lm_scoring(spark, small_dir).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        text = texts[row.doc_id]
        assert (row.held_out, row.train_tokens) == (
            held_out[row.doc_id],
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            compute_unigram_scores(counts, text)
        )
        if row.held_out:
            assert (row.score, row.bits_per_byte) == pytest.approx(
                reference.scores(text)
            )
