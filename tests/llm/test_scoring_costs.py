"""Test that scoring tasks avoid redundant work across input slices and batches."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import scoring, unigram
from tallyfit.llm.ppm import PpmScorer
from tests.llm.samples import generate_words

count_nodes = partial(
    scoring._count, lambda texts: (n for n, _ in PpmScorer(4).events(texts))
)


def make_record_batch(seed):
    return pa.record_batch({"text": [" ".join(generate_words(seed, 50)), None]})


def batches_to_rows(batches):
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_word_index_is_built_once_per_block(monkeypatch):
    texts = [" ".join(generate_words(n, 500)) for n in range(100)]
    block = pa.table(
        {"block": np.zeros(100, np.int32), "doc_id": range(100), "text": texts}
    )
    scorers = [unigram.UnigramScorer(50_000, 40_000)]
    pool = pa.default_memory_pool()
    lookup_requests = scoring._build_lookup_requests(block, scorers)
    lookup_results = lookup_requests.append_column(
        "value", pa.array(np.arange(len(lookup_requests), dtype=float))
    )

    def score_with_slice_size(slice_bytes):
        monkeypatch.setattr(scoring, "_SLICE_BYTES", slice_bytes)
        bytes_before = pool.total_bytes_allocated()
        return (
            scoring._score(block, lookup_results, scorers),
            pool.total_bytes_allocated() - bytes_before,
        )

    (unsliced_scores, unsliced_bytes), (sliced_scores, sliced_bytes) = map(
        score_with_slice_size, (2**30, 1)
    )
    assert sliced_scores == unsliced_scores
    assert sliced_bytes < 2 * unsliced_bytes


@pytest.mark.parametrize("count", [count_nodes, unigram._count], ids=["nodes", "words"])
def test_counts_are_aggregated_across_small_batches(count):
    single_batch_counts = batches_to_rows(count([make_record_batch(0)]))
    assert sorted(batches_to_rows(count([make_record_batch(0)] * 20))) == sorted(
        (key, 20 * n) for key, n in single_batch_counts
    )
    assert batches_to_rows(count([])) == []


def test_partial_counts_are_flushed_at_key_limit(monkeypatch):
    batches = [make_record_batch(n) for n in range(20)]
    expected = dict(batches_to_rows(count_nodes(batches)))
    monkeypatch.setattr(scoring, "_TALLIED_KEYS", 1000)
    flushed_batches = list(count_nodes(batches))
    totals = Counter()
    for key, n in batches_to_rows(flushed_batches):
        totals[key] += n
    assert totals == expected
    assert max(map(len, flushed_batches)) < 1600 < len(expected)
