"""Score documents with count-based models that are too large to fit on one machine.

A model is a distributed key-value table. Documents are hash-partitioned into blocks, and each block
fetches only the model rows it needs by joining on its distinct keys. A key is requested at most
once per block, so the join has no hot keys, and the model is never broadcast or pruned.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyfit.llm.arrays import as_binary, runs, sums, tally
from tallyfit.llm.corpus import estimate_text_bytes
from tallyfit.llm.indexes import KeyIndex, WordIndex
from tallyfit.llm.namesakes import with_row_number_per_id
from tallyfit.llm.texts import encode_utf8, slice_batches, to_utf8_buffer

# Returns the model's value for each key, or NaN if the key is missing.
LookupFn = Callable[[np.ndarray | pa.Array], np.ndarray]
# Returns one key per event that a model counts in the given texts, in one or more arrays.
EventExtractor = Callable[[pa.Array], Iterable[np.ndarray]]

# Encode each supported key column as binary. Both key types share one join column because the
# join's sort is only fast when rows differ in the first eight bytes of its first column.
_KEY_TO_BINARY_EXPRS = {"key": "unhex(lpad(hex(key), 16, '0'))", "word": "word"}
_SLICE_BYTES = 2**21
# A task merges its partial counts and flushes them to Spark once this many keys are buffered.
_TALLIED_KEYS = 2**20


class Scorer(Protocol):
    """Executor-side scoring logic for a model. ``keyed_by`` is either "key" or "word"."""

    columns: str
    keyed_by: str

    def keys(self, texts: pa.Array) -> np.ndarray | pa.Array:
        """Return the keys that :meth:`score` may look up for these texts."""

    def score(self, texts: pa.Array, lookup: LookupFn) -> dict[str, np.ndarray]:
        """Compute the values of :attr:`columns` for each text."""


class Model(Protocol):
    """A table mapping a bigint ``key`` or binary ``word`` to a double ``value``, and its scorer."""

    table: DataFrame
    scorer: Scorer


def score_documents(
    documents: DataFrame, models: Sequence[Model], block_bytes: int = 2**25
) -> DataFrame:
    """Return ``doc_id`` and every model's score columns for each input row, shuffling texts once.

    Scores depend only on the row's full text. Null text is treated as empty. Duplicate rows and
    rows with duplicate or null ids are partitioned and scored like any other row. Texts are never
    truncated, and empty input produces an empty result.
    """
    scorers = [model.scorer for model in models]
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(estimate_text_bytes(documents) / block_bytes), parallelism)
    rows = with_row_number_per_id(
        documents.select(col("doc_id").cast("bigint"), "text")
    )
    block_id = pmod(xxhash64("doc_id", "serial"), lit(n_blocks)).cast("int")
    blocks = rows.select(block_id.alias("block"), "doc_id", "text").repartitionById(
        n_blocks, "block"
    )
    requests = blocks.groupBy("block").applyInArrow(
        lambda block: _build_lookup_requests(block, scorers),
        "asker int, model int, key binary",
    )
    model_tables = (
        model.table.selectExpr(
            f"{_KEY_TO_BINARY_EXPRS[model.scorer.keyed_by]} AS key",
            f"{model_id} AS model",
            "value",
        )
        for model_id, model in enumerate(models)
    )
    model_rows = requests.join(
        reduce(DataFrame.unionByName, model_tables), ["key", "model"]
    )
    return (
        blocks.groupBy("block")
        .cogroup(model_rows.repartitionById(n_blocks, "asker").groupBy("asker"))
        .applyInArrow(
            lambda block, rows: _score(block, rows, scorers),
            ", ".join(["doc_id bigint", *(scorer.columns for scorer in scorers)]),
        )
    )


def count_keys(documents: DataFrame, events: EventExtractor) -> DataFrame:
    """Return each ``key`` emitted by ``events`` with its count ``n`` across all texts."""
    partial_counts = documents.select("text").mapInArrow(
        partial(_count, events), "key bigint, n bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def _count(
    events: EventExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts, n_buffered = [], 0
    for batch in slice_batches(batches, _SLICE_BYTES):
        for keys, counts in map(tally, events(batch["text"])):
            partial_counts.append((keys, counts))
            n_buffered += len(keys)
            if n_buffered >= _TALLIED_KEYS:
                yield _merge_key_counts(partial_counts)
                partial_counts, n_buffered = [], 0
    if n_buffered:
        yield _merge_key_counts(partial_counts)


def _merge_key_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    offsets = runs(keys[order])
    return pa.record_batch(
        {"key": keys[order[offsets[:-1]]], "n": sums(counts[order], offsets)}
    )


def _build_lookup_requests(block: pa.Table, scorers: Sequence[Scorer]) -> pa.Table:
    batches = list(slice_batches(block.to_batches(), _SLICE_BYTES))
    requests = []
    for model_id, scorer in enumerate(scorers):
        keys = pa.chunked_array(
            [scorer.keys(batch["text"]) for batch in batches]
        ).unique()
        if scorer.keyed_by == "key":
            keys = as_binary(keys.to_numpy().astype(">i8"), np.arange(len(keys) + 1))
        constants = {"asker": block["block"][0], "model": np.int32(model_id)}
        columns = {
            name: pa.repeat(value, len(keys)) for name, value in constants.items()
        }
        requests.append(pa.table(columns | {"key": keys.cast(pa.binary())}))
    return pa.concat_tables(requests)


def _score(
    block: pa.Table, model_rows: pa.Table, scorers: Sequence[Scorer]
) -> pa.Table:
    columns = {"doc_id": block["doc_id"]}
    for model_id, scorer in enumerate(scorers):
        lookup = _build_lookup(
            model_rows.filter(pc.equal(model_rows["model"], model_id)), scorer.keyed_by
        )
        results = [
            scorer.score(batch["text"], lookup)
            for batch in slice_batches(block.to_batches(), _SLICE_BYTES)
        ]
        columns |= {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
    return pa.table(columns)


def _build_lookup(rows: pa.Table, keyed_by: str) -> LookupFn:
    values = np.append(rows["value"].to_numpy(), np.nan)
    model_keys = encode_utf8(rows["key"]).combine_chunks()
    index = (
        WordIndex(model_keys)
        if keyed_by == "word"
        else KeyIndex(to_utf8_buffer(model_keys)[0].view(">i8"))
    )
    return lambda keys: values.take(index.find(keys))
