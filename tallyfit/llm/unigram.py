"""A word unigram model with add-one smoothing, used as a baseline for other language models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyfit.llm.arrays import sums
from tallyfit.llm.scoring import LookupFn
from tallyfit.llm.texts import LOWERCASE_TABLE, Words, group_batch_slices
from tallyfit.sources.scratch import materialize

# End-of-text token. It cannot collide with a word because words are never empty.
_END_TOKEN = b""
_COUNT_BATCH_BYTES = 2**24


@dataclass(frozen=True)
class UnigramScorer:
    """Sums ``log10((count + 1) / (tokens + distinct + 1))`` over the tokens of a text."""

    tokens: int
    distinct: int
    columns = "n_tokens bigint, n_known bigint, base_score double"
    keyed_by = "word"

    def keys(self, texts: pa.Array) -> pa.Array:
        """Return the distinct tokens to look up."""
        return (
            _append_end_tokens(Words.of(texts, LOWERCASE_TABLE))
            .unique()
            .cast(pa.binary())
        )

    def score(self, texts: pa.Array, lookup: LookupFn) -> dict[str, np.ndarray]:
        """Return each text's token count, in-vocabulary token count and log10 probability."""
        words = Words.of(texts, LOWERCASE_TABLE)
        counts = np.nan_to_num(lookup(_append_end_tokens(words)))
        probabilities = (counts + 1) / (self.tokens + self.distinct + 1)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return sums(values[: len(words)], words.offsets) + values[len(words) :]

        return {
            "n_tokens": words.counts + 1,
            "n_known": sum_per_text(counts > 0),
            "base_score": sum_per_text(np.log10(probabilities)),
        }


@dataclass(frozen=True)
class UnigramModel:
    """Token counts keyed by token bytes: an ASCII-lowercased word or the end-of-text token."""

    table: DataFrame
    scorer: UnigramScorer

    @classmethod
    def fit(cls, documents: DataFrame) -> "UnigramModel":
        """Count tokens across all rows. A null or blank text contributes only the end token."""
        partial_counts = documents.select("text").mapInArrow(
            _count, "word binary, n bigint"
        )
        counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        (total_tokens,) = counts.frame.agg(expr("coalesce(sum(n), 0)")).first()
        table = counts.frame.selectExpr("word", "double(n) AS value")
        return cls(table, UnigramScorer(total_tokens, counts.rows))


def _append_end_tokens(words: Words) -> pa.Array:
    """Return the words of all texts, followed by one end token per text."""
    end_tokens = pa.repeat(pa.scalar(_END_TOKEN, pa.large_binary()), len(words.counts))
    return pa.concat_arrays([words.strings(), end_tokens])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slices in group_batch_slices(batches, _COUNT_BATCH_BYTES):
        chunks = (
            _append_end_tokens(Words.of(batch["text"], LOWERCASE_TABLE))
            for batch in slices
        )
        tokens, counts = pa.chunked_array(chunks).value_counts().flatten()
        yield pa.record_batch({"word": tokens.cast(pa.binary()), "n": counts})
