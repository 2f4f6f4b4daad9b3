"""Compute exact counts of a corpus's frequent phrases by matching it against candidate tries.

The sorted candidates are split into shards of bounded size. Each becomes a double-array trie that
is broadcast for one scan of its languages. A traversal starts at every word, and all traversals
advance in one vectorized step. Visited states are counted, so tasks shuffle counts instead of text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyfit.llm.apriori import Clauses, Sieve
from tallyfit.llm.double_array import DEAD_STATE, ROOT_STATE, DoubleArrayTrie
from tallyfit.llm.language import UNDETERMINED
from tallyfit.llm.parcels import serialize_arrays, deserialize_arrays
from tallyfit.llm.texts import Words, encode_utf8
from tallyfit.operators.running import with_running_totals
from tallyfit.sources.scratch import Measured, materialize, materialize_result

_TRIE_SCHEMA = (
    "shard bigint, vocabulary array<binary>, base array<int>, check array<int>,"
    " accepting array<int>"
)
# Trie bytes per candidate: the overhead excluding its text, and the approximate total including it.
_STATE_BYTES = 20
_CANDIDATE_BYTES = 32
# Number of candidates whose counts are aggregated as one block.
_SUM_BLOCK_SIZE = 2**12


@dataclass(frozen=True)
class PhraseTrie:
    """A trie of phrases keyed by ``vocabulary`` ids: first the language, then the words."""

    vocabulary: pa.Array
    trie: DoubleArrayTrie

    @classmethod
    def of(cls, phrases: pa.Table) -> "PhraseTrie":
        """Build a trie from distinct rows of ``lang`` and ``phrase``."""
        words = Words.of(phrases["phrase"].combine_chunks())
        languages = encode_utf8(phrases["lang"].combine_chunks())
        encoded = pa.concat_arrays([languages, words.strings()]).dictionary_encode()
        indices = encoded.indices.to_numpy()
        # Assign adjacent ids to frequent words, so that the keys share more of their digits.
        frequency_order = np.argsort(-np.bincount(indices), kind="stable")
        language_ids, word_ids = np.split(
            np.argsort(frequency_order).astype(np.int32)[indices], [len(languages)]
        )
        symbols = np.insert(word_ids, words.offsets[:-1], language_ids)
        offsets = words.offsets + np.arange(len(words.offsets))
        return cls(
            encoded.dictionary.take(frequency_order),
            DoubleArrayTrie.of(symbols, offsets),
        )

    def as_row(self) -> dict[str, pa.Array]:
        """Serialize the trie as a single row with one column per array."""
        trie = self.trie
        arrays = {"base": trie.base, "check": trie.check, "accepting": trie.accepting}
        arrays = {"vocabulary": self.vocabulary.cast(pa.binary()), **arrays}
        return {
            name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
        }

    @classmethod
    def from_row(cls, row: pa.Table) -> "PhraseTrie":
        """Deserialize a trie from a row produced by :meth:`as_row`."""
        vocabulary = encode_utf8(row["vocabulary"][0].values)
        arrays = (
            row[name][0].values.to_numpy() for name in ("base", "check", "accepting")
        )
        return cls(vocabulary, DoubleArrayTrie(*arrays, len(vocabulary)))

    def count(self, clauses: Clauses) -> np.ndarray:
        """Count the occurrences of each phrase. The empty phrase is counted once per word."""
        symbols = self._numbers(clauses.words.strings())
        trie = self.trie
        roots = np.full(len(clauses.languages), ROOT_STATE, np.int32)
        states = trie.advance(roots, self._numbers(clauses.languages))[clauses.language]
        positions = np.flatnonzero(states != DEAD_STATE)
        states = states[positions]
        visited = [states]
        while len(positions):
            states = trie.advance(states, symbols[positions])
            visited.append(states)
            active = np.flatnonzero(
                (states != DEAD_STATE) & (clauses.left[positions] > 1)
            )
            positions = positions[active] + 1
            states = states[active]
        return np.bincount(np.concatenate(visited), minlength=len(trie.base))[
            trie.accepting
        ]

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(encode_utf8(words), self.vocabulary).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class PhraseCounter:
    """Finds the phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Each broadcast trie holds about ``shard_bytes`` of candidates and costs one scan. If more than
    ``most_shards`` shards would be needed, each task builds local tries from its own text instead.
    That takes one scan but shuffles the phrases. Both strategies produce the same counts.
    """

    max_words: int = 3
    min_count: int = 10
    shard_bytes: int = 2**24
    most_shards: int = 16

    def __post_init__(self):
        if self.max_words < 1 or self.min_count < 1:
            raise ValueError("Expected max_words >= 1 and min_count >= 1")

    def count(self, documents: DataFrame) -> Measured:
        """Return ``lang``, ``phrase``, ``n_words`` and ``uses`` for each language's frequent phrases.

        Texts have A-Z lowercased and are split into clauses on ``.,;:!?`` and line breaks, then
        into words on spaces and tabs. A phrase is consecutive words of one clause, joined by single
        spaces, and its occurrences may overlap. Every language that has a phrase also has the empty
        phrase, whose ``uses`` is the language's word count.

        A null ``lang`` becomes "und", and a null or blank text has no words. Ids are ignored, so
        duplicate rows all count. Texts are never truncated. An empty table returns no rows.
        """
        lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
        return materialize_result(self._frequent, documents.select(lang, "text"))

    def _frequent(self, texts: DataFrame) -> DataFrame:
        sieve = Sieve.fit(texts, self.max_words, self.min_count)
        if 0 < sieve.frequent * _CANDIDATE_BYTES <= self.most_shards * self.shard_bytes:
            sharded_candidates = materialize_result(
                _assign_shards, sieve.candidates(texts), self.shard_bytes
            )
            counts = _count_by_shards(texts, sharded_candidates.frame)
        else:
            count_partition = partial(_count_with_local_tries, sieve)
            counts = texts.mapInArrow(
                count_partition, "lang string, phrase binary, uses bigint"
            )
            counts = counts.groupBy("lang", "phrase").agg(F.sum("uses").alias("uses"))
        frequent = counts.filter(col("uses") >= self.min_count)
        return frequent.withColumn("phrase", col("phrase").cast("string")).selectExpr(
            "lang",
            "phrase",
            "IF(phrase = '', 0, size(split(phrase, ' '))) AS n_words",
            "uses",
        )


def _assign_shards(candidates: DataFrame, shard_bytes: int) -> DataFrame:
    """Add each language's empty phrase, then assign a row number (``place``) and a ``shard``."""
    candidates = materialize(candidates).frame
    empty_phrases = candidates.select("lang", lit(b"").alias("phrase")).distinct()
    size_expr = f"{_STATE_BYTES} + length(phrase) AS bytes"
    with_sizes = candidates.union(empty_phrases).selectExpr("*", "1 AS rows", size_expr)
    return with_running_totals(
        with_sizes, [], ["lang", "phrase"], ["rows", "bytes"]
    ).selectExpr(
        "lang",
        "phrase",
        "running_rows AS place",
        f"running_bytes div {shard_bytes:d} AS shard",
    )


def _count_by_shards(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    tries = materialize(
        candidates.groupBy("shard").applyInArrow(_build_trie, _TRIE_SCHEMA), ["shard"]
    ).frame
    shards = candidates.groupBy("shard").agg(
        F.min("place"), F.min("lang"), F.max("lang")
    )
    shard_counts = []
    for shard, first_place, *lang_range in shards.collect():
        trie = PhraseTrie.from_row(tries.filter(col("shard") == shard).toArrow())
        broadcast_trie = texts.sparkSession.sparkContext.broadcast(trie)
        partial_counts = texts.filter(col("lang").between(*lang_range)).mapInArrow(
            partial(_walk, broadcast_trie, first_place), "place bigint, parcel binary"
        )
        total_counts = partial_counts.groupBy("place").applyInArrow(
            _sum_phrase_counts, "place bigint, uses bigint"
        )
        shard_counts.append(materialize(total_counts).frame)
        broadcast_trie.destroy()
    return candidates.join(reduce(DataFrame.union, shard_counts), "place")


def _build_trie(shard: pa.Table) -> pa.Table:
    return pa.table(
        {"shard": shard["shard"][:1], **PhraseTrie.of(shard.sort_by("place")).as_row()}
    )


def _walk(
    sent: Broadcast, first_place: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(sent.value.trie.accepting), np.int64)
    for clauses in Clauses.of(batches):
        counts += sent.value.count(clauses)
    offsets = np.arange(0, len(counts) + _SUM_BLOCK_SIZE, _SUM_BLOCK_SIZE)
    yield pa.record_batch(
        {
            "place": first_place + offsets[:-1],
            "parcel": serialize_arrays(counts, offsets),
        }
    )


def _sum_phrase_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = sum(
        counts
        for batch in batches
        for counts in deserialize_arrays(batch["parcel"], np.int64)
    )
    yield pa.record_batch(
        {"place": key[0].as_py() + np.arange(len(totals)), "uses": totals}
    )


def _count_with_local_tries(
    sieve: Sieve, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for clauses in Clauses.of(batches):
        empty_phrases = {
            "lang": clauses.languages,
            "phrase": pa.repeat(b"", len(clauses.languages)),
        }
        candidates = pa.concat_tables(
            [pa.table(empty_phrases), sieve.candidates_in(clauses)]
        )
        yield from candidates.append_column(
            "uses", [PhraseTrie.of(candidates).count(clauses)]
        ).to_batches()
