"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion.

A byte is encoded in the longest context in which it has been seen. Each longer context first
encodes an escape, weighted by its number of distinct successors, and excludes those successors
from the shorter contexts. Below the empty context, all remaining bytes are equally likely.

The trie is stored as a table. A node's key is a 1 bit followed by its bytes, so its parent is
``key >> 8``. ``key`` maps to the log10 probability of the node's last byte given the preceding
ones, and ``-key`` to the node's log10 escape probability. A context's successors are a subset of
the next shorter context's, so exclusion is one constant factor per context, folded into its escape.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
)

from tallyfit.llm.arrays import lengths_to_offsets, concat_ranges, sums, tally
from tallyfit.llm.scoring import LookupFn, count_keys
from tallyfit.llm.texts import sliding_uint64_view, to_utf8_buffer
from tallyfit.sources.scratch import materialize

# This byte never occurs in UTF-8. It pads the initial context and is encoded as end-of-text.
_BOUNDARY = b"\xff"
_ALPHABET_SIZE = 256
_MAX_CONTEXT_LENGTH = 6
_STEP_BYTES = 2**22


@dataclass(frozen=True)
class PpmScorer:
    """Scores texts, with A-Z lowercased, using contexts of up to ``order`` bytes."""

    order: int
    columns = "score double, bits_per_byte double"
    keyed_by = "key"

    def events(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the deepest node for each byte and end marker, with each text's offset into them.

        Output is chunked, so that a very long text needs little more memory than its own bytes.
        """
        data, offsets = to_utf8_buffer(
            pc.ascii_lower(texts), _BOUNDARY * self.order, _BOUNDARY
        )
        is_valid_window = np.ones(len(data), bool)
        is_valid_window[
            concat_ranges(offsets[1:] - self.order, np.full(len(texts), self.order))
        ] = False
        windows = sliding_uint64_view(data, ">")
        key_bits = 8 * (self.order + 1)
        node_offsets = lengths_to_offsets(np.diff(offsets) - self.order)
        for start in range(0, len(data), _STEP_BYTES):
            chunk = slice(start, start + _STEP_BYTES)
            nodes = (windows[chunk] >> (64 - key_bits))[is_valid_window[chunk]].view(
                np.int64
            )
            nodes |= 1 << key_bits
            yield nodes, node_offsets.clip(0, len(nodes))
            node_offsets -= len(nodes)

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return the node and escape keys, at all depths, that scoring the texts may look up."""
        nodes, keys = (
            np.concatenate([tally(nodes)[0] for nodes, _ in self.events(texts)]),
            [],
        )
        for context_length in reversed(range(self.order + 1)):
            nodes = tally(nodes)[0]
            keys += [nodes, -tally(nodes >> 8)[0]]
            nodes = _node_suffixes(nodes, context_length)
        return np.concatenate(keys)

    def score(self, texts: pa.Array, lookup: LookupFn) -> dict[str, np.ndarray]:
        """Return each text's log10 probability and bits per byte, including the end marker."""
        totals, lengths = np.zeros((2, len(texts)))
        for nodes, offsets in self.events(texts):
            totals += sums(self._log_probabilities(nodes, self.order, lookup), offsets)
            lengths += np.diff(offsets)
        return {"score": totals, "bits_per_byte": -totals * math.log2(10) / lengths}

    def _log_probabilities(
        self, nodes: np.ndarray, context_length: int, lookup: LookupFn
    ) -> np.ndarray:
        if context_length < 0:
            return np.full(len(nodes), -math.log10(_ALPHABET_SIZE))
        log_probs = lookup(nodes)
        unseen = np.flatnonzero(np.isnan(log_probs))
        backoff_log_probs = self._log_probabilities(
            _node_suffixes(nodes[unseen], context_length), context_length - 1, lookup
        )
        log_probs[unseen] = (
            np.nan_to_num(lookup(-(nodes[unseen] >> 8))) + backoff_log_probs
        )
        return log_probs


@dataclass(frozen=True)
class PpmModel:
    """A context trie that holds every context of its training texts."""

    table: DataFrame
    scorer: PpmScorer

    @classmethod
    def fit(cls, documents: DataFrame, order: int = 4) -> "PpmModel":
        """Fit the model on the full text of every row, treating a null text as empty.

        With no training rows, every byte has probability 1/256.
        """
        if not 0 <= order <= _MAX_CONTEXT_LENGTH:
            raise ValueError(f"order must be between 0 and {_MAX_CONTEXT_LENGTH}")
        scorer = PpmScorer(order)
        leaf_counts = count_keys(
            documents, lambda texts: (nodes for nodes, _ in scorer.events(texts))
        )
        depth = col("depth")
        nodes = materialize(
            leaf_counts.withColumn("depth", explode(sequence(lit(1), lit(order + 1))))
            .groupBy(_node_suffix_column(col("key"), depth).alias("key"), "depth")
            .agg(F.sum("n").alias("n"))
        ).frame.withColumn("context", shiftright("key", 8))

        suffix_counts = nodes.selectExpr("key AS shorter", "n AS shorter_n")
        contexts = materialize(
            nodes.withColumn("shorter", _node_suffix_column(col("key"), depth - 1))
            .join(suffix_counts, "shorter", "left")
            .groupBy("context", shiftright("shorter", 8).alias("fallback"))
            .agg(
                count("*").alias("successors"),
                expr("sum(n) + count(*) AS mass"),
                expr("sum(coalesce(shorter_n, 1)) AS excluded"),
            )
        ).frame

        symbol_log_probs = nodes.join(contexts, "context").selectExpr(
            "key", "log10(n / mass) AS value"
        )
        fallbacks = contexts.selectExpr("context AS fallback", "mass AS next_mass")
        escape_log_probs = (
            contexts.join(fallbacks, "fallback", "left")
            .fillna(_ALPHABET_SIZE, "next_mass")
            .selectExpr(
                "-context AS key",
                "log10(successors / mass * next_mass / greatest(next_mass - excluded, 1)) AS value",
            )
        )
        return cls(symbol_log_probs.union(escape_log_probs), scorer)


def _node_suffixes(nodes: np.ndarray, num_bytes: int) -> np.ndarray:
    sentinel_bit = 1 << (8 * num_bytes)
    return (nodes & (sentinel_bit - 1)) | sentinel_bit


def _node_suffix_column(node: Column, num_bytes: Column) -> Column:
    sentinel_bit = call_function("shiftleft", lit(1).cast("bigint"), 8 * num_bytes)
    return node % sentinel_bit + sentinel_bit
