"""Detect secrets using fixed regex patterns and formats learned from labelled credentials.

A probabilistic automaton is fitted for each kind of labelled credential, and another for ordinary
long tokens. Every long token in the corpus is then scored by its likelihood ratio. This detects
keys in a known format even when the keyword that a pattern requires is absent.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from tallyfit.llm.arrays import as_lists, find_sequence_indices, find_true_runs
from tallyfit.llm.automata import Automaton, uniform_log_likelihood
from tallyfit.llm.texts import encode_utf8, slice_batches, to_utf8_buffer
from tallyfit.sources.scratch import materialize


class SecretPattern(NamedTuple):
    """A regex whose only capture group is the secret, and the secret's minimum length."""

    expression: str
    min_length: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": SecretPattern("(AKIA[A-Z0-9]+)", 18),
    "hex": SecretPattern("([0-9a-f]{16,})", 16),
}
LEARNED_KIND = "learned"
SECRET_KINDS = (*SECRET_PATTERNS, LEARNED_KIND)

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double, match_start: bigint>>"
_MIN_MATCH_LENGTH = min(pattern.min_length for pattern in SECRET_PATTERNS.values())
# Translation table that maps token characters to 1, the dot to 2, and all other bytes to 0.
_TOKEN_BYTE_CLASSES = bytes(
    (chr(byte) in ascii_letters + digits + "+/_-") + 2 * (chr(byte) == ".")
    for byte in range(256)
)


def label_tokens(documents: DataFrame) -> DataFrame:
    """Return ``kind`` and ``token`` for pattern matches; other long tokens get a null kind."""
    return documents.select("text").mapInArrow(
        _label_token_batches, "kind string, token string"
    )


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector with one automaton per credential kind and one for ordinary tokens.

    Candidate tokens are at least as long as the ``shortest`` pattern match or labelled credential.
    """

    formats: dict[str, Automaton]
    ordinary: Automaton
    shortest: int = _MIN_MATCH_LENGTH

    @classmethod
    def fit(
        cls, labelled: DataFrame, sample_size: int = 2000, max_length: int = 256
    ) -> "SecretScanner":
        """Fit a scanner on ``kind`` and ``token``, where a null kind marks an ordinary token.

        Each automaton is fitted on at most ``sample_size`` distinct tokens of up to ``max_length``
        characters, sampled by hash. Null tokens are ignored.
        """
        tokens = materialize(
            labelled.select("kind", "token")
            .filter(F.length("token") <= max_length)
            .distinct()
        )

        def fit_automaton(kind: str | None) -> Automaton:
            kind_tokens_df = tokens.frame.filter(col("kind").eqNullSafe(kind))
            sample = kind_tokens_df.orderBy(xxhash64("token"), "token").take(
                sample_size
            )
            return Automaton.infer([row.token.encode() for row in sample])

        kind_min_lengths = (
            tokens.frame.dropna()
            .groupBy("kind")
            .agg(F.min(F.length("token")))
            .collect()
        )
        min_token_length = min(
            [_MIN_MATCH_LENGTH, *(length for _, length in kind_min_lengths)]
        )
        formats = {kind: fit_automaton(kind) for kind, _ in sorted(kind_min_lengths)}
        scanner = cls(formats, fit_automaton(None), min_token_length)
        tokens.release()
        return scanner

    def score(self, token: bytes) -> float:
        """Return the log10 likelihood ratio of the best credential format to the best baseline."""
        return self.scores([token]).item()

    def scores(self, tokens: Sequence[bytes]) -> np.ndarray:
        """Return the :meth:`score` of each token, evaluating each distinct token only once."""
        encoded = pa.array(tokens, pa.large_binary()).dictionary_encode()
        data, offsets = to_utf8_buffer(encoded.dictionary)
        best_loglik = np.full(len(encoded.dictionary), -np.inf)
        for automaton in self.formats.values():
            best_loglik = np.maximum(
                best_loglik, automaton.log_likelihoods(data, offsets)
            )
        uniform_loglik = uniform_log_likelihood(np.diff(offsets))
        baseline_loglik = np.maximum(
            self.ordinary.log_likelihoods(data, offsets), uniform_loglik
        )
        return ((best_loglik - baseline_loglik) / math.log(10))[
            encoded.indices.to_numpy()
        ]

    def scan(self, documents: DataFrame, min_score: float = 4.0) -> DataFrame:
        """Add ``secrets``, the ``kind``, ``start``, ``end`` and ``score`` of each span in ``text``.

        Each pattern contributes its leftmost non-overlapping matches, excluding those too short.
        A candidate token that overlaps none of them is added as ``learned`` if it scores at least
        ``min_score``. Offsets are in code points and ends are exclusive. Spans are sorted by start,
        then in :data:`SECRET_KINDS` order. Null or empty text has no spans. Every row, including
        duplicates, is scanned independently and in full. Empty input gives an empty result.

        A span covers only the secret. ``match_start`` is the start of the full pattern match,
        which for an assignment is the keyword.
        """

        @arrow_udf(_SPANS_TYPE)
        def find_secrets(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [self._spans(batch["text"], min_score) for batch in batches]
            )

        return documents.withColumn("secrets", find_secrets("text"))

    def _spans(self, texts: pa.Array, min_score: float) -> pa.ListArray:
        data, offsets = to_utf8_buffer(texts, after=b"\n")
        candidates = sorted(_find_candidate_tokens(texts, data, offsets, self.shortest))
        scores = self.scores([token for _, _, token, _ in candidates])
        span_fields = [
            (start, kind, len(token), prefix_length)
            for start, kind, token, prefix_length in candidates
        ]
        span_fields = np.array(span_fields, np.int64).reshape(-1, 4)
        is_secret = (span_fields[:, 1] != SECRET_KINDS.index(LEARNED_KIND)) | (
            scores >= min_score
        )
        starts, kinds, lengths, prefix_lengths = span_fields[is_secret].T
        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
        byte_starts = np.stack(
            [offsets[find_sequence_indices(offsets, starts)], starts]
        )
        text_char_starts, span_char_starts = byte_starts - np.searchsorted(
            continuation_offsets, byte_starts
        )
        spans = {
            "kind": pa.array(SECRET_KINDS).take(kinds),
            "start": span_char_starts - text_char_starts,
            "end": span_char_starts - text_char_starts + lengths,
            "score": scores[is_secret],
            "match_start": span_char_starts - text_char_starts - prefix_lengths,
        }
        return as_lists(
            pa.record_batch(spans).to_struct_array(), np.searchsorted(starts, offsets)
        )


def _find_candidate_tokens(
    texts: pa.Array, data: np.ndarray, offsets: np.ndarray, min_token_length: int
) -> Iterator[tuple[int, int, bytes, int]]:
    """Yield (byte offset, kind index, token, prefix length) for all matches and other candidates.

    The prefix length is the number of characters, all ASCII, matched before the token.
    """
    content = data.tobytes()
    match_mask = bytearray(len(data))
    for kind, (expression, min_length) in enumerate(SECRET_PATTERNS.values()):
        regex = re.compile(expression.encode())
        for row in np.flatnonzero(
            pc.match_substring_regex(encode_utf8(texts), expression)
        ):
            for match in regex.finditer(content, offsets[row], offsets[row + 1]):
                start, end = match.span(1)
                if end - start >= min_length:
                    match_mask[start:end] = b"\1" * (end - start)
                    yield start, kind, match[1], start - match.start()

    byte_classes = np.frombuffer(content.translate(_TOKEN_BYTE_CLASSES), np.uint8)
    in_token = byte_classes == 1
    in_token[1:-1] |= (byte_classes[1:-1] == 2) & in_token[:-2] & in_token[2:]
    starts, ends = find_true_runs(in_token)
    is_long_enough = ends - starts >= min_token_length
    for start, end in zip(
        starts[is_long_enough].tolist(), ends[is_long_enough].tolist(), strict=True
    ):
        if match_mask.find(1, start, end) < 0:
            yield start, len(SECRET_PATTERNS), content[start:end], 0


def _label_token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels = [*SECRET_PATTERNS, None]
    for batch in slice_batches(batches):
        candidates = _find_candidate_tokens(
            batch["text"],
            *to_utf8_buffer(batch["text"], after=b"\n"),
            _MIN_MATCH_LENGTH
        )
        pairs = list(
            dict.fromkeys(
                (labels[kind], token.decode()) for _, kind, token, _ in candidates
            )
        )
        kinds, tokens = (
            pa.array([pair[n] for pair in pairs], pa.string()) for n in (0, 1)
        )
        yield pa.record_batch({"kind": kinds, "token": tokens})
