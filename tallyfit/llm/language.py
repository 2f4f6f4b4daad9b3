"""Language identification using unigram models marginalised over all segmentations.

All languages share one public vocabulary of byte pieces, each with its own piece probabilities.
A text's likelihood is the sum over all of its segmentations. Pieces never cross word boundaries,
so the sum factorises over words and each distinct word is scored only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from tallyfit.llm.arrays import lengths_to_offsets, runs, sums, tally
from tallyfit.llm.corpus import expand_row_columns
from tallyfit.llm.lattice import Lattice, Vocabulary
from tallyfit.llm.long_lattice import LongLattice
from tallyfit.llm.texts import LOWERCASE_TABLE, Words, slice_batches, to_utf8_buffer
from tallyfit.sources.scratch import materialize

UNDETERMINED = "und"

# Minimum weight of the uniform distribution in smoothing, so no piece has zero probability.
_MIN_SMOOTHING = 0.01
# Longer words are scored in log space because their probabilities can underflow a double.
_SHORT_WORD_BYTES = 36
# Limits on per-task array sizes, divided by the number of languages when scoring.
_LATTICE_CELLS = 2**17
_SCORE_BATCH_BYTES = 2**26
_COUNT_BATCH_BYTES = 2**24


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with a probability for each piece (row) and language (column)."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary: Vocabulary,
        iterations: int = 3,
        max_languages: int = 250,
    ) -> "LanguageModel":
        """Fit on ``text`` and ``lang``, skipping rows where either is null or the text is blank.

        The texts are scanned once to count words per language, and expectation-maximisation runs
        on those counts. Raises ``ValueError`` if there are more than ``max_languages`` labels,
        because every task holds the model in memory.
        """
        word_counts = materialize(
            documents.filter("lang IS NOT NULL")
            .select("lang", "text")
            .mapInArrow(_count_words, "lang string, word binary, uses bigint")
            .groupBy("lang", "word")
            .agg(F.sum("uses").alias("uses"))
        )
        labels = word_counts.frame.select("lang").distinct().take(max_languages + 1)
        if len(labels) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        uniform_probs = np.full(
            (vocabulary.size, len(labels)), 1 / vocabulary.size, np.float32
        )
        model = cls(
            vocabulary, tuple(sorted(row.lang for row in labels)), uniform_probs
        )
        for _ in range(iterations if labels else 0):
            model = model._improved(word_counts.frame)
        word_counts.release()
        return model

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its confidence as ``score``.

        The score is the language's posterior probability, computed from the mean log likelihood
        per word and normalised over all languages plus a uniform baseline. It is near 1 for plain
        prose, near 0.5 for an even mix of two languages, and near 0 for gibberish or an unknown
        language.

        Only ``text`` is used, and neither texts nor words are truncated. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages. Ties
        are broken by language name in ascending order. Duplicate rows produce identical results,
        and empty input gives an empty result.
        """
        predictions_df = documents.select(
            struct("*").alias("row"), self._guess().alias("guess")
        )
        prediction = col("guess")
        return predictions_df.select(
            *expand_row_columns(
                documents, lang_pred=prediction["lang"], score=prediction["score"]
            )
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Return the rows, unchanged, whose text has a letter and scores at least ``min_score``.

        A model with no languages cannot score texts, so only the letter check applies.
        """
        if not self.languages:
            return documents.filter(_has_letter())
        return documents.filter(_has_letter() & (self._guess()["score"] >= min_score))

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return natural log likelihoods by text (row) and language, and per-text word counts."""
        words = _split_space_prefixed_words(texts)
        encoded_words = words.strings().dictionary_encode()
        n_languages = len(self.languages)
        word_log_probs = np.zeros(
            (n_languages, len(encoded_words.dictionary)), np.float32
        )
        for indices, lattice in self._lattices(
            encoded_words.dictionary, _LATTICE_CELLS // n_languages
        ):
            log_probs = lattice.log_likelihoods(
                lambda _, p: self.probabilities.take(p, axis=0), n_languages
            )
            word_log_probs[:, indices] = log_probs.T
        word_ids = encoded_words.indices.to_numpy()
        text_log_probs = [
            sums(row.take(word_ids), words.offsets) for row in word_log_probs
        ]
        return np.column_stack(text_log_probs), words.counts

    def _lattices(
        self, words: pa.Array, batch_size: int
    ) -> Iterator[tuple[np.ndarray, Lattice | LongLattice]]:
        """Yield (word indices, lattice) pairs sized for about ``batch_size`` typical words."""
        lengths = np.diff(to_utf8_buffer(words)[1])
        order = np.argsort(-lengths, kind="stable")
        long_indices, short_indices = np.split(
            order, [np.count_nonzero(lengths > _SHORT_WORD_BYTES)]
        )
        for start, end in pairwise(
            runs(lengths_to_offsets(lengths[long_indices])[:-1] // (8 * batch_size))
        ):
            yield long_indices[start:end], LongLattice(
                words.take(long_indices[start:end]), self.vocabulary
            )
        for start in range(0, len(short_indices), batch_size):
            indices = short_indices[start : start + batch_size]
            yield indices, Lattice(words.take(indices), self.vocabulary)

    def _guess(self) -> Column:
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        uniform_probs = np.full(
            (self.vocabulary.size, 1), 1 / self.vocabulary.size, np.float32
        )
        labels = (*self.languages, UNDETERMINED)
        scoring_model = LanguageModel(
            self.vocabulary, labels, np.hstack([self.probabilities, uniform_probs])
        )

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            chunks = slice_batches(
                [pa.record_batch({"text": texts})],
                _SCORE_BATCH_BYTES // max(len(labels), 4),
            )
            results = zip(
                *(scoring_model.log_likelihoods(chunk["text"]) for chunk in chunks),
                strict=True,
            )
            log_probs, word_counts = map(np.concatenate, results)
            mean_log_probs = log_probs / np.maximum(word_counts, 1)[:, None]
            odds = np.exp(mean_log_probs - mean_log_probs.max(axis=1, keepdims=True))
            is_scorable = has_letter.to_numpy(zero_copy_only=False)
            label_ids = np.where(
                is_scorable, log_probs[:, :-1].argmax(axis=1), len(labels) - 1
            )
            score = is_scorable * odds[:, :-1].max(axis=1) / odds.sum(axis=1)
            predictions = {"lang": pa.array(labels).take(label_ids), "score": score}
            return pa.record_batch(predictions).to_struct_array()

        return predict_language("text", _has_letter())

    def _improved(self, word_counts: DataFrame) -> "LanguageModel":
        """Run one expectation-maximisation step and return the updated model."""
        expected_counts = (
            word_counts.mapInArrow(self._expected_uses, "cell bigint, uses double")
            .groupBy("cell")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        piece_counts = np.zeros(self.probabilities.shape)
        piece_counts.flat[expected_counts["cell"].to_numpy()] = expected_counts[
            "uses"
        ].to_numpy()
        # Witten-Bell smoothing: a higher share of first occurrences makes unseen pieces likelier.
        total = piece_counts.sum(axis=0)
        n_distinct = np.minimum(piece_counts, 1).sum(axis=0)
        smoothing_weight = np.maximum(n_distinct / (total + n_distinct), _MIN_SMOOTHING)
        smoothed = (
            1 - smoothing_weight
        ) * piece_counts / total + smoothing_weight / len(piece_counts)
        return replace(self, probabilities=smoothed.astype(np.float32))

    def _expected_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_languages = len(self.languages)
        flat_probs = self.probabilities.reshape(-1, 1)
        expected_counts = np.zeros(len(flat_probs))
        for batch in batches:
            encoded_labels = batch["lang"].dictionary_encode()
            label_to_lang_id = np.array(
                [
                    self.languages.index(label)
                    for label in encoded_labels.dictionary.tolist()
                ]
            )
            for indices, lattice in self._lattices(batch["word"], _LATTICE_CELLS):
                lang_ids = label_to_lang_id[encoded_labels.indices.to_numpy()[indices]]
                word_counts = batch["uses"].to_numpy()[indices]
                arcs = lattice.expected_uses(
                    lambda w, p, langs=lang_ids: flat_probs[p * n_languages + langs[w]]
                )
                for words, pieces, posterior in arcs:
                    np.add.at(
                        expected_counts,
                        pieces * n_languages + lang_ids[words],
                        posterior * word_counts[words],
                    )
        cells = np.flatnonzero(expected_counts)
        yield pa.record_batch({"cell": cells, "uses": expected_counts[cells]})


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _split_space_prefixed_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words with a leading space, matching the vocabulary's format."""
    words = Words.of(texts, LOWERCASE_TABLE)
    return replace(words, data=np.roll(words.data, 1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _COUNT_BATCH_BYTES):
        words = _split_space_prefixed_words(batch["text"])
        encoded_words = words.strings().dictionary_encode()
        encoded_labels = batch["lang"].dictionary_encode()
        packed_keys = np.repeat(
            encoded_labels.indices.to_numpy().astype(np.int64) << 32, words.counts
        )
        packed_keys, counts = tally(packed_keys | encoded_words.indices.to_numpy())
        yield pa.record_batch(
            {
                "lang": encoded_labels.dictionary.take(packed_keys >> 32),
                "word": encoded_words.dictionary.take(packed_keys & 0xFFFFFFFF).cast(
                    pa.binary()
                ),
                "uses": counts,
            }
        )
