"""Apply and invert the fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix segments, which are reordered and prefixed with
sentinels. The implementation is vectorized over each batch: all bytes in a segment shift by the
same amount, so the cumulative sum of a difference array set at the split points gives every byte's
shift. A single scatter builds all outputs, and a gather with the same shifts restores the inputs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct, when

from tallyfit.llm.arrays import as_binary, lengths_to_offsets
from tallyfit.llm.corpus import expand_row_columns
from tallyfit.llm.texts import (
    SLICE_BYTES,
    SPACE,
    CASE_PRESERVING_TABLE,
    slice_batches,
    to_utf8_buffer,
)

FIM_FORMATS = ("plain", "psm", "spm")
SPLIT_UNITS = ("token", "character")

_PREFIX, _MIDDLE, _SUFFIX = range(3)
# Output segment order for each format in FIM_FORMATS.
_SEGMENT_ORDERS = np.array(
    [
        [_PREFIX, _MIDDLE, _SUFFIX],
        [_PREFIX, _SUFFIX, _MIDDLE],
        [_SUFFIX, _PREFIX, _MIDDLE],
    ]
)
_IS_WHITESPACE = np.frombuffer(CASE_PRESERVING_TABLE, np.uint8) == SPACE


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of each segment."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def are_unambiguous(self) -> bool:
        """Check that sentinels cannot overlap, so adjacent text never creates a false match."""
        has_substring = any(left in right for left, right in permutations(self, 2))
        return not has_substring and not any(
            right.startswith(left[start:])
            for left, right in product(self, repeat=2)
            for start in range(1, len(left))
        )


@dataclass(frozen=True)
class FillInMiddle:
    """FIM transformer with configurable sampling rates and split boundaries.

    ``percent`` of the documents are transformed. Of those, ``spm_percent`` use the "spm" format
    (suffix, prefix, middle) and the rest use "psm". The split ``unit`` is either "character" or
    "token", where a token is a word with its leading ASCII whitespace, or the text's trailing
    whitespace. All random draws derive from the SHA-256 of ``<seed>:<doc_id>``, so the output is
    deterministic across reruns and task retries. Neither transforming nor restoring shuffles data.
    """

    percent: int = 50
    spm_percent: int = 80
    unit: str = "token"
    sentinels: Sentinels = Sentinels()
    seed: int = 42

    def __post_init__(self):
        if self.unit not in SPLIT_UNITS:
            raise ValueError(f"Expected one of the units {SPLIT_UNITS}")
        if not self.sentinels.are_unambiguous():
            raise ValueError("Sentinels must neither contain nor overlap one another")

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace ``text``, and add ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

        The last two are code point counts, and are null for the "plain" format. A row is always
        "plain" if its id is null or its text is null, empty or contains a sentinel. Null text
        becomes an empty string, and equal split points produce an empty middle. Duplicate rows
        produce identical output, texts are never truncated, and empty input gives an empty result.
        """

        @arrow_udf(
            "text binary, n_units bigint, prefix_chars bigint, middle_chars bigint"
        )
        def apply_fim(
            texts: pa.Array, formats: pa.Array, draw_a: pa.Array, draw_b: pa.Array
        ) -> pa.Array:
            batch = pa.record_batch(
                {"text": texts, "form": formats, "one": draw_a, "other": draw_b}
            )
            return pa.concat_arrays(
                [self._rearranged(chunk) for chunk in slice_batches([batch])]
            )

        prepared_df = documents.select(
            struct("*").alias("row"),
            coalesce("text", lit("")).alias("text"),
            expr(f"sha2(concat('{self.seed:d}:', string(doc_id)), 256) AS draws"),
        ).withColumn("form", self._form())
        fim_result = apply_fim(
            col("text").cast("binary"),
            "form",
            _extract_random_draw(0),
            _extract_random_draw(1),
        )
        output_columns = expand_row_columns(
            documents,
            text=col("moved.text").cast("string"),
            form=col("form"),
            n_units=col("moved.n_units"),
            prefix_chars=col("moved.prefix_chars"),
            middle_chars=col("moved.middle_chars"),
        )
        return prepared_df.select("row", "form", fim_result.alias("moved")).select(
            *output_columns
        )

    def restore(self, transformed_df: DataFrame) -> DataFrame:
        """Restore the original ``text`` using only the ``text`` and ``form`` columns.

        Null text is treated as empty. The result is null if the format is null or unknown, or if
        the sentinels that the format requires are missing or out of order.
        """

        @arrow_udf("binary")
        def invert_fim(texts: pa.Array, formats: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts, "form": formats})
            return pa.concat_arrays(
                [self._restored(chunk) for chunk in slice_batches([batch])]
            )

        original = invert_fim(col("text").cast("binary"), "form")
        return transformed_df.withColumn("text", original.cast("string"))

    def _form(self) -> Column:
        is_selected = (_extract_random_draw(2) % 100 < self.percent) & (
            col("text") != ""
        )
        for sentinel in self.sentinels:
            is_selected &= ~col("text").contains(sentinel)
        fim_format = when(
            _extract_random_draw(3) % 100 < self.spm_percent, "spm"
        ).otherwise("psm")
        return when(is_selected, fim_format).otherwise("plain")

    def _rearranged(self, batch: pa.RecordBatch) -> pa.StructArray:
        data, offsets = to_utf8_buffer(batch["text"])
        formats = _encode_formats(batch["form"])
        boundaries = self._unit_edges(data, offsets)
        unit_offsets = np.searchsorted(boundaries, offsets)
        unit_counts = np.diff(unit_offsets)
        draws = np.column_stack(
            [batch["one"].fill_null(0), batch["other"].fill_null(0)]
        )
        split_points = boundaries[
            unit_offsets[:-1, None] + np.sort(draws % (unit_counts[:, None] + 1))
        ]
        source_starts = np.column_stack([offsets[:-1], split_points])

        sentinel_widths = self._sentinel_widths(formats)
        order = _SEGMENT_ORDERS[formats]
        lengths = np.diff(source_starts, append=offsets[1:, None])
        output_offsets = lengths_to_offsets(
            np.take_along_axis(sentinel_widths + lengths, order, axis=1).ravel()
        )
        sentinel_starts = _restore_segment_order(
            output_offsets[:-1].reshape(-1, 3), order
        )
        output = np.empty(output_offsets[-1], np.uint8)
        for window, targets in _iter_remapped_positions(
            source_starts, sentinel_starts + sentinel_widths, len(data)
        ):
            output[targets] = data[window]
        for segment, sentinel in enumerate(self.sentinels):
            sentinel_bytes = np.frombuffer(sentinel.encode(), np.uint8)
            output[
                sentinel_starts[formats > 0, segment, None]
                + np.arange(len(sentinel_bytes))
            ] = sentinel_bytes

        char_counts = np.diff(
            source_starts
            - np.searchsorted(
                np.flatnonzero(_is_continuation_byte(data)), source_starts
            )
        )
        columns = {
            "text": as_binary(output, output_offsets[::3]).cast(pa.binary()),
            "n_units": unit_counts,
            "prefix_chars": pa.array(char_counts[:, _PREFIX], mask=formats == 0),
            "middle_chars": pa.array(char_counts[:, _MIDDLE], mask=formats == 0),
        }
        return pa.record_batch(columns).to_struct_array()

    def _restored(self, batch: pa.RecordBatch) -> pa.Array:
        texts = batch["text"].fill_null(b"")
        formats = _encode_formats(batch["form"])
        data, offsets = to_utf8_buffer(texts)
        match_positions = np.column_stack(
            [pc.find_substring(texts, sentinel) for sentinel in self.sentinels]
        )
        sentinel_starts = np.take_along_axis(
            match_positions, _SEGMENT_ORDERS[formats], axis=1
        )
        in_order = (sentinel_starts[:, 0] == 0) & (np.diff(sentinel_starts) > 0).all(
            axis=1
        )
        is_valid = (formats == 0) | ((formats > 0) & in_order)
        # Process invalid rows as "plain", which treats the entire text as the suffix.
        formats = np.where(is_valid, formats, 0)
        sentinel_starts = offsets[:-1, None] + sentinel_starts * (formats > 0)[:, None]

        sentinel_widths = self._sentinel_widths(formats)
        order = _SEGMENT_ORDERS[formats]
        lengths = (
            _restore_segment_order(
                np.diff(sentinel_starts, append=offsets[1:, None]), order
            )
            - sentinel_widths
        )
        source_offsets = lengths_to_offsets(lengths.ravel())
        original = np.empty(source_offsets[-1], np.uint8)
        target_starts = _restore_segment_order(sentinel_starts, order) + sentinel_widths
        for window, targets in _iter_remapped_positions(
            source_offsets[:-1], target_starts, len(original)
        ):
            original[window] = data[targets]
        return pc.if_else(
            is_valid, as_binary(original, source_offsets[::3]).cast(pa.binary()), None
        )

    def _unit_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all unit boundaries in ascending order."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.unit == "token":
            is_whitespace = _IS_WHITESPACE[data]
            is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
        else:
            is_boundary[:-1] = ~_is_continuation_byte(data)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _sentinel_widths(self, formats: np.ndarray) -> np.ndarray:
        return np.outer(
            formats > 0, [len(sentinel.encode()) for sentinel in self.sentinels]
        )


def _extract_random_draw(index: int) -> Column:
    return expr(f"bigint(conv(substring(draws, {8 * index + 1}, 8), 16, 10))")


def _encode_formats(formats: pa.Array) -> np.ndarray:
    return (
        pc.index_in(formats, pa.array(FIM_FORMATS, formats.type))
        .fill_null(-1)
        .to_numpy()
    )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def _restore_segment_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Reorder each row's three values from output order to prefix, middle, suffix."""
    return np.take_along_axis(values, np.argsort(order), axis=1)


def _iter_remapped_positions(
    source_starts: np.ndarray, target_starts: np.ndarray, n_bytes: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each byte's position after segments move from ``source_starts`` to ``target_starts``.

    Each position takes eight bytes, so they are yielded one window at a time to limit memory use.
    """
    source_starts = source_starts.ravel()
    shift_deltas = np.diff(target_starts.ravel() - source_starts, prepend=0)
    shift = 0
    for start in range(0, n_bytes, SLICE_BYTES):
        end = min(start + SLICE_BYTES, n_bytes)
        segments = slice(*np.searchsorted(source_starts, [start, end]))
        differences = np.zeros(end - start, np.int64)
        differences[0] = shift
        np.add.at(differences, source_starts[segments] - start, shift_deltas[segments])
        shifts = np.cumsum(differences)
        shift = shifts[-1]
        yield slice(start, end), np.arange(start, end) + shifts
