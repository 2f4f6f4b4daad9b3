"""Encode Arrow text columns as token ids using a ``tokenizers`` file."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyfit.llm.arrays import as_binary, lengths_to_offsets, sums
from tallyfit.llm.texts import SPACE, to_utf8_buffer

# Bytes that can only start a non-whitespace character: printable ASCII, and UTF-8 lead bytes
# other than those of U+0085, U+00A0, U+1680, U+2000-U+205F and U+3000.
_IS_VISIBLE_BYTE = bytes(
    0x21 <= b <= 0x7E or 0xC3 <= b <= 0xE0 or 0xE4 <= b <= 0xF4 for b in range(256)
)
_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer serialized as its JSON definition, so executors need no access to the file.

    It adds no special tokens and treats special-token strings in the input as ordinary text.
    """

    definition: str

    @classmethod
    def load(cls, path: str) -> "TextEncoder":
        """Read a tokenizer's JSON file."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def encode(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flat token ids and per-text offsets for each column. Null texts have no tokens.

        Byte-level tokenizers never merge across word boundaries, so for those each distinct
        word is encoded only once across all columns.
        """
        if self._token_bytes is None:
            yield from (self._encode_each(*to_utf8_buffer(texts)) for texts in columns)
            return
        split_columns = [_split_words(*to_utf8_buffer(texts)) for texts in columns]
        unified = (
            pa.chunked_array([words for words, _ in split_columns])
            .unify_dictionaries()
            .chunks
        )
        encoded_words = self._encode_words(unified[0].dictionary)
        for words, (_, offsets) in zip(unified, split_columns, strict=True):
            ids = encoded_words.take(words.indices)
            lengths = sums(ids.value_lengths().to_numpy(), offsets)
            yield ids.flatten().to_numpy(), lengths_to_offsets(lengths)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode many words per tokenizer call, then map ids back to words by byte offset."""
        data, bounds = to_utf8_buffer(words)
        can_concat = _find_word_boundaries(data)[bounds]
        can_concat[:-1] &= np.diff(bounds) > 1
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_each(data, bounds[~can_concat])
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        if byte_offsets[-1] != len(data):
            ids, offsets = self._encode_each(data, bounds)
            return pa.LargeListArray.from_arrays(offsets, ids)
        return pa.LargeListArray.from_arrays(np.searchsorted(byte_offsets, bounds), ids)

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.zeros(0, np.uint32)]
        for text in as_binary(data, offsets).tolist():
            batch = [text.decode(errors="replace")]
            (encoding,) = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
        return np.concatenate(ids), np.cumsum(list(map(len, ids)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """The byte length of each token by id, or None if the tokenizer is not plain byte-level."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
            or not all(token["special"] for token in config["added_tokens"])
        ):
            return None
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _split_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at word boundaries and return dictionary-encoded words and per-text offsets."""
    is_boundary = _find_word_boundaries(data)
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return as_binary(data, bounds).dictionary_encode(), np.searchsorted(bounds, offsets)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking those no token can span.

    A boundary occurs at a space before a visible character, and between an ASCII letter and a
    following non-letter ASCII character.
    """
    is_visible = np.frombuffer(data.tobytes().translate(_IS_VISIBLE_BYTE), bool)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == SPACE) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_boundary
