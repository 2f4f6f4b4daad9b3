"""Test sequence packing round trips and compare the tournament tree with naive first-fit."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyfit.llm.corpus import read_corpus, resolve_tokenizer_path
from tallyfit.llm.packing import BinPacker, assemble_sequences, pack_documents
from tallyfit.llm.queries import PACKING_TOKENIZER, sequence_packing
from tallyfit.llm.tokens import TextEncoder
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words

END, PAD = 1, 70_000


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.load(resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


def test_bin_packer_matches_naive_first_fit():
    packer, bin_loads = BinPacker(50), []
    for size in random.Random(6).choices(range(1, 51), k=700):
        bin_index = next(
            (n for n, load in enumerate(bin_loads) if load + size <= 50), len(bin_loads)
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        assert packer.place(size) == (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += size


def test_documents_round_trip_through_packed_sequences(spark, encoder, ids_of):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(" ".join(generate_words(n, 2 * n)) for n in range(80))]
        ),
        (None, "a"),
    ]
    pieces_df = pack_documents(
        documents(spark, rows), encoder, END, 300, group_bytes=30_000
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, PAD, 300).collect()
    }
    unpacked_ids = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        assert piece.start == len(unpacked_ids[piece.doc_id])
        assert piece.length == min(300, piece.doc_tokens - piece.start)
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        unpacked_ids[piece.doc_id] += ids[piece.offset :][: piece.length].tolist()
    assert unpacked_ids == {doc_id: ids_of(text) for doc_id, text in rows}
    for sequence in sequences.values():
        token_count, ids = sum(sequence.lengths), np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == (token_count if token_count.bit_count() == 1 else 300)
        assert (ids == PAD).tolist() == [pos >= token_count for pos in range(len(ids))]
    repartitioned_pieces_df = pack_documents(
        documents(spark, rows[::-1], 5), encoder, END, 300, 30_000
    )
    assert_same_rows(repartitioned_pieces_df, pieces_df)


def test_handles_duplicate_rows_and_empty_input(spark, encoder):
    pieces_df = pack_documents(documents(spark, [(1, None), (1, None)]), encoder, END)
    assert_same_rows(
        pieces_df.select("length", "sequence_id", "offset"), [(1, 0, 0), (1, 0, 1)]
    )
    assert pack_documents(documents(spark, []), encoder, END).collect() == []


def test_rows_with_same_id_stay_distinct_and_spread_across_groups(
    spark, encoder, ids_of
):
    texts = ["the same text"] * 3000 + [
        " ".join(generate_words(n, 40)) for n in range(5)
    ]
    docs_df = documents(spark, [(7, text) for text in texts])
    pieces = pack_documents(docs_df, encoder, END, 50, 9000).collect()
    unpacked_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        unpacked_ids[piece.serial] += np.frombuffer(piece.ids, "<u4").tolist()
    assert sorted(unpacked_ids.values()) == sorted(map(ids_of, texts))
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 400


def test_query_has_correct_checksums_and_low_padding(spark, medium_dir, ids_of):
    token_ids_by_doc = {
        row.doc_id: ids_of(row.text) for row in read_corpus(spark, medium_dir).collect()
    }
    pieces = sequence_packing(spark, medium_dir).collect()
    for piece in pieces:
        expected_ids = np.array(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids_by_doc.values()))
    assert total_tokens > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
