"""Tests that packing emits each token exactly once, fills sequences and groups similar documents."""

import itertools
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studylake.llm.hilbert import hilbert_index
from studylake.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from studylake.llm.queries import packed_pieces
from studylake.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import to_multiset

FRAGMENTS = [
    *" \n\t\r,.'sa1Z-é\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\x85\x1c😀",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def tokenizers(name: str = DEFAULT_TOKENIZER) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def encode_with_eos(text: str | None) -> list[int]:
    return tokenizers()[0].encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(texts=["\n\n<|endoftext|>", "a  <|endoftext|> b"])
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = tokenizers(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    pieces = pack_documents(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS)), sequence_length=100
    )
    unpacked, token_stream = [], []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        if piece.start == 0:
            unpacked.append((piece.doc_id, []))
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.start, piece.length) == (len(unpacked[-1][1]), len(ids))
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), 100)
        unpacked[-1][1].extend(ids)
        token_stream.extend(ids)
    expected = Counter(
        (doc_id, tuple(encode_with_eos(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in unpacked) == expected

    sequences = (
        assemble_sequences(pieces, 100, pad_id=7).orderBy("sequence_id").collect()
    )
    last_length = sequences[-1].n_tokens
    padding = [] if last_length.bit_count() == 1 else [7] * (100 - last_length)
    assert (
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
        == token_stream + padding
    )


def test_packing_groups_documents_by_topic_regardless_of_partitioning(spark, set_conf):
    topics = ["ka lo mi", "str ung eit", "qui eau ent", "zz yx wv"]
    docs = documents(
        spark, [(n, generate_text(n, 300, topics[n % 4])) for n in range(200)]
    )
    pieces = pack_documents(docs).collect()
    order = [
        piece.doc_id
        for piece in sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
        if not piece.start
    ]
    assert sum(a % 4 == b % 4 for a, b in itertools.pairwise(order)) > 180
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert to_multiset(pack_documents(docs.repartition(3))) == to_multiset(pieces)


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).collect() == []


def test_piece_checksums_match_reference_token_ids(spark, small_data):
    ids = {
        doc_id: encode_with_eos(text)
        for doc_id, text in read_stored_rows(small_data, "documents", "doc_id", "text")
    }
    doc_offsets = defaultdict(int)
    for piece in packed_pieces(spark, small_data).orderBy("start").collect():
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]], "<u4")
        )
        assert piece.offset + piece.length <= 2048
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
