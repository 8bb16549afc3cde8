"""Test unigram encoding against the SentencePiece library and check that round trips are lossless."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from meterlens.llm import pieces, queries
from meterlens.llm.trie import build_trie
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    read_table_rows,
)

short_byte_strings = st.lists(
    st.sampled_from(b"\0ab\xfe"), min_size=1, max_size=12
).map(bytes)


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return pieces.read_piece_model(model_file)


def write_unigram_model(model_file, model, path, byte_fallback=True, tidy_spaces=False):
    """Write the same pieces as a unigram model, rounding scores so the library's sums are exact and often tie."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        proto.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    proto.normalizer_spec.remove_extra_whitespaces = tidy_spaces
    for piece, score in zip(proto.pieces, model.scores):
        piece.score = round(score * 4) / 4
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    path.write_bytes(proto.SerializeToString())
    return str(path)


@settings(deadline=None, database=None)
@given(st.sets(short_byte_strings, max_size=30), short_byte_strings)
def test_trie_finds_all_key_occurrences(keys, text):
    key_ids = {key: key_id for key_id, key in enumerate(keys)}
    matches = build_trie(key_ids).matches(
        np.frombuffer(text + b"\xff", np.uint8), np.arange(len(text))
    )
    spans = [
        (start, end)
        for start in range(len(text))
        for end in range(start + 1, len(text) + 1)
    ]
    expected = [
        (start, end, key_ids[text[start:end]])
        for start, end in spans
        if text[start:end] in keys
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize(
    "options", [{}, {"byte_fallback": False}, {"tidy_spaces": True}]
)
def test_unigram_ids_match_sentencepiece(
    model_file, model, tiny_dir, tmp_path, options
):
    path = write_unigram_model(model_file, model, tmp_path / "unigram.model", **options)
    rng = random.Random(4)
    texts = [text for (text,) in read_table_rows(tiny_dir, "documents", "text")]
    texts += [text for text in EDGE_CASE_TEXTS[1:] if pieces.SPACE_MARKER not in text]
    texts += ["".join(rng.choices("ethanor" * 9 + " \n汉𐐀", k=400)) for _ in range(100)]
    reference = SentencePieceProcessor(model_file=path)
    unigram_model = pieces.read_piece_model(path)
    ids = pieces.encode_texts(pa.array(texts), unigram_model)
    assert ids.to_pylist() == reference.encode(texts)
    assert pieces.decode_ids(ids, unigram_model).to_pylist() == [
        reference.decode(piece_ids) for piece_ids in ids.to_pylist()
    ]


def test_edge_case_rows_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "ab" * 100_000, "many words " * 500_000, "same", "same"]
    docs = documents(
        spark,
        [(None, text, "clash") for text in texts],
        "doc_id long, text string, piece_ids string",
    )
    encoded = pieces.encode_pieces(docs, model)
    decoded = pieces.decode_pieces(encoded, model).drop("piece_ids").collect()
    assert "Exchange" not in get_physical_plan(encoded)
    assert [row.text for row in decoded] == [text or "" for text in texts]
    assert all(row.round_trip for row in decoded)
    assert [(row.n_pieces, row.n_byte_pieces) for row in decoded[:4]] == [
        (0, 0),
        (0, 0),
        (1, 0),
        (3, 2),
    ]
    assert pieces.encode_pieces(docs.limit(0), model).collect() == []


def test_batch_of_empty_texts(model):
    ids = pieces.encode_texts(pa.array(["", ""]), model)
    assert (ids.to_pylist(), pieces.decode_ids(ids, model).to_pylist()) == (
        [[], []],
        ["", ""],
    )


def test_decodes_null_control_and_invalid_ids(spark, model):
    rows = [
        (None,),
        ([1, 2],),
        ([int(model.byte_ids[0xC3])],),
        ([int(model.byte_ids[0x41]), None, 10**6],),
    ]
    decoded = pieces.decode_pieces(
        documents(spark, rows, "piece_ids array<int>"), model
    )
    assert [row.text for row in decoded.collect()] == ["", "", "�", "A ⁇  ⁇ "]


def test_sentencepiece_decodes_query_output(spark, tiny_dir, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    rows = queries.sentence_pieces(spark, tiny_dir).collect()
    texts = dict(read_table_rows(tiny_dir, "documents", "doc_id", "text"))
    assert {row.doc_id: reference.decode(row.piece_ids) for row in rows} == texts
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in rows)
