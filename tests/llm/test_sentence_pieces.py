"""Tests that the prefix-table tokenizer encodes and decodes like the sentencepiece library."""

import os
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    text,
    with_colliding_columns,
)
from tillroll.llm import piece_model
from tillroll.llm.piece_model import SPACE, PieceModel
from tillroll.llm.queries import sentence_piece_round_trip
from tillroll.llm.sentence_pieces import DEFAULT_MODEL, SentencePieces, with_token_ids

TIE_PRONE = st.text(f"  {SPACE}aet=-*\n\r<s>é1", max_size=60)
IDS = st.lists(
    st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=8
)


@pytest.fixture(scope="module")
def models():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | TIE_PRONE, min_size=1))
def test_encode_matches_reference_for_arbitrary_text(models, texts):
    model, reference = models
    assert model.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_encode_matches_reference_for_all_pieces_and_repeated_spaces(models):
    model, reference = models
    texts = [a + b for a, b in zip(model.pieces, reversed(model.pieces), strict=True)]
    texts += [
        f"{affix}{' ' * count}{affix}" for count in range(100) for affix in ("", "a")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(IDS, min_size=1))
def test_decode_matches_reference_for_arbitrary_ids(models, id_lists):
    model, reference = models
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [reference.decode(ids) if ids else "" for ids in id_lists]


def test_cache_eviction_does_not_change_token_ids(models, monkeypatch):
    monkeypatch.setattr(piece_model, "REMEMBERED_BYTES", 2_000)
    monkeypatch.setattr(piece_model, "REMEMBERED_PAIRS", 100)
    model, reference = models
    for seed in range(40):
        texts = [text(seed % 7, 60), text(seed, 60)]
        assert model.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_sample_digests_match_reference(spark, sample, models):
    _, reference = models
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    texts = table["text"].to_pylist()
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(reference.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in zip(table["doc_id"].to_pylist(), reference.encode(texts))
    ]
    assert collect_rows(sentence_piece_round_trip(spark, sample)) == expected


def test_edge_case_rows(spark, models):
    _, reference = models
    rows = [
        (1, None),
        (2, ""),
        (3, "e" * 100_000),
        (4, text(0, 100_000)),
        *[(None, "a b")] * 2,
    ]
    df = with_colliding_columns(make_documents(spark, rows), "token_ids", "n_tokens")
    encoded_df = with_token_ids(df)
    decoded_df = encoded_df.withColumn(
        "decoded", SentencePieces(spark).decode("token_ids")
    )
    assert collect_rows(decoded_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, reference.encode(document or ""), document or "")
        for doc_id, document in rows
    ]
    assert_columns_preserved(encoded_df)
    assert with_token_ids(df.limit(0)).isEmpty()
