"""Ids and decoded texts against the sentencepiece library's own, over texts made up for the tests."""

import hashlib
import os
from array import array

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockcast.llm import queries, sentence_pieces

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  two  spaces ", "▁ marker▁", "tab\tand\nline\r\n\n", "</s><s> <unk> <0x41>", "😀 日本語 é́", "\x00", "word " * 20_000, "x" * 50_000]


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.read_model(MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode(encoder, text):
    return array("i", next(encoder.encode([text]))).tolist()


def test_ids_and_texts_equal_the_library(spark, model, library):
    rows = spark.createDataFrame([(t, 1) for t in ODD + ODD], "text string, ids int")
    found = rows.select("text", sentence_pieces.tokenized(F.col("text"), model).alias("found"))
    for row in found.collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.found.ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.found.decoded == library.decode(ids)
    assert found.limit(0).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from(" \t▁<>s/")))
def test_any_text_has_the_ids_of_the_library(model, library, text):
    assert encode(sentence_pieces.PieceEncoder(model), text) == library.encode(text, add_bos=True, add_eos=True)


def test_a_full_table_changes_nothing(model, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "TABLE_WORDS", 2)
    encoder = sentence_pieces.PieceEncoder(model)
    assert encoder.by_word
    for text in ("one two three one two", "four " * 3, "two " + "x" * 100):
        assert encode(encoder, text) == library.encode(text, add_bos=True, add_eos=True)
    assert "▁" + "x" * 100 not in encoder.table and "▁one" not in encoder.table


def test_models_whose_pieces_cross_markers_get_whole_texts(model, library):
    encoder = sentence_pieces.PieceEncoder(model)
    encoder.by_word = False
    assert encode(encoder, "a b  c") == library.encode("a b  c", add_bos=True, add_eos=True)
    assert not encoder.table


def test_documents_have_the_digests_of_the_library(spark, library, tmp_path):
    texts = dict(enumerate(ODD))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.document_pieces(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        digests = hashlib.sha256(array("I", ids).tobytes()), hashlib.sha256(library.decode(ids).encode())
        assert row[1:] == (len(ids), *(d.hexdigest() for d in digests))
