"""Encoding and decoding with a SentencePiece model, against its own library."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhouse.llm import jobs
from ledgerhouse.llm.piece_tokens import Decoder, Encoder, decode_ids, encode_texts, load_model

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = ["", " ", "  two  spaces ", " " * 11, " " * 40 + "x", "line\nbreak\ttab\r", "\x00", "▁mark", "<s> </s> <0x0A>", "🤗 日本語 한국어", "á ﬁ", "a" * 3000, "=" * 999, " ﻿"]


@pytest.fixture(scope="module")
def model():
    return load_model(PATH)


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_texts_made_of_pieces_encode_as_in_the_library(encoder, decoder, library):
    rng = random.Random(5)
    parts = [*rng.sample(sorted(encoder.ids), 2000), *ODD, *"aeiou tn  "]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(4000)]
    ids = library.encode(texts)
    assert [encoder.encode(t) for t in texts] == ids
    assert [decoder.decode(i) for i in ids] == library.decode(ids)


@given(st.text())
@settings(max_examples=300, deadline=None)
def test_any_text(encoder, library, text):
    assert encoder.encode(text) == library.encode(text)


@given(st.lists(st.integers(0, 600), max_size=12))
@settings(max_examples=500, deadline=None)
def test_any_ids_decode_as_in_the_library(decoder, library, ids):
    assert decoder.decode(ids) == library.decode(ids)


def test_words_stay_right_after_the_table_of_words_is_full(monkeypatch, model, library):
    for name in ("KEPT_PARTS", "KEPT_PAIRS"):
        monkeypatch.setattr(f"ledgerhouse.llm.piece_tokens.{name}", 3)
    encoder = Encoder(model)
    text = "one two three four five six one two three four"
    assert encoder.encode(text) == library.encode(text)


def test_tables_with_nulls_clashing_columns_and_no_rows(spark, model, library):
    long = "a long text of many words " * 20_000
    rows = [(1, None, "x"), (2, "", "x"), (3, "to and fro", None), (3, "to and fro", None), (None, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encode_texts(docs, model)
    assert found.columns == ["doc_id", "text", "ids"]
    expected = [(i, library.encode(t or "")) for i, t, _ in rows]
    assert sorted(((r.doc_id, r.ids) for r in found.collect()), key=str) == sorted(expected, key=str)
    assert sorted(r.text for r in decode_ids(found, model).collect()) == sorted(t or "" for _, t, _ in rows)
    assert encode_texts(docs.limit(0), model).count() == 0


def test_job_counts_and_digests(spark, data_dir, library):
    import hashlib

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    source = os.path.join(data_dir, "sf0.001")
    expected = set()
    for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(r.text or "")
        expected.add((r.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert {tuple(r) for r in jobs.piece_round_trip(spark, source).collect()} == expected
