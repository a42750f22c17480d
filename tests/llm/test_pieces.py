"""Piece ids against the SentencePiece library, and the way back to the text."""

from __future__ import annotations

import os
import random

import pytest

from creditflow.llm.pieces import Encoder, PieceModel, decode, encode

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(PATH)


def library_ids(texts):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=PATH).encode(texts, num_threads=1)


def made_up_texts():
    rng = random.Random(2)
    parts = ["the", "tion", " ", "  ", "a", "b", "Über", "straße", "\n", "\t", "привет", "日本", "🙂", "1234", ".", "!!", "ing", "internationalization", "é", "́", "http://x.org/", "aaaaaaaa"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    return texts + [" " * k for k in range(1, 40)] + [" " * k + "x" for k in range(40)] + [" " * k + "é🙂" for k in range(9)] + ["", "z" * 5000, "the " * 3000]


def test_same_ids_as_the_library(model):
    import numpy as np

    texts = made_up_texts()
    for text, found, wanted in zip(texts, Encoder(model).encode(texts), library_ids(texts), strict=True):
        assert np.frombuffer(found, np.int32).tolist() == wanted, text[:80]


def test_real_texts_and_round_trip(spark, model, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text")
    rows = decode(encode(docs, model), model).collect()
    assert [r.piece_ids for r in rows] == library_ids([r.text for r in rows])
    assert all(r.decoded == r.text for r in rows)


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(None, 1), ("", 2), ("a b", 3)], "text string, piece_ids int")
    coded = encode(docs, model)
    assert coded.columns == docs.columns
    assert [r.text for r in decode(coded, model, text="text").collect()] == [None, "", "a b"]
    assert encode(docs.limit(0), model).count() == 0
