"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece

from orderlens.llm.pieces import PieceCodec, document_pieces, encode_documents

ODD = [
    "", " ", "a", " a", "  a  b", "▁", "▁▁a ▁", "\n", "a\n\n b.\nC", "<s>", "</s> <unk>", "<0x41>", "\0a\0", "日本語 텍스트", "😀😀 é",
    "́a", "﻿x", "�", "x" * 3_000, "ab" * 2_000, " " * 777, "1234567890 " * 4_000,
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def test_random_texts_are_encoded_and_decoded_like_the_library(model_file, library):
    # Texts made up of pieces, of a few letters that merge often, and of characters from everywhere.
    codec, draw = PieceCodec(model_file), random.Random(4)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    letters = [chr(c) for c in [*range(32, 127), *range(0x80, 0x180), *range(0x400, 0x450), *range(0x3040, 0x3100)]]
    for n in range(6_000):
        source = [pieces, "abcde st▁ \n", letters][n % 3]
        text = "".join(draw.choice(source) for _ in range(draw.randint(1, 12)))
        ids = list(codec.encode(text))
        assert ids == library.encode(text, add_eos=True), text
        assert codec.decode(ids) == library.decode(ids), text


def test_documents(spark, model_file, library, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate([*ODD, None, "a"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = {r.doc_id: r for r in encode_documents(docs, model_file).collect()}
    for doc, text, _ in rows:
        ids = library.encode(text or "", add_eos=True)
        assert (got[doc].ids, got[doc].decoded) == (ids, library.decode(ids))
    assert encode_documents(docs.limit(0), model_file).count() == 0

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for r in document_pieces(spark, str(tmp_path)).collect():
        ids = library.encode(rows[r.doc_id][1] or "", add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
