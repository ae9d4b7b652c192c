import hashlib
import os

import pytest
import sentencepiece

from archivepulse.llm import sentence_pieces
from archivepulse.llm.sentence_pieces import document_pieces, encode_and_decode

from .made_rows import EMPTY, odd_documents

#: Made-up texts with runs of spaces, written markers, control characters and special strings.
ODD_TEXTS = [
    " ", "  ", "a  b", "  a   b  ", "▁", "a▁b ▁ c", "▁▁▁x▁", "\ta\n\n b\r\n", " x　y", "<s> hi</s> <unk>",
    "<0x41> a\x00b", "ﬁ Ａ é é 🎉🎉 🏽", "x" * 5000, " " * 3000, "a " * 3000, "̈ ​ ﻿",
]


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE), "rb") as file:
        return file.read()


@pytest.mark.parametrize("block_bytes", [1 << 24, 700])
def test_ids_and_texts_equal_the_library(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(sentence_pieces, "BLOCK_BYTES", block_bytes)
    made = [(9000 + k, t, None, 1, "x") for k, t in enumerate(ODD_TEXTS)]
    docs = odd_documents(spark, seed=3)
    docs = docs.union(spark.createDataFrame(made, docs.schema))
    library = sentencepiece.SentencePieceProcessor(model_proto=model())
    want = [(r.doc_id, library.encode(r.text or ""), library.decode(library.encode(r.text or ""))) for r in docs.collect()]
    found = encode_and_decode(docs, model()).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_document_digests(spark, tmp_path):
    texts = {1: "Made-up text, twice  spaced", 2: None, 3: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_proto=model())

    def row(doc_id, text):
        ids = library.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        return doc_id, len(ids), *digests

    found = document_pieces(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, found.collect())) == [row(*item) for item in texts.items()]


def test_empty_table(spark):
    assert encode_and_decode(spark.createDataFrame([], EMPTY), model()).count() == 0
