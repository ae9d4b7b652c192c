import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from archivepulse.llm import token_alignment
from archivepulse.llm.token_alignment import Alignment, aligned_documents, aligned_groups, compressed, product

from .made_rows import EMPTY, odd_documents

#: Made-up texts: special strings, a written mark, runs of one letter, control characters, several scripts.
ODD_TEXTS = ["<|endoftext|> <s> x", "a▁b", "x" * 700, "   \n\n  a", "a\x00b", "ﬁ Ａ 中文 🎉 नमस्ते", "qzxj" * 60, " "]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{token_alignment.BYTE_LEVEL_FILE}", encoding="utf-8") as a, open(f"{folder}/{token_alignment.PIECE_FILE}", "rb") as b:
        return a.read(), b.read()


def brute_force(rows, byte_level, model):
    """Per row its groups by walking along both tokenizers' tokens, then all links counted one by one."""
    a_side = tokenizers.Tokenizer.from_str(byte_level)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_proto=model)
    byte_level_alphabet = tokenizers.decoders.ByteLevel()

    def b_bytes(k):
        piece = b_side.id_to_piece(k)
        return bytes([int(piece[1:-1], 16)]) if b_side.is_byte(k) else piece.replace("▁", " ").encode()

    def a_size(k):
        # Each character of a byte-level token stands for one byte.
        return len(a_side.id_to_token(k))

    found = []
    for text in rows:
        groups = []
        if text and b"".join(map(b_bytes, b_side.encode(text))) == (" " + text).encode():
            ends = []
            for ids, size in ((a_side.encode(" " + text, add_special_tokens=False).ids, a_size), (b_side.encode(text), lambda k: len(b_bytes(k)))):
                at, side = 0, {}
                for k in ids:
                    side[at := at + size(k)] = k
                ends.append(side)
            group = ([], [])
            for end in sorted(set(ends[0]) | set(ends[1])):
                for ids, side in zip(group, ends):
                    ids += [side[end]] if end in side else []
                if end in ends[0] and end in ends[1]:
                    groups.append(group)
                    group = ([], [])
        found.append(groups)
    held = Counter()
    for groups in found:
        held.update({(a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids})
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    out = []
    for groups in found:
        links = [(a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(held[link] == most[link[0]] for link in links), sum(held[link] for link in links), written,
        ))
    return out, held


@pytest.mark.parametrize("sizes", [(1 << 20, 1 << 24), (300, 900)])
def test_alignment_equals_brute_force(spark, monkeypatch, files, sizes):
    monkeypatch.setattr(token_alignment, "ALIGN_BYTES", sizes[0])
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", sizes[1])
    docs = odd_documents(spark, seed=5)
    docs = docs.union(spark.createDataFrame([(9000 + k, t, None, 1, "x") for k, t in enumerate(ODD_TEXTS)], docs.schema))
    rows = docs.collect()
    want, held = brute_force([r.text for r in rows], *files)
    found = Alignment(docs, *files)
    digests = [hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "" for w in want]
    expected = [(r.doc_id, *w[:-1], d) for r, w, d in zip(rows, want, digests)]
    assert sorted(map(tuple, found.documents().collect()), key=repr) == sorted(expected, key=repr)
    assert {(r.a_id, r.b_id): r.documents for r in found.links().collect()} == held
    groups = aligned_groups(docs, *files).collect()
    assert sorted(map(tuple, groups), key=repr) == sorted([(r.doc_id, w[-1]) for r, w in zip(rows, want)], key=repr)


def test_sparse_product_equals_the_dense_one():
    draw = np.random.default_rng(4)
    for height, inner, width in ((1, 1, 1), (7, 5, 9), (30, 40, 20)):
        left, right = (draw.integers(0, 3, shape) * draw.integers(0, 2, shape) for shape in ((height, inner), (inner, width)))

        def sparse(matrix):
            rows, columns = np.nonzero(matrix)
            times = matrix[rows, columns]
            return compressed(np.repeat(rows, times), np.repeat(columns, times), *matrix.shape)

        rows, columns, weights = product(sparse(left), sparse(right), width)
        dense = np.zeros((height, width), np.int64)
        dense[rows, columns] = weights
        assert (dense == left @ right).all() and len(set(zip(rows, columns))) == len(rows)


def test_byte_level_words_are_cut_as_by_the_tokenizer_library(files):
    encoding, _ = token_alignment.byte_level_encoding(files[0])
    library = tokenizers.Tokenizer.from_str(files[0])
    draw = random.Random(2)
    characters = [chr(draw.randrange(0xD800)) for _ in range(4000)] + list("  \n\t'sré1.") * 200
    texts = ["".join(draw.choices(characters, k=40)) for _ in range(500)]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert encoding.encode_ordinary(text) == found.ids


def test_registered_columns_and_empty_table(spark, tmp_path, files):
    assert Alignment(spark.createDataFrame([], EMPTY), *files).documents().count() == 0
    spark.createDataFrame([(1, None), (2, "One made-up text")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in aligned_documents(spark, str(tmp_path)).collect()}
    assert tuple(found[1]) == (1, 0, 0, 0, 0, 0, 0, "") and found[2].n_links == found[2].count_sum > 0
