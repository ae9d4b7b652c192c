"""Which tokens of two tokenizers stand for the same bytes of a text.

Per text, tokens and bytes form two incidence matrices in compressed sparse rows.  The
product of one with the other's transpose holds a link for each pair of tokens that overlap.
Where both tokens of a link end together the text is cut, which gives groups of tokens with
equal bytes.  The product of the two matrices of ids and groups then links all ids that share
a group.  Products are made row by row, adding up what each row's columns lead to.

Texts are aligned once and stored in blocks, since encoding takes most of the time.  How many
documents hold a pair of ids linked is counted over all blocks and then brought back to them.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import blocks, pack, pieces, ready, table, unpack
from archivepulse.session import fresh_location

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Bytes of text that are aligned at once, and whose pairs of ids are stored together.
ALIGN_BYTES = 1 << 20
BLOCK_BYTES = 16 << 20

_STORED = "block long, documents binary, pairs array<long>, held_by array<int>"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


@dataclass
class Rows:
    """A sparse matrix in compressed rows: row r has the columns[starts[r]:starts[r + 1]] with their weights."""

    starts: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def _merged(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of each one's weights."""
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def compressed(rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> Rows:
    """The matrix with the given entries; equal ones add up."""
    keys, weights = _merged(rows * width + columns, np.ones(len(rows), np.int64))
    return Rows(np.searchsorted(keys, np.arange(height + 1) * width), keys % width, weights)


def product(left: Rows, right: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and weight of every entry of left times right, which has ``width`` columns.

    Each entry of a left row brings in the right row it names (Gustavson's method).
    """
    lengths = np.diff(right.starts)[left.columns]
    ends = np.cumsum(lengths)
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[left.columns] - ends + lengths, lengths)
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), lengths)
    keys, weights = _merged(rows * width + right.columns[taken], np.repeat(left.weights, lengths) * right.weights[taken])
    return keys // width, keys % width, weights


class Vocabulary:
    """The bytes of every token of a tokenizer, end to end, and the ids as text."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.inner = np.array([f"{k}," for k in range(len(tokens))], object)

    def closing(self, mark: str) -> np.ndarray:
        """The ids as text before ``mark`` instead of a comma."""
        return np.array([text[:-1] + mark for text in self.inner], object)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)]


#: How byte-level tokenizers of this kind cut a text into words before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(definition: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level tokenizer, given by its JSON text, and the bytes of its tokens.

    The vocabulary writes each byte as one character: printable Latin-1 characters stand for
    themselves, and the characters from 256 on for the other bytes.  Ids must follow the order
    of merges, which then gives the same tokens by rank, in a third of the time.
    """
    found = json.loads(definition)
    model, before = found["model"], found["pre_tokenizer"] or {}
    usual = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    if found["normalizer"] or model["type"] != "BPE" or any(before.get(k) != v for k, v in usual.items()):
        raise ValueError("not a plain byte-level tokenizer")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token["id"] for token in found["added_tokens"]}
    vocabulary = {k: v for k, v in model["vocab"].items() if v not in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if [vocabulary[m] for m in merged] != sorted(set(vocabulary.values()) - {vocabulary[c] for c in byte_of}):
        raise ValueError("token ids do not follow the order of merges")
    ranks = {bytes(byte_of[c] for c in name): k for name, k in vocabulary.items()}
    tokens = [b""] * (max([*ranks.values(), *special]) + 1)
    for token, k in ranks.items():
        tokens[k] = token
    return tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens


def _piece_tokens(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Piece bytes, with marks as spaces and byte pieces as their byte."""
    names = [processor.id_to_piece(k) for k in range(processor.get_piece_size())]
    return [
        bytes([int(name[1:-1], 16)]) if processor.is_byte(k) else name.replace("▁", " ").encode()
        for k, name in enumerate(names)
    ]


@dataclass
class Aligned:
    """Aligned texts: figures and groups of each, and the ids linked in it with the number of links."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    text: np.ndarray
    pair: np.ndarray
    links: np.ndarray


class Aligner:
    """Aligns a byte-level tokenizer (A) with a SentencePiece model (B), given by their files' content."""

    def __init__(self, byte_level: str, model: bytes):
        self.tokenizer, tokens = byte_level_encoding(byte_level)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a, self.b = Vocabulary(tokens), Vocabulary(_piece_tokens(self.processor))
        self.a_last, self.b_last = self.a.closing("|"), self.b.closing(";")

    def _encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers, none for texts that are empty or that a tokenizer does not spell exactly."""
        spaced = [" " + text if text else "" for text in texts]
        a = [np.array(self.tokenizer.encode_ordinary(text), np.int64) for text in spaced]
        b = [np.array(x, np.int64) for x in self.processor.encode(texts, num_threads=1)]
        for k, text in enumerate(spaced):
            whole = text.encode()
            if self.a.spell(a[k]).tobytes() != whole or self.b.spell(b[k]).tobytes() != whole:
                a[k] = b[k] = np.zeros(0, np.int64)
        return a, b

    def align(self, texts: list[str]) -> Aligned:
        a_ids, b_ids = self._encode(texts)
        n_a, n_b = np.array([len(x) for x in a_ids], np.int64), np.array([len(x) for x in b_ids], np.int64)
        a, b = np.concatenate([*a_ids, np.zeros(0, np.int64)]), np.concatenate([*b_ids, np.zeros(0, np.int64)])
        n_bytes = int(self.a.sizes[a].sum())
        once = np.ones(n_bytes, np.int64)
        tokens_by_bytes = Rows(np.append(0, np.cumsum(self.a.sizes[a])), np.arange(n_bytes), once)
        bytes_by_tokens = Rows(np.arange(n_bytes + 1), np.repeat(np.arange(len(b)), self.b.sizes[b]), once)
        a_of, b_of, _ = product(tokens_by_bytes, bytes_by_tokens, len(b))
        # Links run along the text.  Where neither token goes on, both ended at the same byte.
        cut = np.append(True, (a_of[1:] != a_of[:-1]) & (b_of[1:] != b_of[:-1]))[: len(a_of)]
        group = np.cumsum(cut) - 1
        a_group, b_group = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_group[a_of], b_group[b_of] = group, group
        n = int(cut.sum())
        a_text = np.repeat(np.arange(len(texts)), n_a)
        group_text = np.zeros(n, np.int64)
        group_text[a_group] = a_text
        # One row for each id of a text, so that equal links of a text add up.
        rows, row = np.unique(a_text * len(self.a.sizes) + a, return_inverse=True)
        width = len(self.b.sizes)
        ids_by_groups = compressed(row, a_group, len(rows), max(n, 1))
        found, b_id, links = product(ids_by_groups, compressed(b_group, b, n, width), width)
        text, a_id = rows[found] // len(self.a.sizes), rows[found] % len(self.a.sizes)
        return Aligned(
            n_a,
            n_b,
            np.bincount(group_text, minlength=len(texts)),
            self._written(a, a_group, b, b_group, n_a + n_b),
            text,
            a_id * width + b_id,
            links,
        )

    def _written(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        a_last, b_last = np.append(a_group[1:] != a_group[:-1], True), np.append(b_group[1:] != b_group[:-1], True)
        out = np.empty(len(a) + len(b), object)
        out[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = np.where(a_last[: len(a)], self.a_last[a], self.a.inner[a])
        out[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = np.where(
            b_last[: len(b)], self.b_last[b], self.b.inner[b]
        )
        parts, ends = out.tolist(), np.cumsum(sizes).tolist()
        return ["".join(parts[end - size : end])[:-1] for end, size in zip(ends, sizes.tolist(), strict=True)]


def _groups(byte_level: str, model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, model)
        for batch in pieces(batches, "text", ALIGN_BYTES):
            groups = aligner.align(batch.column("text").to_pylist()).groups
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(groups, pa.string())], ["doc_id", "groups"])

    return run


def _store(byte_level: str, model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, model)
        first = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(blocks(batches, "text", BLOCK_BYTES), first):
            figures, digests, pairs, links = [], [], [], []
            for part in pieces(iter([rows]), "text", ALIGN_BYTES):
                found = aligner.align(part.column("text").to_pylist())
                held = np.bincount(found.text, minlength=part.num_rows)
                figures.append(np.stack([found.n_a, found.n_b, found.n_groups, held]))
                digests += [hashlib.sha256(x.encode()).digest() if x else b"" for x in found.groups]
                pairs.append(found.pair)
                links.append(found.links)
            distinct, places, held_by = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            ids = rows.column("doc_id")
            documents = pack(
                pc.fill_null(ids, 0).to_numpy(zero_copy_only=False),
                pc.is_valid(ids).to_numpy(zero_copy_only=False),
                np.concatenate(figures, axis=1).ravel(),
                np.array([len(x) for x in digests], np.uint8),
                np.frombuffer(b"".join(digests), np.uint8),
                places.astype(np.int32),
                np.concatenate(links).astype(np.int64),
            )
            columns = [[number], [documents], [distinct], [held_by.astype(np.int32)]]
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["block", "documents", "pairs", "held_by"]
            )

    return run


def _count_links(stored: pa.Table, counted: pa.Table) -> pa.Table:
    """The documents of a block, given how many documents hold each of its pairs."""
    ids, known, figures, sizes, digests, places, links = unpack(stored.column("documents")[0].as_py())
    counted = counted.sort_by("place")
    count, best = (counted.column(c).to_numpy() for c in ("documents", "best"))
    n_a, n_b, n_groups, held = figures.reshape(4, -1)
    text = np.repeat(np.arange(len(ids)), held)

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(ids), np.int64)
        np.add.at(sums, text, values)
        return sums

    ends = np.cumsum(sizes, dtype=np.int64).tolist()
    raw = digests.tobytes()
    hexed = [raw[end - size : end].hex() for end, size in zip(ends, sizes.tolist(), strict=True)]
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64(), mask=~known),
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": per_text(links),
            "n_best": per_text(links * best[places]),
            "count_sum": per_text(links * count[places]),
            "groups_sha256": pa.array(hexed, pa.string()),
        }
    )


def _rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text)


def aligned_groups(docs: DataFrame, byte_level: str, model: bytes) -> DataFrame:
    """doc_id and the groups of each text, written ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers.

    ``byte_level`` is the JSON text of a byte-level tokenizer, which reads each text with a space in
    front, and ``model`` the content of a SentencePiece model, which adds the space itself.  No special
    tokens are added, and their strings in a text are ordinary text.  Texts that are null or empty, or
    that one of the two does not spell exactly, have no groups.
    """
    ready(docs.sparkSession)
    return _rows(docs).mapInArrow(_groups(byte_level, model), "doc_id long, groups string")


class Alignment:
    """Both tokenizers' tokens aligned over all of ``docs`` (doc_id, text, ...), as in :func:`aligned_groups`.

    Repeated rows count as documents of their own; other columns are ignored.
    """

    def __init__(self, docs: DataFrame, byte_level: str, model: bytes):
        spark = ready(docs.sparkSession)
        self._spark, self._location = spark, fresh_location(spark, "token-alignment")
        _rows(docs).mapInArrow(_store(byte_level, model), _STORED).write.parquet(self._location)
        self._width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_STORED).parquet(self._location)

    def _pairs(self) -> DataFrame:
        held = F.posexplode(F.arrays_zip("pairs", "held_by")).alias("place", "held")
        return self._stored().select("block", held).select("block", "place", "held.pairs", "held.held_by")

    def _counts(self) -> DataFrame:
        counts = self._pairs().groupBy("pairs").agg(F.sum("held_by").alias("documents"))
        return counts.withColumn("a_id", F.expr(f"pairs div {self._width}"))

    def links(self) -> DataFrame:
        """Every linked pair of ids (a_id, b_id) and how many documents hold it."""
        return self._counts().select("a_id", (F.col("pairs") % self._width).alias("b_id"), "documents")

    def documents(self) -> DataFrame:
        """Per document the numbers of tokens, groups and links, and how common its links are.

        n_best counts the links whose pair no other pair of the same a_id exceeds; count_sum adds up the
        documents of each link's pair.  groups_sha256 is the digest of the groups, '' where there are none.
        """
        counts = self._counts()
        most = counts.groupBy("a_id").agg(F.max("documents").alias("most"))
        scored = counts.join(most, "a_id").select(
            "pairs", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best")
        )
        counted = self._pairs().join(scored, "pairs").select("block", "place", "documents", "best")
        stored = self._stored().select("block", "documents")
        return stored.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(_count_links, _RESULT)


def aligned_documents(
    spark: SparkSession, root: str, byte_level: str | None = None, model: str | None = None
) -> DataFrame:
    """The documents table aligned; both arguments name files, by default those in the folder TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        definition = file.read()
    with open(model or os.path.join(folder, PIECE_FILE), "rb") as file:
        return Alignment(table(spark, root, "documents"), definition, file.read()).documents()
