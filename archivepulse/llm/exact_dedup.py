"""Exact duplicates by full text, owned by compressed radix tries.

Texts are equal when they agree after all ASCII white space is deleted.  Every task first
collapses the copies it reads itself in a small trie, so a text with millions of copies
leaves it once.  The survivors are dealt out by length and content hash; each partition
inserts the full byte strings into one Patricia trie, whose terminal nodes hold the best
copy and the group's size.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import SPACES, table

#: Bytes of text a trie keeps in memory before it moves a subtree to disk.
TRIE_BYTES = 64 << 20

#: (code points of the original text, minus its doc_id, copies); the greatest pair stays.
Owner = tuple[int, int, int]
#: Stands for a null doc_id: any real id is preferred.
_NO_ID = -(1 << 63)


def _better(a: Owner, b: Owner) -> Owner:
    return (*max(a[:2], b[:2]), a[2] + b[2])


class _Node:
    __slots__ = ("edge", "children", "owner", "file")

    def __init__(self, edge: bytes, owner: Owner | None = None):
        self.edge, self.owner = edge, owner
        self.children: dict[int, _Node] = {}
        self.file = None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings to owners, with compressed edges; large subtrees wait in temporary files.

    The files belong to the task that fills the trie and vanish when they are closed; a
    lost task starts its partition again.
    """

    def __init__(self, most_bytes: int = TRIE_BYTES):
        self.root, self.most, self.held = _Node(b""), most_bytes, 0

    def insert(self, key: bytes, owner: Owner) -> None:
        node, at = self.root, 0
        while True:
            if node.file is not None:
                pickle.dump((key[at:], owner), node.file)
                return
            if at == len(key):
                node.owner = _better(node.owner, owner) if node.owner else owner
                return
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = _Node(key[at:], owner)
                self.held += len(key) - at + 200
                if self.held > self.most:
                    self._spill()
                return
            edge = child.edge
            if key.startswith(edge, at):
                node, at = child, at + len(edge)
                continue
            same = _shared(edge, key[at : at + len(edge)])
            upper = _Node(edge[:same])
            child.edge = edge[same:]
            upper.children[edge[same]] = child
            node.children[key[at]] = upper
            node, at = upper, at + same

    def _spill(self) -> None:
        """Moves the heaviest subtree below the first branch to a file."""
        node = self.root
        while len(node.children) == 1 and node.owner is None:
            (node,) = node.children.values()
        weights = {b: _weight(c) for b, c in node.children.items() if c.file is None}
        if not weights:
            self.most *= 2
            return
        child = node.children[max(weights, key=weights.get)]
        file = tempfile.TemporaryFile()
        for key, owner in _entries(child, b""):
            below = _stored(owner) if hasattr(owner, "read") else [(b"", owner)]
            for rest, found in below:
                pickle.dump((key[len(child.edge) :] + rest, found), file)
        child.children, child.owner, child.file = {}, None, file
        self.held -= max(weights.values()) - len(child.edge)

    def items(self) -> Iterator[tuple[bytes, Owner]]:
        """Every distinct string with its owner; files are read back one subtree at a time."""
        for key, owner in _entries(self.root, b""):
            if not hasattr(owner, "read"):
                yield key, owner
                continue
            below = PatriciaTrie(self.most)
            for rest, found in _stored(owner):
                below.insert(rest, found)
            for rest, found in below.items():
                yield key + rest, found


def _stored(file) -> Iterator[tuple[bytes, Owner]]:
    """What a subtree's file holds; it is closed, and so deleted, at the end."""
    with file:
        file.seek(0)
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def _weight(node: _Node) -> int:
    total, todo = 0, [node]
    while todo:
        x = todo.pop()
        total += len(x.edge) + 200
        todo += x.children.values()
    return total


def _entries(top: _Node, before: bytes) -> Iterator:
    """(string, owner) below a node, or (string, file) for a subtree on disk."""
    todo = [(top, before)]
    while todo:
        node, prefix = todo.pop()
        prefix += node.edge
        if node.file is not None:
            yield prefix, node.file
        if node.owner is not None:
            yield prefix, node.owner
        todo += [(child, prefix) for child in node.children.values()]


def _normal(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").translate(None, SPACES)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts of each batch with their best copy so far."""
    for batch in batches:
        trie = PatriciaTrie()
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            trie.insert(_normal(text), (len(text or ""), _NO_ID if doc_id is None else -doc_id, 1))
        rows = list(trie.items())
        columns = [
            [len(k) for k, _ in rows],
            [zlib.crc32(k) for k, _ in rows],
            [k for k, _ in rows],
            *([o[i] for _, o in rows] for i in range(3)),
        ]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["n_bytes", "content", "body", "points", "id", "copies"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inserts a partition's strings into one trie and gives the owner of each."""
    trie = PatriciaTrie()
    for batch in batches:
        body, points, ids, copies = (batch.column(n).to_pylist() for n in ("body", "points", "id", "copies"))
        for key, *owner in zip(body, points, ids, copies, strict=True):
            trie.insert(key, tuple(owner))
    rows: list[tuple] = []

    def out() -> pa.RecordBatch:
        names = ["text_sha256", "keep_id", "group_size"]
        kinds = [pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(3)], names)

    for key, (_, minus, copies) in trie.items():
        rows.append((hashlib.sha256(key).hexdigest(), None if minus == _NO_ID else -minus, copies))
        if len(rows) == 10_000:
            yield out()
            rows = []
    yield out()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashlib.sha256(_normal(t)).hexdigest() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "text_sha256"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of ``docs``.

    Of equal texts the copy with the most code points stays, then the smallest doc_id.
    Null and blank texts are equal to each other.  A null doc_id stays only in a group
    without any other.  Rows that repeat a doc_id and a text count as copies and are all
    marked kept or not alike.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    distinct = rows.mapInArrow(
        _collapse, "n_bytes long, content long, body binary, points long, id long, copies long"
    )
    owners = distinct.repartition("n_bytes", "content").mapInArrow(
        _own, "text_sha256 string, keep_id long, group_size long"
    )
    return (
        rows.mapInArrow(_digests, "doc_id long, text_sha256 string")
        .join(owners, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")
    )


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate groups of the documents table."""
    return exact_duplicates(table(spark, root, "documents"))
