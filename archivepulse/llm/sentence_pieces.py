"""SentencePiece encoding and decoding that segments every distinct word once.

In the models this serves no piece goes on past a white-space marker, so the marks cut a
text into words that are segmented independently.  Texts are gathered in blocks.  Each block
sends its distinct words, dealt by hash into buckets, and which word stands where.  In a bucket
the words of all blocks meet, each distinct one is segmented once, and the ids go back to the
blocks, where they are joined by position.  A frequent word thus counts once per block, not once
per occurrence, and words travel packed, not as rows of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import blocks, pack, ready, run_hashes, table, texts, unpack

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Bytes of text whose words are told apart together; more give fewer rows and need more memory.
BLOCK_BYTES = 16 << 20

_PACKED = "bucket long, block long, data binary"
_RESULT = "doc_id long, ids array<int>, text string"


def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model's processor; fails if its pieces can cross marks or it changes more than white space."""
    found = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = [p for p in map(found.id_to_piece, range(found.get_piece_size())) if MARK in p.lstrip(MARK)]
    if crossing:
        raise ValueError(f"pieces go on past a white-space mark: {crossing[:3]}")
    # Double spaces, a ligature and a full-width letter; the model must only add and mark white space.
    if found.normalize(" a  ﬁ Ａ ") != f"{MARK}{MARK}a{MARK}{MARK}ﬁ{MARK}Ａ{MARK}":
        raise ValueError("the model normalises texts, so its words cannot be told apart beforehand")
    return found


def marked_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, each with the spaces before it, and the number in each text.

    A space goes in front of every text that is not empty, as the model adds one too.
    """
    column = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), MARK, " ")
    nothing, front = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    column = pc.if_else(pc.equal(column, nothing), nothing, pc.binary_join_element_wise(front, column, nothing))
    data, starts = texts(column)
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[starts[:-1][np.diff(starts) > 0]] = True
    cuts = np.append(np.flatnonzero(begins), len(data))
    counts = np.diff(np.searchsorted(cuts[:-1], starts))
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    return words, counts


def _packed(buckets: list[int], blocks_: list[int], data: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(buckets, pa.int64()), pa.array(blocks_, pa.int64()), pa.array(data, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "block", "data"])


def _split(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same partition gives the same block numbers when a lost task is run again.
        first = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(blocks(batches, "text", BLOCK_BYTES), first):
            words, counts = marked_words(rows.column("text"))
            coded = words.dictionary_encode()
            data, starts = texts(coded.dictionary)
            bucket = (run_hashes(data, starts[:-1], starts[1:]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            # Words are numbered by how often they occur, as small numbers take less room.
            standing = place[coded.indices.to_numpy()]
            often = np.bincount(standing, minlength=len(order)).astype(np.int32)
            number_of = np.empty(len(order), np.int32)
            number_of[np.argsort(-often, kind="stable")] = np.arange(len(order))
            ids = rows.column("doc_id")
            positions = pack(
                pc.fill_null(ids, 0).to_numpy(zero_copy_only=False),
                pc.is_valid(ids).to_numpy(zero_copy_only=False),
                counts.astype(np.int32),
                often,
                number_of[standing],
            )
            found, begins = np.unique(bucket[order], return_index=True)
            sent = []
            for low, high in zip(begins, [*begins, len(order)][1:], strict=True):
                part, ends = texts(coded.dictionary.take(pa.array(order[low:high])))
                sent.append(pack(np.diff(ends).astype(np.int32), part))
            # Positions have a bucket of their own, below those of words.
            yield _packed([-1 - number, *found.tolist()], [number] * (len(sent) + 1), [positions, *sent])

    return run


class _Segmenter:
    """Segments words that each begin with a space."""

    def __init__(self, model: bytes):
        self.pieces = pieces = processor(model)
        names = [pieces.id_to_piece(k) for k in range(pieces.get_piece_size())]
        self.sizes = np.array([1 if pieces.is_byte(k) else len(n.replace(MARK, " ").encode()) for k, n in enumerate(names)])

    def __call__(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        # Blank words would join the next one, so they are segmented on their own.
        blank = pc.equal(pc.utf8_rtrim(words, " "), pa.scalar("", words.type))
        lone = [self.pieces.piece_to_id(MARK)]
        # The processor adds the first mark itself, but not to an empty text.
        spaces = [self.pieces.encode(word[1:]) or lone for word in words.filter(blank).to_pylist()]
        others = words.filter(pc.invert(blank))
        ids = np.array(self.pieces.encode("".join(others.to_pylist())[1:]), np.int32)
        ends = np.cumsum(pc.binary_length(others).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.append(0, np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1).astype(np.int32)
        found = pa.concat_arrays([pa.array(spaces, pa.list_(pa.int32())), pa.ListArray.from_arrays(cuts, ids)])
        # Where each word stands now that blank ones come first.
        moved = np.argsort(np.argsort(~blank.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return found.take(pa.array(moved))


def _segment(model: bytes) -> Callable:
    def run(bucket: pa.Table) -> pa.Table:
        if bucket.column("bucket")[0].as_py() < 0:
            return bucket
        unpacked = [unpack(data) for data in bucket.column("data").to_pylist()]
        ends = np.append(0, np.cumsum(np.concatenate([sizes for sizes, _ in unpacked]), dtype=np.int64))
        data = np.concatenate([part for _, part in unpacked])
        coded = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
        segmented = _Segmenter(model)(coded.dictionary)
        sent, at = [], 0
        for sizes, _ in unpacked:
            ids = segmented.take(coded.indices.slice(at, len(sizes)))
            sent.append(pack(pc.list_value_length(ids).to_numpy(), ids.flatten().to_numpy()))
            at += len(sizes)
        return bucket.set_column(2, "data", pa.array(sent, pa.binary()))

    return run


def _join_by_position(model: bytes) -> Callable:
    def run(block: pa.Table) -> pa.Table:
        positions, *buckets = block.sort_by("bucket").column("data").to_pylist()
        doc_ids, known, counts, often, standing = unpack(positions)
        places = np.argsort(-often, kind="stable")[standing]
        words = [unpack(data) for data in buckets]
        ends = np.append(0, np.cumsum(np.concatenate([n for n, _ in words] or [[]]), dtype=np.int64))
        table_ = pa.LargeListArray.from_arrays(ends, np.concatenate([ids for _, ids in words] or [np.zeros(0, np.int32)]))
        found = table_.take(pa.array(places))
        text_ends = np.append(0, np.cumsum(counts, dtype=np.int64))
        id_ends = np.append(0, np.cumsum(pc.list_value_length(found).to_numpy(), dtype=np.int64))[text_ends]
        ids = found.flatten()
        numbers = ids.to_numpy()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        decoded = [pieces.decode(numbers[low:high].tolist()) for low, high in zip(id_ends[:-1], id_ends[1:], strict=True)]
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64(), mask=~known),
                "ids": pa.LargeListArray.from_arrays(id_ends, ids).cast(pa.list_(pa.int32())),
                "text": pa.array(decoded, pa.string()),
            }
        )

    return run


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, the ids of each text and the text decoded from them, for every row of ``docs`` (doc_id, text, ...).

    ``model`` is a SentencePiece model's content.  Ids are those the library gives without begin
    or end ids.  Null counts as the empty text, which has no ids.  Strings like ``<s>`` in a text
    are ordinary text.  Repeated rows come back as often as they came in; other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    processor(model)
    # A task holds one bucket at a time, so more shuffle partitions mean less memory for each.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    words = rows.mapInArrow(_split(buckets), _PACKED)
    segmented = words.groupBy("bucket").applyInArrow(_segment(model), _PACKED)
    return segmented.groupBy("block").applyInArrow(_join_by_position(model), _RESULT)


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Number of ids, digest of the ids and digest of the decoded text of every document.

    ``model`` is a model file, by default the one in the folder that TOKENIZER_DIR names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        found = encode_and_decode(table(spark, root, "documents"), file.read())
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
