"""Near-duplicate documents by SimHash, found with multi-index hashing.

A document's fingerprint has 64 bits; near copies differ in few of them.  The fingerprint
is cut into segments.  If two fingerprints differ in at most ``distance`` bits, they differ
in very few bits of some segment, so small Hamming balls around the segment values meet.
The balls are the keys of a table; fingerprints under one key are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import LOWER, table
from archivepulse.operators.components import connected_components

SHINGLE_WORDS = 4
DISTANCE = 4
SEGMENTS = 3
#: Keys with more fingerprints are compared by several tasks, block against block.
BLOCK = 20_000
#: Groups up to this size are compared pair by pair, larger ones by following links.
SMALL = 24


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    tokens = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    last = ends[min(words, len(tokens)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(first, last, strict=True)), np.uint64, len(last)
    )
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def segment_plan(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(shift, bits, radius) of each segment.

    With ``distance = segments * q + a``, fingerprints within the distance differ in at
    most q bits of one of the first a + 1 segments or in at most q - 1 bits of another.
    """
    q, a = divmod(distance, segments)
    plan, shift = [], 0
    for k in range(segments):
        bits = 64 // segments + (k < 64 % segments)
        plan.append((shift, bits, q if k <= a else q - 1))
        shift += bits
    return [p for p in plan if p[2] >= 0]


def _ball_keys(plan: list[tuple[int, int, int]]) -> Callable:
    """Rows (key, fingerprint): each segment value with up to ``radius`` of its zero bits set.

    Two values that differ in at most ``radius`` bits meet where both hold all those bits,
    so half of each ball is enough.
    """
    masks = [
        [sum(1 << b for b in chosen) for size in range(radius + 1) for chosen in combinations(range(bits), size)]
        for _, bits, radius in plan
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, (shift, bits, _) in enumerate(plan):
                value = (prints >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
                keys, owners = [], []
                for mask in masks[number]:
                    free = (value & np.uint64(mask)) == 0
                    keys.append((value[free] | np.uint64(mask)) * np.uint64(len(plan)) + np.uint64(number))
                    owners.append(prints[free])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).view(np.int64)) for x in (keys, owners)], ["key", "print"]
                )

    return run


def _follow(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join up everything within reach in one group, without listing all pairs."""
    links, rest = [], prints
    while len(rest) > 1:
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            at = todo.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            found = rest[near]
            links += [(at, x) for x in found]
            todo += list(found)
            rest = rest[~near]
    return links


def links_in_groups(group: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Verified links (n x 2) among fingerprints whose neighbouring ``group`` values are equal."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    found = [np.zeros((0, 2), np.uint64)]
    small = np.flatnonzero(np.repeat(sizes <= SMALL, sizes))
    for step in range(1, SMALL):
        small = small[small + step < len(group)]
        small = small[group[small] == group[small + step]]
        if not len(small):
            break
        near = small[np.bitwise_count(prints[small] ^ prints[small + step]) <= distance]
        found.append(np.stack([prints[near], prints[near + step]], axis=1))
    for k in np.flatnonzero(sizes > SMALL):
        links = _follow(np.unique(prints[starts[k] : starts[k] + sizes[k]]), distance)
        found.append(np.array(links, np.uint64).reshape(-1, 2))
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def _compare(distance: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_group, held_print = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            pairs = links_in_groups(group, prints, distance).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for batch in batches:
            group, prints = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            waiting.append((group, prints.view(np.uint64)))
            rows += len(group)
            if rows < 1 << 18:
                continue
            group = np.concatenate([held_group, *(x[0] for x in waiting)])
            prints = np.concatenate([held_print, *(x[1] for x in waiting)])
            # The last group may go on in the next batch, so it waits.
            last = int(np.argmax(group[::-1] != group[-1]))
            cut = len(group) - last if group[0] != group[-1] else 0
            held_group, held_print = group[cut:], prints[cut:]
            waiting, rows = [], 0
            if cut:
                yield links(group[:cut], prints[:cut])
        group = np.concatenate([held_group, *(x[0] for x in waiting)])
        if len(group):
            yield links(group, np.concatenate([held_print, *(x[1] for x in waiting)]))

    return run


def near_links(
    prints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS, block: int = BLOCK
) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    ``prints`` has one column of distinct fingerprints.  Every link is verified on all 64
    bits.  Dense groups give a spanning set of links, not all pairs.  Keys that hold more
    than ``block`` fingerprints are split into blocks, and each pair of blocks is a task's
    work of its own.
    """
    keys = prints.mapInArrow(_ball_keys(segment_plan(distance, segments)), "key long, print long")
    crowded = (
        keys.groupBy("key").count().where(F.col("count") > block)
        .select("key", F.ceil(F.col("count") / block).alias("blocks"))
    )
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    spread = (
        keys.join(crowded, "key", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("key", "print", own.alias("own"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "print")
    )
    grouped = spread.repartition("part").sortWithinPartitions("part")
    return grouped.mapInArrow(_compare(distance), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text, ...).

    The component is the smallest doc_id reachable over fingerprints that differ in at most
    ``distance`` bits.  Null and blank texts have fingerprint zero and link like any other;
    a null doc_id never names a component that holds another.  Repeated rows come back as
    often as they came in, and other columns are ignored.
    """
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(near_links(distinct.select("fingerprint"), distance, segments))
    named = distinct.join(parts, distinct["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part")
    )
    smallest = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    owners = named.join(smallest, "part").select("fingerprint", "component_id")
    return prints.join(owners, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(table(spark, root, "documents"))
