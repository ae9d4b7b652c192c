"""Removes passages that an earlier document already holds, down to single bytes.

A repeat is a string of ``length`` bytes that also starts in a document with a smaller
doc_id.  Sorting all suffixes of a corpus is done column by column, as in multi-document
Burrows-Wheeler construction: every round inserts one more symbol in front of each
string's suffix, re-sorts by that symbol alone and carries the common prefixes of
neighbours over.

To spread the work, texts are first cut where equal strings cut alike: every string of
``length`` bytes holds one anchor, the short gram with the smallest hash.  Anchors that
stand in one document only cannot hold a repeat, so their strings stay where they are; the
others travel to their anchor's group.  Lined up at their anchors, equal strings start in
the same column, so each round's suffixes only need comparing with each other.

A passage in very many documents has as many different strings at its edges, where it runs
into other text.  The strings of such a crowded anchor are cut on into single starts, which
are grouped by all their bytes, so no group grows with the passage's documents.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import pieces, ready, run_hashes, table, texts

LENGTH = 50
GRAM = 16
#: Bytes of text cut at a time, and bytes of cut strings sorted in one group.
CUT_BYTES = 2 << 20
GROUP_BYTES = 24 << 20
#: An anchor is crowded once the corpus holds so many different strings around it, one a part not counted.
CROWD = 1 << 14
#: Bytes of documents handled in one group.
PART_BYTES = 4 << 20
#: Stands for a null doc_id, which counts as later than any other.
_LAST = np.iinfo(np.int64).max


#: Columns of packed cut strings and of packed finds.
_CUTS = [("id", "<i8"), ("tag", "<u2"), ("first", "<u4"), ("starts", "u1"), ("left", "u1")]
_FINDS = [("id", "<i8"), ("tag", "<u2"), ("first", "<u4"), ("bits", "<u8")]


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns of one length end to end, compressed; the last may be plain bytes of any length."""
    head = np.array([len(columns[0])], "<i8").tobytes()
    return zstandard.ZstdCompressor(level=1).compress(head + b"".join(c.tobytes() for c in columns))


def _unpack(blob: bytes, kinds: list[tuple[str, str]]) -> list[np.ndarray]:
    """The columns packed by _pack, and the bytes after them."""
    data = zstandard.ZstdDecompressor().decompress(blob)
    n, at, out = int(np.frombuffer(data, "<i8", 1)[0]), 8, []
    for _, kind in kinds:
        out.append(np.frombuffer(data, kind, n, at))
        at += n * np.dtype(kind).itemsize
    return [*out, np.frombuffer(data, np.uint8, offset=at)]


def _gram_hashes(data: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the GRAM bytes from each position, or from the positions in ``at``."""
    eight = np.ndarray((max(len(data) - 7, 0),), "<u8", np.ascontiguousarray(data), strides=(1,))
    low, high = (eight[: len(data) - GRAM + 1], eight[8:]) if at is None else (eight[at], eight[at + 8])
    x = low * np.uint64(0x9E3779B97F4A7C15) + (high ^ (high >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def _copies(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1 ... of every run, end to end."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes)


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all runs end to end, a stretch of runs at a time to keep the indexes small."""
    step = 1 << 14
    parts = [data[_copies(starts[k : k + step], sizes[k : k + step])] for k in range(0, len(starts), step)]
    return np.concatenate([data[:0], *parts])


def _anchored(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """The texts' bytes and row limits, and the strings they are cut into.

    Strings are given by the row, the first start, the number of starts, the place of the
    anchor and the anchor's hash.
    """
    data, rows = texts(batch.column("text"))
    firsts = _copies(rows[:-1], np.maximum(np.diff(rows) - length + 1, 0))
    if not len(firsts):
        return data, rows, *[np.zeros(0, np.int64)] * 4, np.zeros(0, np.uint64)
    hashes = _gram_hashes(data)
    # The high half of the hash decides; among equal grams the leftmost is the anchor.
    ranks = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_sliding_min(ranks, length - GRAM + 1)[firsts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    starts = np.diff(np.r_[begins, len(firsts)])
    first, anchor = firsts[begins], anchors[begins]
    return data, rows, np.searchsorted(rows, first, "right") - 1, first, starts, anchor, hashes[anchor]


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").fill_null(_LAST).to_numpy(zero_copy_only=False)


def _names(hashes: np.ndarray) -> np.ndarray:
    """48-bit names of anchors; two with one name only cost time.

    Anchors have small hashes, so these are mixed again to spread evenly.
    """
    return (hashes * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(16)


def _pack_sorted(values: np.ndarray) -> bytes:
    """Ascending numbers as steps, byte plane by byte plane, which leaves little to store."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack_sorted(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _list_anchors(length: int, ranges: int) -> Callable:
    """The anchors of one part's documents by hash range, those of several documents apart."""

    def run(docs: pa.Table) -> pa.Table:
        part, names, owners, strings = docs.column("part")[0].as_py(), [], [], []
        for batch in pieces(iter(docs.to_batches()), "text", CUT_BYTES):
            data, _, row, first, starts, _, hashes = _anchored(batch, length)
            names.append(_names(hashes))
            owners.append(_ids(batch)[row])
            strings.append(run_hashes(data, first, first + starts + length - 1, strong=False))
        names, owners, strings = (np.concatenate(x) for x in (names, owners, strings))
        order = np.lexsort((strings, names))
        names, owners, strings = names[order], owners[order], strings[order]
        begins = np.flatnonzero(np.r_[True, names[1:] != names[:-1]]) if len(names) else np.zeros(0, np.int64)
        several, more = np.zeros(0, bool), np.zeros(0, np.int64)
        if len(begins):
            several = np.minimum.reduceat(owners, begins) < np.maximum.reduceat(owners, begins)
            # Different strings around the anchor besides the first.
            differs = np.r_[False, strings[1:] != strings[:-1]]
            differs[begins] = False
            more = np.add.reduceat(differs.astype(np.int64), begins)
        rows = []
        for flag in (False, True):
            own, besides = names[begins[several == flag]], more[several == flag]
            at = (own >> np.uint64(16)) * np.uint64(ranges) >> np.uint64(32)
            edges = np.searchsorted(at, np.arange(ranges + 1, dtype=np.uint64))
            rows += [
                (k, part, flag, _pack_sorted(own[low:high]), _pack([besides[low:high].astype("<u4")]))
                for k, (low, high) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
                if high > low
            ]
        kinds = {"range": pa.int64(), "part": pa.int64(), "several": pa.bool_(), "anchors": pa.binary(), "more": pa.binary()}
        return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(kinds.items())})

    return run


def _shared_anchors(lists: pa.Table) -> pa.Table:
    """For each part, its anchors that stand in more than one document of the corpus, crowded ones apart."""
    unpacked = [_unpack_sorted(b.as_py()) for b in lists.column("anchors")]
    sizes = [len(x) for x in unpacked]
    names = np.concatenate(unpacked)
    part = np.repeat(lists.column("part").to_numpy(), sizes)
    several = np.repeat(lists.column("several").to_numpy(), sizes)
    more = np.concatenate([_unpack(b.as_py(), [("more", "<u4")])[0] for b in lists.column("more")]).astype(np.int64)
    order = np.argsort(names, kind="stable")
    begins = np.flatnonzero(np.r_[True, names[order][1:] != names[order][:-1]])
    counts = np.diff(np.r_[begins, len(names)])
    shared = np.repeat((counts > 1) | np.logical_or.reduceat(several[order], begins), counts)
    crowded = np.repeat(np.add.reduceat(more[order], begins) >= CROWD, counts)[shared]
    shared = order[shared]
    # Even numbers for a part's other anchors, odd ones for its crowded ones.
    kind = 2 * part[shared] + crowded
    by = np.argsort(kind, kind="stable")
    kind, shared = kind[by], shared[by]
    edges = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1], True]) if len(shared) else np.zeros(1, int)
    blobs = [_pack_sorted(names[shared[low:high]]) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    kind = kind[edges[:-1]]
    return pa.table({"part": pa.array(kind // 2, pa.int64()), "crowded": pa.array(kind % 2 == 1), "anchors": pa.array(blobs, pa.binary())})


def _in_smaller(data: np.ndarray, first: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of these strings a smaller document has among them too, and the strings' hashes."""
    held, hashes = np.zeros(len(first), bool), run_hashes(data, first, first + sizes, strong=False)
    order = np.lexsort((ids, hashes))
    leads = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]]) if len(order) else order
    lead = np.zeros(len(order), np.int64)
    lead[order] = np.repeat(order[leads], np.diff(np.r_[leads, len(order)]))
    later = np.flatnonzero((ids > ids[lead]) & (sizes == sizes[lead]))
    step = 1 << 16
    for some in (later[k : k + step] for k in range(0, len(later), step)):
        same = _gather(data, first[some], sizes[some]) == _gather(data, first[lead[some]], sizes[some])
        held[some] = np.logical_and.reduceat(same, np.r_[0, np.cumsum(sizes[some])[:-1]])
    return held, hashes


def _cut(length: int, groups: int) -> Callable:
    """Cuts one part's texts at their shared anchors and packs the strings by anchor group.

    Repeats found on the way are packed for the part itself, under the number -1 - part.
    """

    def run(docs: pa.Table, lists: pa.Table) -> pa.Table:
        home = -1 - docs.column("part")[0].as_py()
        anchors = [[np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]]
        for flag, blob in zip(lists.column("crowded").to_pylist(), lists.column("anchors").to_pylist(), strict=True):
            anchors[flag].append(_unpack_sorted(blob))
        crowded = np.unique(np.concatenate(anchors[1]))
        shared = np.unique(np.concatenate([crowded, *anchors[0]]))
        found, blobs = [], []
        for batch in pieces(iter(docs.to_batches()), "text", CUT_BYTES):
            data, rows, row, first, starts, anchor, hashes = _anchored(batch, length)
            names = _names(hashes)
            at = np.minimum(np.searchsorted(shared, names), max(len(shared) - 1, 0))
            held = np.flatnonzero(shared[at] == names) if len(shared) else at[:0]
            if not len(held):
                continue
            row, first, starts, anchor, hashes = (x[held] for x in (row, first, starts, anchor, hashes))
            ids = _ids(batch)[row]
            tag = batch.column("tag").to_numpy(zero_copy_only=False)[row]
            # A string that a smaller document of this batch holds whole is a repeat already.
            # It goes no further, so a passage in very many documents leaves each task once.
            known, _ = _in_smaller(data, first, starts + length - 1, ids)
            bits = np.where(known, (np.uint64(1) << starts.astype(np.uint64)) - np.uint64(1), np.uint64(0))
            apart = ~known & np.isin(names[held], crowded)
            sent = np.flatnonzero(~known & ~apart)
            group = (hashes[sent] % np.uint64(groups)).astype(np.int64)
            sent_first, sent_starts = first[sent], starts[sent]
            if apart.any():
                # One string per start, grouped by its bytes; those that are repeats here stay.
                apart = np.flatnonzero(apart)
                owner = np.repeat(apart, starts[apart])
                single = _copies(first[apart], starts[apart])
                again, own = _in_smaller(data, single, np.full(len(single), length), ids[owner])
                np.bitwise_or.at(bits, owner[again], np.uint64(1) << (single - first[owner])[again].astype(np.uint64))
                sent = np.r_[sent, owner[~again]]
                group = np.r_[group, (own[~again] % np.uint64(groups)).astype(np.int64)]
                sent_first = np.r_[sent_first, single[~again]]
                sent_starts = np.r_[sent_starts, np.ones((~again).sum(), np.int64)]
            finds = np.flatnonzero(bits)
            if len(finds):
                columns = [ids[finds], tag[finds], (first - rows[row])[finds], bits[finds]]
                found.append(np.array([home]))
                blobs.append(_pack([c.astype(k) for c, (_, k) in zip(columns, _FINDS, strict=True)]))
            columns = [ids[sent], tag[sent], sent_first - rows[row[sent]], sent_starts, anchor[sent] - sent_first]
            order = np.argsort(group, kind="stable")
            edges = np.flatnonzero(np.r_[True, group[order][1:] != group[order][:-1], True]) if len(order) else np.zeros(1, int)
            found.append(group[order[edges[:-1]]])
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                own = order[low:high]
                body = _gather(data, sent_first[own], sent_starts[own] + length - 1)
                blobs.append(_pack([*(c[own].astype(k) for c, (_, k) in zip(columns, _CUTS, strict=True)), body]))
        numbers = np.concatenate([np.zeros(0, np.int64), *found])
        return pa.table({"part": pa.array(numbers), "cuts": pa.array(blobs, pa.binary())})

    return run


def column_rounds(columns: Callable[[int], np.ndarray], width: int, strings: int) -> Iterator[tuple]:
    """(column, order, common) from the last column to the first.

    ``order`` sorts the strings by their suffixes from that column on; ``common`` is the
    length of the prefix each shares with the one before it.  ``columns`` gives the symbol
    that a round puts in front of each string's suffix.
    """
    order, common = np.arange(strings), np.zeros(strings + 1, np.uint8)
    for column in range(width - 1, -1, -1):
        symbols = columns(column)[order]
        by = np.argsort(symbols, kind="stable")
        order, symbols = order[by], symbols[by]
        # Neighbours under one symbol share it and what everything between them shared.
        bounds = np.stack([by[:-1] + 1, by[1:] + 1], axis=1).ravel()
        between = np.minimum.reduceat(common, bounds)[::2] if len(bounds) else common[:0]
        common = np.zeros(strings + 1, np.uint8)
        common[1:-1] = np.where(symbols[1:] == symbols[:-1], np.minimum(between, 254) + 1, 0)
        yield column, order, common[:-1]


def repeated_starts(ids: np.ndarray, left: np.ndarray, sizes: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Per string, a bit for each start whose ``length`` bytes also stand in a smaller document.

    The strings lie end to end in ``data``; ``left`` is the place of each one's anchor.
    """
    reach = length - GRAM
    width, n = 2 * reach + GRAM, len(ids)
    begin = reach - left.astype(np.int64)
    bits = np.zeros(n, np.uint64)
    offsets = np.r_[0, np.cumsum(sizes)]
    with tempfile.TemporaryFile() as file:
        # One stretch of the file per column: a round reads the next stretch and no other.
        step = 1 << 14
        file.truncate(width * n)
        for low in range(0, n, step):
            high = min(low + step, n)
            block = np.zeros((width, high - low), np.uint8)
            rows = np.repeat(np.arange(high - low), sizes[low:high])
            block[_copies(begin[low:high], sizes[low:high]), rows] = data[offsets[low] : offsets[high]]
            for column in range(width):
                file.seek(column * n + low)
                file.write(block[column].tobytes())

        def column_of(column: int) -> np.ndarray:
            file.seek(column * n)
            return np.frombuffer(file.read(n), np.uint8)

        for column, order, common in column_rounds(column_of, width, n):
            if column > reach:
                continue
            real = (begin <= column) & (column + length <= begin + sizes)
            found = np.where(real, ids, _LAST)[order]
            runs = np.flatnonzero(common < length)
            least = np.repeat(np.minimum.reduceat(found, runs), np.diff(np.r_[runs, n]))
            again = order[real[order] & (least < found)]
            # A null id is later than all others, so it repeats them too.
            bits[again] |= np.uint64(1) << (column - begin[again]).astype(np.uint64)
    return bits


def _sort_group(length: int, parts: int) -> Callable:
    """Finds the repeats among the strings of one anchor group and packs them by document part.

    What a part has found itself passes through.
    """

    def run(cuts: pa.Table) -> pa.Table:
        group = cuts.column("part")[0].as_py()
        if group < 0:
            home = pa.array([-1 - group] * cuts.num_rows, pa.int64())
            return pa.table({"part": home, "finds": cuts.column("cuts")})
        unpacked = [_unpack(blob.as_py(), _CUTS) for blob in cuts.column("cuts")]
        ids, tag, first, starts, left, data = (np.concatenate(c) for c in zip(*unpacked, strict=True))
        del unpacked
        bits = np.zeros(len(ids), np.uint64)
        sizes = starts.astype(np.int64) + length - 1
        offsets = np.r_[0, np.cumsum(sizes)[:-1]]
        # Anchors of a single document cannot hold a repeat.
        anchors = _gram_hashes(data, offsets + left)
        order = np.argsort(anchors, kind="stable")
        runs = np.flatnonzero(np.r_[True, anchors[order][1:] != anchors[order][:-1]])
        own = ids[order]
        mixed = np.minimum.reduceat(own, runs) < np.maximum.reduceat(own, runs)
        kept = np.sort(order[np.repeat(mixed, np.diff(np.r_[runs, len(order)]))])
        if len(kept):
            body = _gather(data, offsets[kept], sizes[kept])
            bits[kept] = repeated_starts(ids[kept], left[kept], sizes[kept], body, length)
        found = np.flatnonzero(bits)
        part = ids[found] % parts
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.r_[True, part[order][1:] != part[order][:-1], True]) if len(found) else [0]
        blobs = []
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            own = found[order[low:high]]
            blobs.append(_pack([ids[own], tag[own], first[own], bits[own]]))
        return pa.table({"part": pa.array(part[order[edges[:-1]]], pa.int64()), "finds": pa.array(blobs, pa.binary())})

    return run


def _row_key(ids: np.ndarray, tag: np.ndarray) -> np.ndarray:
    ids = ids.astype(np.uint64)
    return (ids << np.uint64(16)) ^ (ids >> np.uint64(48)) ^ tag.astype(np.uint64)


def _mend(length: int) -> Callable:
    """Takes the repeated bytes out of one part's documents."""

    def run(docs: pa.Table, finds: pa.Table) -> pa.Table:
        def column(name: str) -> pa.Array:
            return pa.concat_arrays(docs.column(name).chunks) if docs.num_rows else pa.array([], docs.schema.field(name).type)

        data, rows = texts(column("text"))
        starts = np.zeros(len(data) + 1, np.int32)
        unpacked = [_unpack(b.as_py(), _FINDS)[:4] for b in finds.column("finds")]
        if unpacked and docs.num_rows:
            ids, tag, first, bits = (np.concatenate(c) for c in zip(*unpacked, strict=True))
            own = _row_key(
                column("doc_id").fill_null(_LAST).to_numpy(zero_copy_only=False),
                column("tag").to_numpy(zero_copy_only=False),
            )
            order, wanted = np.argsort(own, kind="stable"), _row_key(ids, tag)
            low, high = (np.searchsorted(own[order], wanted, side) for side in ("left", "right"))
            # Rows that repeat an id and its text all get the finds.
            find = np.repeat(np.arange(len(wanted)), high - low)
            base = rows[order[_copies(low, high - low)]] + first[find]
            for bit in range(length - GRAM + 1):
                starts[base[(bits[find] >> np.uint64(bit)) & np.uint64(1) == 1] + bit] = 1
        sums = np.r_[np.zeros(length, np.int32), np.cumsum(starts[:-1], dtype=np.int32)]
        gone = sums[length:] > sums[: len(data)]
        # A removed run ends with its document.
        begins = gone & ~np.r_[False, gone[:-1]] if len(gone) else gone
        begins[rows[:-1][rows[:-1] < len(data)]] = gone[rows[:-1][rows[:-1] < len(data)]]
        ends = gone & ~np.r_[gone[1:], False] if len(gone) else gone
        ends[rows[1:][rows[1:] > 0] - 1] = gone[rows[1:][rows[1:] > 0] - 1]
        firsts, lasts = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        row = np.searchsorted(rows, firsts, "right") - 1
        limits = np.searchsorted(row, np.arange(docs.num_rows + 1))
        spans = pa.StructArray.from_arrays(
            [pa.array(firsts - rows[row]), pa.array(lasts - rows[row])], ["first", "last"]
        )
        left = np.r_[0, np.cumsum(~gone)][rows]
        rest = data[~gone].tobytes()
        return pa.table(
            {
                "doc_id": column("doc_id"),
                "n_bytes": pa.array(np.diff(rows)),
                "removed": pa.ListArray.from_arrays(pa.array(limits, pa.int32()), spans),
                "kept": pa.array([rest[a:b] for a, b in zip(left[:-1], left[1:], strict=True)], pa.binary()),
            }
        )

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, removed (byte spans) and kept (the remaining bytes) of every row of ``docs``.

    A byte goes if a string of ``length`` bytes over it also starts in a document with a
    smaller doc_id, judged on the texts as given.  Strings never reach from one document
    into the next.  Null texts are empty; a null doc_id counts as the largest.  Rows that
    repeat a doc_id do not repeat each other.  Other columns are ignored.  ``length`` is
    from 17 to 79.
    """
    ready(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tag = (F.crc32(text.cast("binary")) % 65536).cast("int")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("tag", tag)
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    # Strings overlap where they are cut, which makes about four bytes of each.
    groups, parts, ranges = 1 + 4 * total // GROUP_BYTES, 1 + total // PART_BYTES, 1 + total // GROUP_BYTES
    # Spark deals the documents out once; all three steps that read texts use the same shuffle.
    dealt = rows.withColumn("part", F.pmod(F.coalesce("doc_id", F.lit(int(_LAST))), F.lit(parts))).groupBy("part")
    shared = (
        dealt.applyInArrow(_list_anchors(length, ranges), "range long, part long, several boolean, anchors binary, more binary")
        .groupBy("range")
        .applyInArrow(_shared_anchors, "part long, crowded boolean, anchors binary")
    )
    finds = (
        dealt.cogroup(shared.groupBy("part"))
        .applyInArrow(_cut(length, groups), "part long, cuts binary")
        .groupBy("part")
        .applyInArrow(_sort_group(length, parts), "part long, finds binary")
    )
    kind = "doc_id long, n_bytes long, removed array<struct<first:long,last:long>>, kept binary"
    return dealt.cogroup(finds.groupBy("part")).applyInArrow(_mend(length), kind)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are gone."""
    found = remove_repeats(table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
