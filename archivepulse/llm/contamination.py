"""Finds benchmark passages in training documents with a positional inverted index.

The index is a stored table with one row per shard of documents.  A shard lists, for each
of its terms, the positions where it stands.  A search takes every window of consecutive
benchmark words, starts from the window's rarest term in the shard and intersects the
lists of the other terms, each shifted by its place in the window.  The benchmark is read
in blocks, so neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import LOWER, WORD_BYTES, pieces, ready, run_hashes, table, texts, words_of
from archivepulse.session import fresh_location, remove_own

WINDOW = 10
#: Places a word may be off in a proximity match.
SLOP = 2
SHARD_BYTES = 8 << 20
#: Benchmark items searched in one pass over the index.
ITEMS_PER_BLOCK = 5000

_LOWER = np.frombuffer(LOWER, np.uint8)
_INDEX = "shard string, doc_ids binary, null_ids binary, n_words binary, terms binary, counts binary, places binary"
_HITS = "shard string, row int, doc_id long, n_words long, runs array<struct<first:int,last:int>>, items array<string>, near array<string>"


def tokenised(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column, and the number of words before each row (and in all)."""
    data, rows = texts(column)
    # A space after each text keeps words from running on into the next.
    data = np.insert(_LOWER[data], rows[1:], 32)
    rows = rows + np.arange(len(rows))
    starts, ends = words_of(data, WORD_BYTES)
    return run_hashes(data, starts, ends), np.searchsorted(starts, rows)


def _index_shards(gap: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(pieces(batches, "text", SHARD_BYTES)):
            words, before = tokenised(batch.column("text"))
            # Between documents lie ``gap`` free places, which no window can bridge.
            row = np.repeat(np.arange(len(before) - 1), np.diff(before))
            places = np.arange(len(words)) + row * gap
            order = np.argsort(words, kind="stable")
            terms, counts = np.unique(words, return_counts=True)
            ids = batch.column("doc_id")
            parts = [
                ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64),
                ids.is_null().to_numpy(zero_copy_only=False),
                np.diff(before).astype(np.int64),
                terms,
                counts.astype(np.int32),
                places[order].astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{task}-{number}"]), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                ["shard", "doc_ids", "null_ids", "n_words", "terms", "counts", "places"],
            )

    return run


def positional_index(docs: DataFrame, gap: int = WINDOW + SLOP) -> DataFrame:
    """The index of ``docs`` (doc_id, text, ...): one row per shard, all terms, all positions."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_index_shards(gap), _INDEX)


def benchmark_windows(items: list[tuple], size: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Item names, the windows' word hashes (0 where a short item has no more words), and their items."""
    words, before = tokenised(pa.array([t for _, t in items], pa.string()))
    windows, owners = [np.zeros((0, size), np.uint64)], [np.zeros(0, np.int64)]
    for k in range(len(items)):
        own = words[before[k] : before[k + 1]]
        if len(own) >= size:
            windows.append(np.lib.stride_tricks.sliding_window_view(own, size))
        elif len(own):
            windows.append(np.pad(own, (0, size - len(own)))[None])
        owners.append(np.full(max(len(own) - size + 1, min(len(own), 1)), k))
    return [str(i) for i, _ in items], np.concatenate(windows), np.concatenate(owners)


def find_windows(
    windows: np.ndarray, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, slop: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(window, start places of its exact matches, start places of its proximity matches)."""
    if not len(terms) or not len(windows):
        return
    used = windows != 0
    at = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    possible = np.flatnonzero(((terms[at] == windows) | ~used).all(axis=1))
    begins = np.r_[0, np.cumsum(counts)]
    for w in possible:
        size = int(used[w].sum())
        lists = at[w, :size]
        order = np.argsort(counts[lists], kind="stable")
        starts = places[begins[lists[order[0]]] : begins[lists[order[0]] + 1]] - order[0]
        exact = np.ones(len(starts), bool)
        for k in order[1:]:
            if not len(starts):
                break
            own = places[begins[lists[k]] : begins[lists[k] + 1]]
            low = np.searchsorted(own, starts + (k - slop))
            near = own[np.minimum(low, len(own) - 1)]
            close = (low < len(own)) & (near <= starts + (k + slop))
            here = np.searchsorted(own, starts + k)
            same = (here < len(own)) & (own[np.minimum(here, len(own) - 1)] == starts + k)
            starts, exact = starts[close], (exact & same)[close]
        if len(starts):
            yield w, starts[exact], starts


def _search(items: list[tuple], size: int, slop: int, gap: int) -> Callable:
    names, windows, owners = benchmark_windows(items, size)
    lengths = (windows != 0).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                kinds = [np.int64, bool, np.int64, np.uint64, np.int32, np.int32]
                ids, null_ids, n_words, terms, counts, places = (
                    np.frombuffer(shard[c], k) for c, k in zip(batch.schema.names[1:], kinds, strict=True)
                )
                begins = np.r_[0, np.cumsum(n_words + gap)]
                edges = np.zeros(begins[-1] + size + 1, np.int32)
                items_of: dict[int, set[str]] = {}
                near_of: dict[int, set[str]] = {}
                for w, exact, near in find_windows(windows, terms, counts, places, slop):
                    np.add.at(edges, exact, 1)
                    np.add.at(edges, exact + lengths[w], -1)
                    for found, into in ((exact, items_of), (near, near_of)):
                        for row in np.unique(np.searchsorted(begins, found + slop, "right") - 1).tolist():
                            into.setdefault(row, set()).add(names[owners[w]])
                hit = np.r_[0, np.cumsum(edges) > 0, 0].astype(np.int8)
                change = np.diff(hit)
                firsts, lasts = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
                runs: dict[int, list[dict]] = {}
                for row, first, last in zip(np.searchsorted(begins, firsts, "right") - 1, firsts, lasts, strict=True):
                    runs.setdefault(int(row), []).append({"first": int(first - begins[row]), "last": int(last - begins[row])})
                n = range(len(ids))
                columns = [
                    pa.array([shard["shard"]] * len(ids), pa.string()),
                    pa.array(n, pa.int32()),
                    pa.array(ids, mask=null_ids),
                    pa.array(n_words),
                    pa.array([runs.get(i, []) for i in n], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    *(pa.array([sorted(x.get(i, ())) for i in n], pa.list_(pa.string())) for x in (items_of, near_of)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "row", "doc_id", "n_words", "runs", "items", "near"])

    return run


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple]]:
    block: list[tuple] = []
    for row in benchmark.select("item_id", F.col("text").cast("string")).toLocalIterator():
        block.append((row[0], row[1] or ""))
        if len(block) == most:
            yield block
            block = []
    if block:
        yield block


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = SLOP,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Benchmark hits of every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, n_words, n_hit (words inside an occurring window), items (sorted ids of
    the items with such windows), near_items (items whose window words all stand within
    ``slop`` places of their own) and contaminated.  An item with fewer words than a window
    is one window itself.  Null and word-less texts on either side match nothing.  Repeated
    rows come back as often as they came in; items that repeat an id count once.
    """
    spark = ready(docs.sparkSession)
    gap = window + slop
    where = fresh_location(spark, "positional-index")
    index = positional_index(docs, gap)
    index.write.option("compression", "zstd").parquet(where)
    index = spark.read.schema(index.schema).parquet(where)
    found = None
    for block in _blocks(benchmark, items_per_block):
        part = index.mapInArrow(_search(block, window, slop, gap), _HITS)
        found = part if found is None else found.union(part)
    if found is None:
        found = index.mapInArrow(_search([], window, slop, gap), _HITS)
    # A document has one row per block of the benchmark; overlapping runs are merged.
    merged = found.groupBy("shard", "row", "doc_id", "n_words").agg(
        *(F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("runs", "items", "near"))
    )
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda s, r: F.struct(
            (s["n"] + F.greatest(F.lit(0), r["last"] - F.greatest(r["first"], s["upto"]))).alias("n"),
            F.greatest(s["upto"], r["last"]).alias("upto"),
        ),
        lambda s: s["n"].cast("long"),
    )
    result = merged.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.array_distinct("items").alias("items"),
        F.array_distinct("near").alias("near_items"),
    ).withColumn("contaminated", F.col("n_hit") > 0).checkpoint()
    remove_own(spark, where)
    return result


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of the documents table by the benchmark table."""
    found = contaminated_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )
