"""What conversations share: a trie of their turns, kept as balanced parentheses.

A conversation becomes a path with one digest per turn.  Equal paths are brought together and
all distinct ones sorted, so that every node's subtree is a run of neighbours.  The sorted
paths are cut into shards.  A shard writes its part of the trie as parentheses, one pair for
each node around those of its children, and reads all figures off it: the closing parenthesis
bounds the subtree, pairs without content are leaves, and running sums give members and savings.

Only the spines, the nodes that a shard's edges share with its neighbours, are in several
shards.  A shard counts there what begins in it, so the spines merge by adding up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archivepulse.llm.common import ready, table

#: A shard holds up to 2**SHARD_BITS distinct conversations.
SHARD_BITS = 14
#: Bytes of a turn in a path: a digest of role and text, then the text's code points.
DIGEST, TURN = 16, 20
#: Parentheses whose least depth is kept together.
BLOCK = 64

_PATHS = "path binary, copies long, first long, ends_sha256 string"
_NODES = (
    "shard long, spine binary, parent_spine binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class Parentheses:
    """A tree as balanced parentheses (1 opens, -1 closes), with the least depth of each block.

    The minima of blocks form a binary tree, so the search for a closing parenthesis skips
    all blocks that stay deeper.
    """

    def __init__(self, steps: np.ndarray):
        self.depth = np.cumsum(steps, dtype=np.int64)
        blocks = -(-len(steps) // BLOCK)
        self.width = 1 << max(blocks - 1, 0).bit_length()
        self.least = np.full(2 * self.width, np.iinfo(np.int64).max)
        if blocks:
            self.least[self.width : self.width + blocks] = np.minimum.reduceat(self.depth, np.arange(0, len(steps), BLOCK))
        level = self.width
        while level > 1:
            self.least[level // 2 : level] = np.minimum(self.least[level : 2 * level : 2], self.least[level + 1 : 2 * level : 2])
            level //= 2

    def _scan(self, start: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first place from ``start`` to its block's end with a depth of at most ``below``, or -1."""
        found, open_ = np.full(len(start), -1, np.int64), np.arange(len(start))
        at = start.copy()
        while len(open_):
            hit = self.depth[at] <= below[open_]
            found[open_[hit]] = at[hit]
            at += 1
            more = ~hit & (at % BLOCK != 0) & (at < len(self.depth))
            open_, at = open_[more], at[more]
        return found

    def close(self, opened: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one."""
        below = self.depth[opened] - 1
        found = self._scan(opened, below)
        rest = np.flatnonzero(found < 0)
        node, target = self.width + opened[rest] // BLOCK, below[rest]
        # Up to the first subtree on the right that reaches the depth, then down to its first such block.
        climbing = np.arange(len(rest))
        while len(climbing):
            n = node[climbing]
            there = (n % 2 == 0) & (self.least[n + 1 - n % 2] <= target[climbing])
            node[climbing] = np.where(there, n + 1, n // 2)
            climbing = climbing[~there]
        while (node < self.width).any():
            inner = node < self.width
            left = 2 * node[inner]
            node[inner] = left + (self.least[left] > target[inner])
        found[rest] = self._scan((node - self.width) * BLOCK, target)
        return found


def _least_in_ranges(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of values[low:high] for each range; none may be empty."""
    doubled = [values]
    while 2 << (len(doubled) - 1) <= len(values):
        last, step = doubled[-1], 1 << (len(doubled) - 1)
        doubled.append(np.minimum(last[:-step], last[step:]))
    power = np.log2(high - low).astype(np.int64)
    found = np.empty(len(low), np.int64)
    for k in np.unique(power).tolist():
        rows = power == k
        found[rows] = np.minimum(doubled[k][low[rows]], doubled[k][high[rows] - (1 << k)])
    return found


def _shared_turns(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = (a[:n] != b[:n]).any(axis=1)
    return int(differ.argmax()) if differ.any() else n


def _turns(path: bytes | None) -> np.ndarray:
    return np.frombuffer(path or b"", np.uint8).reshape(-1, TURN)


def _build(paths: pa.Table, edges: pa.Table) -> pa.Table:
    """The nodes of one shard, given the paths just before and after it."""
    paths = paths.sort_by("path").combine_chunks()
    column = paths.column("path").chunk(0).cast(pa.large_binary())
    length = pc.binary_length(column).to_numpy(zero_copy_only=False) // TURN
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    turns = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].reshape(-1, TURN)
    begins, n_paths = (offsets[:-1] - offsets[0]) // TURN, len(column)
    copies, first = (paths.column(c).to_numpy() for c in ("copies", "first"))
    before, after = edges.column("before")[0].as_py(), edges.column("after")[0].as_py()

    # Turns that each path shares with the one before it in this shard.
    owner = np.repeat(np.arange(n_paths), length)
    place = np.arange(len(turns)) - begins[owner]
    older = np.maximum(owner - 1, 0)
    has_older = (owner > 0) & (place < length[older])
    same = np.zeros(len(turns), bool)
    compared = np.flatnonzero(has_older)
    same[compared] = (turns[compared] == turns[begins[older[compared]] + place[compared]]).all(axis=1)
    differs = np.append(np.flatnonzero(~same), len(turns))
    shared = np.minimum(differs[np.searchsorted(differs, begins)] - begins, length)

    # A path closes what it does not share with the one before and opens the rest of its turns.
    closing = np.append(np.append(0, length[:-1]) - shared, length[-1] + 1)
    opening = np.append(length - shared, 0)
    opening[0] += 1  # the root
    steps = np.repeat(np.tile([-1, 1], n_paths + 1), np.stack([closing, opening], axis=1).ravel())
    tree = Parentheses(steps)
    opened = np.flatnonzero(steps == 1)
    closed = tree.close(opened)
    depth = tree.depth[opened] - 1
    path_of = np.repeat(np.arange(n_paths), opening[:-1])
    # A subtree's nodes and paths are runs: they end where the closing parenthesis stands.
    last_node = np.searchsorted(opened, closed)
    last_path = path_of[last_node - 1] + 1
    # Only the last node that a path opens has members that end there.
    ends_here = np.append(path_of[1:] != path_of[:-1], True)
    members = np.append(0, np.cumsum(copies))
    n_convs = members[last_path] - members[path_of]
    conv_id = _least_in_ranges(first, path_of, last_path)

    turn = begins[path_of] + depth - 1
    points = np.zeros(len(opened), np.int64)
    texts = depth > 0
    points[texts] = turns[turn[texts], DIGEST:].copy().view(">u4").ravel()

    # Nodes on a spine also stand in the shard before or after; those before have begun there.
    left = -1 if before is None else _shared_turns(_turns(before), turns[: length[0]])
    right = -1 if after is None else _shared_turns(turns[begins[-1] :], _turns(after))
    begun = (path_of == 0) & (depth <= left)
    goes_on = (closed >= len(steps) - 1 - length[-1]) & (depth <= right)
    spine = begun | goes_on

    leaf = closed == opened + 1
    if right == length[-1]:
        leaf[-1] = False  # The next shard begins with a longer conversation of the same turns.
    sums = np.append(0, np.cumsum(leaf))
    n_leaves = sums[last_node] - sums[np.arange(len(opened))]
    saved = np.append(0, np.cumsum(points * (n_convs - ~begun)))
    saved_tokens = saved[last_node] - saved[np.arange(len(opened))]

    # The node that is open one level higher when a node opens.
    order = np.lexsort((np.arange(len(opened)), depth))
    level_ends = np.searchsorted(depth[order], np.arange(depth.max() + 2))
    parent = np.full(len(opened), -1)
    for level in range(1, int(depth.max()) + 1):
        nodes, above = order[level_ends[level] : level_ends[level + 1]], order[level_ends[level - 1] : level_ends[level]]
        parent[nodes] = above[np.searchsorted(above, nodes) - 1]
    n_children = np.bincount(parent[(parent >= 0) & ~begun], minlength=len(opened))

    names: list[bytes | None] = [None] * len(opened)
    for node in np.flatnonzero(spine).tolist():
        start = int(begins[path_of[node]])
        names[node] = hashlib.sha256(turns[start : start + int(depth[node])].tobytes()).digest()
    spines = pa.array(names, pa.binary())
    above = pa.array(parent, pa.int64(), mask=parent < 0)
    no_end = hashlib.sha256(b"").hexdigest()
    ended = np.where(ends_here, path_of, n_paths)
    digests = pa.concat_arrays([paths.column("ends_sha256").chunk(0), pa.array([no_end], pa.string())])
    return pa.table(
        {
            "shard": pa.array(np.full(len(opened), paths.column("shard")[0].as_py(), np.int64)),
            "spine": spines,
            "parent_spine": spines.take(above),
            "conv_id": conv_id,
            "depth": depth,
            "parent_conv_id": pa.array(conv_id).take(above),
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": n_leaves,
            "saved_tokens": saved_tokens,
            "ends_sha256": digests.take(pa.array(ended)),
        }
    )


def _gather_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct path from rows sorted by path and conversation, however many copies there are."""
    path, copies, first, digest = None, 0, 0, hashlib.sha256()
    done: list[tuple[bytes, int, int, str]] = []

    def rows() -> pa.RecordBatch:
        kinds = {"path": pa.binary(), "copies": pa.int64(), "first": pa.int64(), "ends_sha256": pa.string()}
        columns = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], [*kinds])

    for batch in batches:
        runs = pc.run_end_encode(batch.column("path"))
        ids, start = batch.column("conv_id").to_pylist(), 0
        for end, value in zip(runs.run_ends.to_pylist(), runs.values.to_pylist(), strict=True):
            if value != path:
                if copies:
                    done.append((path, copies, first, digest.hexdigest()))
                path, copies, first, digest = value, 0, ids[start], hashlib.sha256()
            digest.update(("," * bool(copies) + ",".join(map(str, ids[start:end]))).encode())
            copies, start = copies + end - start, end
        if done:
            yield rows()
            done.clear()
    if copies:
        done.append((path, copies, first, digest.hexdigest()))
        yield rows()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path): the digests and sizes of a conversation's turns, end to end."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256), 1, 2 * DIGEST)
    size = F.lpad(F.hex(F.char_length(text)), 2 * (TURN - DIGEST), "0")
    one = F.struct(F.col("turn").alias("turn"), F.unhex(F.concat(digest, size)).alias("name"))
    rows = turns.select(F.col("conv_id").cast("long"), one.alias("one"))
    if conversations is not None:
        nothing = F.lit(None).cast(rows.schema["one"].dataType).alias("one")
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), nothing))
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("all"))
    joined = F.array_join(F.transform("all", lambda t: F.hex(t["name"])), "")
    return listed.select("conv_id", F.unhex(joined).alias("path"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of conversations, for ``turns`` (conv_id, turn, role, text).

    A node stands for a distinct sequence of first turns, the root for none.  Turns are ordered by
    ``turn``, null first, and equal ones by their content.  Null roles and texts count as empty.  Rows
    without a conv_id belong to no conversation.  ``conversations`` may list conv_ids that have no turns.
    Other columns are ignored; without conversations there are no nodes.

    conv_id is the smallest member of a node, n_convs their number, n_leaves the childless nodes
    in its subtree.  saved_tokens adds up, over the subtree, the code points that storing each turn
    once saves.  ends_sha256 is the digest of the members that end at the node.

    A conversation is held as 20 bytes a turn.  Copies of one conversation pass through one task,
    since their digest is taken in order, but are not held there.
    """
    ready(turns.sparkSession)
    copies = _paths(turns, conversations).repartition("path").sortWithinPartitions("path", "conv_id")
    distinct = copies.mapInArrow(_gather_copies, _PATHS)
    # Stored once, so that the partitions and with them the shards stay as they are.
    ordered = distinct.orderBy("path").checkpoint()
    sharded = ordered.withColumn("shard", F.shiftright(F.monotonically_increasing_id(), SHARD_BITS))
    # One row for each shard, so this window is small.
    edges = sharded.groupBy("shard").agg(F.min("path").alias("lowest"), F.max("path").alias("highest"))
    along = Window.orderBy("shard")
    edges = edges.select(
        F.col("shard").alias("at"), F.lag("highest").over(along).alias("before"), F.lead("lowest").over(along).alias("after")
    )
    nodes = sharded.groupBy("shard").cogroup(edges.groupBy("at")).applyInArrow(_build, _NODES).checkpoint()

    no_end = hashlib.sha256(b"").hexdigest()
    on_spine = nodes.where("spine is not null")
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = on_spine.groupBy("spine").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent_spine").alias("parent_spine"),
        *added,
        F.coalesce(F.max(F.when(F.col("ends_sha256") != no_end, F.col("ends_sha256"))), F.lit(no_end)).alias("ends_sha256"),
    )
    names = merged.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("merged_parent"))
    columns = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    spines = merged.join(names, "parent_spine", "left").select("conv_id", "depth", F.col("merged_parent").alias("parent_conv_id"), *columns)
    # A spine node can have very many children, so they find it within their shard.
    in_shard = on_spine.select("shard", F.col("spine").alias("parent_spine")).join(names, "parent_spine")
    others = nodes.where("spine is null").join(in_shard, ["shard", "parent_spine"], "left")
    parent = F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id")
    return others.select("conv_id", "depth", parent, *columns).union(spines)


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The trie of the conversations table below ``root``."""
    return conversation_trie(table(spark, root, "conversations"))
