"""Connected components of an edge table, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; the component is its smallest reachable node.

    ``edges`` has two columns of one orderable type; direction, repeats and loops do
    not matter.  Each round ranks the nodes in a new random order, merges every node
    into the first of its neighbours and itself, and joins the merged edges up again.
    A constant share of the nodes goes each round in expectation, whatever the shape,
    so a chain of a million nodes needs about as many rounds as a star of a million.
    Rounds are checkpointed; the caller's session must have a checkpoint folder.
    """
    a, b = edges.columns[:2]
    there = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    both = there.union(there.select("b", "a")).distinct().checkpoint()
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    turn = 0
    while not both.isEmpty():

        def rank(node: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("h"), F.col(node).alias("v"))

        merged = (
            both.groupBy("a")
            .agg(F.min(rank("b")).alias("first"))
            .select(F.col("a").alias("old"), F.least("first", rank("a")).getField("v").alias("new"))
            .checkpoint()
        )
        from_a = merged.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        from_b = merged.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        both = (
            both.join(from_a, "a")
            .join(from_b, "b")
            .where("new_a != new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .distinct()
            .checkpoint()
        )
        if turn == 0:
            labels = merged.select(F.col("old").alias("node"), F.col("new").alias("root"))
        else:
            labels = labels.join(merged, labels["root"] == merged["old"], "left").select(
                "node", F.coalesce("new", "root").alias("root")
            )
        turn += 1
    labels = labels.checkpoint()
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
