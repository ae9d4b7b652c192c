"""Candidate contributors: uploader names linked through shared addresses.

The graph has a node per exact name and per exact address and an edge for each
address a name used.  A cluster is a connected component of that graph, named
after its least uploader name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivepulse.operators.components import connected_components
from archivepulse.operators.filters import named_uploads
from archivepulse.policy import DEFAULT_POLICY, Policy
from archivepulse.session import shared_root


def identity_edges(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct (name, email) pairs of kept, named uploads with a non-empty address, and their uploads."""
    rows = named_uploads(uploads, policy).filter(F.col("changed_by_email") != F.lit(""))
    return rows.groupBy(F.col("changed_by_name").alias("name"), F.col("changed_by_email").alias("email")).agg(
        F.count(F.lit(1)).alias("uploads")
    )


def identity_clusters(uploads: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """name, cluster, cluster_size (names reachable, itself included) and the name's own uploads."""
    # Stored once: the components and the per-name upload totals both read it.
    shared_root(uploads.sparkSession)
    edges = identity_edges(uploads, policy).checkpoint(eager=True)
    # A letter in front keeps a name apart from an address that is spelt alike.
    links = edges.select(F.concat(F.lit("n"), "name").alias("a"), F.concat(F.lit("e"), "email").alias("b"))
    parts = connected_components(links).filter(F.col("node").startswith("n"))
    names = parts.select(F.expr("substring(node, 2)").alias("name"), "component")
    clusters = names.groupBy("component").agg(F.min("name").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    own = edges.groupBy("name").agg(F.sum("uploads").cast("bigint").alias("uploads"))
    return names.join(clusters, "component").join(own, "name").select("name", "cluster", "cluster_size", "uploads")
