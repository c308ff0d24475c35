"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node (with ``only_larger``: those above it) and the node
    itself to its smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if only_larger else links
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = both.join(smallest, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if only_larger \
        else joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
    itself = smallest.select("a", F.col("m").alias("b"))
    return moved.union(itself).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, integers); the
    component is its smallest node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond"): each step only re-points links at a smaller neighbour, so the number
    of links never grows and a node with very many neighbours is a join key, never a group held
    in one task.  Each step is checkpointed, which keeps plans short and survives lost executors.
    Links that are null or join a node to itself are ignored.
    """
    current = (links.where("a <> b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    fingerprint = None
    while True:
        current = _to_smallest(_to_smallest(current, True).select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), False).checkpoint()
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == fingerprint:
            break
        fingerprint = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
