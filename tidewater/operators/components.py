"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def _toward_smaller(pairs: DataFrame) -> DataFrame:
    """Distinct pairs as (node, parent) with parent < node."""
    return pairs.select(F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias("parent")).where(
        "node <> parent").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = around.groupBy("node").agg(F.min("parent").alias("least"))
    return around.join(least, "node").where("parent > node").select(
        F.col("parent").alias("node"), F.least("node", "least").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return edges.join(least, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent")).unionByName(
        least.select("node", F.col("least").alias("parent")))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge to another, component being the smallest node reachable.

    Alternates large-star and small-star steps until the edges no longer change, which takes
    about the logarithm of the longest chain in rounds. A node's neighbours are only
    aggregated and joined, never gathered, so a node may have any number of them. Every round
    is checkpointed; null nodes take no part.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("node"), F.col(right).alias("parent")).where(
        "node is not null and parent is not null")
    current, before = _toward_smaller(pairs).checkpoint(), None
    while (now := current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent")),
                              F.bit_xor(F.xxhash64("parent", "node"))).first()) != before:
        before = now
        current = _toward_smaller(_small_star(_toward_smaller(_large_star(current)))).checkpoint()
    return current.select("node", F.col("parent").alias("component")).unionByName(
        current.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())
