"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustguard.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour; partial minima are taken before the shuffle."""
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = _lowest(both).withColumn("low", F.least("node", "low"))
    return both.where("b > a").join(near, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = _lowest(edges)
    moved = edges.join(low, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select(F.col("node").alias("a"), F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a``, ``b``); a root is its component's smallest node.

    The rounds grow with the logarithm of the longest path. Only two totals of
    each round reach the driver; the edges stay in written tables. A hub is a
    join key with many rows on one side, which adaptive execution splits.
    Self links and repeated edges have no effect; null ends are dropped.
    """
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = materialize(ends.where("a <> b").distinct(), "edges")
    seen = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(found) == seen or not found[0]:
            break
        seen = tuple(found)
        current = materialize(_small_star(_large_star(current)).where("a <> b").distinct(), "edges")
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
