"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skarv.session import Materialized


def _all_stars(down: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just one, which itself has none."""
    ends = down.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("root")).unionByName(
        down.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("root")))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("root").alias("root"))
    return ends.where("up > 1 or up = 1 and root = 1").count() == 0


def connected_nodes(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``).

    ``component`` is the least node that can be reached.  Each step links the
    larger neighbours of every node, then its smaller ones, to the least node
    in sight, until only stars around the least nodes are left; the number of
    steps grows with the logarithm of the longest path.  Edges with a null end
    are ignored; a self-loop makes a component of one node.
    """
    scratch = Materialized(edges.sparkSession, "components", keep=4)
    edges = edges.where("a is not null and b is not null")
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    down = scratch.write(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(down):
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written and read again, the minima get a shuffle of their own, so
        # that adaptive execution can split the edges of a hub.
        least = scratch.write(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        down = scratch.write(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = scratch.write(down.groupBy("a").agg(F.min("b").alias("least")))
        hooked = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = scratch.write(hooked.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    stars = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(roots.distinct()).unionByName(
        loops.join(stars, "node", "left_anti").join(roots, "node", "left_anti").distinct())
