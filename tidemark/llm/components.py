"""Connected components of a graph that is far larger than any one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path


def _written(edges: DataFrame) -> DataFrame:
    """The distinct edges, cut off from their lineage by a table on shared storage."""
    folder = scratch_path(edges.sparkSession, "components")
    edges.where("a > b").distinct().write.parquet(folder)
    return edges.sparkSession.read.parquet(folder)


def _hung(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Every edge's larger end joined to the lowest neighbour of ``edges.hub``; a hub with many edges can be split."""
    return edges.join(lowest, "hub").select(F.col("node").alias("a"), F.col("low").alias("b"))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of the edges ``a``, ``b`` but the roots.

    Alternates two steps that keep the components: each node hangs its larger
    neighbours from its lowest one, then its smaller neighbours and itself.
    Both are a minimum per node and a join, so no node's neighbours are ever
    gathered. It ends when all that is left are stars around their roots, after
    a number of turns that grows with the logarithm of the component size.
    """
    now = _written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = now.select(F.col("a").alias("hub"), F.col("b").alias("node")).union(now.select("b", "a"))
        lowest = both.groupBy("hub").agg(F.least(F.min("node"), F.col("hub")).alias("low"))
        large = _written(_hung(both.where("node > hub"), lowest))
        down = large.select(F.col("a").alias("hub"), F.col("b").alias("node"))
        lowest = down.groupBy("hub").agg(F.min("node").alias("low"))
        small = _hung(down, lowest).union(lowest.select("hub", "low"))
        following = _written(small)
        # in a star forest every node has one edge, and no root has an edge of its own
        tops = following.select(F.col("b").alias("a")).distinct()
        if following.groupBy("a").count().where("count > 1").isEmpty() and following.join(tops, "a", "left_semi").isEmpty():
            return following.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now = following
