"""Connected components of a graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours of each node to its smallest one: the larger neighbours, or the smaller and the node."""
    both = edges.select("u", "v").union(edges.select("v", "u")).toDF("u", "v") if large else (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = both.join(smallest, "u")
    if large:
        return tied.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return (tied.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.select("u", "m")).filter("u != v").distinct())


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (u, v); the label is the component's smallest node.

    The edges become stars in a number of rounds that grows with the logarithm
    of the graph. Nodes on no edge are not listed.
    """
    state = F.struct(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.sum(F.xxhash64("u", "v") % (1 << 31)))
    edges = saved(edges.filter("u != v").distinct())
    before, now = None, edges.agg(state).first()[0]
    while now != before:
        edges = saved(_star(_star(edges, large=True), large=False))
        before, now = now, edges.agg(state).first()[0]
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return stars.union(edges.select("v", "v").distinct())
