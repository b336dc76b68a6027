"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.sources.tables import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the least node it knows.  The
    number of edges never grows, a node's neighbours are only ever reduced
    to their minimum, and the rounds needed grow with the logarithm of the
    longest path.  Each round is stored, so a lost executor costs one round.
    Rounds join by sorting: broadcast, every one would pass its nodes through
    the driver.
    Edges that repeat, run both ways or join a node to itself are allowed.
    """
    edges = edges.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b >= a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(smaller.distinct(), "edges")
        # done when every node has one edge, to a node whose own edge is to itself
        rows, nodes, heads, roots = edges.agg(
            F.count("a"), F.countDistinct("a"), F.countDistinct("b"), F.count_if(F.col("a") == F.col("b"))
        ).first()
        if rows == nodes and heads == roots:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
