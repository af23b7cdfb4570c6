"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.session import staged


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Each left node with the smallest node among it and its right nodes."""
    nearest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    # Written out, so that a join with it can split a node that has very many edges.
    return staged(nearest.withColumnRenamed("a", "node"), "nearest")


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every node of the edges `a`, `b`.

    Larger neighbours of a node, then smaller ones, are hung on its smallest
    neighbour, in turns, until every component is a star. The turns grow with
    the logarithm of the nodes. Nodes may be of any type that has an order. Edges that are null or join a node to itself
    are left out.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    current = staged(edges.where("a != b").select(high.alias("a"), low.alias("b")).distinct(), "edges")
    state = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        state = mark
        both = current.union(current.select("b", "a"))
        larger = (
            both.join(_smallest_neighbours(both), F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        larger = staged(larger.where("a != b").distinct(), "edges")
        joined = larger.join(_smallest_neighbours(larger), F.col("a") == F.col("node"))
        smaller = joined.select("b", "low").union(joined.select("a", "low")).toDF("a", "b")
        current = staged(smaller.where("a != b").distinct(), "edges")
