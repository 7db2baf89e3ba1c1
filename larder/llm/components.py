"""Connected components of a large graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; component is the smallest node.

    Alternates large-star and small-star steps: each node hands its
    neighbours over to the smallest one, until every edge points to its
    component's smallest node.  The neighbours of a node are only reduced to a
    minimum and joined, never gathered, so a node with very many edges is split
    like any skewed join.  NULL ends are ignored; no edges give no rows.
    """
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a is not null and a != b").distinct().checkpoint())
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a")
        small = moved.where("b != m").select("b", "m").union(moved.select("a", "m")).toDF("a", "b") \
            .where("a != b").distinct().checkpoint()
        same = edges.exceptAll(small).isEmpty() and small.exceptAll(edges).isEmpty()
        edges = small
        if same:
            break
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
