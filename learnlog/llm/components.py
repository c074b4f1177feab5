"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges (a, b)``; a component is
    named by its smallest node.

    Each round merges every node into its smallest neighbour and keeps the
    edges that still join different nodes. Every node but local minima
    disappears, so the rounds number at most the logarithm of the longest
    chain's length. Only joins and partial aggregates touch a hub's edges; no
    component is ever gathered in one place. Edges with a null end are ignored;
    an edge from a node to itself only names that node.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    pairs = stored(edges.union(edges.select("b", "a")).distinct(), "edges")
    found = pairs.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component"))
    found = stored(found, "components")
    step = found
    while True:
        to = step.select(F.col("node").alias("a"), F.col("component").alias("_to"))
        left = pairs.join(to, "a").select(F.col("_to").alias("x"), F.col("b").alias("a"))
        pairs = stored(left.join(to, "a").select(F.col("x").alias("a"), F.col("_to").alias("b"))
                       .where("a <> b").distinct(), "edges")
        if pairs.isEmpty():
            return found
        step = stored(pairs.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")),
                      "components")
        moved = step.select(F.col("node").alias("component"), F.col("component").alias("_to"))
        found = stored(found.join(moved, "component", "left")
                       .select("node", F.coalesce("_to", "component").alias("component")), "components")
