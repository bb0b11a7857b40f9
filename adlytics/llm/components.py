"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adlytics.llm.shared import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (left, right).

    The component is the smallest node reachable. Each round hangs every
    node's larger neighbours under its smallest one and then does so the other
    way round; the number of rounds grows with the logarithm of the longest
    path. No node's links are gathered in one place: a node with very many
    links only meets the minimum over them. Links may repeat and may join a
    node to itself.
    """
    edges = links.select(F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low"))
    edges = stored(edges.where("high != low").distinct(), "component-links")
    before = None
    while (state := _digest(edges)) != before:
        before = state
        both = edges.select(F.inline(F.array(F.struct("high", "low"), F.struct(F.col("low").alias("high"), F.col("high").alias("low")))))
        done, edges = edges, stored(_under_minimum(_under_minimum(both, larger=True), larger=False), "component-links")
        discard(done)
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return nodes.union(roots)


def _under_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each `high` to the smallest of them and itself."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = edges.join(smallest, "high").withColumn("smallest", F.least("high", "smallest"))
    if larger:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        own = smallest.where("smallest < high").select("high", F.col("smallest").alias("low"))
        return moved.union(own).distinct()
    moved = joined.where("low != smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return moved.union(smallest.select("high", F.col("smallest").alias("low"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
