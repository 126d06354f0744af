"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Edges with ``lowest``, the smallest ``other`` of their ``node``. The extra
    grouping column makes Spark shuffle the minima for the join, so that it can
    split a node with very many edges."""
    low = edges.groupBy(node, F.hash(node).alias("node_hash")).agg(F.min(other).alias("lowest"))
    return edges.join(low.drop("node_hash"), node)


def connected_components(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it is connected to,
    for every node of ``edges`` except those smallest ones.

    Alternates two steps until nothing changes: larger neighbours of a node are
    linked to its smallest neighbour, then smaller ones are. The number of
    rounds grows with the logarithm of the graph's size; each is checkpointed.
    """
    links = edges.select(F.greatest(node, other).alias("hi"), F.least(node, other).alias("lo")).where("hi > lo")
    seen = None
    while True:
        both = links.select("hi", "lo").union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        large = (_lowest(both, "hi", "lo").where("lo > hi")
                 .select(F.col("lo").alias("high"), F.least("hi", "lowest").alias("low")).distinct()
                 .select(F.col("high").alias("hi"), F.col("low").alias("lo")))
        small = _lowest(large, "hi", "lo")
        links = (small.select(F.col("lo").alias("hi"), F.col("lowest").alias("lo")).where("hi > lo")
                 .union(small.select("hi", F.col("lowest").alias("lo"))).distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("hi").alias(node), F.col("lo").alias("component"))
        seen = state
