"""Connected components of an undirected graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with the smallest neighbour of each node; the
    minimum is taken before the join, so a node with many links is no burden."""
    return links.join(links.groupBy("node").agg(F.min("other").alias("low")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a``, ``b``); the
    component is named after its smallest node.

    Rounds of two steps pull links towards the smallest node until nothing
    changes: first every larger neighbour of a node is linked to the smallest
    one, then every node keeps one link to its smallest smaller neighbour.
    Null ends and links from a node to itself are ignored."""
    current = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return (current.select("node", F.col("other").alias("component"))
                    .union(current.select("other", "other").distinct()))
        state = now
        both = current.union(current.select("other", "node"))
        large = (_to_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())
        small = _to_smallest(large)
        current = stored(small.select("node", F.col("low").alias("other"))
                         .union(small.where("other <> low").select("other", "low")).distinct(), "links")
