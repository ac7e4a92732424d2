"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelabels.session import discard, materialize


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.where("b > a").join(smallest, "a").select(F.col("root").alias("a"), "b").distinct()


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them (links have ``a < b``)."""
    smallest = links.groupBy("b").agg(F.min("a").alias("root"))
    lower = links.join(smallest, "b").where("a > root").select(F.col("root").alias("a"), F.col("a").alias("b"))
    return lower.unionByName(smallest.select(F.col("root").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node linked to it directly or through others.

    ``links`` holds pairs ``a``, ``b`` of longs in any order; the roots
    themselves and nodes without links are left out.  Two steps alternate until
    every component is a star around its smallest node, which takes few rounds
    even for long chains; each round is written once, so none is recomputed.
    """
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    current, before = materialize(links.where("a != b").select(low, high).distinct(), "links"), None
    while True:
        mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        state = current.agg(F.count("*"), mark).first()
        if state == before:
            return current.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = state
        moved = materialize(_to_smallest_below(_to_smallest_neighbour(current)), "links")
        discard(current)
        current = moved
