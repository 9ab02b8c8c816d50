"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.batches import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``: bigint).

    ``component`` is the smallest node that can be reached. Alternates two
    steps that replace edges by edges to the smallest neighbour, until each
    component is a star; the number of passes grows with the logarithm of the
    longest path. Neighbours are never gathered: each pass takes minima, which
    are aggregated before the shuffle, and joins them back. Loops and repeated
    edges are allowed; an empty graph has no components.
    """
    stars = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        size = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if size == before:
            break
        before = size
        stars = stored(_to_smallest_below(_to_smallest_around(stars)), "edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def _to_smallest_around(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    return (both.join(smallest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest.select("a", "m")).distinct())
