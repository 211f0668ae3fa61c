"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievecraft.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): columns node, root.

    Alternates large-star and small-star steps until the edges no longer change; then every
    node points straight at the smallest node of its component.  Each step groups by node
    with partial aggregation and joins one row per node back, so no neighbourhood is ever
    gathered, and only the edge table is carried from one step to the next.  Edges with a
    null end and loops are ignored; nodes without any other edge are not returned.
    """
    current = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"
    )
    state = _summary(current)
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # A node's larger end goes to its least neighbour, and so do its other neighbours.
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        current = materialize(small.where("a <> b").distinct(), "components")
        before, state = state, _summary(current)
        if state == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and an order-free digest of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
