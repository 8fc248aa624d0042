"""Connected components of an edge list, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iolens.session import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node the smallest of itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("low"))


def _contract(edges: DataFrame) -> DataFrame:
    """Hang every edge's larger end below the smallest neighbour of its smaller end, and conversely."""
    low = stored(_lowest(edges))
    a = low.select(F.col("node").alias("a"), F.col("low").alias("low_a"))
    b = low.select(F.col("node").alias("b"), F.col("low").alias("low_b"))
    joined = edges.join(a, "a").join(b, "b").select("a", "b", "low_a", "low_b")
    low_both = F.least("low_a", "low_b")
    linked = joined.select(
        F.explode(
            F.array(
                F.struct(F.col("a"), low_both.alias("b")),
                F.struct(F.col("b").alias("a"), low_both.alias("b")),
                F.struct(F.greatest("low_a", "low_b").alias("a"), low_both.alias("b")),
            )
        ).alias("e")
    ).select("e.a", "e.b")
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); a component is named by its smallest node.

    Each pass maps both ends of an edge to the smaller of their lowest neighbours, so
    the edge list shrinks towards stars around the smallest nodes. Passes end when the
    list no longer changes, which takes a number of passes logarithmic in the longest
    chain. A node of any degree is handled by map-side minima and splittable joins.
    An empty edge list gives no rows.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = stored(_contract(current))
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
