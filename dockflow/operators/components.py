"""Connected components of a graph given as an edge list, at any diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` with the least vertex of its component.

    ``edges`` has two columns of one orderable type; direction, repeats,
    loops and null ends do not matter. Returns ``vertex`` and ``component``;
    a vertex without an edge to another vertex is not listed, so callers
    take its own id.

    Every step hangs vertices onto the least vertex seen so far (alternating
    large-star and small-star steps), so paths shrink by a factor per step and
    the number of steps grows with the logarithm of the graph, not with its
    diameter. A step is one aggregate and one join; no vertex's neighbours
    are ever gathered in one row. The result of every step is written to the
    shared work folder, which cuts the lineage and survives lost executors.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    edges = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )
    edges = materialise(edges, "components")
    before = _digest(edges)
    while True:
        edges = materialise(_small_star(materialise(_large_star(edges), "components")), "components")
        after = _digest(edges)
        if after == before:
            break
        before = after
    least = edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(least)


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every greater neighbour of a vertex to the least vertex around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    return (
        edges.join(least, F.col("b") == F.col("hub"))
        .select("a", F.least("hub", "least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a vertex and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), "least")
    return others.unionByName(least).select("a", F.col("least").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges: equal when nothing moved."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
