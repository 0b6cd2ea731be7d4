"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a``, ``b``).

    A component is named after its smallest node.  In turns, each node's
    larger neighbours and then its smaller ones are hung on the smallest node
    in sight, until every component is a star; that takes about as many turns
    as the logarithm of the longest chain.  Every turn is one aggregate and
    one join, so a node with very many links is split like any skewed key.
    """
    edges = _hung(links.filter("a != b").select("a", "b"), larger=True).checkpoint()
    before, now = None, _digest(edges)
    while now != before:
        edges = _hung(_hung(edges, larger=False), larger=True).checkpoint()
        before, now = now, _digest(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and sum of their hashes: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hung(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (node, smaller node) after hanging each node's larger or smaller neighbours on its smallest."""
    sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = sides.union(sides.select("b", "a")) if larger else sides
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.join(lowest, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                             F.col("low").alias("b"))
    return moved.filter("a != b").distinct()
