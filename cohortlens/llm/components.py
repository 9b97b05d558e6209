"""Connected components of an undirected graph, as rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all nodes with an edge.

    ``edges`` has the columns ``a`` and ``b``.  Each round first links every
    node's larger neighbours to its smallest neighbour, then its smaller ones,
    until all components are stars.  A hub is never collected: its links are
    joined to its minimum.  Every round is written to the shared folder, so a
    lost executor repeats only its part of the current round.
    """
    current = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        around = _both_ways(current)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = large.where("a > b")
        least = smaller.groupBy("a").agg(F.min("b").alias("m"))
        small = smaller.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = materialize(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
