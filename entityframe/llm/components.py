"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityframe.llm.tables import stored


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours, and itself, to the smallest of them all."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = both.join(least, "a")
    out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b) the smallest node that it can reach: node, component.

    Alternates two steps that hang neighbours onto their smallest one, until
    every component is a star; a few rounds do. Each round is written to the
    shared folder. Nodes without edges are not in the result.
    """
    edges, before = stored(edges.where("a != b").distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
