"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from irisvec.llm.common import staged


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them (all larger ones, or the smaller ones and itself)."""
    both = edges if small else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    if small:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    else:
        out = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node that has a smaller one to reach.

    ``edges`` holds pairs of integer columns ``a`` and ``b`` in any order.
    Alternates two kinds of star operations until nothing moves, which
    takes about log(longest path) rounds; each round is written to the
    shared checkpoint folder, so a lost executor costs one round.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") > F.col("b")).distinct()
    before = None
    while True:
        edges = staged(_stars(_stars(edges, small=False), small=True), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
