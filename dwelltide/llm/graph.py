"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltide.llm.tables import Workspace


def connected_components(edges: DataFrame, space: Workspace) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for the ends of ``edges``.

    ``edges`` has columns ``a`` and ``b``. Each round hangs every node's larger
    neighbours, then its smaller ones, onto the smallest node it knows, until all
    components are stars. Rounds grow with the logarithm of the longest path.
    """
    edges = space.keep(edges.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .union(edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")) \
            .select("e.u", "e.v").where("u != v").distinct()
        edges = space.keep(small, "edges")
