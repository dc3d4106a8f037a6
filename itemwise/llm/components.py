"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.operators.joins import checkpointed


def _hooked(pairs: DataFrame) -> DataFrame:
    """``u, v, low``: each pair with the smallest node among ``u`` and its partners."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(low.withColumn("low", F.least("u", "low")), "u")


def smallest_members(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) but the roots themselves.

    The root is the smallest node of a component. Alternates two steps until nothing changes:
    first every node's larger neighbours, then its smaller ones, are hooked to the smallest
    neighbour. A node's neighbours are never gathered in one place.
    """
    now = checkpointed(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hooked(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = _hooked(large.where("u <> v").distinct())
        now = checkpointed(
            small.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(small.select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        found = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                      .first())
        if found == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = found
