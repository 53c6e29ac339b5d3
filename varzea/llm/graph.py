"""Connected components over edge tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.llm.tables import materialized


def _joined_minimum(pairs: DataFrame, key: str) -> DataFrame:
    """``pairs`` with ``low``, the smallest other end met by each ``key``.

    The minimum is pre-aggregated in every task, and a key with many edges is
    then split by the runtime's skew join instead of being gathered.
    """
    other = "b" if key == "a" else "a"
    lowest = pairs.groupBy(key).agg(F.min(other).alias("low"))
    return pairs.join(lowest, key)


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with the edges ``a``, ``b`` (long).

    Returns ``node`` and ``component``, the smallest node that it can reach, for
    every node with an edge to another.  Alternates the large-star and the
    small-star step, which halve distances, until the edges stop changing.
    """
    stars = (
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    stars = materialized(stars, "components")
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _joined_minimum(both, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        near = _joined_minimum(large, "a")
        small = (
            near.select("a", F.col("low").alias("b"))
            .unionByName(near.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
        stars = materialized(small, "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
