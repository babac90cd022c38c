"""Connected components of links between rows, by repeated contraction towards the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecart.session import reliable


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id that links lead to, for every linked id.

    ``links`` has two id columns ``a`` and ``b``; repeats and either direction are
    fine. Each turn hangs all neighbours of an id under the smallest of them, from
    above and from below, which shortens paths to about their logarithm. Links stay
    in tables in shared storage, and a popular id is joined like any skewed key.
    """

    def stored(edges: DataFrame) -> DataFrame:
        return reliable(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    edges, before = stored(links), None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        above = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = stored(above)
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(below.union(lowest.toDF("a", "b")))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(edges.select("b", "b").distinct())
        before = now
