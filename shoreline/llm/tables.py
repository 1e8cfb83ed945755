"""Connected components, over intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.sources.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (a, b): node, and its component's smallest node.

    Each round links every node's neighbours to the smallest node around it, first those
    above the node, then the others, until nothing changes; the number of rounds grows with
    the logarithm of the longest path. Only minima are taken by node, so a node with very
    many links is summed up before it is shuffled.
    """
    def larger_first(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    links = stored(larger_first(links), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = up.where("a <> b").groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
        now = stored(larger_first(down), "links")
        same = links.count() == now.count() and now.join(links, ["a", "b"], "left_anti").isEmpty()
        links = now
        if same:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
