"""Frequent itemsets found level by level (Apriori: Agrawal and Srikant, VLDB 1994).

Input is one row per (basket, item). Only frequent items stay, and each level extends the
frequent sets that a basket holds by its greater items: a set can only be frequent if the
set without its last item is. The work per level is an equi-join on the basket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.session import checkpoint_root


def min_support_count(baskets: int, share_per_mille: int, floor: int = 2) -> int:
    """Smallest whole support meeting ``share_per_mille``/1000 of ``baskets`` (exact), at least ``floor``."""
    return max((share_per_mille * baskets + 999) // 1000, floor)


def frequent_itemsets(basket_items: DataFrame, min_count: int, max_size: int | None = None) -> DataFrame:
    """All item sets held by at least ``min_count`` baskets: ``items`` (sorted), ``size``, ``support``.

    ``basket_items`` has one row per distinct (``basket``, ``item``). Only frequent items stay.
    Each level then extends the frequent sets that a basket holds by its greater items, so rows
    grow with the sets that really occur in baskets. Each level is checkpointed, and the next
    one starts from stored rows.
    """
    checkpoint_root(basket_items.sparkSession)
    held = basket_items.select("basket", "item").distinct().select("basket", "item", F.array("item").alias("items"))
    levels, size, items = [], 1, None
    while max_size is None or size <= max_size:
        held = held.checkpoint()
        level = held.groupBy("items").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_count).checkpoint()
        if levels and level.isEmpty():
            break
        levels.append(level.withColumn("size", F.lit(size)))
        kept = held.join(level.select("items"), "items", "left_semi")
        if items is None:
            items = kept.select("basket", F.col("item").alias("_next")).checkpoint()
        longer = kept.join(items, "basket").where(F.col("_next") > F.col("item"))
        held = longer.select("basket", F.col("_next").alias("item"), F.concat("items", F.array("_next")).alias("items"))
        size += 1
    out = reduce(DataFrame.unionByName, levels)
    return out.select("items", F.col("size").cast("int").alias("size"), F.col("support").cast("bigint").alias("support"))
