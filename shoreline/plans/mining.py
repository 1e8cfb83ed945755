"""Basket analysis over current order lines: frequent product pairs and frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators.itemsets import frequent_itemsets as find_itemsets
from shoreline.operators.itemsets import min_support_count
from shoreline.plans.current import CURRENT_ITEMS_CTE, current_items
from shoreline.session import checkpoint_root

# Minimum supports, in baskets per thousand non-empty baskets.
PAIR_SUPPORT_PER_MILLE = 5
ITEMSET_SUPPORT_PER_MILLE = 3


def basket_items(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (order, product) of the current order lines, both known."""
    items = current_items(spark, tables).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return items.select(F.col("order_id").alias("basket"), F.col("product_id").alias("item")).distinct()


def frequent_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    """Every product set bought together in at least 0.3% of non-empty baskets (and 2), of any size."""
    checkpoint_root(spark)
    baskets = basket_items(spark, tables).checkpoint()
    n = baskets.select("basket").distinct().count()
    return find_itemsets(baskets, min_support_count(n, ITEMSET_SUPPORT_PER_MILLE))


def frequent_product_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Product pairs bought together in at least 0.5% of non-empty baskets (and 2), with confidence."""
    checkpoint_root(spark)
    baskets = basket_items(spark, tables).checkpoint()
    n = baskets.select("basket").distinct().count()
    sets = find_itemsets(baskets, min_support_count(n, PAIR_SUPPORT_PER_MILLE), max_size=2)
    pairs = sets.where(F.col("size") == 2).select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"), F.col("support").alias("orders")
    )
    holding = baskets.groupBy(F.col("item").alias("_a")).agg(F.count(F.lit(1)).alias("_with_a"))
    joined = pairs.join(holding, pairs["product_a"] == holding["_a"])
    return joined.select("product_a", "product_b", "orders", (F.col("orders") / F.col("_with_a")).alias("confidence_ab"))


FREQUENT_PRODUCT_PAIRS_SQL = f"""WITH {CURRENT_ITEMS_CTE},
b AS (SELECT DISTINCT order_id, product_id FROM cur_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM b),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.orders, p.orders / s.c AS confidence_ab
FROM p JOIN s ON s.product_id = p.product_a, n
WHERE p.orders >= greatest(2, (5 * n.baskets + 999) // 1000)"""
