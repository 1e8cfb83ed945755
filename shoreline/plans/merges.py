"""Merge jobs over current orders and order items: upsert, composite keys, evolution, stored upsert.

Target and source batches are carved from the current orders by the last character
of ``order_id``, so that about a fifth of the keys are updated, a fifth inserted and
the rest kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.ordering import pick_greatest
from shoreline.operators.merge import merge_upsert as merge
from shoreline.operators.merge import upsert_table as upsert_stored
from shoreline.plans.current import CURRENT_ORDERS_CTE, current_orders, typed_drops
from shoreline.plans.sql_rules import text_sql, typed_select_sql
from shoreline.session import work_folder
from shoreline.sources.landing import drop_stamp
from shoreline.sources.tables import read_stored, write_table
from shoreline.spec import ORDER_ITEMS, ORDERS


def _last_char_in(col: str, chars: str):
    return F.substring(F.col(col), -1, 1).isin(*list(chars))


def order_batches(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """(target, source): current orders ending in 0-7, and those ending in 6-9 with 10 added to the amount."""
    keyed = current_orders(spark, tables).select(*ORDERS.names)
    target = keyed.where(_last_char_in("order_id", "01234567"))
    source = keyed.where(_last_char_in("order_id", "6789")).withColumn("total_amount", F.col("total_amount") + 10)
    return target, source


def merge_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert of the source batch into the target batch by order_id."""
    target, source = order_batches(spark, tables)
    return merge(target, source, ["order_id"])


_BATCHES_SQL = f"""{CURRENT_ORDERS_CTE},
tgt AS (SELECT {', '.join(ORDERS.names)} FROM cur_orders WHERE right(order_id, 1) IN ('0','1','2','3','4','5','6','7')),
src AS (SELECT * REPLACE (total_amount + 10 AS total_amount) FROM (SELECT {', '.join(ORDERS.names)} FROM cur_orders)
        WHERE right(order_id, 1) IN ('6','7','8','9'))"""

MERGE_UPSERT_SQL = f"""WITH {_BATCHES_SQL}
SELECT * FROM src UNION ALL SELECT * FROM tgt WHERE order_id NOT IN (SELECT order_id FROM src)"""


def evolve_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert a source that adds ``promo_code`` into a stored orders table, with evolution allowed.

    The target is stored partitioned by date; the merged table is read back with the
    evolved schema, so rows written before the new column existed show null.
    """
    target, source = order_batches(spark, tables)
    source = source.withColumn("promo_code", F.concat(F.lit("P"), F.substring("order_id", -1, 1)))
    path = f"{work_folder(spark, 'evolve_schema')}/orders"
    write_table(spark, target, path, ORDERS.partition_by)
    evolved = upsert_stored(spark, path, source, ORDERS, evolve=True)
    return read_stored(spark, path, evolved)


EVOLVE_SCHEMA_SQL = f"""WITH {_BATCHES_SQL},
s2 AS (SELECT *, 'P' || right(order_id, 1) AS promo_code FROM src)
SELECT * FROM s2 UNION ALL SELECT *, NULL AS promo_code FROM tgt WHERE order_id NOT IN (SELECT order_id FROM src)"""


def upsert_table(spark: SparkSession, tables: str) -> DataFrame:
    """Store the target partitioned by date, upsert a source that moves some rows to the next day, read back."""
    target, source = order_batches(spark, tables)
    moved = _last_char_in("order_id", "67")
    source = source.withColumn("date", F.when(moved, F.date_add("date", 1)).otherwise(F.col("date")))
    path = f"{work_folder(spark, 'upsert_table')}/orders"
    write_table(spark, target, path, ORDERS.partition_by)
    upsert_stored(spark, path, source, ORDERS)
    return read_stored(spark, path, ORDERS)


UPSERT_TABLE_SQL = f"""WITH {_BATCHES_SQL},
s2 AS (SELECT * REPLACE (CASE WHEN right(order_id, 1) IN ('6', '7') THEN date + 1 ELSE date END AS date) FROM src)
SELECT * FROM s2 UNION ALL SELECT * FROM tgt WHERE order_id NOT IN (SELECT order_id FROM src)"""


# Drops stamped before this day form the target of the composite-key merge.
COMPOSITE_SPLIT_STAMP = "20250516"


def merge_composite_key(spark: SparkSession, tables: str) -> DataFrame:
    """Merge later order-item files into earlier ones on (order_id, add_to_cart_order).

    Plain equality on both key columns: a row with a null in either is never matched
    and is kept from both sides.
    """
    keys = ["order_id", "add_to_cart_order"]
    rows = typed_drops(spark, tables, ORDER_ITEMS)
    stamp = F.regexp_extract(drop_stamp(F.col("source_file")), r"^([0-9]{8})", 1)
    rows = rows.withColumn("_target", (stamp != "") & (stamp < COMPOSITE_SPLIT_STAMP)).drop("source_file").distinct()
    target = rows.where(F.col("_target")).drop("_target")
    source = rows.where(~F.col("_target")).drop("_target")
    keyed = source.where(F.col("order_id").isNotNull() & F.col("add_to_cart_order").isNotNull())
    unkeyed = source.where(F.col("order_id").isNull() | F.col("add_to_cart_order").isNull())
    best = pick_greatest(keyed, keys, [], ORDER_ITEMS.names, ORDER_ITEMS.names).select(*ORDER_ITEMS.names)
    return merge(target, best.unionByName(unkeyed), keys)


MERGE_COMPOSITE_KEY_SQL = f"""
WITH t AS ({typed_select_sql(ORDER_ITEMS, 'order_item_drops')}),
r AS (SELECT DISTINCT {', '.join(ORDER_ITEMS.names)},
             coalesce(regexp_extract(source_file, 'drop_([0-9]{{8}})', 1) <> ''
                      AND regexp_extract(source_file, 'drop_([0-9]{{8}})', 1) < '{COMPOSITE_SPLIT_STAMP}', false) AS is_target
      FROM t),
s AS (SELECT * EXCLUDE (is_target) FROM r WHERE NOT is_target),
sk AS (SELECT * EXCLUDE (rn) FROM (
        SELECT s.*, row_number() OVER (PARTITION BY order_id, add_to_cart_order ORDER BY {text_sql(ORDER_ITEMS.names)}) AS rn
        FROM s WHERE order_id IS NOT NULL AND add_to_cart_order IS NOT NULL) WHERE rn = 1
      UNION ALL SELECT * FROM s WHERE order_id IS NULL OR add_to_cart_order IS NULL),
tg AS (SELECT * EXCLUDE (is_target) FROM r WHERE is_target)
SELECT * FROM sk
UNION ALL
SELECT * FROM tg WHERE NOT EXISTS (SELECT 1 FROM sk WHERE sk.order_id = tg.order_id AND sk.add_to_cart_order = tg.add_to_cart_order)"""
