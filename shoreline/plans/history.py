"""History jobs: order change feed, type-2 versions, time travel, catalog changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.functions.cleaning import clean_columns, trim_blanks
from shoreline.operators.history import apply_loads, change_feed, file_sequence, validity_intervals
from shoreline.operators.versions import rows_per_file
from shoreline.plans.current import typed_drops
from shoreline.plans.sql_rules import clean_sql, text_sql, typed_select_sql
from shoreline.sources.landing import read_table
from shoreline.spec import ORDERS, PRODUCTS

ORDER_VALUES = [c for c in ORDERS.names if c != "order_id"]


def _order_feed(spark: SparkSession, tables: str) -> DataFrame:
    per_file = rows_per_file(typed_drops(spark, tables, ORDERS), ORDERS)
    return change_feed(per_file, read_table(spark, tables, "landing_files"), "order_id", ORDER_VALUES)


def order_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Per order and file, in file order: insert, update (with changed columns) or unchanged re-send."""
    return _order_feed(spark, tables).select("order_id", "source_file", "change", "changed_columns")


def order_history_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Each order's versions with validity intervals by landing time (type-2 history)."""
    versions = validity_intervals(_order_feed(spark, tables), "order_id")
    return versions.select(*ORDERS.names, "valid_from", "valid_to", "current")


_ORDER_FILES_SQL = f"""
t AS ({typed_select_sql(ORDERS, 'order_drops')}),
pf AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.*, row_number() OVER (PARTITION BY order_id, source_file ORDER BY {text_sql(ORDERS.names)}) AS rn
    FROM t WHERE order_id IS NOT NULL) WHERE rn = 1
),
seq AS (
  SELECT pf.*, lf.modified_at,
         row_number() OVER w AS s,
         {', '.join(f'lag({c}) OVER w AS prev_{c}' for c in ORDER_VALUES)}
  FROM pf LEFT JOIN landing_files lf ON lf.path = pf.source_file
  WINDOW w AS (PARTITION BY order_id ORDER BY lf.modified_at ASC NULLS FIRST, pf.source_file)
),
feed AS (
  SELECT seq.*,
         list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in ORDER_VALUES)}],
                     lambda x: x IS NOT NULL) AS diffs
  FROM seq
)"""

ORDER_CHANGE_FEED_SQL = f"""WITH {_ORDER_FILES_SQL}
SELECT order_id, source_file,
       CASE WHEN s = 1 THEN 'insert' WHEN len(diffs) > 0 THEN 'update' ELSE 'unchanged' END AS change,
       CASE WHEN s > 1 AND len(diffs) > 0 THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM feed"""

ORDER_HISTORY_VERSIONS_SQL = f"""WITH {_ORDER_FILES_SQL},
v AS (SELECT * FROM feed WHERE (s = 1 OR len(diffs) > 0) AND modified_at IS NOT NULL)
SELECT {', '.join(ORDERS.names)}, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY order_id ORDER BY modified_at, source_file) AS valid_to,
       lead(modified_at) OVER (PARTITION BY order_id ORDER BY modified_at, source_file) IS NULL AS current
FROM v"""


# Time-travel instant of the snapshot job: the end of May 2025, UTC.
AS_OF = dt.datetime(2025, 5, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


def orders_as_of(runs: DataFrame, typed_orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The orders table as it stood at ``as_of``, replayed from the run log.

    Successful orders loads finished by then apply in ``load_id`` order, starting
    from the last overwrite (which empties the table).
    """
    cutoff = F.timestamp_seconds(F.lit(as_of.timestamp()))
    done = runs.where(
        (F.col("table_name") == "orders") & (F.col("status") == "SUCCEEDED") & (F.col("finished_at") <= cutoff)
    )
    start = done.where(F.col("load_mode") == "overwrite").agg(F.max("load_id")).first()[0]
    window = done if start is None else done.where(F.col("load_id") >= F.lit(start))
    rows = typed_orders.where(F.col("order_id").isNotNull())
    out = apply_loads(rows, window, "order_id", ORDERS.names, "orders.csv")
    return out.select(*ORDERS.names, "load_id")


def snapshot_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Orders table after the last load finished by the end of May 2025 (time travel)."""
    return orders_as_of(read_table(spark, tables, "load_runs"), typed_drops(spark, tables, ORDERS), AS_OF)


SNAPSHOT_AS_OF_SQL = f"""
WITH t AS ({typed_select_sql(ORDERS, 'order_drops')}),
r AS (SELECT * FROM load_runs WHERE table_name = 'orders' AND status = 'SUCCEEDED'
      AND finished_at <= TIMESTAMPTZ '2025-05-31 23:59:59+00'),
s AS (SELECT max(load_id) AS start FROM r WHERE load_mode = 'overwrite'),
w AS (SELECT r.* FROM r, s WHERE s.start IS NULL OR r.load_id >= s.start),
j AS (SELECT t.*, w.load_id FROM t JOIN w ON t.source_file = w.source_prefix || 'orders.csv' WHERE t.order_id IS NOT NULL),
x AS (SELECT j.*, row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC, {text_sql(ORDERS.names)}) AS rn FROM j)
SELECT {', '.join(ORDERS.names)}, load_id FROM x WHERE rn = 1"""


def product_department_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Each time a product's department code differs from its previous catalog file's."""
    raw = read_table(spark, tables, "product_drops")
    cleaned = clean_columns(raw.select("source_file", *PRODUCTS.names), PRODUCTS)
    per_file = rows_per_file(cleaned, PRODUCTS)
    seq = file_sequence(per_file, read_table(spark, tables, "landing_files"), "product_id")
    prev = F.col("_prev").getField("department_id")
    changed = (F.col("_seq") > 1) & ~F.col("department_id").eqNullSafe(prev)
    return seq.where(changed).select(
        "product_id", "source_file", prev.alias("old_department_id"), F.col("department_id").alias("new_department_id")
    )


PRODUCT_DEPARTMENT_CHANGES_SQL = f"""
WITH c AS (SELECT source_file, {', '.join(f'{clean_sql(c)} AS {c}' for c in PRODUCTS.names)} FROM product_drops),
pf AS (SELECT * EXCLUDE (rn) FROM (
        SELECT c.*, row_number() OVER (PARTITION BY product_id, source_file ORDER BY {text_sql(PRODUCTS.names)}) AS rn
        FROM c WHERE product_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT pf.*, row_number() OVER w AS n, lag(department_id) OVER w AS old
      FROM pf LEFT JOIN landing_files lf ON lf.path = pf.source_file
      WINDOW w AS (PARTITION BY product_id ORDER BY lf.modified_at ASC NULLS FIRST, pf.source_file))
SELECT product_id, source_file, old AS old_department_id, department_id AS new_department_id
FROM s WHERE n > 1 AND department_id IS DISTINCT FROM old"""


def catalog_snapshot_removals(spark: SparkSession, tables: str) -> DataFrame:
    """Products an overwrite snapshot of the catalog would delete: carried earlier, absent from it.

    A product is a candidate for every snapshot taken after the first products run
    whose file carried it. Snapshots and files are numbered along one time line, day
    by day, so candidates come from an equi-join on snapshot
    number instead of a time-range join.
    """
    runs = read_table(spark, tables, "load_runs").where(F.col("table_name") == "products")
    products = read_table(spark, tables, "product_drops").select(
        "source_file", F.when(trim_blanks(F.col("product_id")) != "", trim_blanks(F.col("product_id"))).alias("product_id")
    ).where(F.col("product_id").isNotNull())
    run_file = F.concat(F.col("source_prefix"), F.lit("products.csv"))
    snapshots = (
        runs.where(F.col("load_mode") == "overwrite").groupBy(run_file.alias("snapshot_file")).agg(F.min("started_at").alias("_t"))
    )
    files = runs.groupBy(run_file.alias("_file")).agg(F.min("started_at").alias("_t"))
    # One time line: snapshots (kind 0) and run files (kind 1); a file at the same instant
    # as a snapshot is not earlier than it, so snapshots sort first at equal times.
    events = snapshots.select(F.lit(0).alias("_kind"), F.col("snapshot_file").alias("_name"), "_t").unionByName(
        files.select(F.lit(1).alias("_kind"), F.col("_file").alias("_name"), "_t")
    )
    # Events are numbered within their day, after the snapshots of all days before; those without a time come first.
    day = F.coalesce(F.floor(F.col("_t").cast("timestamp").cast("long") / 86400), F.lit(-(1 << 62)))
    events = events.withColumn("_day", day)
    snapshot = F.when(F.col("_kind") == 0, 1).otherwise(0)
    per_day = events.groupBy("_day").agg(F.sum(snapshot).alias("_n"))
    before = per_day.select("_day", (F.sum("_n").over(Window.orderBy("_day")) - F.col("_n")).alias("_before"))
    line = Window.partitionBy("_day").orderBy("_t", "_kind", "_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = events.join(before, "_day").withColumn("_snap_no", F.col("_before") + F.sum(snapshot).over(line))
    snap_no = numbered.where(F.col("_kind") == 0).select(F.col("_name").alias("snapshot_file"), "_snap_no")
    # A file at position k precedes snapshots k+1.. (those strictly after it in time).
    file_no = numbered.where(F.col("_kind") == 1).select(F.col("_name").alias("_file"), F.col("_snap_no").alias("_k"))
    total = snap_no.agg(F.max("_snap_no")).first()[0] or 0
    first_k = (
        products.join(file_no, products["source_file"] == file_no["_file"]).groupBy("product_id").agg(F.min("_k").alias("_k"))
    )
    candidates = first_k.where(F.col("_k") < F.lit(total)).select(
        "product_id", F.explode(F.sequence(F.col("_k") + 1, F.lit(total))).alias("_snap_no")
    )
    candidates = candidates.join(snap_no, "_snap_no")
    present = products.select(F.col("source_file").alias("snapshot_file"), "product_id").distinct()
    return candidates.join(present, ["snapshot_file", "product_id"], "left_anti").select("snapshot_file", "product_id")


CATALOG_SNAPSHOT_REMOVALS_SQL = """
WITH p AS (SELECT DISTINCT source_file,
                  CASE WHEN regexp_replace(product_id, '^[ \\t]+|[ \\t]+$', '', 'g') <> ''
                       THEN regexp_replace(product_id, '^[ \\t]+|[ \\t]+$', '', 'g') END AS product_id
           FROM product_drops),
r AS (SELECT * FROM load_runs WHERE table_name = 'products'),
s AS (SELECT source_prefix || 'products.csv' AS f, min(started_at) AS t FROM r WHERE load_mode = 'overwrite' GROUP BY 1),
f AS (SELECT source_prefix || 'products.csv' AS f, min(started_at) AS t FROM r GROUP BY 1),
c AS (SELECT DISTINCT s.f AS snapshot_file, p.product_id FROM s JOIN f ON f.t < s.t JOIN p ON p.source_file = f.f
      WHERE p.product_id IS NOT NULL)
SELECT snapshot_file, product_id FROM c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.source_file = c.snapshot_file AND p.product_id = c.product_id)"""
