"""The batch workflow: load complete drops, register the tables, preview them, archive raw files.

``load_batch`` reproduces the whole workflow in one Spark application: decisions
per drop and table are a few small aggregates over the listing and per-file
verdicts, the three table loads are keyed folds over the loaded files, and the
report is written once and read back instead of being recomputed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.functions.cleaning import cast_to_schema
from shoreline.operators.archive import archive_rows, manifest, stamp_of
from shoreline.plans.sql_rules import clean_sql
from shoreline.plans.loads import LOAD_ORDER_ITEMS_SQL, LOAD_ORDERS_SQL, file_verdicts, load_files
from shoreline.session import work_folder
from shoreline.sources.catalog import describe_tables, register_table
from shoreline.sources.landing import drop_of, file_name_of, read_table
from shoreline.sources.tables import read_stored
from shoreline.spec import DROP_TABLES, ORDER_ITEMS, ORDERS, SPECS, TableSpec


def _load_three(spark: SparkSession, tables: str, root: str, specs: list[TableSpec]) -> dict[str, str]:
    listing = read_table(spark, tables, "landing_files")
    paths = {}
    for spec in specs:
        path = f"{root}/{spec.name}"
        load_files(spark, read_table(spark, tables, DROP_TABLES[spec.name]), listing, spec, path)
        paths[spec.name] = path
    return paths


def catalog_register(spark: SparkSession, tables: str) -> DataFrame:
    """Load the three curated tables, register them by name with all partitions, report their columns."""
    root = work_folder(spark, "catalog")
    paths = _load_three(spark, tables, root, list(SPECS.values()))
    for name, path in paths.items():
        register_table(spark, name, path, SPECS[name])
    return describe_tables(spark, SPECS)


# Daily orders, lines and amount over the registered curated tables; lines are
# counted per order first so the join sees one row per order.
DAILY_ORDERS_AND_ITEMS = """
WITH lines AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id)
SELECT o.date, count(*) AS orders, coalesce(sum(l.n), 0) AS items, sum(o.total_amount) AS amount
FROM orders o LEFT JOIN lines l ON l.order_id = o.order_id
GROUP BY o.date
"""


def export_query(spark: SparkSession, sql: str, folder: str) -> DataFrame:
    """Run ``sql`` once, save the result as headered CSV in ``folder``, return it read back typed."""
    result = spark.sql(sql)
    result.write.mode("overwrite").option("header", True).option("escape", '"').csv(folder)
    return spark.read.schema(result.schema).option("header", True).option("escape", '"').csv(folder)


def sql_query_export(spark: SparkSession, tables: str) -> DataFrame:
    """Daily orders, order lines and amount from the registered curated tables, saved as CSV."""
    root = work_folder(spark, "sql_export")
    paths = _load_three(spark, tables, root, [ORDERS, ORDER_ITEMS])
    for name, path in paths.items():
        register_table(spark, name, path, SPECS[name])
    return export_query(spark, DAILY_ORDERS_AND_ITEMS, f"{root}/results/daily_orders")


SQL_QUERY_EXPORT_SQL = f"""
WITH orders AS ({LOAD_ORDERS_SQL}), order_items AS ({LOAD_ORDER_ITEMS_SQL}),
lines AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id)
SELECT o.date, count(*) AS orders, coalesce(sum(l.n), 0)::BIGINT AS items, sum(o.total_amount) AS amount
FROM orders o LEFT JOIN lines l ON l.order_id = o.order_id GROUP BY o.date"""


def preview_rows(table: DataFrame, name: str, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key: ``table_name``, ``row_key`` and the row as JSON."""
    top = table.orderBy(F.col(key).asc()).limit(n)
    return top.select(
        F.lit(name).alias("table_name"), F.col(key).alias("row_key"), F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("row_json")
    )


def save_previews(spark: SparkSession, stored: dict[str, str], folder: str) -> DataFrame:
    """One preview per curated table, each saved as its own CSV result, then returned together."""
    out = None
    for name, path in stored.items():
        spec = SPECS[name]
        found = preview_rows(read_stored(spark, path, spec), name, spec.keys[0])
        result = f"{folder}/{name}"
        found.write.mode("overwrite").option("header", True).option("escape", '"').csv(result)
        back = spark.read.schema(found.schema).option("header", True).option("escape", '"').option("multiLine", True).csv(result)
        out = back if out is None else out.unionByName(back)
    return out


def validation_previews(spark: SparkSession, tables: str) -> DataFrame:
    """After loading, the five smallest-key rows of each curated table as JSON, saved per table."""
    root = work_folder(spark, "previews")
    paths = _load_three(spark, tables, root, list(SPECS.values()))
    return save_previews(spark, paths, f"{root}/results")


OUTCOMES = ("waiting", "loaded", "refused", "skipped")


def drop_decisions(spark: SparkSession, tables: str) -> DataFrame:
    """Per drop and table: outcome ('waiting', 'loaded', 'refused', 'skipped'), rows read, drop order.

    A drop is complete when all three files are listed (any size). In a complete
    drop the tables run in order; the first refused file stops the drop.
    """
    listing = read_table(spark, tables, "landing_files")
    drops = listing.groupBy(drop_of(F.col("path")).alias("drop")).agg(
        F.min("modified_at").alias("first_seen"),
        *[F.max(file_name_of(F.col("path")) == s.file_name).alias(f"_has_{s.name}") for s in SPECS.values()],
    )
    complete = F.lit(True)
    for s in SPECS.values():
        complete = complete & F.col(f"_has_{s.name}")
    drops = drops.select("drop", "first_seen", complete.alias("complete"))
    per_table = None
    for i, spec in enumerate(SPECS.values()):
        raw = read_table(spark, tables, DROP_TABLES[spec.name])
        typed = cast_to_schema(raw.select("source_file", *spec.names), spec)
        verdicts = file_verdicts(typed, listing, spec).select(F.col("path").alias("_vpath"), "accepted")
        counts = raw.groupBy(F.col("source_file").alias("_cpath")).agg(F.count(F.lit(1)).alias("_rows"))
        part = drops.select(
            "drop", "first_seen", "complete", F.lit(i).alias("_step"), F.lit(spec.name).alias("table_name"),
            F.concat(F.col("drop"), F.lit(spec.file_name)).alias("file"),
        )
        part = part.join(verdicts, F.col("file") == F.col("_vpath"), "left").join(counts, F.col("file") == F.col("_cpath"), "left")
        part = part.select(
            "drop", "first_seen", "complete", "_step", "table_name", "file",
            F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
            F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows_read"),
        )
        per_table = part if per_table is None else per_table.unionByName(part)
    # Three rows per drop: the window only ever holds one drop's three tables.
    w = Window.partitionBy("drop")
    first_refused = F.min(F.when(~F.col("accepted"), F.col("_step"))).over(w)
    outcome = (
        F.when(~F.col("complete"), F.lit("waiting"))
        .when(first_refused.isNull() | (F.col("_step") < first_refused), F.lit("loaded"))
        .when(F.col("_step") == first_refused, F.lit("refused"))
        .otherwise(F.lit("skipped"))
    )
    return per_table.withColumn("outcome", outcome)


def load_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Load complete drops in order, stopping each at its first refused file; register, preview, archive.

    Returns one row per drop and table with the outcome and the rows read.
    """
    root = work_folder(spark, "batch")
    decisions_path = f"{root}/decisions"
    drop_decisions(spark, tables).write.mode("overwrite").parquet(decisions_path)
    decisions = spark.read.parquet(decisions_path)
    listing = read_table(spark, tables, "landing_files")
    stored = {}
    for spec in SPECS.values():
        loaded = decisions.where((F.col("table_name") == spec.name) & (F.col("outcome") == "loaded")).select(
            F.col("file").alias("path"), F.struct("first_seen", "drop").alias("_order")
        )
        path = f"{root}/tables/{spec.name}"
        load_files(spark, read_table(spark, tables, DROP_TABLES[spec.name]), listing, spec, path, batch_order=loaded)
        register_table(spark, spec.name, path, spec)
        stored[spec.name] = path
    save_previews(spark, stored, f"{root}/results")
    full = decisions.groupBy("drop").agg(F.count_if(F.col("outcome") == "loaded").alias("_n")).where(F.col("_n") == 3)
    stamp = stamp_of(dt.datetime.now(dt.timezone.utc))
    archived = manifest(listing.join(full, drop_of(F.col("path")) == F.col("drop"), "left_semi"), stamp)
    archive_rows(archived, [read_table(spark, tables, t) for t in DROP_TABLES.values()], stamp, f"{root}/raw_archive")
    return decisions.select("drop", "table_name", "outcome", "rows_read")


LOAD_BATCH_SQL = """
WITH d AS (
  SELECT regexp_extract(path, '^(.*/)', 1) AS drop,
         bool_or(regexp_extract(path, '[^/]*$') = 'products.csv')
           AND bool_or(regexp_extract(path, '[^/]*$') = 'orders.csv')
           AND bool_or(regexp_extract(path, '[^/]*$') = 'order_items.csv') AS complete
  FROM landing_files GROUP BY 1
),
t AS (SELECT * FROM (VALUES (0, 'products', 'product_drops'), (1, 'orders', 'order_drops'), (2, 'order_items', 'order_item_drops')) v(step, table_name, drop_table)),
c AS (SELECT 'product_drops' AS dt, source_file, count(*) AS n FROM product_drops GROUP BY 2
      UNION ALL SELECT 'order_drops', source_file, count(*) FROM order_drops GROUP BY 2
      UNION ALL SELECT 'order_item_drops', source_file, count(*) FROM order_item_drops GROUP BY 2),
nk AS (SELECT DISTINCT source_file FROM product_drops WHERE CLEAN_product_id IS NULL
       UNION SELECT DISTINCT source_file FROM order_drops WHERE CLEAN_order_id IS NULL
       UNION SELECT DISTINCT source_file FROM order_item_drops WHERE CLEAN_id IS NULL),
h AS (SELECT path, header FROM landing_files),
x AS (
  SELECT d.drop, d.complete, t.step, t.table_name, d.drop || t.table_name || '.csv' AS file,
         coalesce(c.n, 0) AS rows_read,
         (h.header IS NOT NULL AND list_has_all(string_split(h.header, ','),
            CASE t.table_name WHEN 'products' THEN ['product_id', 'department_id', 'department', 'product_name']
              WHEN 'orders' THEN ['order_num', 'order_id', 'user_id', 'order_timestamp', 'total_amount', 'date']
              ELSE ['id', 'order_id', 'user_id', 'days_since_prior_order', 'product_id', 'add_to_cart_order', 'reordered',
                    'order_timestamp', 'date'] END)
          AND (d.drop || t.table_name || '.csv') NOT IN (SELECT source_file FROM nk)) AS accepted
  FROM d CROSS JOIN t
  LEFT JOIN c ON c.dt = t.drop_table AND c.source_file = d.drop || t.table_name || '.csv'
  LEFT JOIN h ON h.path = d.drop || t.table_name || '.csv'
),
y AS (SELECT x.*, min(CASE WHEN NOT accepted THEN step END) OVER (PARTITION BY drop) AS fr FROM x)
SELECT drop, table_name,
       CASE WHEN NOT complete THEN 'waiting' WHEN fr IS NULL OR step < fr THEN 'loaded'
            WHEN step = fr THEN 'refused' ELSE 'skipped' END AS outcome,
       rows_read::BIGINT AS rows_read
FROM y""".replace("CLEAN_product_id", clean_sql("product_id")).replace("CLEAN_order_id", clean_sql("order_id")).replace(
    "CLEAN_id", clean_sql("id")
)
