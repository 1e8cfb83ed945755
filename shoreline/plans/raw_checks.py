"""Jobs that inspect the raw drop tables before anything is loaded.

Each job takes the folder holding the tables and returns a DataFrame. The raw drop
tables hold landed CSV rows as strings plus ``source_file``. ``*_SQL`` constants state
the same result in DuckDB SQL over tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.cleaning import cast_to_schema as cast_columns
from shoreline.functions.cleaning import clean_columns, trim_blanks
from shoreline.functions.ordering import pick_greatest
from shoreline.operators import quality
from shoreline.plans.sql_rules import clean_sql, text_sql, trim_sql, typed_select_sql
from shoreline.sources.landing import read_table
from shoreline.spec import ORDER_ITEMS, ORDERS, PRODUCTS

RAW_ORDER_COLUMNS = ["source_file", *ORDERS.names]
RAW_ITEM_COLUMNS = ["source_file", *ORDER_ITEMS.names]
RAW_PRODUCT_COLUMNS = ["source_file", *PRODUCTS.names]


def _key_or_null(c: str):
    """Trimmed key text, empty meaning null (null words are kept as text)."""
    t = trim_blanks(F.col(c))
    return F.when(t != "", t)


def null_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw order rows whose order_timestamp is a real null, unchanged."""
    return read_table(spark, tables, "order_drops").where(F.col("order_timestamp").isNull()).select(*RAW_ORDER_COLUMNS)


NULL_ROWS_SQL = f"SELECT {', '.join(RAW_ORDER_COLUMNS)} FROM order_drops WHERE order_timestamp IS NULL"


def key_lookup(spark: SparkSession, tables: str, key: str = "13") -> DataFrame:
    """Product rows whose trimmed product_id equals ``key`` as text ('013' does not match)."""
    products = read_table(spark, tables, "product_drops")
    return products.where(trim_blanks(F.col("product_id")) == F.lit(key)).select(*RAW_PRODUCT_COLUMNS)


KEY_LOOKUP_SQL = f"SELECT {', '.join(RAW_PRODUCT_COLUMNS)} FROM product_drops WHERE {trim_sql('product_id')} = '13'"


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One row: the raw null count of every order_item_drops column under its own name."""
    return quality.null_profile(read_table(spark, tables, "order_item_drops").select(*RAW_ITEM_COLUMNS))


NULL_PROFILE_SQL = "SELECT " + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RAW_ITEM_COLUMNS) + " FROM order_item_drops"


def null_profile_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per table and column of the three drop tables: raw null count and table rows."""
    parts = [
        quality.null_profile_long(read_table(spark, tables, t).select(*cols), t)
        for t, cols in (
            ("product_drops", RAW_PRODUCT_COLUMNS),
            ("order_drops", RAW_ORDER_COLUMNS),
            ("order_item_drops", RAW_ITEM_COLUMNS),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


NULL_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM {t}"
    for t, cols in (
        ("product_drops", RAW_PRODUCT_COLUMNS),
        ("order_drops", RAW_ORDER_COLUMNS),
        ("order_item_drops", RAW_ITEM_COLUMNS),
    )
    for c in cols
)

# Columns each load checks for real nulls before deduplicating, in check order.
NOT_NULL_CHECKS = {
    "product_drops": ["product_id"],
    "order_drops": ["order_id", "user_id", "order_timestamp"],
    "order_item_drops": ["id", "user_id"],
}


def require_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """Per drop table: the first checked column holding a raw null, and the load's error message.

    ``shoreline.operators.quality.require_not_null`` raises that message; this job
    reports it for every table instead.
    """
    parts = [
        quality.not_null_report(read_table(spark, tables, t), cols).select(F.lit(t).alias("table_name"), "*")
        for t, cols in NOT_NULL_CHECKS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _first_null_sql(t: str, cols: list[str]) -> str:
    case = "CASE " + " ".join(f"WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN '{c}'" for c in cols) + " END"
    return f"SELECT '{t}' AS table_name, {case} AS failed_column, 'Nulls found in column ' || ({case}) AS message FROM {t}"


REQUIRE_NOT_NULL_SQL = " UNION ALL ".join(_first_null_sql(t, c) for t, c in NOT_NULL_CHECKS.items())


def primary_key_check(spark: SparkSession, tables: str) -> DataFrame:
    """Order-item ids (trimmed, empty as null) that are null or carried by different rows."""
    items = read_table(spark, tables, "order_item_drops").withColumn("_key", _key_or_null("id"))
    found = quality.primary_key_violations(items, "_key", ORDER_ITEMS.names)
    return found.select(F.col("_key").alias("id"), "rows", "distinct_rows", "problem")


PRIMARY_KEY_CHECK_SQL = f"""
WITH k AS (SELECT CASE WHEN {trim_sql('id')} <> '' THEN {trim_sql('id')} END AS key, * FROM order_item_drops),
g AS (SELECT key, count(*) AS rows, count(DISTINCT ({', '.join(ORDER_ITEMS.names)})) AS distinct_rows FROM k GROUP BY key)
SELECT key AS id, rows, distinct_rows, CASE WHEN key IS NULL THEN 'null key' ELSE 'conflicting rows' END AS problem
FROM g WHERE key IS NULL OR distinct_rows >= 2
"""


def nullability_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per NOT NULL order column: rows null after cleaning, without failing the load."""
    cleaned = clean_columns(read_table(spark, tables, "order_drops"), ORDERS)
    return quality.nullability_report(cleaned, list(ORDERS.not_null))


NULLABILITY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {clean_sql(c)} IS NULL) AS violations, count(*) AS rows, "
    f"count(*) FILTER (WHERE {clean_sql(c)} IS NULL) = 0 AS passed FROM order_drops"
    for c in ORDERS.not_null
)


def foreign_key_check(spark: SparkSession, tables: str) -> DataFrame:
    """Order-item rows whose non-null order or product key has no parent in any drop file."""
    items = read_table(spark, tables, "order_item_drops").select(
        "source_file", "id", _key_or_null("order_id").alias("order_id"), _key_or_null("product_id").alias("product_id")
    )
    orders = read_table(spark, tables, "order_drops").select(_key_or_null("order_id").alias("order_id"))
    products = read_table(spark, tables, "product_drops").select(_key_or_null("product_id").alias("product_id"))
    bad_orders = quality.orphans(items, orders, "order_id", "order_id").select(
        "source_file", "id", F.lit("order_id").alias("fk"), F.col("order_id").alias("value")
    )
    bad_products = quality.orphans(items, products, "product_id", "product_id").select(
        "source_file", "id", F.lit("product_id").alias("fk"), F.col("product_id").alias("value")
    )
    return bad_orders.unionByName(bad_products)


def _key_sql(c: str) -> str:
    return f"CASE WHEN {trim_sql(c)} <> '' THEN {trim_sql(c)} END"


FOREIGN_KEY_CHECK_SQL = f"""
WITH i AS (SELECT source_file, id, {_key_sql('order_id')} AS order_id, {_key_sql('product_id')} AS product_id FROM order_item_drops),
o AS (SELECT DISTINCT {_key_sql('order_id')} AS k FROM order_drops),
p AS (SELECT DISTINCT {_key_sql('product_id')} AS k FROM product_drops)
SELECT source_file, id, 'order_id' AS fk, order_id AS value FROM i
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT k FROM o WHERE k IS NOT NULL)
UNION ALL
SELECT source_file, id, 'product_id' AS fk, product_id AS value FROM i
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT k FROM p WHERE k IS NOT NULL)
"""


def deduplicate(spark: SparkSession, tables: str) -> DataFrame:
    """One raw order-item row per raw id (nulls form one group), as each load keeps.

    The survivor among different rows is the greatest by the columns as text, so a
    rerun or another partitioning keeps the same row.
    """
    items = read_table(spark, tables, "order_item_drops").select(*RAW_ITEM_COLUMNS)
    return pick_greatest(items, ["id"], [], RAW_ITEM_COLUMNS, RAW_ITEM_COLUMNS).select(*RAW_ITEM_COLUMNS)


DEDUPLICATE_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT {', '.join(RAW_ITEM_COLUMNS)}, row_number() OVER (PARTITION BY id ORDER BY {text_sql(RAW_ITEM_COLUMNS)}) AS rn
  FROM order_item_drops) WHERE rn = 1"""


def exact_duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per order-item file with exactly repeated lines: rows, distinct rows, extra copies."""
    return quality.exact_copies_per_file(read_table(spark, tables, "order_item_drops").select(*RAW_ITEM_COLUMNS))


EXACT_DUPLICATE_LINES_SQL = f"""
WITH r AS (SELECT source_file, count(*) AS n FROM order_item_drops GROUP BY {', '.join(RAW_ITEM_COLUMNS)})
SELECT source_file, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS extra_copies
FROM r GROUP BY source_file HAVING sum(n) > count(*)
"""


def cast_to_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Raw order-item text cleaned and typed, one row per input row, source_file kept."""
    return cast_columns(read_table(spark, tables, "order_item_drops").select(*RAW_ITEM_COLUMNS), ORDER_ITEMS)


CAST_TO_SCHEMA_SQL = typed_select_sql(ORDER_ITEMS, "order_item_drops")


def _preview_order(descending: bool) -> list:
    cols = ["order_id", "source_file"] + [c for c in ORDERS.names if c != "order_id"]
    if descending:
        return [F.col(c).desc_nulls_first() for c in cols]
    return [F.col(c).asc_nulls_last() for c in cols]


def preview(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """First ``n`` raw order rows by order_id, source_file, then the other columns (nulls last)."""
    rows = read_table(spark, tables, "order_drops").select(*RAW_ORDER_COLUMNS)
    return rows.orderBy(*_preview_order(False)).limit(n)


def preview_tail(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Last ``n`` raw order rows in preview order, returned ascending.

    A top-``n`` on the reversed order (a bounded per-partition heap, no full sort),
    then the ``n`` rows are put back in ascending order.
    """
    rows = read_table(spark, tables, "order_drops").select(*RAW_ORDER_COLUMNS)
    return rows.orderBy(*_preview_order(True)).limit(n).orderBy(*_preview_order(False))


_PREVIEW_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS LAST" for c in ["order_id", "source_file"] + [c for c in ORDERS.names if c != "order_id"]
)
PREVIEW_SQL = f"SELECT {', '.join(RAW_ORDER_COLUMNS)} FROM order_drops ORDER BY {_PREVIEW_ORDER_SQL} LIMIT 5"
PREVIEW_TAIL_SQL = (
    f"SELECT * FROM (SELECT {', '.join(RAW_ORDER_COLUMNS)} FROM order_drops ORDER BY "
    + _PREVIEW_ORDER_SQL.replace("ASC NULLS LAST", "DESC NULLS FIRST")
    + f" LIMIT 5) ORDER BY {_PREVIEW_ORDER_SQL}"
)
