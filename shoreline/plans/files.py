"""File jobs: workbook flattening and export, stacking sources by name, CSV export round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.session import work_folder
from shoreline.sources.csv import read_csv, write_csv
from shoreline.sources.landing import read_table
from shoreline.sources.workbook import (
    align_sheets,
    kind_of,
    serial_date,
    serial_timestamp,
    sheet_bool,
    sheet_int,
    sheet_timestamp,
)
from shoreline.spec import ORDER_ITEMS, ORDERS, PRODUCTS


def _workbooks(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    rows = read_table(spark, tables, "workbook_rows")
    return rows.where(kind_of(F.col("workbook")) == kind)


def workbook_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every sheet of the order workbooks as one table of cell texts, aligned by each sheet's header."""
    return align_sheets(_workbooks(spark, tables, "orders"), ORDERS.names)


WORKBOOK_ALIGN_SQL = """
WITH rows AS (SELECT * FROM workbook_rows WHERE starts_with(regexp_extract(workbook, '[^/]*$'), 'KIND_')),
h AS (SELECT workbook, sheet, cells AS names FROM rows WHERE row_no = 0),
d AS (SELECT * FROM rows WHERE row_no >= 1 AND len(list_filter(cells, lambda c: c IS NOT NULL)) > 0)
SELECT d.workbook, d.sheet, CAST(d.row_no AS INTEGER) AS row_no, COLUMNS_SQL
FROM d JOIN h ON h.workbook = d.workbook AND h.sheet = d.sheet"""


def _align_sql(kind: str, names: list[str]) -> str:
    cols = ", ".join(
        f"CASE WHEN list_position(h.names, '{c}') > 0 THEN d.cells[list_position(h.names, '{c}')] END AS {c}" for c in names
    )
    return WORKBOOK_ALIGN_SQL.replace("KIND_", f"{kind}_").replace("COLUMNS_SQL", cols)


WORKBOOK_SCAN_SQL = _align_sql("orders", ORDERS.names)


def typed_workbook_items(rows: DataFrame) -> DataFrame:
    """Aligned order-item sheet rows with spreadsheet values converted to the table's types."""
    aligned = align_sheets(rows, ORDER_ITEMS.names)
    return aligned.select(
        "workbook",
        "sheet",
        "row_no",
        "id",
        "order_id",
        "user_id",
        sheet_int(F.col("days_since_prior_order")).alias("days_since_prior_order"),
        "product_id",
        sheet_int(F.col("add_to_cart_order")).alias("add_to_cart_order"),
        sheet_bool(F.col("reordered")).alias("reordered"),
        sheet_timestamp(F.col("order_timestamp")).alias("order_timestamp"),
        serial_date(F.col("date")).alias("date"),
    )


def workbook_items_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every sheet of the order-item workbooks as typed order lines (day serials converted)."""
    return typed_workbook_items(_workbooks(spark, tables, "order_items"))


def _items_sql() -> str:
    base = _align_sql("order_items", ORDER_ITEMS.names)
    num = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"

    def as_int(c):
        return (
            f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
        )

    return f"""WITH a AS ({base})
SELECT workbook, sheet, row_no, id, order_id, user_id, {as_int('days_since_prior_order')} AS days_since_prior_order,
       product_id, {as_int('add_to_cart_order')} AS add_to_cart_order,
       CASE WHEN upper(reordered) = 'TRUE' THEN true WHEN upper(reordered) = 'FALSE' THEN false END AS reordered,
       CASE WHEN regexp_matches(order_timestamp, {num})
            THEN TIMESTAMP '1899-12-30' + to_seconds(CAST(round(CAST(order_timestamp AS DOUBLE) * 86400) AS BIGINT))
            WHEN regexp_full_match(order_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_timestamp,
       CASE WHEN regexp_matches(date, {num})
            THEN CAST(DATE '1899-12-30' + CAST(floor(CAST(date AS DOUBLE)) AS INTEGER) AS DATE) END AS date
FROM a"""


WORKBOOK_ITEMS_SCAN_SQL = _items_sql()


def _serials_as_text(df: DataFrame) -> DataFrame:
    """Day serials in order_timestamp and date rewritten as text timestamps and dates."""
    ts, day = F.col("order_timestamp"), F.col("date")
    return df.withColumn(
        "order_timestamp", F.coalesce(F.date_format(serial_timestamp(ts), "yyyy-MM-dd HH:mm:ss"), ts)
    ).withColumn("date", F.coalesce(F.date_format(serial_date(day), "yyyy-MM-dd"), day))


def workbooks_to_raw_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Stack all sheets per kind by header name and export each kind as a headered CSV in the raw zone.

    Returns per kind: workbooks, sheets (header-only ones included) and data rows written.
    """
    rows = read_table(spark, tables, "workbook_rows").withColumn("kind", kind_of(F.col("workbook")))
    raw_zone = f"{work_folder(spark, 'raw_zone')}"
    written = {}
    for kind, spec in (("orders", ORDERS), ("order_items", ORDER_ITEMS)):
        aligned = _serials_as_text(align_sheets(rows.where(F.col("kind") == kind), spec.names))
        write_csv(aligned.select(*spec.names), f"{raw_zone}/{kind}.csv")
        written[kind] = read_csv(spark, f"{raw_zone}/{kind}.csv", spec.names).agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "kind", F.lit(kind)
        )
    counts = written["orders"].unionByName(written["order_items"])
    sheets = rows.where(F.col("kind").isNotNull()).groupBy("kind").agg(
        F.count_distinct("workbook").alias("workbooks"), F.count_distinct("workbook", "sheet").alias("sheets")
    )
    return sheets.join(counts, "kind").select("kind", "workbooks", "sheets", "rows")


WORKBOOKS_TO_RAW_CSV_SQL = f"""
WITH k AS (SELECT *, CASE WHEN starts_with(regexp_extract(workbook, '[^/]*$'), 'order_items_') THEN 'order_items'
                          WHEN starts_with(regexp_extract(workbook, '[^/]*$'), 'orders_') THEN 'orders' END AS kind
           FROM workbook_rows),
s AS (SELECT kind, count(DISTINCT workbook) AS workbooks, count(DISTINCT (workbook, sheet)) AS sheets FROM k
      WHERE kind IS NOT NULL GROUP BY 1),
r AS (SELECT 'orders' AS kind, count(*) AS rows FROM ({_align_sql('orders', ORDERS.names)})
      UNION ALL SELECT 'order_items', count(*) FROM ({_align_sql('order_items', ORDER_ITEMS.names)}))
SELECT s.kind, s.workbooks, s.sheets, r.rows FROM s JOIN r ON r.kind = s.kind"""


def union_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Raw order drop rows and order workbook rows stacked by column name; absent columns are null."""
    drops = read_table(spark, tables, "order_drops").select("source_file", *ORDERS.names)
    sheets = workbook_scan(spark, tables)
    return drops.unionByName(sheets, allowMissingColumns=True).select(
        "source_file", *ORDERS.names, "workbook", "sheet", "row_no"
    )


UNION_BY_NAME_SQL = f"""
SELECT source_file, {', '.join(ORDERS.names)}, NULL::VARCHAR AS workbook, NULL::VARCHAR AS sheet, NULL::INTEGER AS row_no
FROM order_drops
UNION ALL
SELECT NULL::VARCHAR, {', '.join(ORDERS.names)}, workbook, sheet, row_no FROM ({WORKBOOK_SCAN_SQL})"""


def csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export all product drop rows as headered CSV part files and read them back by header name."""
    columns = ["source_file", *PRODUCTS.names]
    folder = f"{work_folder(spark, 'csv_export')}/products"
    write_csv(read_table(spark, tables, "product_drops").select(*columns), folder)
    return read_csv(spark, folder, columns)


CSV_EXPORT_SQL = f"SELECT source_file, {', '.join(PRODUCTS.names)} FROM product_drops"
