"""Current versions of orders, order items and products across all landed files.

Shared by the business reports: each reads the raw drop table, cleans and types it,
and keeps per key the row of the latest file that carries it (see
:func:`shoreline.operators.versions.current_versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoreline.functions.cleaning import cast_to_schema
from shoreline.operators.versions import current_versions
from shoreline.plans.sql_rules import current_sql
from shoreline.sources.landing import read_table
from shoreline.spec import DROP_TABLES, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec


def typed_drops(spark: SparkSession, tables: str, spec: TableSpec) -> DataFrame:
    """A raw drop table cleaned and typed under ``spec``, ``source_file`` kept."""
    raw = read_table(spark, tables, DROP_TABLES[spec.name])
    return cast_to_schema(raw.select("source_file", *spec.names), spec)


def current_table(spark: SparkSession, tables: str, spec: TableSpec, with_versions: bool = False) -> DataFrame:
    """Per key, the typed row of the latest landed file carrying it."""
    listing = read_table(spark, tables, "landing_files")
    return current_versions(typed_drops(spark, tables, spec), listing, spec, with_versions)


def current_orders(spark: SparkSession, tables: str) -> DataFrame:
    return current_table(spark, tables, ORDERS)


def current_items(spark: SparkSession, tables: str) -> DataFrame:
    return current_table(spark, tables, ORDER_ITEMS)


def current_products(spark: SparkSession, tables: str) -> DataFrame:
    return current_table(spark, tables, PRODUCTS)


def latest_order_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Every order's current row with its source file and the number of files carrying it."""
    return current_table(spark, tables, ORDERS, with_versions=True)


# CTEs naming the current versions: ``cur_orders``, ``cur_items`` and ``cur_products``.
CURRENT_ORDERS_CTE = current_sql(ORDERS, "order_drops", "cur_orders")
CURRENT_ITEMS_CTE = current_sql(ORDER_ITEMS, "order_item_drops", "cur_items")
CURRENT_PRODUCTS_CTE = current_sql(PRODUCTS, "product_drops", "cur_products")

LATEST_ORDER_VERSIONS_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT source_file, {', '.join(ORDERS.names)}, versions FROM cur_orders"""
