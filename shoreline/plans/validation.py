"""One validation report over the curated tables after a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.cleaning import clean_text
from shoreline.plans import loads
from shoreline.plans.sql_rules import clean_sql
from shoreline.sources.landing import read_table
from shoreline.spec import DROP_TABLES, ORDER_ITEMS, ORDERS, PRODUCTS, SPECS

#: Columns that may be empty: a first order has no order before it.
MAY_BE_NULL = ("days_since_prior_order",)
#: Columns of the order items that refer to another table's key.
REFERENCES = {"order_id": ORDERS, "product_id": PRODUCTS}


def _check(found: DataFrame, table: str, check: str, column: str) -> DataFrame:
    """A report row from a frame of one number, ``violations``."""
    number = F.coalesce("violations", F.lit(0)).cast("long")
    return found.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), number.alias("violations"))


def validation_report(curated: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """Per check: table_name, check_name, column_name, violations, passed.

    Checks primary keys, nulls, the order items' references, and whether every key of the raw
    rows has arrived. Rows are counted per key before tables are joined, so a key that very many
    rows share is one row there.
    """
    checks = []
    for name, spec in SPECS.items():
        key = spec.keys[0]
        table = curated[name]
        per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        wrong = per_key.agg(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))).alias("violations"))
        checks.append(_check(wrong, name, "primary_key", key))
        others = [c for c in spec.names if c != key and c not in MAY_BE_NULL]
        nulls = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in others])
        rows = nulls.unpivot([], others, "column_name", "violations")
        checks.append(rows.select(F.lit(name).alias("table_name"), F.lit("not_null").alias("check_name"), "column_name", "violations"))
        sent = raw[name].select(clean_text(key).alias(key)).where(F.col(key).isNotNull()).distinct()
        checks.append(_check(sent.join(table.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("violations")), name, "record_count", key))
    for column, parent in REFERENCES.items():
        used = curated[ORDER_ITEMS.name].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        orphans = used.join(curated[parent.name].select(column), column, "left_anti").agg(F.sum("n").alias("violations"))
        checks.append(_check(orphans, ORDER_ITEMS.name, "foreign_key", column))
    return reduce(DataFrame.unionByName, checks).withColumn("passed", F.col("violations") == 0)


def validate_curated_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Load the three curated tables, then check keys, nulls, references and record counts."""
    curated = {"products": loads.load_products, "orders": loads.load_orders, "order_items": loads.load_order_items}
    return validation_report(
        {name: load(spark, tables) for name, load in curated.items()},
        {name: read_table(spark, tables, DROP_TABLES[name]) for name in SPECS},
    )


def _checks_sql() -> str:
    parts = []
    for name, spec in SPECS.items():
        key = spec.keys[0]
        parts.append(f"SELECT '{name}' AS table_name, 'primary_key' AS check_name, '{key}' AS column_name, count(*) - count(DISTINCT {key}) AS violations FROM {name}")
        for c in spec.names:
            if c != key and c not in MAY_BE_NULL:
                parts.append(f"SELECT '{name}', 'not_null', '{c}', count(*) - count({c}) FROM {name}")
        sent = f"SELECT DISTINCT {clean_sql(key)} AS k FROM {DROP_TABLES[name]}"
        parts.append(f"SELECT '{name}', 'record_count', '{key}', count(*) FROM ({sent}) WHERE k IS NOT NULL AND k NOT IN (SELECT {key} FROM {name})")
    for column, parent in REFERENCES.items():
        parts.append(
            f"SELECT 'order_items', 'foreign_key', '{column}', count(*) FROM order_items WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent.name})"
        )
    return " UNION ALL ".join(parts)


VALIDATE_CURATED_TABLES_SQL = f"""
WITH products AS MATERIALIZED ({loads.LOAD_PRODUCTS_SQL}),
orders AS MATERIALIZED ({loads.LOAD_ORDERS_SQL}),
order_items AS MATERIALIZED ({loads.LOAD_ORDER_ITEMS_SQL})
SELECT *, violations = 0 AS passed FROM ({_checks_sql()})"""
