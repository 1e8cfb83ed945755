"""Loads agree with their reference SQL and keep their laws."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from shoreline.plans import loads as ld
from shoreline.sources.tables import read_stored, write_table
from shoreline.spec import ORDERS, PRODUCTS
from tests.oracle import assert_same

CASES = [
    (ld.load_products, ld.LOAD_PRODUCTS_SQL),
    (ld.load_orders, ld.LOAD_ORDERS_SQL),
    (ld.load_order_items, ld.LOAD_ORDER_ITEMS_SQL),
    (ld.table_scan, ld.TABLE_SCAN_SQL),
    (ld.overwrite_load_orders, ld.OVERWRITE_LOAD_ORDERS_SQL),
    (ld.write_partitioned, ld.WRITE_PARTITIONED_SQL),
    (ld.write_unpartitioned, ld.WRITE_UNPARTITIONED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_table_scan_prunes_partitions(spark, data_dir):
    plan = ld.table_scan(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(date#\d+\), \(date#\d+ >= 2025-05-01\)", plan)


def test_overwrite_drops_missing_partition_and_rewrites_from_itself(spark, tmp_path):
    path = str(tmp_path / "orders")
    rows = spark.createDataFrame(
        [("1", "a", "u", None, 1.0, "2025-04-01"), ("2", "b", "u", None, 2.0, "2025-04-02"), ("3", "c", "u", None, 3.0, None)],
        "order_num string, order_id string, user_id string, order_timestamp timestamp_ntz, total_amount double, d string",
    ).select(*ORDERS.names[:-1], F.to_date("d").alias("date"))
    write_table(spark, rows, path, "date")
    assert read_stored(spark, path, ORDERS).count() == 3
    write_table(spark, rows.where(~F.col("date").eqNullSafe(F.lit("2025-04-02").cast("date"))), path, "date")
    got = read_stored(spark, path, ORDERS)
    assert {r.order_id for r in got.collect()} == {"a", "c"}
    assert not os.path.exists(os.path.join(path, "date=2025-04-02"))
    # a table rewritten from itself keeps its rows
    write_table(spark, read_stored(spark, path, ORDERS), path, "date")
    assert {r.order_id for r in read_stored(spark, path, ORDERS).collect()} == {"a", "c"}


def test_unpartitioned_rewrite_from_itself(spark, tmp_path):
    path = str(tmp_path / "products")
    rows = spark.createDataFrame([("1", "01", "Home ", "x,\"y\""), ("1", "01", "Home ", "x,\"y\"")], PRODUCTS.string_schema)
    write_table(spark, rows, path)
    write_table(spark, spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 2
