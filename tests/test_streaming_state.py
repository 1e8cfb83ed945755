"""Streams that keep state over restarts, with results stated by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoreline.sources.tables import read_stored
from shoreline.spec import ORDERS, PRODUCTS, SPECS
from shoreline.streaming.drop_loads import load_ready_drops

DAY = dt.datetime(2025, 4, 10, tzinfo=dt.timezone.utc)
HEADER = ",".join(ORDERS.names)
ORDER_FILES = [
    ("a", 0, f"{HEADER}\n1,o1,u,2025-04-07 10:00:00,1,2025-04-07\n2,o2,u,2025-04-09 10:00:00,1,2025-04-09\n,,u,2025-01-01 00:00:00,1,\n"),
    # o1 again, o2 as if placed long ago: both have been judged. o3 has two times, the earlier one counts.
    ("b", 1, f"{HEADER}\n1,o1,u,2025-04-01 10:00:00,1,\n2,o2,u,2025-04-01 10:00:00,1,\n3,o3,u,2025-04-11 00:00:00,1,\n3,o3,u,2025-04-08 00:00:00,1,\n"),
    # Another order of columns; o4 has no time, o5 landed exactly 48 hours after it was placed.
    ("c", 1, "promo,order_id,order_timestamp\n\"x,\ny\",o4,soon\nx,o5,2025-04-09 00:00:00\nx,o6,2025-04-08 23:59:59\n"),
    ("d", 2, f"{HEADER}\n4,o4,u,2025-04-01 10:00:00,1,\n"),
]


def test_drops_load_once_when_complete(spark, tmp_path):
    work = str(tmp_path)
    columns = {name: ",".join(spec.names) for name, spec in SPECS.items()}
    file = lambda drop, name, hour, header=None: (f"{drop}/{name}.csv", DAY + dt.timedelta(hours=hour), header or columns[name])
    listed = [
        [file("d1", "products", 0), file("d1", "orders", 1), file("d2", "products", 2)],
        [file("d2", "orders", 3, "order_id"), file("d2", "order_items", 4), ("d1/notes.txt", DAY, None)],
        [file("d1", "order_items", 5), file("d3", "orders", 6)],
        [("d1/late.txt", DAY + dt.timedelta(hours=9), None)],
    ]
    schema = "path string, modified_at timestamp, header string"
    raw = {
        "products": [("d1/products.csv", "1", "1", "x", "late"), ("d1/products.csv", "2", "1", "x", "a"), ("d2/products.csv", "1", "1", "x", "early")],
        "orders": [("d1/orders.csv", "1", "o1", "u", "2025-04-01 10:00:00", "1", "2025-04-01"), ("d2/orders.csv", None, "o2", None, None, None, None)],
        "order_items": [("d1/order_items.csv", *([None] * 9))],
    }

    def rows_of(spec, files):
        rows = spark.createDataFrame(raw[spec.name], ", ".join(f"{c} string" for c in ["source_file", *spec.names]))
        return rows.join(files.withColumnRenamed("path", "source_file"), "source_file", "left_semi")

    inventory = spark.createDataFrame([f for part in listed for f in part], schema)
    reports = []
    for part in listed:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{work}/listing")
        stream = spark.readStream.schema(schema).parquet(f"{work}/listing")
        report = load_ready_drops(spark, stream, inventory, rows_of, f"{work}/tables", f"{work}/checkpoint").collect()
        reports.append({r.drop: (r.loaded, r.rows_loaded) for r in report})
    d2 = {"d2/": (["products"], 1)}
    # d1 lacks a key in its order items.
    both = d2 | {"d1/": (["products", "orders"], 3)}
    assert reports == [{}, d2, both, both]
    found = {(r.product_id, r.product_name) for r in read_stored(spark, f"{work}/tables/products", PRODUCTS).collect()}
    assert found == {("1", "late"), ("2", "a")}
