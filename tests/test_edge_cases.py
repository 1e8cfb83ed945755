"""Cases with results stated by hand: gaps, refusals, quarantine, archives, replays and odd values. The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from shoreline.functions.cleaning import typed
from shoreline.operators.archive import archive_rows, manifest
from shoreline.operators.merge import upsert_table
from shoreline.operators.quality import CheckFailed, require_columns, require_not_null
from shoreline.plans import quality_reports
from shoreline.plans.batch import preview_rows
from shoreline.sources.workbook import serial_date, serial_timestamp
from shoreline.spec import ORDER_ITEMS, ORDERS, PRODUCTS
from shoreline.sources import tables
from shoreline.sources.tables import read_stored

LANDED = dt.datetime(2025, 5, 1)
FILE = "landing/shop01/drop_1_1/orders.csv"


def orders(spark, rows: list[tuple], file: str = FILE):
    """Raw order rows (order_id, user_id, timestamp, amount)."""
    values = [(file, str(i), o, u, t, a, t and t[:10]) for i, (o, u, t, a) in enumerate(rows)]
    return spark.createDataFrame(values, "source_file string, order_num string, order_id string, user_id string, order_timestamp string, total_amount string, date string")


def listing(spark, *paths: str):
    rows = [(p, 10, LANDED + dt.timedelta(hours=i), ",".join(ORDERS.names)) for i, p in enumerate(paths)]
    return spark.createDataFrame(rows, "path string, size_bytes long, modified_at timestamp, header string")


def test_gap_of_first_short_and_long_pauses(spark, tmp_path):
    orders(spark, [("1", "u", "2025-04-01 10:00:00", "1.00"), ("2", "u", "2025-04-05 09:00:00", "1.00"), ("3", "u", "2025-06-20 10:00:00", "1.00")]).write.parquet(f"{tmp_path}/order_drops.parquet")
    listing(spark, FILE).write.parquet(f"{tmp_path}/landing_files.parquet")
    sent = {"a": ("1", None), "b": ("1", "30"), "c": ("2", "3"), "d": ("2", "4"), "e": ("3", "30"), "f": ("3", None)}
    columns = ["source_file", *ORDER_ITEMS.names]
    rows = [tuple({"source_file": "f", "id": k, "order_id": o, "days_since_prior_order": d}.get(c) for c in columns) for k, (o, d) in sent.items()]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{tmp_path}/order_item_drops.parquet")
    found = quality_reports.prior_order_gap_check(spark, str(tmp_path)).select("id", "sent", "computed").collect()
    assert {tuple(r) for r in found} == {("b", 30, None), ("d", 4, 3), ("f", None, 30)}


def test_valid_and_rejected_rows_are_both_stored(spark, tmp_path):
    raw = orders(spark, [("1", "u", "2025-04-01 10:00:00", "1.00"), (None, "u", "2025-04-01 10:00:00", "1.00"), ("3", "u", "soon", "1.00")])
    rows = quality_reports.split_and_store(quality_reports.with_reasons(raw, listing(spark, FILE), ORDERS), str(tmp_path))
    assert rows.count() == 3
    assert [r.order_id for r in spark.read.parquet(f"{tmp_path}/load").collect()] == ["1"]
    assert {r.reason for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {"null key", "bad order_timestamp"}


def test_a_stop_while_partitions_are_replaced_loses_no_rows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "products")
    rows = lambda *r: spark.createDataFrame([(str(i), d, "x", n) for i, d, n in r], PRODUCTS.schema)
    tables.write_table(spark, rows((1, "a", "old"), (2, "a", "old"), (3, "b", "old")), path, PRODUCTS.partition_by)
    change = rows((1, "a", "new"), (3, "a", "new"))

    def stop(spark, staged, path, spec):
        # The old partition is gone, the new one not yet there.
        shutil.rmtree(f"{path}/department_id=a")
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="stopped"):
        broken.setattr(tables, "_swap_in", stop)
        upsert_table(spark, path, change, PRODUCTS)
    for later in (change, rows((4, "b", "new"))):
        upsert_table(spark, path, later, PRODUCTS)
    found = {r.product_id: (r.department_id, r.product_name) for r in tables.read_stored(spark, path, PRODUCTS).collect()}
    assert found == {"1": ("a", "new"), "2": ("a", "old"), "3": ("a", "new"), "4": ("b", "new")}


def test_archive_has_objects_without_rows(spark, tmp_path):
    found = manifest(listing(spark, FILE, "landing/notes.txt", "landing/"), "now")
    archive_rows(found, [orders(spark, [("1", "u", None, "1.00")])], "now", str(tmp_path / "archive"))
    got = {r.archive_path: r.row_json for r in spark.read.parquet(str(tmp_path / "archive")).collect()}
    assert got["archive/now/notes.txt"] is None and '"order_timestamp":null' in got["archive/now/shop01/drop_1_1/orders.csv"] and len(got) == 2


def test_preview_shows_null_columns(spark):
    row = preview_rows(spark.createDataFrame([("1", None)], "id string, name string"), "t", "id").first()
    assert row.row_json == '{"id":"1","name":null}'


def test_values_that_end_in_a_line_break_or_leave_the_calendar(spark):
    one = spark.createDataFrame([("7\n", "2025-04-01 12:34:56\n", "9e99", "9" * 30, "45748.5")], "n string, t string, e string, big string, day string")
    got = one.select(typed(F.col("n"), "int"), typed(F.col("t"), "timestamp_ntz"), serial_date(F.col("big")), serial_timestamp(F.col("big")), serial_timestamp(F.col("day"))).first()
    assert tuple(got) == (None, None, None, None, dt.datetime(2025, 4, 1, 12))


def test_guards_name_what_is_wrong(spark):
    rows = spark.createDataFrame([("1", "a"), (None, "b")], "product_id string, department string")
    with pytest.raises(CheckFailed, match="Nulls found in column product_id"):
        require_not_null(rows, ["product_id"])
    with pytest.raises(CheckFailed, match=r"Missing columns: \['product_name'\]"):
        require_columns(rows, ["product_id", "product_name"])
