"""The Spark value rules and their DuckDB spellings agree on generated text, and files archive whole."""

from __future__ import annotations

import hashlib

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoreline.functions.cleaning import cast_to_schema, clean_text, typed
from shoreline.operators.archive import archive_files, manifest
from shoreline.plans.sql_rules import typed_sql
from shoreline.spec import ORDERS

TYPES = ["string", "int", "double", "boolean", "date", "timestamp_ntz"]

# Made-up raw values for the test: pieces of numbers, dates, times and null words glued together.
pieces = st.sampled_from(
    ["", " ", "\t", "0", "1", "7", "07", "2025", "-", "+", ".", "0.0", "12.5", ":", "T", "04", "30", "31", "02",
     "29", "23:59", "24", "60", "NULL", "n/a", "true", "FALSE", "yes", "$", ",", "e5", "2025-04-01", "2025-02-29",
     "2024-02-29", "2025-04-01 12:00", "2025-04-01T23:59:59", "2025-13-01", " 7.000 "]
)
texts = st.lists(pieces, min_size=0, max_size=4).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), texts), min_size=1, max_size=30))
def test_spark_rules_match_duckdb_spelling(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(*[typed(clean_text(F.col("v")), t).alias(t) for t in TYPES]).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    want = con.execute("SELECT " + ", ".join(typed_sql("v", t) for t in TYPES) + " FROM t ORDER BY i").fetchall()
    for value, g, w in zip(values, got, want):
        assert tuple(g) == tuple(w), (value, g, w)


def test_archive_copies_the_bytes_of_landed_files(spark, tmp_path):
    # made-up landing zone for the test: two files in nested folders and a folder marker
    root = tmp_path / "landing"
    (root / "shop1" / "drop_a").mkdir(parents=True)
    (root / "shop1" / "drop_a" / "orders.csv").write_text("order_id,user_id\n1,u\n2,v\n")
    (root / "shop1" / "drop_a" / "notes.txt").write_bytes(b"\xff\x00hello\r\n")
    (root / "shop1" / "drop_a" / "products.csv").write_bytes(b"")
    listing = spark.createDataFrame(
        [("landing/shop1/drop_a/", 0), ("landing/shop1/drop_a/orders.csv", 26), ("landing/shop1/drop_a/notes.txt", 9), ("landing/shop1/drop_a/products.csv", 0)],
        "path string, size_bytes long",
    )
    found = manifest(listing, "2025-07-03_00-00-00")
    assert {r.archive_path for r in found.collect()} == {
        "archive/2025-07-03_00-00-00/shop1/drop_a/orders.csv",
        "archive/2025-07-03_00-00-00/shop1/drop_a/notes.txt",
        "archive/2025-07-03_00-00-00/shop1/drop_a/products.csv",
    }
    table = str(tmp_path / "archive_table")
    archive_files(spark, found, str(tmp_path), "2025-07-03_00-00-00", table)
    copied = spark.read.parquet(table).collect()
    assert len(copied) == 3
    for row in copied:
        data = (tmp_path / row.source_path).read_bytes()
        assert (bytes(row.content), row.sha256, str(row.archived_at)) == (data, hashlib.sha256(data).hexdigest(), "2025-07-03_00-00-00")
    assert (root / "shop1" / "drop_a" / "orders.csv").exists()


def test_a_text_is_cleaned_once_for_all_its_rules(spark):
    raw = spark.createDataFrame([("a", " 2025-04-01T10:00 ")], "source_file string, order_timestamp string")
    typed = cast_to_schema(raw, ORDERS)
    assert str(typed.first().order_timestamp) == "2025-04-01 10:00:00"
    # Once to tell whether it means "no value", once for the value.
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(order_timestamp") <= 2
