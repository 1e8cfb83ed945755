"""Rows are dealt by key before the winning row of each key is picked."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoreline.functions.cleaning import cast_to_schema
from shoreline.functions.ordering import pick_greatest
from shoreline.operators.quality import exact_copies_per_file
from shoreline.operators.versions import current_versions
from shoreline.plans.loads import fold_batches, landing_order
from shoreline.spec import ORDERS


def before_dealing(df, column):
    """The part of the plan that runs before rows are shuffled by ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    _, found, below = plan.rpartition(f"Exchange hashpartitioning({column}#")
    assert found, plan
    return below


def orders(spark):
    rows = spark.range(20).select(F.lit("f").alias("source_file"), *[F.lit(None).cast("string").alias(c) for c in ORDERS.names if c != "order_id"], F.col("id").cast("string").alias("order_id"))
    return cast_to_schema(rows, ORDERS)


def test_greatest_rows_are_not_sorted_before_the_shuffle(spark):
    df = orders(spark)
    assert "Aggregate" not in before_dealing(pick_greatest(df, ["order_id"], [], df.columns, df.columns), "order_id")


def test_current_versions_are_not_sorted_before_the_shuffle(spark):
    listing = spark.sql("SELECT 'f' AS path, TIMESTAMP'2025-01-01 00:00:00' AS modified_at")
    assert "Aggregate" not in before_dealing(current_versions(orders(spark), listing, ORDERS), "order_id")


def test_loads_do_not_sort_rows_before_the_shuffle(spark):
    order = spark.sql("SELECT 'f' AS path, 1 AS _order")
    assert "Aggregate" not in before_dealing(fold_batches(orders(spark), order, ORDERS), "order_id")


def test_repeated_lines_are_not_counted_before_the_shuffle(spark):
    lines = orders(spark).select("order_id", "source_file")
    assert "Aggregate" not in before_dealing(exact_copies_per_file(lines), "order_id")


def test_file_order_in_loads_carries_no_path(spark):
    files = spark.sql("SELECT * FROM VALUES ('b', 1, true), ('a', 1, true), ('c', 0, true), ('d', 2, false) AS f(path, modified_at, accepted)")
    order = landing_order(files)
    assert "string" not in order.schema["_order"].dataType.simpleString()
    assert [r.path for r in order.orderBy("_order").collect()] == ["c", "a", "b"]
