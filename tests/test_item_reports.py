"""Current-item reports agree with their reference SQL."""

from __future__ import annotations

import pytest
from shoreline.plans import validation
from shoreline.spec import ORDER_ITEMS, ORDERS, PRODUCTS


def test_validation_counts_what_is_wrong(spark):
    # made-up rows for the test: a repeated and a null key, nulls, orphans, and a row that never arrived
    item = lambda i, order, product: (i, order, "u", None, product, 1, None, None, None)
    curated = {
        "products": spark.createDataFrame([("1", "a", "b", None), ("1", "a", "b", "c")], PRODUCTS.schema),
        "orders": spark.createDataFrame([("1", "o1", "u", None, 1.0, None), ("1", None, "u", None, 1.0, None)], ORDERS.schema),
        "order_items": spark.createDataFrame([item("i1", "o1", "1"), item("i2", "o9", "01"), item("i3", "o9", None)], ORDER_ITEMS.schema),
    }
    raw = {
        "products": spark.createDataFrame([(" 1 ",), ("2",), ("N/A",)], "product_id string"),
        "orders": spark.createDataFrame([("o1",), ("o1",)], "order_id string"),
        "order_items": spark.createDataFrame([], "id string"),
    }
    found = {(r.table_name, r.check_name, r.column_name): r.violations for r in validation.validation_report(curated, raw).collect() if not r.passed}
    assert found == {
        ("products", "primary_key", "product_id"): 2,
        ("products", "not_null", "product_name"): 1,
        ("products", "record_count", "product_id"): 1,
        ("orders", "primary_key", "order_id"): 1,
        ("orders", "not_null", "order_timestamp"): 2,
        ("orders", "not_null", "date"): 2,
        ("order_items", "not_null", "product_id"): 1,
        ("order_items", "not_null", "reordered"): 3,
        ("order_items", "not_null", "order_timestamp"): 3,
        ("order_items", "not_null", "date"): 3,
        ("order_items", "foreign_key", "order_id"): 2,
        ("order_items", "foreign_key", "product_id"): 1,
    }
