"""Batch workflow jobs: catalog, SQL export, previews, archive manifest and per-drop outcomes."""

from __future__ import annotations

import pytest

from shoreline.plans import batch
from shoreline.plans.loads import LOAD_ORDER_ITEMS_SQL, LOAD_ORDERS_SQL, LOAD_PRODUCTS_SQL
from shoreline.spec import SPECS
from tests.oracle import assert_same, duck

CASES = [
    (batch.sql_query_export, batch.SQL_QUERY_EXPORT_SQL),
    (batch.load_batch, batch.LOAD_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_catalog_register_reports_columns_and_sees_all_rows(spark, tables):
    got = {(r.table_name, r.column_name): r for r in batch.catalog_register(spark, tables).collect()}
    for name, spec in SPECS.items():
        for i, (col, type_name) in enumerate(spec.columns):
            row = got[(name, col)]
            assert row.data_type == type_name and row.position == i + 1
            assert row.is_partition == (col == spec.partition_by)
    _, want = duck(tables, f"SELECT count(*) FROM ({LOAD_ORDERS_SQL})")
    assert spark.sql("SELECT count(*) FROM orders").first()[0] == want[0][0]


def test_validation_previews_take_smallest_keys(spark, tables):
    got = batch.validation_previews(spark, tables).collect()
    for name, sql, key in (
        ("products", LOAD_PRODUCTS_SQL, "product_id"),
        ("orders", LOAD_ORDERS_SQL, "order_id"),
        ("order_items", LOAD_ORDER_ITEMS_SQL, "id"),
    ):
        _, want = duck(tables, f"SELECT {key} FROM ({sql}) ORDER BY {key} LIMIT 5")
        assert sorted(r.row_key for r in got if r.table_name == name) == [w[0] for w in want]
