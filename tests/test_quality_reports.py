"""Quarantine, redelivery, skew and approximate reports against reference SQL or exact counts."""

from __future__ import annotations

import pytest

from shoreline.plans import quality_reports as q
from tests.oracle import assert_same, duck

CASES = [
    (q.clean_and_reject, q.CLEAN_AND_REJECT_SQL),
    (q.quarantine_summary, q.QUARANTINE_SUMMARY_SQL),
    (q.redelivered_files, q.REDELIVERED_FILES_SQL),
    (q.key_skew_report, q.KEY_SKEW_REPORT_SQL),
    (q.prior_order_gap_check, q.PRIOR_ORDER_GAP_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_valid_plus_rejected_is_the_input(spark, tables):
    rows = q.clean_and_reject(spark, tables)
    raw = spark.read.parquet(f"{tables}/order_drops.parquet")
    assert rows.count() == raw.count()
    assert rows.where("reason IS NULL").count() + rows.where("reason IS NOT NULL").count() == raw.count()


def test_distinct_users_within_five_percent(spark, tables):
    got = {r["date"]: r["users"] for r in q.approx_distinct_users_daily(spark, tables).collect()}
    _, exact = duck(tables, q.APPROX_DISTINCT_USERS_DAILY_EXACT_SQL)
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


def test_heavy_products_bounds(spark, tables):
    got = {r["product_id"]: r["rows_estimate"] for r in q.approx_heavy_products(spark, tables).collect()}
    _, exact = duck(tables, q.APPROX_HEAVY_PRODUCTS_EXACT_SQL)
    n = sum(r[1] for r in exact)
    true = {p: c for p, c, _ in exact}
    for p, c in true.items():
        if c > 0.01 * n:
            assert p in got
    for p, est in got.items():
        assert true[p] > 0.005 * n
        assert abs(est - true[p]) <= 0.001 * n


def test_heavy_products_are_counted_exactly_among_many(spark, tmp_path):
    rows = [(f"p{i}",) for i in range(5000)] + [("heavy",)] * 300 + [(None,)] * 50
    spark.createDataFrame(rows, "product_id string").coalesce(1).write.parquet(f"{tmp_path}/order_item_drops.parquet")
    assert [tuple(r) for r in q.approx_heavy_products(spark, str(tmp_path)).collect()] == [("heavy", 300)]
