"""Customer scores against reference SQL and on built rows."""

from __future__ import annotations

from shoreline.plans import customers
from tests.oracle import assert_same


def test_customer_rfm_scores(spark, tables):
    assert_same(customers.customer_rfm_scores(spark, tables), tables, customers.CUSTOMER_RFM_SCORES_SQL)


def test_equal_customers_share_a_score(spark):
    rows = [("a", 1, 5.0), ("b", 2, 5.0), ("c", 3, 5.0), ("d", 4, None), ("e", 5, 9.0), (None, 6, 1.0)]
    orders = spark.createDataFrame(rows, "user_id string, day int, total_amount double").selectExpr(
        "user_id", "CAST('2025-04-0' || day AS timestamp_ntz) AS order_timestamp", "total_amount")
    got = {r.user_id: (r.recency_score, r.frequency_score, r.revenue_score) for r in customers.rfm_scores(orders).collect()}
    assert got == {"a": (1, 1, 2), "b": (2, 1, 2), "c": (3, 1, 2), "d": (4, 1, 1), "e": (5, 1, 5)}
    assert customers.rfm_scores(orders.where("false")).collect() == []
