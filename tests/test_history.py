"""History jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from shoreline.plans import history as h
from tests.oracle import assert_same

CASES = [
    (h.order_change_feed, h.ORDER_CHANGE_FEED_SQL),
    (h.order_history_versions, h.ORDER_HISTORY_VERSIONS_SQL),
    (h.snapshot_as_of, h.SNAPSHOT_AS_OF_SQL),
    (h.product_department_changes, h.PRODUCT_DEPARTMENT_CHANGES_SQL),
    (h.catalog_snapshot_removals, h.CATALOG_SNAPSHOT_REMOVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_catalog_snapshots_are_numbered_day_by_day(spark, tables):
    plan = h.catalog_snapshot_removals(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(_day#" in plan and "windowspecdefinition(_t#" not in plan
