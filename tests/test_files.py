"""Workbook, stacking and CSV jobs against reference SQL and exact round trips."""

from __future__ import annotations

import pytest

from shoreline.plans import files as fl
from tests.oracle import assert_same

CASES = [
    (fl.workbook_scan, fl.WORKBOOK_SCAN_SQL),
    (fl.workbook_items_scan, fl.WORKBOOK_ITEMS_SCAN_SQL),
    (fl.workbooks_to_raw_csv, fl.WORKBOOKS_TO_RAW_CSV_SQL),
    (fl.union_by_name, fl.UNION_BY_NAME_SQL),
    (fl.csv_export, fl.CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)
