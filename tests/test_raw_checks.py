"""Raw-table checks agree with their reference SQL on small and odd tables."""

from __future__ import annotations

import pytest

from shoreline.plans import raw_checks as rc
from tests.oracle import assert_same

CASES = [
    (rc.null_rows, rc.NULL_ROWS_SQL),
    (rc.key_lookup, rc.KEY_LOOKUP_SQL),
    (rc.null_profile, rc.NULL_PROFILE_SQL),
    (rc.null_profile_report, rc.NULL_PROFILE_REPORT_SQL),
    (rc.require_not_null, rc.REQUIRE_NOT_NULL_SQL),
    (rc.primary_key_check, rc.PRIMARY_KEY_CHECK_SQL),
    (rc.nullability_check, rc.NULLABILITY_CHECK_SQL),
    (rc.foreign_key_check, rc.FOREIGN_KEY_CHECK_SQL),
    (rc.exact_duplicate_lines, rc.EXACT_DUPLICATE_LINES_SQL),
    (rc.cast_to_schema, rc.CAST_TO_SCHEMA_SQL),
    (rc.deduplicate, rc.DEDUPLICATE_SQL),
    (rc.preview, rc.PREVIEW_SQL),
    (rc.preview_tail, rc.PREVIEW_TAIL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql, ordered=job in (rc.preview, rc.preview_tail))


def test_deduplicate_laws(spark, tables):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{tables}/order_item_drops.parquet")
    out = rc.deduplicate(spark, tables)
    distinct_ids = raw.select("id").distinct().count()
    assert out.count() == distinct_ids
    assert out.select("id").distinct().count() == distinct_ids
    # every surviving row is one of the input rows
    assert out.exceptAll(raw.select(*out.columns)).count() == 0
    assert out.where(F.col("id").isNull()).count() == (1 if raw.where(F.col("id").isNull()).count() else 0)
