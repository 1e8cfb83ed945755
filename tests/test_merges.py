"""Merge jobs agree with their reference SQL, and merges keep their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoreline.operators.merge import MergeRefused, merge_upsert
from shoreline.plans import merges as m
from tests.oracle import assert_same

CASES = [
    (m.merge_upsert, m.MERGE_UPSERT_SQL),
    (m.evolve_schema, m.EVOLVE_SCHEMA_SQL),
    (m.upsert_table, m.UPSERT_TABLE_SQL),
    (m.merge_composite_key, m.MERGE_COMPOSITE_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_merge_is_idempotent_and_refuses_bad_sources(spark, tables):
    target, source = m.order_batches(spark, tables)
    once = merge_upsert(target, source, ["order_id"])
    twice = merge_upsert(once, source, ["order_id"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    with pytest.raises(MergeRefused):
        merge_upsert(target, source.unionByName(source.limit(1)), ["order_id"])
    with pytest.raises(MergeRefused):
        merge_upsert(target, source.withColumn("promo_code", F.lit("P")), ["order_id"])
    with pytest.raises(MergeRefused):
        merge_upsert(target, source.withColumn("total_amount", F.col("total_amount").cast("string")), ["order_id"], evolve=True)


def test_merge_edge_cases(spark):
    schema = "k string, v string"
    empty = spark.createDataFrame([], schema)
    tgt = spark.createDataFrame([("1", "a"), ("2", "b"), (None, "n")], schema)
    src = spark.createDataFrame([("2", None), ("3", "c"), (None, "m")], schema)
    def rows(df):
        return sorted((r.k or "", r.v or "") for r in df.collect())

    assert rows(merge_upsert(tgt, empty, ["k"])) == rows(tgt)
    assert rows(merge_upsert(empty, src, ["k"])) == rows(src)
    got = {(r.k, r.v) for r in merge_upsert(tgt, src, ["k"]).collect()}
    # the null in the source wins; null keys never match and are kept from both sides
    assert got == {("1", "a"), ("2", None), ("3", "c"), (None, "n"), (None, "m")}
