"""Property tests on small generated tables: merge and dedup laws, quarantine completeness."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoreline.functions.ordering import pick_greatest
from shoreline.operators.merge import merge_upsert, upsert_table
from shoreline.session import work_folder
from shoreline.sources.tables import read_stored, write_table
from shoreline.spec import ORDERS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["1", "2", "3", "01", "10", " 1"])
values = st.one_of(st.none(), st.sampled_from(["a", "b", "", "NULL", "x,y"]))
days = st.one_of(st.none(), st.sampled_from([dt.date(2025, 4, 1), dt.date(2025, 4, 2), dt.date(2025, 5, 9)]))
SCHEMA = "k string, v string"


def _rows(df):
    return sorted(((r[0] or "\0"), (r[1] or "\0")) for r in df.collect())


@SETTINGS
@given(target=st.dictionaries(keys, values, max_size=5), source=st.dictionaries(keys, values, max_size=5))
def test_merge_laws(spark, target, source):
    tgt = spark.createDataFrame(list(target.items()), SCHEMA)
    src = spark.createDataFrame(list(source.items()), SCHEMA)
    once = merge_upsert(tgt, src, ["k"])
    got = {r.k: r.v for r in once.collect()}
    assert set(got) == set(target) | set(source)
    assert all(got[k] == v for k, v in source.items())
    assert all(got[k] == v for k, v in target.items() if k not in source)
    assert _rows(merge_upsert(once, src, ["k"])) == _rows(once)


@SETTINGS
@given(
    target=st.dictionaries(keys, st.tuples(values, days), max_size=5),
    source=st.dictionaries(keys, st.tuples(values, days), max_size=5),
)
def test_stored_upsert_equals_merge(spark, target, source):
    def frame(d):
        rows = [("n", k, v, None, 1.0, day) for k, (v, day) in d.items()]
        return spark.createDataFrame(rows, ORDERS.schema)

    path = f"{work_folder(spark, 'prop_upsert')}/orders"
    write_table(spark, frame(target), path, "date")
    upsert_table(spark, path, frame(source), ORDERS)
    stored = read_stored(spark, path, ORDERS)
    want = merge_upsert(frame(target), frame(source), ["order_id"])

    def key(r):
        return (r.order_id, r.user_id or "", str(r.date))

    assert sorted(map(key, stored.collect())) == sorted(map(key, want.collect()))


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), keys), values, values), max_size=12), parts=st.integers(1, 5))
def test_dedup_survivor_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, a string, b string")
    one = pick_greatest(df.coalesce(1), ["k"], [], ["k", "a", "b"], ["k", "a", "b"])
    many = pick_greatest(df.repartition(parts), ["k"], [], ["k", "a", "b"], ["k", "a", "b"])
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    assert one.count() == df.select("k").distinct().count()


texts = st.one_of(st.none(), st.sampled_from(["", " ", "NULL", "n/a", "12.5", "$3", "2025-04-01", "2025-02-30", "x"]))
