"""The range-partitioned previous-row operator equals a plain lag, for any number of slices."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoreline.operators.sequence import previous_in_order


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_equals_window_lag_with_a_hot_group(spark, partitions):
    # made-up rows for the test: one group holds most rows, others are tiny, one group key is null
    rows = [("hot", i, float(i * 2)) for i in range(200)] + [("a", 1, 1.0), ("a", 2, 5.0), ("b", 7, 0.5), (None, 1, 9.0), (None, 2, 8.0)]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    got = previous_in_order(df, "g", ["t"], ["v"], partitions)
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("g").orderBy("t")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.sampled_from(["u1", "u2", "u3"])), st.integers(0, 50), st.floats(-5, 5)),
        max_size=40,
        unique_by=lambda r: (r[0], r[1]),
    ),
    partitions=st.integers(1, 9),
)
def test_equals_window_lag_on_generated_rows(spark, rows, partitions):
    df = spark.createDataFrame(rows, "g string, t int, v double")
    got = previous_in_order(df, "g", ["t"], ["v"], partitions)
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("g").orderBy("t")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
