"""Basket analysis against reference SQL (pairs) and a brute-force enumeration (itemsets)."""

from __future__ import annotations

from itertools import combinations

import pytest

from shoreline.operators.itemsets import frequent_itemsets, min_support_count
from shoreline.plans import mining
from tests.oracle import assert_same


def test_pairs_match_reference_sql(spark, tables):
    assert_same(mining.frequent_product_pairs(spark, tables), tables, mining.FREQUENT_PRODUCT_PAIRS_SQL)


def _brute_force(baskets: dict[str, set[str]], min_count: int) -> dict[tuple[str, ...], int]:
    found: dict[tuple[str, ...], int] = {}
    items = sorted({i for b in baskets.values() for i in b})
    size = 1
    current = [(i,) for i in items]
    while current:
        kept = {}
        for cand in current:
            support = sum(1 for b in baskets.values() if set(cand) <= b)
            if support >= min_count:
                kept[cand] = support
        found.update(kept)
        size += 1
        frequent_items = sorted({i for c in kept for i in c})
        current = [c for c in combinations(frequent_items, size) if all(s in kept for s in combinations(c, size - 1))]
    return found


@pytest.mark.parametrize("min_count", [2, 3])
def test_itemsets_equal_brute_force_on_built_baskets(spark, min_count):
    # made-up baskets for the test, with repeated lines and a null-free hot item
    rows = [("o1", "a"), ("o1", "b"), ("o1", "c"), ("o2", "a"), ("o2", "b"), ("o2", "b"), ("o3", "a"), ("o3", "c"),
            ("o4", "a"), ("o4", "b"), ("o4", "c"), ("o4", "d"), ("o5", "d"), ("o6", "a")]
    df = spark.createDataFrame(rows, "basket string, item string")
    got = {tuple(r["items"]): r["support"] for r in frequent_itemsets(df, min_count).collect()}
    baskets: dict[str, set[str]] = {}
    for b, i in rows:
        baskets.setdefault(b, set()).add(i)
    assert got == _brute_force(baskets, min_count)


def test_itemsets_on_tables_equal_brute_force(spark, tables):
    got = {tuple(r["items"]): (r["size"], r["support"]) for r in mining.frequent_itemsets(spark, tables).collect()}
    baskets: dict[str, set[str]] = {}
    for r in mining.basket_items(spark, tables).collect():
        baskets.setdefault(r["basket"], set()).add(r["item"])
    want = _brute_force(baskets, min_support_count(len(baskets), mining.ITEMSET_SUPPORT_PER_MILLE))
    assert {k: v for k, (_, v) in got.items()} == want
    assert all(size == len(k) for k, (size, _) in got.items())
