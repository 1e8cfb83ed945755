"""Nearest neighbours and clusters against plain computation. The vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoreline.llm import centroids, nearest

SCHEMA = "vec_id long, embedding array<double>, rank string, _id int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 7) for i, v in rows], SCHEMA).repartition(3)


def by_hand(rows, k):
    least = {}
    for i, v in rows:
        if i is None or not v or None in v or not all(map(math.isfinite, v)) or not any(v):
            continue
        least[i] = min(least.get(i, v), v)
    out = []
    for q, v in least.items():
        if q % 3 == 0:
            near = sorted((float(np.sqrt(np.square(np.subtract(v, w)).sum())), i) for i, w in least.items() if i != q and len(v) == len(w))
            out += [(q, r + 1, i, d) for r, (d, i) in enumerate(near[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [nearest.BLOCK_VALUES, 100])
def test_nearest_neighbours_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK_VALUES", block)
    monkeypatch.setattr(nearest, "TILE_ROWS", 16)
    pick = random.Random(1)
    vector = lambda n: [pick.gauss(0, 1) for _ in range(n)]
    rows = [(i, vector(8)) for i in range(90)]
    rows += [(i, rows[0][1]) for i in range(100, 130)]  # one vector on many rows
    rows += [(200, [1e-300] * 8), (201, [1e200] * 8), (202, [-1e200] * 8), (203, [5e-324] + [0.0] * 7), (204, [1.0] * 7 + [1e9])]
    rows += [(210, vector(3)), (213, vector(3)), (216, vector(2)), rows[3], (6, vector(8)), (None, vector(8))]
    rows += [(300, None), (303, []), (306, [0.0] * 8), (309, [math.nan] + [1.0] * 7), (312, [math.inf] * 8), (315, [None] + [1.0] * 7)]
    found = nearest.nearest_neighbours(table(spark, rows), F.col("vec_id") % 3 == 0, k=5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 5)


def test_no_vectors_have_no_neighbours_and_no_clusters(spark):
    assert nearest.nearest_neighbours(table(spark, [(1, None)]), F.lit(True)).collect() == []
    assert centroids.cluster_vectors(table(spark, [(1, None)])).collect() == []


def clusters_by_hand(rows, k, rounds, width):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == width and None not in v and all(map(math.isfinite, v))]
    first = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:k]
    middle = [v for _, v in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))
    for _ in range(rounds):
        mine = [[v for _, v in kept if near(v)[1] == n] for n in range(len(middle))]
        middle = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(mine, middle)]
    out = [(i, near(v)[1], near(v)[0]) for i, v in kept]
    inertia = lambda n: sum(d for _, m, d in out if m == n)
    return [(i, n, d, inertia(n), sum(d for *_, d in out), middle[n]) for i, n, d in out]


@pytest.mark.parametrize("scale", [0.2, 30_000.0])
def test_clusters_equal_plain_rounds(spark, scale):
    pick = random.Random(2)
    rows = [(i, [scale * (pick.gauss(0, 0.3) + (i % 5 == j)) for j in range(8)]) for i in range(120)]
    rows += [rows[0], rows[0], (5, rows[9][1]), (None, rows[7][1]), (500, [0.0] * 8), (501, [-0.0001] * 8)]
    odd = [(600, None), (601, []), (602, [1.0] * 7), (603, [math.nan] * 8), (604, [-math.inf] * 8), (605, [None] * 8)]
    found = centroids.cluster_vectors(table(spark, rows + odd), clusters=6, rounds=4, width=8)
    order = lambda r: str(r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(clusters_by_hand(rows, 6, 4, 8), key=order)


def test_fewer_vectors_than_clusters(spark):
    found = centroids.cluster_vectors(table(spark, [(1, [1.0] * 64), (2, [2.0] * 64)])).collect()
    assert {(r.vec_id, r.distance, r.inertia) for r in found} == {(1, 0, 0), (2, 0, 0)}


def test_embedding_queries(spark, tables):
    near = nearest.embedding_neighbours(spark, tables)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    asked = {i for i, v in rows if i % 100 == 0 and v}
    assert near.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    assert near.count() == 10 * len(asked)
    found = {r.vec_id: r for r in centroids.embedding_clusters(spark, tables).collect()}
    for i, cluster, distance, mine, total, middle in clusters_by_hand(rows, 8, 10, 64):
        digest = hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest()
        assert tuple(found.pop(i)) == (i, cluster, distance, mine, total, digest)
    assert not found
