"""Exact nearest neighbours by a block matrix join.

Vectors are dealt into blocks, and every block of candidates meets every block of queries
in one task. There the vectors are rounded to 8-bit integers, whose products give each
pair's distance up to a known error. Only pairs that may still be among the nearest are
measured on the original vectors, and a heap for each query keeps the best of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.llm.arrow import give_back_memory
from shoreline.llm.tables import stored

#: Numbers in one block of vectors (32 MB as doubles); longer vectors make blocks of fewer rows.
BLOCK_VALUES = 1 << 22
#: Vectors of either side whose products are taken at once.
TILE_ROWS = 2048
#: Products of 8-bit integers add up exactly in single precision over this many components.
EXACT_TERMS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one at least that is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return finite & F.exists(vector, lambda x: x != 0)


class Rounded:
    """Vectors as 8-bit integers times a scale each, and how far each one lies from its vector."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.scale[self.scale == 0] = 1  # numbers too small to be divided
        self.code = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        with np.errstate(over="ignore"):
            self.error = np.sqrt(np.square(vectors - self.scale[:, None] * self.code).sum(axis=1))
            self.square = self.scale**2 * np.square(self.code, dtype=np.int64).sum(axis=1)

    def bounds(self, mine: slice, other: Rounded, theirs: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest distance that each pair of the two slices can have."""
        a, b = self.code[mine].astype(np.float32), other.code[theirs].astype(np.float32)
        product = np.zeros((len(a), len(b)))
        for i in range(0, a.shape[1], EXACT_TERMS):
            product += a[:, i : i + EXACT_TERMS] @ b[:, i : i + EXACT_TERMS].T
        with np.errstate(over="ignore", invalid="ignore"):
            squares = self.square[mine][:, None] + other.square[theirs]
            between = squares - 2 * self.scale[mine][:, None] * other.scale[theirs] * product
            # The subtraction may be off by the rounding of the squares.
            slack = 1e-14 * squares
            off = (self.error[mine][:, None] + other.error[theirs]) * (1 + 1e-9)
            return np.sqrt(np.maximum(between - slack, 0)) - off, np.sqrt(np.maximum(between, 0) + slack) + off


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, candidate, distance) of the ``k`` nearest candidates of each query, ties to the smaller id.

    Of equal candidates, only the ``k`` + 1 with the smallest ids can be among them; the others are not measured.
    """
    order = np.argsort(ids, kind="stable")
    same = pd.Series([v.tobytes() for v in vectors[order]])
    order = order[(same.groupby(same).cumcount() <= k).to_numpy()]
    ids, vectors = ids[order], vectors[order]
    left, right = Rounded(queries), Rounded(vectors)
    found = []
    for q in range(0, len(queries), TILE_ROWS):
        rows = slice(q, q + TILE_ROWS)
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids[rows]]
        worst = np.full(len(heaps), np.inf)
        for c in range(0, len(vectors), TILE_ROWS):
            tile = slice(c, c + TILE_ROWS)
            least, most = left.bounds(rows, right, tile)
            own = query_ids[rows][:, None] == ids[tile]
            most[own] = np.inf
            if most.shape[1] > k:
                worst = np.fmin(worst, np.partition(most, k - 1, axis=1)[:, k - 1])
            at, which = np.nonzero(~(least > worst[:, None]) & ~own)
            with np.errstate(over="ignore"):
                exact = np.sqrt(np.square(queries[q + at] - vectors[c + which]).sum(axis=1))
            for i, candidate, distance in zip(at.tolist(), ids[c + which].tolist(), exact.tolist()):
                # The heap's first entry is the farthest kept candidate.
                entry = (-distance, -candidate)
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], entry)
                elif entry > heaps[i][0]:
                    heapq.heapreplace(heaps[i], entry)
            worst = np.fmin(worst, [-h[0][0] if len(h) == k else np.inf for h in heaps])
        found += [(int(i), -candidate, -distance) for i, heap in zip(query_ids[rows], heaps) for distance, candidate in heap]
    return found


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("_vector").combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("_id").to_numpy(), flat.reshape(len(vectors), -1)


def nearest_neighbours(rows: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row that ``queries`` picks: query_id, rank (from 1), ``key``, score.

    The score is the Euclidean distance in double precision; of equal distances the smaller
    id is nearer, and a distance beyond a double's range is infinite. Rows without an id take
    no part, nor do vectors that are null, empty, all zero, or hold a null or non-finite
    component. Only vectors of equal length have a distance. An id that stands on several
    rows has the least of their vectors. A query has fewer rows where there are fewer candidates.
    """
    plain = rows.select(F.col(key).cast("long").alias("_id"), F.col(vector).alias("_vector"), F.coalesce(queries, F.lit(False)).alias("_query"))
    plain = plain.where(F.col("_id").isNotNull() & F.coalesce(usable(F.col("_vector")), F.lit(False)))
    plain = plain.groupBy("_id").agg(F.min(F.struct("_vector", "_query")).alias("_row"))
    plain = stored(plain.select("_id", "_row.*", F.size("_row._vector").alias("_length")), "vectors")
    blocks = lambda count: F.ceil(count * F.col("_length") / BLOCK_VALUES).cast("int")
    sizes = plain.groupBy("_length").agg(F.count(F.lit(1)).alias("_all"), F.count_if("_query").alias("_asked"))
    sizes = sizes.where("_asked > 0").select("_length", blocks(F.col("_all")).alias("_down"), blocks(F.col("_asked")).alias("_across"))
    dealt = plain.join(sizes, "_length")
    block = lambda of: F.pmod(F.xxhash64("_id"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    place = ["_length", "_row", "_column"]
    candidates = dealt.select("_id", "_vector", "_length", block("_down").alias("_row"), every("_across").alias("_column"))
    asked = dealt.where("_query").select("_id", "_vector", "_length", block("_across").alias("_column"), every("_down").alias("_row"))
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])

    def search(some: pa.Table, table: pa.Table) -> pa.Table:
        found = nearest_in_block(*_matrix(some), *_matrix(table), k) if some.num_rows and table.num_rows else []
        give_back_memory()
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "_found", "score"])

    near = asked.groupBy(*place).cogroup(candidates.groupBy(*place)).applyInArrow(search, "query_id long, _found long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "_found"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("_found").alias(key), "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every embedding whose id is divisible by 100."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(rows, F.col("vec_id") % 100 == 0)
