"""Clustering integer vectors around centroids, with nearest centroids found from coarse to fine.

A Walsh-Hadamard transform of whole numbers is exact and keeps distances up to a constant
factor. Its first coefficients describe a vector coarsely, so after a few of them most
centroids are already farther than the nearest one can be, and are given up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.arrow import mapped, with_arrow_columns
from shoreline.llm.tables import stored

#: Components become whole numbers of this part of one.
SCALE = 1024
#: Squared distances of components below this bound fit a long.
LARGEST = 2**27
#: Up to this bound, those of the transformed vectors do as well.
LARGEST_FAST = 2**21


def transformed(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, by sums and differences; coarse coefficients come first."""
    out = vectors.reshape(len(vectors), -1)
    width = out.shape[1]
    done = 1
    while done < width:
        pairs = out.reshape(len(out), width // done // 2, 2, done)
        # The sums of all steps before stay in front.
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
        done *= 2
    return out


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, of equally near ones the first, and the squared distance.

    After 1, 2, 4, ... coefficients the distance so far is the least a centroid can have. The
    most it can have adds twice the energy of the coefficients to come. A centroid that must
    lie farther than another one is left; those that stay are measured on all coefficients.
    """
    width = vectors.shape[1]
    kind = np.int64 if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < LARGEST_FAST else object
    v, c = transformed(vectors.astype(kind)), transformed(centroids.astype(kind))
    left_v, left_c = (v * v).sum(axis=1), (c * c).sum(axis=1)
    at = np.repeat(np.arange(len(v)), len(c))
    which = np.tile(np.arange(len(c)), len(v))
    so_far = np.zeros(len(at), kind)
    start = 0
    while start < width:
        end = max(1, 2 * start)
        step = slice(start, end)
        so_far = so_far + np.square(v[at, step] - c[which, step]).sum(axis=1)
        left_v = left_v - np.square(v[:, step]).sum(axis=1)
        left_c = left_c - np.square(c[:, step]).sum(axis=1)
        most = so_far + 2 * (left_v[at] + left_c[which])
        # Pairs stay in the order of their vectors, and each vector keeps one centroid at least.
        first = np.flatnonzero(np.diff(at, prepend=-1))
        stay = so_far <= np.minimum.reduceat(most, first)[at] if len(at) else slice(0)
        at, which, so_far = at[stay], which[stay], so_far[stay]
        start = end
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return which[first], (so_far[first] // width).astype(np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(
    rows: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, width: int = 64, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each vector's cluster: ``key``, cluster, distance, cluster_inertia, inertia, centroid.

    Vectors of exactly ``width`` components (a power of two) take part, turned into whole
    1024ths, rounded down. The first centroids are the vectors whose ids, after ``seed``, have
    the smallest SHA-256; each round assigns all vectors and moves each centroid that has some
    to their mean, rounded down. Distances are squared; inertia is their sum over the cluster
    and over all. Vectors that are null, of another length, or hold a component that is null,
    not finite or beyond 131,072 (whose distances no long holds) take no part. Repeated
    rows are vectors of their own; those without an id are no first centroids. With fewer
    vectors than ``clusters`` there are fewer clusters, and without any there are no rows.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)) & ~F.isnan(x))
    kept = rows.where((F.size(vector) == width) & fits).select(F.col(key), whole.alias("_whole"))
    kept = stored(kept, "vectors")
    named = kept.where(F.col(key).isNotNull()).orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), "_whole")
    centroids = np.array([r["_whole"] for r in named.limit(clusters).collect()], np.int64).reshape(-1, width)
    if not len(centroids):
        kept = kept.limit(0)

    def sums(batches):
        for batch in batches:
            vectors = _matrix(batch.column(0), width)
            for some in np.array_split(vectors, len(vectors) // 4096 + 1):
                cluster, _ = nearest_centroids(some, centroids)
                for c in np.unique(cluster):
                    mine = some[cluster == c]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(c)] * width, pa.int32()), pa.array(range(width), pa.int32()), pa.array(mine.sum(axis=0)), pa.array([len(mine)] * width)],
                        names=["cluster", "position", "total", "vectors"],
                    )

    for _ in range(rounds if len(centroids) else 0):
        parts = mapped(kept.select("_whole"), sums, "cluster int, position int, total long, vectors long")
        moved = parts.groupBy("cluster", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("vectors").alias("vectors"))
        centroids = centroids.copy()
        for row in moved.collect():
            centroids[row.cluster, row.position] = int(row.total) // row.vectors

    def assign(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        vectors = _matrix(batch.column(batch.schema.get_field_index("_whole")), width)
        found = [nearest_centroids(some, centroids) for some in np.array_split(vectors, len(vectors) // 4096 + 1)]
        cluster, distance = (np.concatenate(x) for x in zip(*found))
        return {"cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)}

    assigned = stored(with_arrow_columns(kept, "cluster int, distance long", assign).drop("_whole"), "clusters")
    each = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(row.cluster_inertia for row in each)
    named = [(row.cluster, row.cluster_inertia, total, centroids[row.cluster].tolist()) for row in each]
    described = rows.sparkSession.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row for each cluster.
    return assigned.join(F.broadcast(described), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with each centroid as a SHA-256 of its components."""
    found = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
