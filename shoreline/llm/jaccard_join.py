"""Exact near-duplicate groups: all texts whose shingle sets are similar enough are linked.

Texts that have nothing in common are all at distance 1 from one another, where pivots
cannot tell them apart. So families of similar texts are gathered first, without losing a
link: shingles are dealt into slices, about twice as many as two linked sets can differ in,
so linked sets agree in half of their slices or more. The rarest slice that they agree in is
then among the rarer half of each, and only that half ties texts together. A phrase that many
texts hold thus ties only texts that hold little else. Inside a family, pivots divide the
texts into regions, which are joined recursively and exactly (``metric_regions``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.llm.arrow import mapped, with_arrow_columns
from shoreline.llm.hashing import BASE, NOT_SPACE, mix, shingles, slices, text_buffer, words
from shoreline.llm.metric_regions import Region
from shoreline.llm.tables import components, stored

SLICE_BYTES = 2_000_000
#: Shingles of a family that one task compares. A larger family is joined block by block.
REGION_SHINGLES = 2_000_000
#: Slice keys that go to Spark in one batch, but for a longer text's.
ROWS_AT_ONCE = 200_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in order."""
    data, offsets = text_buffer(texts)
    for a, b in slices(offsets, SLICE_BYTES):
        _, _, hashes, first = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], NOT_SPACE)
        for start, end in zip(first, first[1:]):
            yield np.unique(shingles(hashes[start:end], size))


def set_id(hashes: np.ndarray) -> int:
    """A number that stands for the whole set."""
    return int(mix(hashes.sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def size_class_starts(size: Column, percent: int) -> Column:
    """The starts of the classes of sizes in which a set can meet a linked one."""
    classes, start = [], 1
    while start < 1 << 32:
        end = max(start + 1, start * 3 // 2)
        classes.append(F.when((size * 100 >= percent * start) & (size < end), F.lit(start)))
        start = end
    return F.array_compact(F.array(*classes))


def size_classes(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """The classes of sizes in which a set can meet a linked one: class start, and most shingles that two differ in."""
    start = 1
    while 100 * size >= percent * start:
        end = max(start + 1, start * 3 // 2)
        if size < end:
            yield start, 2 * (end - 1) * (100 - percent) // (100 + percent)
        start = end


def slice_keys(hashes: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Lists of keys: a number for the kind of list, how many keys a linked set has in common at least, and the keys.

    Two linked sets of a class differ in at most ``most`` shingles, so in no more slices. If
    neither fills more slices than that (a few short ones), they may agree in none; such sets
    also give their ``most + 1`` smallest hashes, of which two linked sets share one.
    """
    mixed = mix(hashes)
    for start, most in size_classes(len(hashes), percent):
        count = 2 * most + 3 if most else 1
        slot = ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        # Hashes are in order, so each slice is a run of them.
        at = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        salt = np.uint64((start * 2 + 1) * BASE % 2**64)
        yield start, max(1, len(at) - most), mix(np.add.reduceat(mixed, at) + salt + slot[at].astype(np.uint64))
        if len(at) <= most:
            yield -start, 1, mix(hashes[: most + 1] ^ salt)


def _keyed_sets(batches: Iterable[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows (cell, node, list, shared): the slice keys of each different set of a task."""
    seen: set[int] = set()
    for batch in batches:
        held, total = [], 0
        for found in shingle_sets(batch.column(0), size):
            node = set_id(found) if len(found) else None
            if node is None or node in seen:
                continue
            seen.add(node)
            for kind, shared, keys in slice_keys(found, percent):
                held.append((node, kind, shared, keys))
                total += len(keys)
            if total > ROWS_AT_ONCE:
                yield _rows(held)
                held, total = [], 0
        if held:
            yield _rows(held)


def _rows(held: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
    nodes, kinds, shared, keys = zip(*held)
    sizes = [len(k) for k in keys]
    columns = [np.concatenate(keys).view(np.int64), *(np.repeat(np.array(c, np.int64), sizes) for c in (nodes, kinds, shared))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cell", "node", "list", "shared"])


def rare_ties(rows: DataFrame) -> DataFrame:
    """Ties (a, b) that connect all linked sets of ``rows`` (cell, node, list, shared).

    Linked sets have ``shared`` keys of a list in common, or more. The rarest of those has all
    the others before it, from common to rare, so it stays when each set leaves out its
    ``shared - 1`` most common keys. Keys of a single set are of no use and go first. A row
    may stand there repeatedly.
    """
    same = Window.partitionBy("cell")
    counted = rows.select("*", F.count("*").over(same).alias("sets"), F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"))
    place = F.dense_rank().over(Window.partitionBy("node", "list").orderBy(F.desc("sets"), "cell"))
    ranked = counted.where("low <> high").select("cell", "node", "shared", place.alias("place"))
    rare = ranked.where("place >= shared").select("cell", "node")
    return rare.select(F.col("node").alias("a"), F.min("node").over(same).alias("b")).where("a <> b")


def _spanning_links(batches: Iterable[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect all linked sets of each region; the rows (region, node, text) come region by region."""

    def joined(sets: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        if len(sets) < 2:
            return []
        nodes, region = list(sets), Region(list(sets.values()), percent)
        for family in region.families():
            region.join(family)
        return [(nodes[a], nodes[b]) for a, b in region.links]

    current, sets = None, {}
    for batch in batches:
        links = []
        for region, node, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2), size)):
            if region != current:
                links += joined(sets)
                current, sets = region, {}
            # Where a key stands for several texts, only the one that the node was made of counts.
            if node not in sets and len(found) and set_id(found) == node:
                sets[node] = found.copy()
        yield _links(links)
    yield _links(joined(sets))


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts connected by links: key, ``n_shingles`` and ``component_id``.

    Two texts link when their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more; no link between different texts is missed. Words are runs
    without white space, A-Z in lower case; fewer words than a shingle are one shingle.
    ``component_id`` is the smallest key of the group. Null, empty and wordless texts have no
    shingles and stand alone. Equal sets are compared once, however many rows have them.
    """

    def describe(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch.column(1), size)]
        return {"n_shingles": pa.array([n for n, _ in found], pa.int64()), "node": pa.array([i for _, i in found], pa.int64())}

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = stored(with_arrow_columns(texts, "n_shingles long, node long", describe).drop("text"), "shingle-sets")

    cells = mapped(texts.select("text"), lambda batches: _keyed_sets(batches, size, percent), "cell long, node long, list long, shared long")
    families = components(rare_ties(cells))

    # One row for each different set and class of sizes, and blocks of what exceeds a task.
    nodes = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"))
    members = stored(families.join(nodes, "node"), "families")
    classed = members.withColumn("class", F.explode(size_class_starts(F.col("n"), percent)))
    weight = classed.groupBy("component", "class").agg(F.ceil(F.sum("n") / REGION_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("component", "class", F.least(block, other), F.greatest(block, other)))
    regions = classed.join(weight, ["component", "class"]).select("key", "node", pairs.alias("regions"))

    # Members grow with the corpus, so this join is by sorting at every size.
    placed = texts.join(regions.hint("merge"), "key").select(F.explode("regions").alias("region"), "node", "text")
    ordered = placed.repartition("region").sortWithinPartitions("region", "node")
    linked = components(mapped(ordered, lambda batches: _spanning_links(batches, size, percent), "a long, b long"))

    grouped = nodes.join(linked, "node", "left").select("node", "key", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("key").alias("component_id"))
    found = grouped.join(smallest, "component").select("node", "component_id")
    return sets.join(found, "node", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 0.9 or more between their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=90)
