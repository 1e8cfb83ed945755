"""Cutting every long passage that stands more than once in a corpus, byte for byte.

A passage of 200 bytes is found by its anchor: of all short strings in it, the one with the
smallest fingerprint. Equal passages have equal anchors, so only suffixes at anchors are
indexed, about one in 80 bytes. They are dealt by anchor over the cluster, where a family of
sorted levels takes them in batch by batch (``suffix_levels``). Where the whole region around
an anchor repeats, all of it goes. Where only a part may, the region's bytes are fetched, and
every passage in it is compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.arrow import mapped, with_arrow_columns
from shoreline.llm.hashing import INVERSE, mix, powers, prefix_hashes, text_buffer
from shoreline.llm.suffix_levels import LATER, OTHER, TWIN, SuffixLevels
from shoreline.llm.tables import stored

#: Bytes of a passage, and of the anchors in it.
PASSAGE = 200
ANCHOR = 32
#: Bytes of one text that are searched for anchors at a time.
BLOCK = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
_UNSHIFT = powers(INVERSE, BLOCK + PASSAGE + 1)
_HIGH = np.uint64(0xFFFFFFFF00000000)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def regions(data: np.ndarray, passage: int = PASSAGE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of passages with one anchor: first passage's start, number of passages, and key.

    The key holds a fingerprint of the anchor and one of all bytes in the run's passages.
    """
    for block in range(0, len(data) - passage + 1, BLOCK):
        part = data[block : block + BLOCK + passage - 1]
        prefix = prefix_hashes(part)
        anchors = (prefix[ANCHOR:] - prefix[:-ANCHOR]) * _UNSHIFT[: len(part) - ANCHOR + 1] * np.uint64(0xFF51AFD7ED558CCD)
        # The leftmost of equal anchors: the place in the block stands in the low bits.
        lowest = sliding_minimum((anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64), passage - ANCHOR + 1)
        start = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        count = np.diff(np.append(start, len(lowest)))
        whole = mix((prefix[start + count + passage - 1] - prefix[start]) * _UNSHIFT[start] + count.astype(np.uint64))
        yield start + block, count, (mix(lowest[start] & ~_PLACE) & _HIGH) | (whole >> np.uint64(32))


def passage_hashes(data: np.ndarray, passage: int = PASSAGE) -> np.ndarray:
    prefix = prefix_hashes(data)
    return mix((prefix[passage:] - prefix[:-passage]) * _UNSHIFT[: len(data) - passage + 1])


#: A row tells of ``count`` passages from byte ``start`` of the text that ``row`` names.
_ENTRY = "shard int, key long, row long, start long, count int, marks int"
_ENTRY_TYPES = pa.schema([("shard", pa.int32()), ("key", pa.int64()), ("row", pa.int64()), ("start", pa.int64()), ("count", pa.int32()), ("marks", pa.int32())])


def _entry_batch(keys: np.ndarray, entries: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    # What needs no further search is dealt by text, so that a frequent passage does not meet in one place.
    shard = np.where(marks & LATER, entries[:, 0] & 0x7FFFFFFF, (keys >> np.uint64(33)).astype(np.int64))
    columns = (shard, keys.view(np.int64), entries[:, 0], entries[:, 1], entries[:, 2], marks)
    return pa.RecordBatch.from_arrays([pa.array(c.astype(f.type.to_pandas_dtype()), f.type) for c, f in zip(columns, _ENTRY_TYPES)], schema=_ENTRY_TYPES)


def _local_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The regions of each batch of texts (row, text), with what the batch alone tells of them."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        keys, entries = [np.zeros(0, np.uint64)], [np.zeros((0, 3), np.int64)]
        for row, a, b in zip(batch.column(0).to_pylist(), offsets, offsets[1:]):
            for start, count, key in regions(data[a:b]):
                keys.append(key)
                entries.append(np.stack([np.full(len(key), row), start, count], axis=1))
        local = SuffixLevels()
        keys = np.concatenate(keys)
        local.add(keys, np.concatenate(entries), np.zeros(len(keys), np.int64))
        yield from (_entry_batch(*level) for level in local.levels)


def _shared_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of one shard that repeat in whole or may repeat in part."""
    levels = SuffixLevels()
    for batch in batches:
        _, keys, rows, starts, counts, marks = (c.to_numpy() for c in batch.columns)
        entries, settled = np.stack([rows, starts, counts.astype(np.int64)], axis=1), (marks & LATER) > 0
        if settled.any():
            yield _entry_batch(keys[settled].view(np.uint64), entries[settled], marks[settled].astype(np.int64))
        levels.add(keys[~settled].view(np.uint64), entries[~settled], marks[~settled].astype(np.int64))
    for keys, entries, marks in levels.levels:
        told = marks > 0
        yield _entry_batch(keys[told], entries[told], marks[told])


def _fetch_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the regions that may repeat in part; rows (row, text, asked)."""
    for batch in batches:
        asked = batch.column(2)
        wanted = asked.is_valid().to_numpy(zero_copy_only=False)
        if wanted.any():
            batch = batch.filter(pa.array(wanted))
            data, offsets = text_buffer(batch.column(1))
            out: list[tuple] = []
            for row, a, regions_of in zip(batch.column(0).to_pylist(), offsets, batch.column(2).to_pylist()):
                out += ((r["shard"], row, r["start"], data[a + r["start"] : a + r["start"] + r["count"] + PASSAGE - 1].tobytes()) for r in regions_of)
            shard, row, start, content = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(row, pa.int64()), pa.array(start, pa.int64()), pa.array(content, pa.binary())], names=["shard", "row", "start", "content"])


def _shared_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the regions of one shard, the passages that stand in more than one place."""
    levels = SuffixLevels()
    for batch in batches:
        keys, entries = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
        for row, start, content in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
            keys.append(passage_hashes(np.frombuffer(content, np.uint8)))
            entries.append(np.stack([np.full(len(keys[-1]), row), np.arange(start, start + len(keys[-1]))], axis=1))
        keys = np.concatenate(keys)
        levels.add(keys, np.concatenate(entries), np.zeros(len(keys), np.int64))
    for _, entries, marks in levels.levels:
        found = entries[(marks & TWIN) > 0]
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) > 1)])[: len(found)])
        last = np.append(first[1:], len(found))[: len(first)] - 1
        count = found[last, 1] - found[first, 1] + 1
        yield pa.RecordBatch.from_arrays([pa.array(found[first, 0]), pa.array(found[first, 1]), pa.array(count, pa.int32())], names=["row", "start", "count"])


def cut_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept``, ``n_removed`` and ``n_spans``: each text without its repeated passages.

    Every byte goes that lies in a string of 200 bytes which also starts anywhere else, in the
    same text or another; no copy stays, and strings do not run over from text to text. ``kept``
    holds the remaining bytes, ``n_spans`` counts the runs removed. A null text is empty. Rows
    that are equal in ``key`` and ``text`` are copies of one another like any other texts.
    Fingerprints of 64 bits decide what is equal. Existing columns of these names are replaced.
    """
    rows = docs.withColumn("_row", F.xxhash64(key, text))
    entries = mapped(rows.select("_row", text), _local_entries, _ENTRY)
    shared = stored(mapped(entries.repartition("shard"), _shared_entries, _ENTRY), "shared-regions")

    partial = shared.where(F.col("marks").bitwiseAND(OTHER | LATER) == OTHER)
    asked = partial.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("shard", "start", "count")).alias("_asked"))
    fetched = mapped(rows.join(asked, "_row", "left").select("_row", text, "_asked"), _fetch_regions, "shard int, row long, start long, content binary")
    passages = mapped(fetched.repartition("shard"), _shared_passages, "row long, start long, count int")

    whole = shared.where(F.col("marks").bitwiseAND(TWIN) == TWIN).select("row", "start", "count")
    repeated = whole.union(passages).groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "count")).alias("_repeated"))

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        data, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
        kept, removed, spans = [], [], []
        lists = batch.column(batch.schema.get_field_index("_repeated"))
        values, at = lists.values, lists.offsets.to_numpy()
        starts, counts = (values.field(k).to_numpy() for k in (0, 1))
        for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
            if at[k] == at[k + 1]:
                kept.append(data[a:b].tobytes())
                removed.append(0)
                spans.append(0)
                continue
            change = np.zeros(b - a + 1, dtype=np.int64)
            start = starts[at[k] : at[k + 1]]
            np.add.at(change, start, 1)
            np.add.at(change, start + counts[at[k] : at[k + 1]] + PASSAGE - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append(data[a:b][~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        return {"kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())}

    empty = F.array().cast("array<struct<start: long, count: int>>")
    listed = rows.join(repeated, "_row", "left").withColumn("_repeated", F.coalesce("_repeated", empty)).drop("_row")
    return with_arrow_columns(listed, "kept binary, n_removed long, n_spans long", cut).drop("_repeated")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document when every passage that repeats in the corpus is cut."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeated_passages(docs).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
