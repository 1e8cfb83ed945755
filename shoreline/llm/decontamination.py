"""Finding and cutting benchmark passages in training texts.

A benchmark text is broken into windows of ten consecutive words (a shorter text is one
window). Each shard of training texts gets an FM-index over its words; all windows are
searched in it at once, and the spans of the windows that occur are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.arrow import with_arrow_columns
from shoreline.llm.fm_index import FMIndex
from shoreline.llm.hashing import ALPHANUMERIC, slices, text_buffer, words

WINDOW = 10
#: Bytes of training text under one index.
SHARD_BYTES = 8_000_000
#: Bytes of text whose words are hashed at a time, which takes many times their memory.
HASHED_BYTES = 2_000_000
#: Bytes of benchmark text whose windows are searched together. A larger benchmark takes further blocks.
BLOCK_BYTES = 16_000_000


@dataclass(frozen=True)
class Phrases:
    """Windows of some benchmark texts: the words' hashes in order, and for each window
    length the distinct windows (as word numbers from 1) with the items that hold them."""

    vocabulary: np.ndarray
    shortest: int
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    items: list[str | None]


def phrases(items: list[str | None], texts: list[str | None], window: int = WINDOW) -> Phrases:
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    _, _, hashes, first = words(data, offsets, ALPHANUMERIC)
    vocabulary, number = np.unique(hashes, return_inverse=True)
    rows: dict[int, list[tuple[np.ndarray, int]]] = {}
    for item, (a, b) in enumerate(zip(first, first[1:])):
        if b > a:
            n = min(window, b - a)
            cut = np.lib.stride_tricks.sliding_window_view(number[a:b] + 1, n)
            rows.setdefault(n, []).append((cut, np.full(len(cut), item)))
    by_length = []
    for _, found in sorted(rows.items()):
        distinct, which = np.unique(np.concatenate([w for w, _ in found]), axis=0, return_inverse=True)
        owner = np.concatenate([i for _, i in found])
        order = np.argsort(which.ravel(), kind="stable")
        by_length.append((distinct, owner[order], np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))))
    return Phrases(vocabulary, min(rows, default=1), by_length, items)


def _runs(number: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of benchmark words that are long enough to hold a window, each ended by a 0, and each place's word in the shard."""
    known = np.zeros(len(number) + 2, dtype=bool)
    known[1:-1] = number > 0
    cut = np.zeros(len(number) + 1, dtype=bool)
    cut[first] = True
    start = np.flatnonzero(known[1:] & (~known[:-1] | cut))
    end = np.flatnonzero(known[:-1] & (~known[1:] | cut))
    long = end - start >= shortest
    start, size = start[long], (end - start)[long] + 1
    word = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - start, size)
    sequence = np.append(number, 0)[word]
    sequence[np.cumsum(size) - 1] = 0
    return sequence, word


def _shard_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of a shard, and the number of each text's first word; the count of all comes last."""
    parts, firsts, n = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))], [], 0
    for a, b in slices(offsets, HASHED_BYTES):
        start, end, hashes, first = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ALPHANUMERIC)
        parts.append((start + offsets[a], end + offsets[a], hashes))
        firsts.append(first[:-1] + n)
        n += len(hashes)
    start, end, hashes = map(np.concatenate, zip(*parts))
    return start, end, hashes, np.concatenate([*firsts, [n]])


def search_shard(data: np.ndarray, offsets: np.ndarray, blocks: list[Phrases]) -> tuple[np.ndarray, np.ndarray, list[set[str]], list[list[dict[str, int]]]]:
    """For each text: its words, the words inside windows that occur, their items, and the merged byte spans."""
    start, end, hashes, first = _shard_words(data, offsets)
    n = len(offsets) - 1
    text = np.repeat(np.arange(n), np.diff(first))
    items: list[set[str]] = [set() for _ in range(n)]
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    for block in blocks:
        if not len(block.vocabulary) or not len(hashes):
            continue
        at = np.minimum(np.searchsorted(block.vocabulary, hashes), len(block.vocabulary) - 1)
        sequence, word = _runs(np.where(block.vocabulary[at] == hashes, at + 1, 0), first, block.shortest)
        if not len(sequence):
            continue
        index = FMIndex(sequence, len(block.vocabulary))
        for windows, owner, owned in block.by_length:
            low, high = index.search(windows)
            which, position = index.locate(low, high)
            np.add.at(change, word[position], 1)
            np.add.at(change, word[position] + windows.shape[1], -1)
            for t, w in np.unique(np.stack([text[word[position]], which], axis=1), axis=0):
                items[t].update(i for i in (block.items[o] for o in owner[owned[w] : owned[w + 1]]) if i is not None)
    hit = np.cumsum(change[:-1]) > 0
    spans: list[list[dict[str, int]]] = [[] for _ in range(n)]
    apart = np.concatenate([[True], text[1:] != text[:-1]]) if len(text) else hit
    opens = np.flatnonzero(hit & (apart | ~np.concatenate([[False], hit[:-1]])[: len(hit)]))
    closes = np.flatnonzero(hit & np.append(apart[1:] | ~hit[1:], True)[: len(hit)])
    for a, b in zip(opens, closes):
        base = offsets[text[a]]
        spans[text[a]].append({"start": int(start[a] - base), "end": int(end[b] - base)})
    return np.diff(first), np.bincount(text[hit], minlength=n), items, spans


def _blocks(benchmark: DataFrame, item: Column, text: Column, block_bytes: int) -> Iterator[Phrases]:
    """The benchmark's windows, block by block, so that the driver never holds more than one."""
    rows = benchmark.select(item.cast("string").alias("item"), text.alias("text")).where("text IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // block_bytes + 1
    for k in range(n):
        block = rows.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()
        yield phrases([r.item for r in block], [r.text for r in block])


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what their texts share with ``benchmark`` (item_id, text).

    New columns: ``n_words``; ``n_hit``, the words inside a window that occurs; ``items``, the
    ids of the items with such windows, in order; ``spans``, the merged byte ranges to cut.
    Letters A-Z match in either case. Null and wordless texts on either side match nothing;
    items without an id still cause hits. Existing columns of these names are replaced.
    """
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(b) for b in _blocks(benchmark, F.col("item_id"), F.col("text"), block_bytes)]

    def search(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        data, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
        n_words, n_hit, items, spans = [np.zeros(0, int)], [np.zeros(0, int)], [], []
        for a, b in slices(offsets, SHARD_BYTES):
            found = search_shard(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], [s.value for s in shared])
            n_words.append(found[0])
            n_hit.append(found[1])
            items += map(sorted, found[2])
            spans += found[3]
        return {
            "n_words": pa.array(np.concatenate(n_words), pa.int64()),
            "n_hit": pa.array(np.concatenate(n_hit), pa.int64()),
            "items": pa.array(items, pa.list_(pa.string())),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        }

    return with_arrow_columns(docs, "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>", search)


def cut_spans(text: str = "text", spans: str = "spans") -> Column:
    """``text`` without its byte ranges ``spans``, which are in order and do not overlap."""
    raw = F.encode(text, "UTF-8")
    kept = F.aggregate(
        spans,
        F.struct(F.lit("").cast("binary").alias("kept"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.concat(done["kept"], F.substring(raw, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))).alias("kept"), s["end"].alias("at")
        ),
    )
    rest = F.substring(raw, (kept["at"] + 1).cast("int"), F.octet_length(text))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.decode(F.concat(kept["kept"], rest), "UTF-8"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
