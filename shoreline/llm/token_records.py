"""Token sequences as binary record files with an index for shuffled reads.

A file holds records back to back. Each record is

    length of the body          8 bytes
    masked checksum of those    4 bytes
    body                        key (8 bytes), then the ids (2 bytes each, or 4)
    masked checksum of the body 4 bytes

all little-endian. The index, a Parquet table beside the files, has a row for each
record: its file, byte offset, key, number of ids and where they start in the file's
sequence. Files are in ascending order of the keys, and so are the records in each.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.arrow import mapped, worker_cache
from shoreline.llm.hashing import slices, text_buffer
from shoreline.llm.segments import Pieces, SegmentMemo, distinct_segments, load_tokenizer
from shoreline.session import work_folder

#: Memory for the segments that a worker remembers, and bytes of text that are encoded together.
ROOM, GROUP_BYTES = 250_000_000, 4_000_000
INDEX_SCHEMA = "file string, offset long, key long, n_tokens int, start_in_file long, id_bytes int"
_ARROW_INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("key", pa.int64()), ("n_tokens", pa.int32()), ("start_in_file", pa.int64()), ("id_bytes", pa.int32())])
_ARROW_RECORDS = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("key", pa.int64()), ("token_ids", pa.list_(pa.int32())), ("ids_crc32", pa.int64())])


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that checksums of data that hold checksums stay strong."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int, ids: bytes) -> bytes:
    body = struct.pack("<q", key) + ids
    length = struct.pack("<Q", len(body))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), body, struct.pack("<I", masked_checksum(body))))


def read_frame(file: pa.NativeFile) -> tuple[int, bytes] | None:
    """The key and ids of the record at the file's position; None at the file's end."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_checksum(head[:8]):
        raise ValueError("damaged record: its length does not match its checksum")
    rest = file.read(struct.unpack("<Q", head[:8])[0] + 4)
    if struct.unpack("<I", rest[-4:])[0] != masked_checksum(rest[:-4]):
        raise ValueError("damaged record: its body does not match its checksum")
    return struct.unpack("<q", rest[:8])[0], rest[8:-4]


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and the folder's path there; Spark's names for S3 are known as well."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


@worker_cache
def _id_memo(definition: str, width: str) -> tuple[SegmentMemo, re.Pattern[bytes] | None]:
    tokenizer = load_tokenizer(definition)
    special = sorted((t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    memo = SegmentMemo(lambda s: [np.array(e.ids, width).tobytes() for e in tokenizer.encode_batch_fast(s, add_special_tokens=False)], room=ROOM)
    return memo, re.compile(b"|".join(map(re.escape, special))) if special else None


def _encoded(texts: pa.Array, definition: str, width: str) -> Iterator[bytes]:
    """The ids of each text, in a row."""
    memo, special = _id_memo(definition, width)
    data, offsets = text_buffer(texts)
    for a, b in slices(offsets, GROUP_BYTES):
        segments, which, first = distinct_segments(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], special)
        ids, edges = Pieces(memo.values(segments), np.dtype(width)).joined(which)
        for start, end in pairwise(edges[first].tolist()):
            yield ids[start:end].tobytes()


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and write its ids, with ``end_id`` after them; returns the index.

    ``folder`` must be new and in storage that all executors share. The tokenizer must keep
    white space at the start of a token, as byte-level ones do. Null and empty texts have the
    end id alone; a null key counts as -1. Repeated keys each keep their record, in order of
    their texts. A task that runs again replaces its file by an equal one.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    width = "<u2" if max(end_id, load_tokenizer(definition.value).get_vocab_size() - 1) < 1 << 16 else "<u4"
    end = np.array([end_id], width).tobytes()
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("key"), F.col(text).alias("text"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        name = f"tokens-{TaskContext.get().partitionId():06d}.rec"
        draft = f"{root}/.{name}-{uuid.uuid4().hex}"
        offset = start = 0
        store.create_dir(root)
        with store.open_output_stream(draft) as out:
            for batch in batches:
                keys, index = batch.column(0).to_pylist(), []
                for k, found in zip(keys, _encoded(batch.column(1), definition.value, width), strict=True):
                    record = frame(k, ids := found + end)
                    out.write(record)
                    n = len(ids) // len(end)
                    index.append((name, offset, k, n, start, len(end)))
                    offset, start = offset + len(record), start + n
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*index), _ARROW_INDEX)], schema=_ARROW_INDEX)
        store.move(draft, f"{root}/{name}")

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    mapped(ordered, write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, in any order: file, offset, key, token_ids and ids_crc32.

    ``ids_crc32`` is the checksum of the ids as 32-bit little-endian integers, whatever their
    width in the file.
    Each run of index rows of one file opens it once and reads at their offsets. A record
    that fails its checksum ends the job.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        name, file = None, None
        for batch in batches:
            for part in (batch.slice(first, 1000) for first in range(0, batch.num_rows, 1000)):
                keys, ids = [], []
                for f, offset, width in zip(*(column.to_pylist() for column in part.columns), strict=True):
                    if f != name:
                        name, file = f, store.open_input_file(f"{root}/{f}")
                    file.seek(offset)
                    k, raw = read_frame(file)
                    keys.append(k)
                    ids.append(np.frombuffer(raw, f"<u{width}").astype(np.int32))
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))
                checksums = pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(keys, pa.int64()), lists, checksums], schema=_ARROW_RECORDS)

    return mapped(index.select("file", "offset", "id_bytes"), read, "file string, offset long, key long, token_ids array<int>, ids_crc32 long")


def document_token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' ids as record files, read them back and describe each record.

    ``start`` counts the ids of all documents before it, over all files.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_folder(spark, "token-records")
    index = write_token_records(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    # One row per file: where each file's ids start in the whole sequence.
    totals = sorted(index.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect())
    starts = spark.createDataFrame([(t.file, sum(x.n for x in totals[:i])) for i, t in enumerate(totals)], "file string, file_start long")
    read = read_token_records(index, folder)
    at = index.select("file", "offset", "start_in_file").join(F.broadcast(starts), "file")
    return read.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("token_ids").join(at, ["file", "offset"]).select(
        F.col("key").alias("doc_id"), (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"
    )
