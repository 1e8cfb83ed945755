"""Counting each text's tokens, without making its token ids a column."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.arrow import with_arrow_columns, worker_cache
from shoreline.llm.segments import SegmentMemo, balanced, load_tokenizer


@worker_cache
def _lengths(definition: str) -> SegmentMemo:
    tokenizer = load_tokenizer(definition)
    return SegmentMemo(lambda segments: [len(e) for e in tokenizer.encode_batch_fast(segments, add_special_tokens=False)])


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: the number of tokens in the whole of each text.

    The tokenizer must drop white space between words or keep it at a word's start, as
    byte-level and word-end vocabularies do. Texts are taken in batches of equal bytes,
    and long ones are cut at white space, where no token can stand over the cut. Special
    tokens inside a text count as the tokenizer takes them by default; none are added.
    A null or empty text has no tokens. An existing ``n_tokens`` is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def lengths(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        memo = _lengths(definition.value)
        texts = batch.column(batch.schema.get_field_index(text))
        return {"n_tokens": pa.array([sum(x) for group in balanced(texts) for x in memo.lookup(group)], pa.int64())}

    return with_arrow_columns(docs, "n_tokens long", lengths)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    sized = docs.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = count_tokens(sized, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
