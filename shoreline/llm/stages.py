"""Corpus preparation steps: each takes documents and gives those that stay, as they stay."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm import bpe, decontamination, jaccard_join, suffix_dedup, toxicity
from shoreline.llm.arrow import with_arrow_columns


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    # Under numbers for names, no column clashes with those of the score.
    numbered = docs.toDF(*map(str, range(len(docs.columns))))
    scored = toxicity.score_texts(numbered, toxicity.fit_documents(spark, sf_dir), str(docs.columns.index("text")))
    return scored.where("predicted = 0").select(*numbered.columns).toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more; a repeated row stays once."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.similar_groups(rows, key="_row", size=5, percent=80)
    first = groups.where("_row = component_id").select("_row").distinct()
    return rows.join(first, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def _whole_characters(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    kept = batch.column(batch.schema.get_field_index("kept"))
    return {"text": pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())}


def cut_repeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that repeat in the corpus; those of which nothing stays go.

    A character of which a cut leaves only a part goes as well.
    """
    cut = suffix_dedup.cut_repeated_passages(docs).where("n_removed = 0 OR octet_length(kept) > 0")
    return _sized(with_arrow_columns(cut, "text string", _whole_characters), docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in the benchmark; those of which nothing stays go."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    cut = found.withColumn("text", decontamination.cut_spans()).where("n_hit = 0 OR trim(text) <> ''")
    return _sized(cut, docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and their number, in place of its text."""
    encoded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=False)
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


def _sized(cut: DataFrame, docs: DataFrame) -> DataFrame:
    """``cut`` in the columns of ``docs``, with the lengths of the texts as they are now."""
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(*docs.columns)
