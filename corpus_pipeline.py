"""The training corpus from raw documents to token ids, stage by stage.

Each stage works on all documents that the one before it kept. What a stage returns is
written as Parquet in shared storage and read again, so that a failure later on repeats
no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoreline.llm import stages
from shoreline.llm.tables import stored

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.keep_one_of_similar),
    ("repeated passages", stages.cut_repeated),
    ("benchmark passages", stages.cut_benchmark),
    ("encoding", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
