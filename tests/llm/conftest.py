"""Fixtures for the corpus jobs."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark, tmp_path):
    """Writes rows (doc_id, text) as a documents table and returns its folder."""

    def write(rows: list[tuple]) -> str:
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write
