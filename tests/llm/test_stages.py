"""The corpus pipeline and its stages. The texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoreline.llm import stages

WORDS = [f"{a}{b}" for a in ("stone", "river", "cloud", "ember", "quiet", "lantern") for b in ("ward", "mill", "fall", "song", "gate", "moor")]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents of which some are toxic, near copies, share a long passage or hold a benchmark item."""
    folder, pick = str(tmp_path_factory.mktemp("corpus")), random.Random(4)
    text = lambda n: " ".join(pick.choices(WORDS, k=n))
    shared, item, copied = text(60), text(14), text(120)
    rows = [(i, f"{text(40)} vile{i % 3} scum{i % 2} filth {text(20)}", 1) for i in range(60)]
    rows += [(i, text(90), 0) for i in range(60, 160)]
    rows += [(i, f"{copied} {text(2)}", 0) for i in range(160, 164)]
    rows += [(i, f"{text(40)} {shared} {text(40)}", 0) for i in range(164, 167)]
    rows += [(167, f"{text(40)} {item} {text(40)}", 0), (168, None, None), (169, "", None)]
    spark.createDataFrame([(i, t, "x", len(t or "")) for i, t, _ in rows], "doc_id long, text string, predicted string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, shared, item


def test_toxic_documents_go(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    kept = stages.drop_toxic(spark, docs, corpus[0])
    assert kept.dtypes == docs.dtypes
    left = {r.doc_id for r in kept.collect()}
    assert len(left & set(range(60))) <= 6 and len(left & set(range(60, 168))) >= 100


def test_benchmark_passages_go(spark, corpus):
    folder, _, item = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = {r.doc_id: r for r in stages.cut_benchmark(spark, docs, folder).collect()}
    whole = {r.doc_id: r.text for r in docs.collect()}
    assert item not in cut[167].text and len(cut[167].text) == cut[167].n_chars < len(whole[167])
    assert all(cut[i].text == whole[i] for i in range(167))


def test_pipeline_keeps_clean_documents_whole(spark, corpus, tokenizers):
    folder, shared, item = corpus
    whole = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    texts = {i: tokenizer.decode(r.token_ids, skip_special_tokens=False) for i, r in found.items()}
    assert len(set(found) & set(range(160, 164))) == 1
    assert not any(shared in t or item in t for t in texts.values())
    same = [i for i in range(60, 160) if texts.get(i) == whole[i]]
    assert len(same) >= 95
