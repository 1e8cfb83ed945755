"""Toxicity, URL verdicts, fingerprints and the pipeline on small built tables. The texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoreline.llm import fingerprints, stages, toxicity, url_filter


def labelled(spark, n: int):
    pick = random.Random(1)
    rows = []
    for i in range(n):
        text = pick.choices([f"w{k}" for k in range(200)], k=40)
        if i % 4 == 0:
            text[pick.randrange(40)] = "awful"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxicity_finds_the_word_in_unseen_texts(spark):
    rows = labelled(spark, 1200)
    model = toxicity.fit(rows.where("doc_id < 900"))
    scored = toxicity.score_texts(rows.where("doc_id >= 900"), model)
    assert scored.where("predicted = label").count() >= 285
    odd = toxicity.score_texts(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1


def test_toxicity_without_labels_is_undecided(spark):
    model = toxicity.fit(labelled(spark, 4).where("false"))
    assert toxicity.score_texts(spark.createDataFrame([("a",)], "text string"), model).first().score == 0.5


def test_urls(spark):
    urls = ["HTTP://WWW.Example.ORG/es/1?x", "http://example.org/en/1", "https://a.example.com/de/2#t", "http://notexample.org/es/", "http://spam.net/buy", "http://good.net/read", None, "none", "x://h?a://b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    train = spark.createDataFrame([("spam.net", f"/buy/{i}", 1) for i in range(20)] + [("good.net", f"/read/{i}", 0) for i in range(20)], "host string, path string, label int")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.train(train), url_filter.CORPUS_RULES).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert [got[i].rule for i in (1, 2, 3, 4, 6)] == ["example.org/en/1", "com/de/", "org/", None, None]
    assert [got[i].verdict for i in (4, 5)] == ["block", "allow"]
    assert [(got[i].host, got[i].path) for i in (6, 7, 8)] == [("", ""), ("", ""), ("h", "")]
    assert url_filter.judge_urls(pages, url_filter.train(train.where("label = 1")), []).where("verdict = 'allow'").count() == len(urls)


def test_next_row_over_ranges(spark):
    ids = [None, *random.Random(3).sample(range(-500, 500), 200)]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = fingerprints.with_next_row(docs, {"next": "text"}, parts=7).collect()
    order = sorted(ids, key=lambda i: (i is not None, i or 0))
    assert {r.doc_id: r.next for r in found} == {i: f"t{order[(k + 1) % len(order)]}" for k, i in enumerate(order)} and len(found) == len(ids)


def test_fingerprints_merge_and_estimate_containment(spark):
    pick = random.Random(5)
    words = [str(pick.random()) for _ in range(6000)]
    texts = [("whole", " ".join(words)), ("part", " ".join(words[:1500])), ("other", " ".join(str(pick.random()) for _ in range(1500))), ("short", "a b"), ("empty", ""), ("rest", " ".join(words[1496:]))]
    kept = fingerprints.fingerprinted(spark.createDataFrame(texts, "name string, text string"), "text", "kept")
    row = kept.groupBy().pivot("name", [n for n, _ in texts]).agg(F.first("kept"))
    near = row.select(*(fingerprints.containment(F.col(a), F.col(b)) for a, b in (("part", "whole"), ("other", "whole"), ("short", "short"), ("empty", "empty"), ("empty", "part"))), fingerprints.merged(F.col("part"), F.col("rest")) == F.col("whole")).first()
    assert np.allclose(near[:5], [1, 0, 1, 1, 0], atol=0.05) and near[5]


def test_containment_of_short_texts_is_that_of_their_shingles(spark):
    pick = random.Random(6)

    def shingles(text: str) -> set[tuple]:
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    rows = []
    for n in range(5, 101):
        part = [str(pick.random()) for _ in range(n)]
        rest = [str(pick.random()) for _ in range(200)]
        rows += [(" ".join(part), " ".join(rest[:100] + part + rest[100:])), (" ".join(part), " ".join(part[: n - n // 2] + rest[: n // 2]))]
    pairs = fingerprints.fingerprinted(fingerprints.fingerprinted(spark.createDataFrame(rows, "a string, b string"), "a", "kept_a"), "b", "kept_b")
    for a, b, near in pairs.select("a", "b", fingerprints.containment(F.col("kept_a"), F.col("kept_b"))).collect():
        a, b = shingles(a), shingles(b)
        assert near == pytest.approx(len(a & b) / min(len(a), len(b)))


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    pick = random.Random(8)
    clean = " ".join(str(pick.random()) for _ in range(60))
    shared = " ".join(str(pick.random()) for _ in range(60))
    rows = [(1, clean, "en"), (2, shared + " tail one", "en"), (3, "head " + shared, "en"), (4, None, "en"), (5, clean + " x", "de"), (5, clean + " x", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    one = stages.keep_one_of_similar(spark, docs, str(tmp_path))
    assert one.columns == docs.columns and one.count() == 3
    cut = {r.doc_id: r.text for r in stages.cut_repeated(spark, docs.where("doc_id < 4"), str(tmp_path)).collect()}
    assert cut == {1: clean, 2: "tail one", 3: "head"} or (cut[1] == clean and shared not in cut[2] and cut[3].startswith("head"))
