"""Periodic runs against trying every period. The texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from shoreline.llm import periodic_runs


def by_hand(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i > start and i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def repeating(pick, size):
    words = []
    while len(words) < size:
        part = pick.choices("abcde", k=pick.choice([1, 1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 40]))
        words += (part * 12)[: int(len(part) * pick.choice([1, 2, 3.5, 3.9, 4, 4.2, 6, 11]))]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_trying_every_period(seed, monkeypatch):
    pick = random.Random(seed)
    monkeypatch.setattr(periodic_runs, "TRANSFORM_VALUES", pick.choice([64, 1 << 20]))
    for size in (0, 1, 5, 7, 30, 300, 1500):
        words = repeating(pick, size)
        ids = np.array([ord(w) - ord("a") for w in words], np.int64)
        assert periodic_runs.find_runs(ids) == by_hand(words)


def test_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GROUP_BYTES", 3000)
    pick = random.Random(5)
    gap = lambda: pick.choice([" ", "\n", " \t\x0b", "\r\n "])
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "é é " * 9, " x" * 20_000, "ab " * 4 + "ab"]
    texts += ["".join(w + gap() for w in repeating(pick, pick.choice([3, 40, 200]))) for _ in range(60)]
    rows = [(i, t, "old", 1) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string, start int").repartition(3)
    found = periodic_runs.periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "start", "runs", "collapsed"]
    seen = found.collect()
    assert len(seen) == len(rows)
    for row in seen:
        words = re.findall("[^\x20\x09-\x0d]+", row.text or "")
        runs = by_hand(words) if len(words) < 5000 else [(0, 20_000, 1)]
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert [tuple(r) for r in row.runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "b a a a a a a"), (2, None)], "doc_id long, text string")
    one, none = periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 1, 1, 6, 1, 6000)
    assert tuple(none)[:6] == (2, 0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_no_texts(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
