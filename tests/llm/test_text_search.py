"""Near duplicates, repeated passages, benchmark passages and licenses against brute force. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shoreline.llm import decontamination, jaccard_join, licenses, suffix_dedup
from shoreline.llm.hashing import ALPHANUMERIC, text_buffer, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups(rows: list[tuple], size: int, percent: int) -> set[tuple]:
    sets = []
    for _, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    return {(key, len(sets[i]), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i])) for i, (key, _) in enumerate(rows)}


@pytest.mark.parametrize(("size", "percent", "region"), [(3, 90, 2_000_000), (5, 80, 1_000)])
def test_similar_groups(spark, monkeypatch, size, percent, region):
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", region)
    pick = random.Random(size)
    names = [f"w{i}" for i in range(40)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "A b"), (4, "a B"), (5, "a b c")]
    for _ in range(30):
        base = pick.choices(names, k=pick.choice([4, 8, 12, 30, 60, 200]))
        for _ in range(pick.choice([1, 2, 12])):
            text = list(base)
            for _ in range(pick.choice([0, 1, 1, 2, 5])):
                text[pick.randrange(len(text))] = pick.choice(names)
            rows.append((len(rows), " ".join(text)))
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=size, percent=percent)
    assert set(map(tuple, found.collect())) == groups(rows, size, percent)


def test_a_common_phrase_ties_no_unrelated_texts(spark):
    pick = random.Random(9)
    phrase = " ".join(f"p{i}" for i in range(30))
    texts = [phrase + " " + " ".join(str(pick.random()) for _ in range(60)) for _ in range(40)]
    texts.append(texts[0] + " end")
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    cells = jaccard_join.mapped(docs, lambda batches: jaccard_join._keyed_sets(batches, 5, 80), "cell long, node long, list long, shared long")
    assert jaccard_join.rare_ties(cells).distinct().count() == 1


def test_no_documents_have_no_groups(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_passages(spark, documents):
    pick = random.Random(2)
    noise = lambda n: "".join(pick.choices("ab é的\n", k=n))
    passages = [noise(pick.choice([150, 199, 200, 201, 260, 900])) for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "a" * 199), (3, "a" * 200), (4, "a" * 201), (5, "b" * 900), (5, "b" * 900)]
    rows += [(i, "".join(pick.choice([noise(pick.randint(0, 300)), pick.choice(passages)[pick.randint(0, 40) :]]) for _ in range(pick.randint(0, 4)))) for i in range(6, 80)]
    seen: dict[bytes, int] = {}
    texts = [(t or "").encode() for _, t in rows]
    for text in texts:
        for k in range(len(text) - 199):
            seen[text[k : k + 200]] = seen.get(text[k : k + 200], 0) + 1
    want = []
    for (key, _), text in zip(rows, texts):
        gone = np.zeros(len(text), int)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = 1
        kept = np.frombuffer(text, np.uint8)[gone == 0].tobytes()
        want.append((key, len(text), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, suffix_dedup.document_passages(spark, documents(rows)).collect())) == sorted(want)


def test_benchmark_passages():
    pick = random.Random(3)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for _ in range(60):
        names = ["a", "B", "b", "c-d", "é", "的x", "7", "?"][: pick.randint(2, 8)]
        make = lambda n: " ".join(pick.choices(names, k=pick.randint(0, n)))
        docs = [pick.choice([None, "", make(60), make(60)]) for _ in range(12)]
        items = [(str(i), pick.choice([None, make(14), make(4), docs[3] or "a"])) for i in range(6)]
        windows: dict[tuple, set] = {}
        for item, text in items:
            w = word.findall((text or "").translate(LOWER))
            for k in range(max(1, len(w) - 9) if w else 0):
                windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
        want = []
        for text in docs:
            w, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
            for n in {len(x) for x in windows}:
                for k in range(len(w) - n + 1):
                    if own := windows.get(tuple(w[k : k + n])):
                        hit.update(range(k, k + n))
                        found |= own
            want.append((len(w), len(hit), found))
        data, offsets = text_buffer(pa.array(docs, pa.string()))
        n_words, n_hit, found, _ = decontamination.search_shard(data, offsets, [decontamination.phrases(*zip(*items))])
        assert list(zip(n_words, n_hit, found)) == want


def test_benchmark_spans_are_cut(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Avant é, {passage.upper()}! après"), (2, "clean"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (None, "other"), (8, None)], "item_id long, text string")
    found = decontamination.find_passages(docs, items, block_bytes=20)
    got = found.select("doc_id", "items", decontamination.cut_spans().alias("cut")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, ["7"], "Avant é, ! après"), (2, [], "clean"), (3, [], None)]


def test_license_notices(spark):
    rows = [(1, "Text é. released under the mit license!"), (2, "Licensed under the famous Apache License, Version 2.0. More"), (3, "the license of a poet"), (4, None), (5, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(n.name, n.coverage) for n in r.notices] for r in found] == [[("MIT", 1.0)], [("Apache-2.0", 1.0)], [], [], []]
    start, end = found[0].notices[0].start, found[0].notices[0].end
    assert rows[0][1].encode()[start:end] == b"released under the mit license"


def word_hashes(text: str) -> np.ndarray:
    return words(*text_buffer(pa.array([text])), ALPHANUMERIC)[2]


def test_license_notices_with_any_one_word_changed():
    for name, text in licenses.NOTICES.items():
        notice = word_hashes(text)
        if len(notice) > licenses.PART_WORDS:
            continue
        index = licenses.index_notices({name: text})
        for k in range(len(notice)):
            text = np.concatenate([word_hashes("some words before"), notice[:k], word_hashes("changed"), notice[k + 1 :], word_hashes("and after")])
            count, first, last = licenses.align(notice, text, 3)
            assert list(licenses.find_notices(text, index)) == [(name, count / len(notice), first, last)], (name, k)


def test_license_notices_one_after_another():
    for name, notice in licenses.NOTICES.items():
        own = word_hashes(notice)
        n = len(own)
        if n > licenses.PART_WORDS:
            continue
        text = np.concatenate([own, own[:2], word_hashes("changed"), own[3:], own])
        found = sorted(f[2:] + f[1:2] for f in licenses.find_notices(text, licenses.index_notices({name: notice})))
        assert found == [(0, n - 1, 1), (n, 2 * n - 1, (n - 1) / n), (2 * n, 3 * n - 1, 1)], name


def test_every_license_is_found_as_itself():
    index = licenses.index_notices(licenses.NOTICES)
    pick = random.Random(4)
    for name, notice in licenses.NOTICES.items():
        own = word_hashes(notice)
        found = {f[0]: f[1:] for f in licenses.find_notices(np.concatenate([word_hashes("some words before"), own, word_hashes("and after")]), index)}
        assert found[name] == (1, 3, len(own) + 2), name
        if len(own) > licenses.PART_WORDS:
            # Every twentieth word is left out, doubled or replaced.
            altered = [w for k, w in enumerate(own) for w in (pick.choice([[], [w, w], [np.uint64(k)]]) if k % 20 == 10 else [w])]
            assert name in {f[0] for f in licenses.find_notices(np.array(altered, np.uint64), index)}, name


def test_licenses_beyond_the_common_notices(spark):
    texts = ["Released under the BSD License", "subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at mozilla.org/MPL/2.0", licenses.NOTICES["ISC text"], "Licensed under CC BY-NC 4.0.", "a plain text"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[n.name for n in r.notices] for r in found] == [["BSD"], ["MPL-2.0 header"], ["ISC text"], ["CC-BY-NC-4.0"], []]
