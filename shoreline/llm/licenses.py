"""Finding license notices in texts, also where words were changed, added or left out.

Every three-word shingle of each notice goes into an index, and every pair of words of the
shortest notices. A shingle that a text shares with a notice names the notice and where to
align it. The alignment, within a narrow band, tells how much of the notice is there and
where it stands. Full license texts are aligned part by part, so that the band can follow
what was added or left out.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.arrow import with_arrow_columns
from shoreline.llm.hashing import ALPHANUMERIC, shingles, slices, text_buffer, words

#: Notices and full texts of widely used public licenses; ``licenses.json`` holds further ones.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MIT": "Released under the MIT License.",
    "MIT grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    **json.loads(files(__package__).joinpath("licenses.json").read_text("utf-8")),
}
SHINGLE_WORDS = 3
#: Notices up to this length are known by pairs: if a quarter of their words change, no longer run may stay whole.
PAIRED_WORDS = 8
#: Words by which an alignment may shift to either side.
BAND = 6
#: The least share of a notice's words that counts as a find.
LEAST_COVERAGE = 0.75
#: Longer notices are aligned in parts of at most so many words.
PART_WORDS = 100
#: The least share of a part's words that counts towards its notice.
LEAST_PART = 0.5
#: A text with a smaller share of a long notice's shingles is not aligned with it.
LEAST_SHARED = 0.1
SLICE_BYTES = 2_000_000


@dataclass(frozen=True)
class NoticeIndex:
    """Notices by name and number of words, their parts with the notice of each, and the parts' shingles."""

    names: list[str]
    lengths: list[int]
    words: list[np.ndarray]
    owner: np.ndarray
    sizes: list[int]
    fingerprints: np.ndarray
    part: np.ndarray
    position: np.ndarray


def index_notices(notices: dict[str, str]) -> NoticeIndex:
    """The inverted index over the notices' shingles; a notice without words is left out."""
    data, offsets = text_buffer(pa.array(notices.values(), pa.string()))
    _, _, hashes, first = words(data, offsets, ALPHANUMERIC)
    kept = [(name, hashes[a:b]) for name, a, b in zip(notices, first, first[1:]) if b > a]
    cut = [np.array_split(own, -(-len(own) // PART_WORDS)) for _, own in kept]
    parts = [part for own in cut for part in own]
    sizes = [min(len(part), 2 if len(part) <= PAIRED_WORDS else SHINGLE_WORDS) for part in parts]
    entries = sorted((mark, part, at) for part, own in enumerate(parts) for at, mark in enumerate(shingles(own, sizes[part])))
    return NoticeIndex(
        [name for name, _ in kept],
        [len(own) for _, own in kept],
        parts,
        np.repeat(np.arange(len(kept)), [len(own) for own in cut]),
        sorted(set(sizes)),
        *(np.array([e[k] for e in entries], t) for k, t in enumerate((np.uint64, np.int64, np.int64))),
    )


def align(notice: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The most words of ``notice`` that stand in ``text`` in order, with the first and last of them in ``text``.

    Word ``i`` of the notice may meet words ``i + shift - BAND`` to ``i + shift + BAND``. Of
    equally good alignments, the shortest counts.
    """
    none = (0, 0)
    width = 2 * BAND + 1
    # Words matched up to each place, and the latest start that allows as many.
    best = [none] * (width + 1)
    # (words matched, minus the span's length, minus its start), so that the largest is the best.
    top = (0, 0, 0)
    text = text.tolist()
    for i, word in enumerate(notice.tolist()):
        row = []
        for b in range(width):
            at = i + shift + b - BAND
            choice = max(best[b + 1], row[-1] if row else none)
            if 0 <= at < len(text) and text[at] == word:
                count, start = best[b]
                start = start if count else at
                choice = max(choice, (count + 1, start))
                top = max(top, (count + 1, start - at - 1, -start))
            row.append(choice)
        best = [*row, none]
    count, length, start = top
    return count, -start, -start - length - 1


def shared_shingles(hashes: np.ndarray, index: NoticeIndex) -> dict[int, list[tuple[int, int]]]:
    """The shingles that a text shares with each part of a notice, in order: place in the text, place in the part."""
    at, entry = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in index.sizes:
        marks = shingles(hashes, size)
        low = np.searchsorted(index.fingerprints, marks)
        n = np.searchsorted(index.fingerprints, marks, side="right") - low
        at.append(np.repeat(np.arange(len(marks)), n))
        entry.append(np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n))
    at, entry = np.concatenate(at), np.concatenate(entry)
    there = np.bincount(index.owner[index.part[np.unique(entry)]], minlength=len(index.names))
    lengths = np.array(index.lengths)
    near = (lengths <= PART_WORDS) | (there >= LEAST_SHARED * lengths)
    kept = near[index.owner[index.part[entry]]]
    shared: dict[int, list[tuple[int, int]]] = {}
    for part, place, position in sorted(zip(index.part[entry[kept]].tolist(), at[kept].tolist(), index.position[entry[kept]].tolist())):
        shared.setdefault(part, []).append((place, position))
    return shared


def places(notice: np.ndarray, text: np.ndarray, shared: list[tuple[int, int]], share: float = LEAST_COVERAGE, low: int = 0, high: int | None = None) -> Iterator[tuple[int, int, int]]:
    """Each place in ``text[low:high]`` with at least a ``share`` of ``notice``: words matched, first and last word. Places do not overlap.

    ``shared`` holds the shingles that both have, in order: place in the text, place in the notice.
    """
    high = len(text) if high is None else high
    least = share * len(notice)
    tried = set()
    for k, (at, position) in enumerate(shared):
        shift = at - position
        while low <= at < high and (low, shift) not in tried:
            tried.add((low, shift))
            start = max(low, shift - BAND)
            near = text[start : min(high, shift + len(notice) + BAND)]
            # No alignment matches more words than stand there in any order.
            if np.isin(notice, near).sum() < least:
                break
            count, first, last = align(notice, near, shift - start)
            if count < least:
                break
            if at < start + first:
                # A fuller copy was found first; the shingle may belong to another one before it.
                yield from places(notice, text, shared[k : bisect_left(shared, (start + first,))], share, low, start + first)
            yield count, start + first, start + last
            low = start + last + 1


def joined(parts: list[tuple[int, int, int, int]], least: float) -> Iterator[tuple[int, int, int]]:
    """Runs of a notice's parts in its order that match ``least`` words or more: words matched, first and last word.

    ``parts`` holds the first word, part number, words matched and last word of each, in order.
    """
    rest = [parts]
    while rest:
        own = rest.pop()
        # For each part, the most words matched by a run that it ends, and the latest start of such a run.
        best: dict[int, tuple[int, int]] = {}
        top = (0, 0, 0)
        for k, (_, part, count, _) in enumerate(own):
            words_before, start = max((run for p, run in best.items() if p < part), default=(0, k))
            best[part] = max(best.get(part, (0, 0)), (words_before + count, start))
            top = max(top, (words_before + count, start - k, -start))
        count, length, start = top
        if own and count >= least:
            start, end = -start, -start - length
            yield count, own[start][0], own[end][3]
            rest += [own[:start], own[end + 1 :]]


def find_notices(hashes: np.ndarray, index: NoticeIndex) -> Iterator[tuple[str, float, int, int]]:
    """Notices in one text given by its words: name, share of the notice, first and last word.

    Licenses share much of their wording. Of notices found in the same place, one that fits
    less well than a longer find, for words that it lacks or has too many, is left out.
    """
    parts: dict[int, list[tuple[int, int, int, int]]] = {}
    for part, shared in shared_shingles(hashes, index).items():
        notice = int(index.owner[part])
        share = LEAST_COVERAGE if index.lengths[notice] <= PART_WORDS else LEAST_PART
        parts.setdefault(notice, []).extend((first, part, count, last) for count, first, last in places(index.words[part], hashes, shared, share))
    found = []
    for notice, own in parts.items():
        length = index.lengths[notice]
        for count, first, last in ((c, f, t) for f, _, c, t in own) if length <= PART_WORDS else joined(sorted(own), LEAST_COVERAGE * length):
            fit = count / max(length, last - first + 1)
            found.append((count * fit, fit, index.names[notice], count / length, first, last))
    best = np.zeros(len(hashes)) if found else None
    for _, fit, name, coverage, first, last in sorted(found, reverse=True):
        here = best[first : last + 1]
        if here.max() <= fit:
            yield name, coverage, first, last
            np.maximum(here, fit, out=here)


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``notices``: the license notices in each text.

    Each has its ``name``, its ``coverage`` (the share of its words that are there) and the
    byte range ``start`` to ``end``, in order of their places. Case and signs between words do
    not matter. A null or wordless text has none. An existing ``notices`` is replaced.
    """
    index = index_notices(NOTICES if notices is None else notices)

    def scan(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        data, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
        out = []
        for a, b in slices(offsets, SLICE_BYTES):
            start, end, hashes, first = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ALPHANUMERIC)
            # Most texts share no shingle with any notice: one look at all of them tells.
            known = np.zeros(len(hashes), dtype=bool)
            for size in index.sizes:
                marks = shingles(hashes, size)
                known[: len(marks)] |= np.isin(marks, index.fingerprints)
            near = np.concatenate([[0], np.cumsum(known)])
            for k, (one, last) in enumerate(zip(first, first[1:])):
                finds = find_notices(hashes[one:last], index) if near[last] > near[one] else ()
                base = offsets[a + k] - offsets[a]
                rows = [{"name": n, "coverage": c, "start": int(start[one + f] - base), "end": int(end[one + t] - base)} for n, c, f, t in finds]
                out.append(sorted(rows, key=lambda r: (r["start"], r["name"])))
        kind = pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
        return {"notices": pa.array(out, pa.list_(kind))}

    return with_arrow_columns(docs, "notices array<struct<name: string, coverage: double, start: long, end: long>>", scan)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices of every document, with the one that is there most fully."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["coverage"], n["name"])))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), best["name"].alias("license"), best["coverage"].alias("coverage"), "notices")
