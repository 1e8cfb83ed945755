"""Stretches of words that repeat with a short period, found by convolution of blocks.

At each power of two, texts are cut into blocks, and each block is looked for among the
distances of its size up to twice its size. The sum of squared differences between a block
and what stands at a distance is zero where they are equal; a number-theoretic transform
gives these sums for all distances at once, in whole numbers. Each distance found is then
followed to both sides as far as the text keeps repeating.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoreline.llm.arrow import with_arrow_columns

#: Transforms work modulo this prime; 3 is a generator of its group, whose order 2**23 divides.
PRIME, GENERATOR, LONGEST = 998_244_353, 3, 1 << 23
#: A stretch counts from so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Bytes of text that are searched together.
GROUP_BYTES = 4_000_000
#: Numbers that are transformed at once.
TRANSFORM_VALUES = 1 << 20


def transform(values: np.ndarray, root: int) -> np.ndarray:
    """The number-theoretic transform of each row, modulo ``PRIME``; ``root`` has the order of the rows' length."""
    rows, size = values.shape
    out = values.reshape(rows, size, 1)
    while size > 1:
        size //= 2
        powers = np.ones(size, np.uint64)
        step, done = root, 1
        while done < size:
            powers[done : 2 * done] = powers[:done] * np.uint64(step) % PRIME
            step, done = step * step % PRIME, 2 * done
        a, b = out[:, :size], out[:, size:]
        out = np.concatenate([(a + b) % PRIME, (a + (PRIME - b)) % PRIME * powers[:, None] % PRIME], axis=2)
        root = root * root % PRIME
    return out.reshape(rows, -1)


def equal_distances(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each block of ``size`` words from ``starts``, whether it stands again at distance ``size`` + j, for each j below ``size``.

    The answer is exact modulo ``PRIME``: a true occurrence is never missed.
    """
    length = 2 * size
    root = pow(GENERATOR, (PRIME - 1) // length, PRIME)
    ids = words.astype(np.uint64)
    block = np.zeros((len(starts), length), np.uint64)
    # Reversed, so that the product of the transforms adds up words at equal distances.
    block[:, -np.arange(size)] = ids[starts[:, None] + np.arange(size)]
    window = ids[starts[:, None] + size + np.arange(length)]
    product = transform(transform(block, root) * transform(window, root) % PRIME, pow(root, -1, PRIME))
    product = product[:, :size] * np.uint64(pow(length, -1, PRIME)) % PRIME
    squares = np.concatenate([np.zeros((len(starts), 1), np.uint64), np.cumsum(window * window % PRIME, axis=1)], axis=1)
    there = squares[:, size:length] - squares[:, :size]
    here = (block * block % PRIME).sum(axis=1)[:, None]
    return (here + there) % PRIME == 2 * product % PRIME


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal those one period after them."""
    length, done = 64, 0
    while True:
        here = words[at + done : at + done + length] if step > 0 else words[max(0, at - done - length + 1) : at - done + 1][::-1]
        there_at = at + period
        there = words[there_at + done : there_at + done + length] if step > 0 else words[max(0, there_at - done - length + 1) : there_at - done + 1][::-1]
        both = min(len(here), len(there))
        differ = np.flatnonzero(here[:both] != there[:both])
        if len(differ) or both < length:
            return done + int(differ[0] if len(differ) else both)
        done, length = done + length, 2 * length


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every longest stretch of at least six words and four periods.

    ``words`` are numbers from 0 on. The period is the smallest one. Of a stretch with period
    p, the first 3p words return within p words; blocks in which a word does not are left out.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)
    follows = words[order[:-1]] == words[order[1:]]
    again[order[:-1][follows]] = np.diff(order)[follows]
    found: dict[tuple[int, int], int] = {}
    inside = np.zeros(n, np.int64)  # the end of the stretch found so far in which a word stands
    size = 1
    while LEAST_PERIODS * size <= n and size <= LONGEST // 2:
        if size > 1:
            again = again[: len(again) // 2 * 2].reshape(-1, 2).max(axis=1)  # of each block
        near = again < 2 * size
        # A period of this scale repeats in two blocks on end, at least.
        blocks = np.flatnonzero(near & (np.append(near[1:], False) | np.append(False, near[:-1])))
        # Within three blocks of a shorter period no longer one is the smallest.
        blocks = blocks[inside[blocks * size] < np.minimum((blocks + 3) * size, n)]
        padded = np.append(words, np.full(3 * size, words.max() + 1))
        first: list[tuple[int, int]] = []
        before = (-2, np.zeros(size, bool), np.zeros(size, bool))
        for some in np.array_split(blocks, len(blocks) * 2 * size // TRANSFORM_VALUES + 1):
            equal = equal_distances(padded, some * size, size) if len(some) else np.zeros((0, size), bool)
            before = _first_seeds(some, equal, before, first)
        for block, distance in first:
            start, period = block * size, size + distance
            right = _reach(words, start, period, 1)
            if right < size:
                continue  # equal only modulo the prime
            left = _reach(words, start - 1, period, -1) if start else 0
            length = left + right + period
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                place = (start - left, length)
                found[place] = min(period, found.get(place, period))
                inside[start - left : start - left + length] = np.maximum(inside[start - left : start - left + length], start - left + length)
        size *= 2
    return sorted((start, length, period) for (start, length), period in found.items())


def _first_seeds(blocks: np.ndarray, equal: np.ndarray, before: tuple, first: list[tuple[int, int]]) -> tuple:
    """Adds the first block of each row of blocks that repeat at one distance, if the row has two at least.

    ``before`` is the last block seen, where it repeats, and where it began a row that still lacks its second block.
    """
    last, was, waiting = before
    for block, now in zip(blocks.tolist(), equal):
        if block != last + 1:
            was = waiting = np.zeros(len(now), bool)
        first += [(last, d) for d in np.flatnonzero(waiting & now).tolist()]
        last, was, waiting = block, now, now & ~was
    return last, was, waiting


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, divided by ASCII white space; none for a null."""
    parts = pc.split_pattern_regex(pc.fill_null(texts, "").cast(pa.large_string()), "[\x20\x09-\x0d]+")
    flat, owner = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    full = pc.not_equal(flat, "")
    counts = np.bincount(owner[full.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), flat.filter(full))


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``GROUP_BYTES`` together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // GROUP_BYTES
    edges = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    for a, b in zip(edges, edges[1:]):
        yield texts.slice(a, b - a)


def search_texts(texts: pa.Array) -> tuple[list[list[tuple[int, int, int]]], pa.Array]:
    """Each text's runs, and its words without the repetitions, joined by spaces."""
    words = split_words(texts)
    edges = words.offsets.to_numpy()
    coded = words.flatten().dictionary_encode()
    # Behind each text stands a word of its own, which no stretch can contain.
    ids = np.insert(coded.indices.to_numpy().astype(np.int64), edges[1:], len(coded.dictionary) + np.arange(len(texts)))
    starts = edges[:-1] + np.arange(len(texts))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    repeated = np.zeros(len(ids) + 1, np.int64)
    for start, length, period in find_runs(ids):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = np.delete(np.cumsum(repeated)[:-1] == 0, edges[1:] + np.arange(len(texts)))
    left = np.concatenate([[0], np.cumsum(kept)])[edges]
    rest = words.flatten().filter(pa.array(kept)).cast(pa.string())
    return runs, pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), rest), " ")


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` are all stretches of consecutive words, divided by ASCII white space, that repeat
    with a smallest period of q words, are at least six words and four periods long, and cannot
    be extended: start (word number from 0), length and period, ordered by start, then period.
    ``collapsed`` holds the words that no run repeats, the first q words of a run staying,
    joined by one space each. A null, empty or blank text has no runs and collapses to an empty
    text. Columns of these names are replaced; rows that repeat are searched each. Periods of
    up to four million words are found.
    """
    def search(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [search_texts(group) for group in _groups(batch.column(batch.schema.get_field_index(text)))]
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        named = [[dict(zip(("start", "length", "period"), r)) for r in sorted(runs, key=lambda r: (r[0], r[2]))] for part, _ in found for runs in part]
        collapsed = pa.concat_arrays([c for _, c in found]) if found else pa.array([], pa.string())
        return {"runs": pa.array(named, pa.list_(run)), "collapsed": collapsed}

    return with_arrow_columns(docs, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", search)


def run_digests(searched: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row of ``periodic_runs`` in figures: the number of runs, the longest one, and digests of runs and collapsed text."""
    return searched.selectExpr(
        key, "runs", "collapsed",
        "array_max(transform(runs, r -> struct(r.length, -r.start AS before, -r.period AS less, r AS run))).run AS longest",
    ).selectExpr(
        key,
        "cast(size(runs) AS bigint) AS n_runs",
        "longest.start", "longest.length", "longest.period",
        "1000 * longest.length div longest.period AS exponent_milli",
        "sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
