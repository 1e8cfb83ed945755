"""An FM-index over sequences of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    ``sequence`` must end in 0. Each 0 ends a run, and counts as a symbol of its own that
    is smaller than all words; so no two suffixes are equal. After the first sort, only
    suffixes that still share their place with others are sorted again.
    """
    ends = np.flatnonzero(sequence == 0)
    key = sequence.astype(np.int64) + len(ends)
    key[ends] = np.arange(len(ends))
    order = np.argsort(key, kind="stable")
    place = np.empty(len(sequence), dtype=np.int64)
    todo, key, known = np.arange(len(sequence)), key[order], 1
    while len(todo):
        first = np.concatenate([[True], key[1:] != key[:-1]])
        at = np.flatnonzero(first)
        place[order[todo]] = np.repeat(todo[at], np.diff(np.append(at, len(todo))))
        alone = first & np.append(first[1:], True)
        todo = todo[~alone]
        suffixes = order[todo]
        key = place[suffixes] * len(sequence) + place[np.minimum(suffixes + known, len(sequence) - 1)]
        sort = np.argsort(key, kind="stable")
        order[todo], key, known = suffixes[sort], key[sort], known * 2
    return order


class WaveletRanks:
    """Counts of any symbol before any position: one row of bit counts for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            one = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(one, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``position``, for each pair of the two arrays."""
        start = np.zeros(len(symbol), dtype=np.int64)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - start


class FMIndex:
    """Finds where phrases occur in runs of words (numbered from 1), each ended by a 0."""

    SAMPLE = 8

    def __init__(self, sequence: np.ndarray, n_words: int):
        order = suffix_array(sequence)
        self.previous = sequence[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=n_words + 1))])
        self.ranks = WaveletRanks(self.previous, int(n_words).bit_length())
        #: Every eighth position is kept, and each run's first, so that no walk leaves its run.
        sampled = (order % self.SAMPLE == 0) | (self.previous == 0)
        self.sample_number = np.where(sampled, np.cumsum(sampled) - 1, -1)
        self.positions = order[sampled]

    def _back(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.rank(symbol, at)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of words, the range of suffixes that start with it."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.previous), dtype=np.int64)
        found = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            low[found], high[found] = self._back(column[found], low[found]), self._back(column[found], high[found])
            found = found[low[found] < high[found]]
        high = np.maximum(low, high)
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences in the given ranges: the number of the range, and the position."""
        count = high - low
        which = np.repeat(np.arange(len(low)), count)
        at = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        steps = np.zeros(len(which), dtype=np.int64)
        walking = np.flatnonzero(self.sample_number[at] < 0)
        while len(walking):
            at[walking] = self._back(self.previous[at[walking]], at[walking])
            steps[walking] += 1
            walking = walking[self.sample_number[at[walking]] < 0]
        return which, self.positions[self.sample_number[at]] + steps
