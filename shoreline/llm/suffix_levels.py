"""A logarithmic family of sorted suffix entries that grows batch by batch."""

from __future__ import annotations

import numpy as np

#: What is known of an entry: its whole region also stands elsewhere; another region shares
#: its anchor; an equal region came before it.
TWIN, OTHER, LATER = 1, 2, 4

_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(0xFFFFFFFF00000000)


class SuffixLevels:
    """Suffix entries in levels of about doubling size, each in order of its keys.

    A key begins with the fingerprint of a suffix's anchor (its high half) and goes on with
    that of its region. A new batch is sorted and scanned against itself and every level for
    equal keys, which marks the entries on both sides. Then, while a level is not larger than
    the batch, the two merge. An entry so takes part in a logarithmic number of merges.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    @staticmethod
    def _scan(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
        """What the entries in ``others`` tell of each of ``keys``; both are in order."""
        first, last = np.searchsorted(others, keys), np.searchsorted(others, keys, side="right")
        near = np.searchsorted(others, keys | _LOW, side="right") - np.searchsorted(others, keys & _HIGH)
        return np.where(last > first, TWIN, 0) | np.where(near > last - first, OTHER, 0)

    def add(self, keys: np.ndarray, entries: np.ndarray, marks: np.ndarray) -> None:
        """Take in a batch: its keys, the rows they stand for (one in each row of ``entries``), and what is known of them."""
        order = np.argsort(keys, kind="stable")
        keys, entries, marks = keys[order], entries[order], marks[order]
        repeat = np.concatenate([[False], keys[1:] == keys[:-1]])
        itself = self._scan(keys, keys) & OTHER
        marks = marks | itself | np.where(repeat, TWIN | LATER, 0) | np.where(np.append(repeat[1:], False), TWIN, 0)
        for known, _, told in self.levels:
            found = self._scan(keys, known)
            marks |= found | np.where(found & TWIN, LATER, 0)
            told |= self._scan(known, keys)
        while self.levels and len(self.levels[-1][0]) <= len(keys):
            known, rows, told = self.levels.pop()
            at = np.searchsorted(known, keys, side="right") + np.arange(len(keys))
            old = np.ones(len(known) + len(keys), dtype=bool)
            old[at] = False
            keys, entries, marks = (self._merge(a, b, at, old) for a, b in ((known, keys), (rows, entries), (told, marks)))
        self.levels.append((keys, entries, marks))

    @staticmethod
    def _merge(old: np.ndarray, new: np.ndarray, at: np.ndarray, is_old: np.ndarray) -> np.ndarray:
        out = np.empty((len(is_old), *old.shape[1:]), dtype=old.dtype)
        out[at], out[is_old] = new, old
        return out
