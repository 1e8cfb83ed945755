"""Exact Jaccard links inside a region of similar sets, by pivots and the triangle inequality."""

from __future__ import annotations

import numpy as np

#: Sets that are compared one by one; a larger region is divided around pivots first.
LEAF = 64
PIVOTS = 8


class Region:
    """Sets of shingle hashes, joined until every pair within the distance is connected.

    Jaccard distance is a metric. Around each pivot lies the region of the sets that are
    nearest to it. A set within ``radius`` of one of them is at most twice ``radius`` further
    from that pivot than from its own; all such sets are in the region as well. So every pair
    within ``radius`` is together in some region, and regions are divided again in the same way.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.radius = percent, 1 - percent / 100 + 1e-9
        self.size = np.array([len(s) for s in sets])
        self.start = np.cumsum(self.size) - self.size
        values, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(values), dtype=np.int64)
        self.label = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many shingles ``one`` has in common with each of ``others``."""
        own = self.flat[self.start[one] : self.start[one] + self.size[one]]
        self.mark[own] = 1
        size = self.size[others]
        ends = np.cumsum(size)
        places = np.arange(ends[-1]) + np.repeat(self.start[others] - ends + size, size)
        count = np.add.reduceat(self.mark[self.flat[places]], ends - size)
        self.mark[own] = 0
        return count

    def link(self, one: int, others: np.ndarray) -> np.ndarray:
        """Connect ``one`` to all of ``others`` within the distance; returns the distances."""
        both = self.shared(one, others)
        union = self.size[one] + self.size[others] - both
        for other in others[100 * both >= self.percent * union]:
            if self.label[other] != self.label[one]:
                self.links.append((one, int(other)))
                self.label[self.label == self.label[other]] = self.label[one]
        return 1 - both / union

    def families(self) -> list[np.ndarray]:
        """The sets that may be linked at all, together.

        With each set's shingles in order from rare to common, two linked sets share one of their
        first, as many as a linked set may lack and one more. So a passage that many sets hold
        brings only those together that hold little else.
        """
        owner = np.repeat(np.arange(len(self.size)), self.size)
        order = np.lexsort((self.flat, np.bincount(self.flat)[self.flat], owner))
        lacking = self.size - -(-self.percent * self.size // 100)
        first = order[np.arange(len(order)) - self.start[owner] <= lacking[owner]]
        first = first[np.argsort(self.flat[first], kind="stable")]
        opens = np.concatenate([[True], np.diff(self.flat[first]) != 0])
        pivot = owner[first][opens][np.cumsum(opens) - 1]
        root = list(range(len(self.size)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for a, b in np.unique(np.stack([pivot, owner[first]], axis=1)[pivot != owner[first]], axis=0).tolist():
            root[top(b)] = top(a)
        tops = np.array([top(i) for i in root])
        order = np.argsort(tops, kind="stable")
        return [f for f in np.split(order, np.flatnonzero(np.diff(tops[order])) + 1) if len(f) > 1]

    def join(self, members: np.ndarray) -> None:
        if len(members) > LEAF and (self.label[members] != self.label[members[0]]).any():
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            distance = np.stack([self.link(p, members) for p in pivots])
            nearest, own = distance.argmin(axis=0), distance.min(axis=0)
            parts = []
            for k in range(PIVOTS):
                if (nearest == k).any():
                    reach = np.minimum(own + 2 * self.radius, own[nearest == k].max() + self.radius)
                    parts.append(members[distance[k] <= reach])
            # Where the windows hold nearly everything, dividing gains nothing.
            if sum(len(p) for p in parts) < 2 * len(members) and max(map(len, parts)) < 0.8 * len(members):
                for part in parts:
                    self.join(part)
                return
        for k, one in enumerate(members[:-1]):
            later = members[k + 1 :]
            later = later[self.label[later] != self.label[one]]
            if len(later):
                self.link(one, later)
