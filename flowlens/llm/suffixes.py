"""Sort suffixes by comparing hashes.

Prefix hashes tell in one step whether two stretches are equal, so the first
difference of two suffixes is found by binary search. A merge sort needs no
other comparison. Whole runs are merged at once, with one array operation per
step of the search.
"""

from __future__ import annotations

import numpy as np

from flowlens.llm.words import BYTE_CODES, _powers


class Suffixes:
    """Suffixes of a byte array, compared on their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self.data = np.concatenate([data, np.zeros(depth + 1, np.uint8)])
        self.depth = depth
        power, self.inverse = _powers(1 << max(18, len(self.data).bit_length()), 11)
        self.total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[self.data] * power[: len(self.data)], out=self.total[1:])

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        """The hash of each suffix's first ``depth`` bytes."""
        return (self.total[starts + self.depth] - self.total[starts]) * self.inverse[starts]

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the hashes of ``length`` bytes from ``a`` and ``b`` agree."""
        first = (self.total[a + length] - self.total[a]) * self.inverse[a]
        return first == (self.total[b + length] - self.total[b]) * self.inverse[b]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many first bytes two suffixes share, ``depth`` at most."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.depth)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.same(a, b, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; ``ties`` decides for equal ones."""
        common = self.common(a, b)
        return np.where(common == self.depth, ties, self.data[a + common] < self.data[b + common])

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The order of the suffixes within their groups, which lie together."""
        n = len(starts)
        order, at = np.arange(n), np.arange(n)
        first = np.searchsorted(group, group, "left")
        end = np.searchsorted(group, group, "right")
        width, largest = 1, int((end - first).max(initial=0))
        while width < largest:
            run = (at - first) // width
            other = np.minimum(first + (run ^ 1) * width, end)
            low, high = np.zeros(n, np.int64), np.minimum(other + width, end) - other
            own = starts[order]
            while (searched := np.flatnonzero(low < high)).size:
                middle = (low[searched] + high[searched]) // 2
                rival = starts[order[other[searched] + middle]]
                smaller = self.before(rival, own[searched], run[searched] % 2 == 1)
                low[searched[smaller]] = middle[smaller] + 1
                high[searched[~smaller]] = middle[~smaller]
            merged = np.empty(n, np.int64)
            merged[first + run // 2 * 2 * width + (at - first) % width + low] = order
            order = merged
            width *= 2
        return order

    def classes(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """A number per suffix that suffixes of a group share if their bytes agree."""
        order = self.sort(starts, group)
        ordered = starts[order]
        equal = (group[1:] == group[:-1]) & self.same(ordered[1:], ordered[:-1], np.int64(self.depth))
        # Equal hashes are checked against the bytes.
        for low in range(0, len(equal), 1 << 16):
            pairs = np.flatnonzero(equal[low : low + (1 << 16)]) + low
            span = np.arange(self.depth)
            differ = self.data[ordered[pairs, None] + span] != self.data[ordered[pairs + 1, None] + span]
            equal[pairs[differ.any(axis=1)]] = False
        found = np.empty(len(starts), np.int64)
        found[order] = np.concatenate([[0], np.cumsum(~equal)])[: len(starts)]
        return found
