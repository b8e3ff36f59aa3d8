"""Sorting suffixes by their first bytes with hash comparisons."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.hashing import SpanHashes


class SuffixOrder:
    """Compares suffixes of ``data`` by their first ``depth`` bytes.

    A binary search over prefix hashes finds how far two suffixes agree, so a
    comparison takes a logarithmic number of steps.  Every suffix must have
    ``depth`` bytes.
    """

    def __init__(self, data: np.ndarray, depth: int):
        self.data, self.depth = data, depth
        self.spans = SpanHashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the first ``depth`` bytes of suffixes ``a`` and ``b`` agree."""
        agreed = np.zeros(len(a), np.int64)
        step = 1 << (self.depth.bit_length() - 1)
        while step:
            there = np.flatnonzero(agreed + step <= self.depth)
            x, y = a[there] + agreed[there], b[there] + agreed[there]
            same = self.spans.of(x, x + step) == self.spans.of(y, y + step)
            agreed[there[same]] += step
            step >>= 1
        return agreed

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``; equal ones don't."""
        agreed = self.common(a, b)
        last = self.depth - 1
        x, y = a + np.minimum(agreed, last), b + np.minimum(agreed, last)
        return (agreed < self.depth) & (self.data[x] < self.data[y])

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """An order of ``starts`` by group and then suffix, by merging in all groups at once.

        Suffixes are first dealt out by their first eight bytes, which leaves
        merging to those that agree so far.  Equal suffixes keep their order.
        """
        head = np.zeros(len(starts), np.uint64)
        for i in range(min(8, self.depth)):
            head = (head << np.uint64(8)) | self.data[starts + i]
        order = np.lexsort((head, group))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (group[order[1:]] != group[order[:-1]]) | (head[order[1:]] != head[order[:-1]])
        first = np.flatnonzero(fresh)
        size = np.diff(np.append(first, len(order)))
        base, size = np.repeat(first, size), np.repeat(size, size)
        width = 1
        while True:
            mine = np.flatnonzero(size > width)
            if not len(mine):
                return order
            place = mine - base[mine]
            run = place // width
            other = (run ^ 1) * width  # the run to merge with, which may be short or missing
            low = np.zeros(len(mine), np.int64)
            high = np.clip(size[mine] - other, 0, width)
            length = high.copy()
            after = run % 2 == 1  # of equal suffixes, those of the left run come first
            while (todo := np.flatnonzero(low < high)).size:
                middle = (low[todo] + high[todo]) // 2
                theirs = starts[order[base[mine[todo]] + other[todo] + middle]]
                own = starts[order[mine[todo]]]
                right = after[todo]
                before = np.empty(len(todo), bool)
                before[~right] = self.less(theirs[~right], own[~right])
                before[right] = ~self.less(own[right], theirs[right])
                low[todo[before]] = middle[before] + 1
                high[todo[~before]] = middle[~before]
            assert (low <= length).all()
            merged = order.copy()
            merged[base[mine] + run // 2 * 2 * width + place % width + low] = order[mine]
            order = merged
            width *= 2
