"""Sort suffixes of a byte array by mergesort, comparing them through prefix hashes."""

from __future__ import annotations

import numpy as np

from newsdesk.llm.hashing import PrefixHashes

CROWDED = 16


class Suffixes:
    """Suffixes of ``data``, compared up to their first ``limit`` bytes.

    Two suffixes' common extension is found by binary search: it is at least
    n long exactly if the hashes of their first n bytes agree. So a comparison
    takes about log(limit) steps, whatever the texts, and many comparisons
    run as one array operation.
    """

    def __init__(self, data: np.ndarray, limit: int):
        self.data = np.concatenate([data, np.zeros(2 * limit, np.uint8)])
        self.hashes = PrefixHashes(self.data)
        self.limit = limit
        self.steps = [1 << i for i in range(limit.bit_length() - 1, -1, -1)]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes each pair of suffixes has in common, at most ``limit``."""
        length = np.zeros(len(a), np.int64)
        for step in self.steps:
            more = length + step
            same = (more <= self.limit) & (self.hashes.of(a + length, a + more) == self.hashes.of(b + length, b + more))
            length[same] = more[same]
        return length

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each suffix of ``a`` sorts before that of ``b``."""
        length = self.common(a, b)
        return (length < self.limit) & (self.data[a + length] < self.data[b + length])

    def sort(self, starts: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """An order that sorts each list of ``starts`` on its own; lists lie one after another.

        ``first`` and ``size`` give each element's list. Runs of doubling
        width are merged: an element's new place is its place in its own run
        plus the number of elements of the neighbouring run before it, found
        by binary search.
        """
        order = np.arange(len(starts))
        place = order - first
        width = 1
        while (open_lists := np.flatnonzero(size > width)).size:
            own, begin = order[open_lists], first[open_lists]
            run = place[open_lists] // width
            low = np.minimum((run ^ 1) * width, size[open_lists])
            start, high = low.copy(), np.minimum(low + width, size[open_lists])
            later = (run & 1).astype(bool)
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                mine, other = starts[own[active]], starts[order[begin[active] + middle]]
                # Of equal suffixes, those of the left run come first.
                passed = np.where(later[active], ~self.before(mine, other), self.before(other, mine))
                low[active] = np.where(passed, middle + 1, low[active])
                high[active] = np.where(passed, high[active], middle)
            target = begin + run // 2 * 2 * width + place[open_lists] % width + low - start
            order[target] = own
            width *= 2
        return order

    def repeated(self, starts: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Whether each suffix agrees with another one of its list in all ``limit`` bytes.

        ``lists`` numbers the list of each suffix and is sorted. In sorted
        order only neighbours need comparing; pairs that their hashes call
        equal are verified byte by byte. Lists of more than ``CROWDED``
        suffixes, mostly of near copies, would need long comparisons at each
        merge: they are ordered by the hashes of their first ``limit`` bytes,
        which also makes neighbours of equal ones.
        """
        _, at, count = np.unique(lists, return_index=True, return_counts=True)
        first, size = np.repeat(at, count), np.repeat(count, count)
        order = np.arange(len(starts))
        few, many = np.flatnonzero(size <= CROWDED), np.flatnonzero(size > CROWDED)
        if len(few):
            shift = first[few] - np.searchsorted(few, first[few])
            order[few] = few[self.sort(starts[few], first[few] - shift, size[few])]
        order[many] = many[np.lexsort((self.hashes.of(starts[many], starts[many] + self.limit), lists[many]))]
        a, b = starts[order[:-1]], starts[order[1:]]
        near = np.flatnonzero(lists[1:] == lists[:-1])
        near = near[self.common(a[near], b[near]) == self.limit]
        whole = np.lib.stride_tricks.sliding_window_view(self.data, self.limit)
        found = np.zeros(len(starts), bool)
        for i in range(0, len(near), 20_000):
            part = near[i:i + 20_000]
            part = part[(whole[a[part]] == whole[b[part]]).all(axis=1)]
            found[order[part]] = found[order[part + 1]] = True
        return found
