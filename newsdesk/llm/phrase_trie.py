"""A double-array trie of phrases that follows all places of a text at once."""

from __future__ import annotations

import numpy as np

BLOCK, CROWDED, TRIES = 256, 16, 40


class PhraseTrie:
    """Phrases of ``length`` words each, given as a matrix of 64-bit word hashes.

    A word is its number in the sorted alphabet, written as bytes, so a step
    of one word is a few steps of one byte. State ``s`` goes on byte ``b`` to
    ``base[s] + b`` if that place's ``check`` is ``s``. The last state of a
    phrase has no steps and keeps the phrase's row number as its base.
    """

    def __init__(self, phrases: np.ndarray, seed: int = 11):
        self.size, self.length = phrases.shape
        self.alphabet, codes = np.unique(phrases, return_inverse=True)
        self.width = max(1, (max(len(self.alphabet) - 1, 1).bit_length() + 7) // 8)
        codes = codes.reshape(phrases.shape)
        steps = np.stack([codes[:, i] >> 8 * j & 255 for i in range(self.length) for j in reversed(range(self.width))], 1)
        order = np.lexsort(steps.T[::-1])
        steps = steps[order]
        self._random = np.random.default_rng(seed)
        self.base, self.check = np.zeros(BLOCK, np.int32), np.full(BLOCK, -1, np.int32)
        self.check[0] = 0
        state = np.zeros(self.size, np.int64)
        for symbols in steps.T:
            new = np.ones(self.size, bool)
            new[1:] = (state[1:] != state[:-1]) | (symbols[1:] != symbols[:-1])
            children = np.flatnonzero(new)
            state = self._add(state[children], symbols[children])[np.cumsum(new) - 1]
        self.base[state] = order

    def _grow(self, slots: int) -> int:
        """Add free places; returns the first of them."""
        end = len(self.base)
        self.base = np.concatenate([self.base, np.zeros(slots, np.int32)])
        self.check = np.concatenate([self.check, np.full(slots, -1, np.int32)])
        return end

    def _add(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Give each parent a base at which all its children's places are free; returns the places."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(first, len(parents)))
        owner = np.repeat(np.arange(len(first)), sizes)
        base = np.zeros(len(first), np.int64)
        start = self._grow(4 * int(sizes[sizes <= CROWDED].sum()) + BLOCK)
        room = len(self.base) - BLOCK - start + 1
        waiting = sizes <= CROWDED
        for _ in range(TRIES):  # small families share a region: try places at random, and keep those without a clash
            if not waiting.any():
                break
            base[waiting] = start + self._random.integers(0, room, int(waiting.sum()))
            rows = np.flatnonzero(waiting[owner])
            slots = base[owner[rows]] + symbols[rows]
            claims = np.full(len(self.base), -1, np.int64)
            claims[slots] = owner[rows]
            clash = np.zeros(len(first), bool)
            clash[owner[rows][(claims[slots] != owner[rows]) | (self.check[slots] >= 0)]] = True
            settled = ~clash[owner[rows]]
            self.check[slots[settled]] = parents[rows[settled]]
            waiting &= clash
        alone = waiting | (sizes > CROWDED)
        base[alone] = self._grow(BLOCK * int(alone.sum())) + BLOCK * np.arange(int(alone.sum()))
        slots = base[owner] + symbols
        self.check[slots] = parents
        self.base[parents[first]] = base
        return slots

    def find(self, words: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases start in ``words``, and their row numbers. A phrase stays within one of ``pieces``."""
        if not self.size or len(words) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        codes = np.minimum(np.searchsorted(self.alphabet, words), len(self.alphabet) - 1)
        known = self.alphabet[codes] == words
        places = np.arange(len(words) - self.length + 1)
        places = places[known[places] & (pieces[places] == pieces[places + self.length - 1])]
        state = np.zeros(len(places), np.int64)
        for i in range(self.length):
            alive = known[places + i]
            places, state = places[alive], state[alive]
            for j in reversed(range(self.width)):
                after = self.base[state] + (codes[places + i] >> 8 * j & 255)
                alive = self.check[after] == state
                places, state = places[alive], after[alive]
        return places, self.base[state].astype(np.int64)
