"""Hashes of words, word shingles and substrings, computed for many texts at once.

Texts are laid end to end in one byte array. Each byte has a fixed random
64-bit value, and ``prefix[i]`` is the sum of the first ``i`` values times
powers of an odd base, modulo 2**64. The difference of two prefix sums,
divided by the power at its start, is then a hash of the bytes between them,
whatever their length, so no Python loop runs over words or bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 500_000
BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The six white-space bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
UPPER = np.arange(256, dtype=np.uint8)
UPPER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """``base**0 .. base**(size - 1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        with np.errstate(over="ignore"):
            steps = np.full(max(size, CHUNK_BYTES + 1), np.uint64(base))
            steps[0] = 1
            known = _powers[base] = np.multiply.accumulate(steps)
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PrefixHashes:
    """Hashes of any substrings of ``data``, from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.prefix[1:])
        self.unscale = powers(pow(BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``data[start:end]`` for each pair; equal bytes give equal hashes."""
        return (self.prefix[ends] - self.prefix[starts]) * self.unscale[starts]


def chunks(texts: Iterable[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``size`` bytes together, each with the index of its first text.

    A text longer than ``size`` is a run of its own; none is cut.
    """
    first, held, run = 0, 0, []
    for i, text in enumerate(texts):
        if run and held + len(text) > size:
            yield first, run
            first, held, run = i, 0, []
        run.append(text)
        held += len(text)
    if run:
        yield first, run


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A-Z count as a-z. A text with fewer words has its whole sequence as one
    shingle; a text without words has none.
    """
    data = UPPER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    space = SPACES[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    word = mix(PrefixHashes(data).of(starts, ends))
    joined = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for i in range(words):
        joined += mix(word[i:i + len(joined)] + np.uint64(i + 1))
    joined = mix(joined)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= words:
            out.append(np.unique(joined[first:last - words + 1]))
        elif last > first:
            few = mix(word[first:last] + np.arange(101, 101 + last - first, dtype=np.uint64))
            out.append(mix(few.sum(keepdims=True) + np.uint64(last - first)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
