"""A compressed full-text index of word sequences.

The index keeps the Burrows-Wheeler transform of a text as a wavelet tree of
packed bits with one running count for every 64 of them. Backward search narrows
the range of suffixes that begin with a pattern, one word at a time from the
pattern's end, for any number of patterns at once.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate([bits, np.zeros(128 - len(bits) % 64, bool)]), bitorder="little")
        self._word = packed.view(np.uint64)
        ones = np.cumsum(np.bitwise_count(self._word), dtype=np.int64)
        self._before = np.concatenate([[0], ones[:-1]]).astype(np.int32)
        self.zeros = len(bits) - int(ones[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        part = self._word[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self._before[word] + np.bitwise_count(part)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of their first ``depth`` symbols or more.

    The compared length doubles each round, and only suffixes that are still tied
    are sorted again. A suffix's rank is the number of suffixes in lower groups.
    """
    n, width = len(text), 1
    rank = np.zeros(n + 1, np.int64)  # the last entry stands for all places beyond the end
    tied, key = np.arange(n), text.astype(np.int64)
    while True:
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.flatnonzero(new)
        old = rank[tied]
        base = np.arange(len(tied)) - np.searchsorted(old, old) if width > 1 else np.arange(n)
        size = np.diff(np.concatenate([group, [len(tied)]]))
        rank[tied] = np.repeat((old + base + (width == 1))[group], size)
        tied = tied[np.repeat(size > 1, size)]
        if width >= depth or not len(tied):
            return np.argsort(rank[:-1])
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + width, n)]
        width *= 2


class FmIndex:
    """Index over symbols ``0 .. top``; ``depth`` is the longest pattern that will be searched."""

    def __init__(self, text: np.ndarray, depth: int):
        self.suffixes = suffix_order(text, depth)
        last = text[self.suffixes - 1]
        top = int(text.max())
        self._start = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self._levels = []
        for bit in range(max(top.bit_length(), 1) - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self._levels.append((bit, _Bits(ones)))
            last = np.concatenate([last[~ones], last[ones]])

    def _rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each symbol in the transform before ``low`` and before ``high``."""
        base = np.zeros(len(symbol), np.int64)
        for bit, level in self._levels:
            one = (symbol >> bit & 1).astype(bool)
            a, b, c = level.ones(base), level.ones(low), level.ones(high)
            base = np.where(one, level.zeros + a, base - a)
            low = np.where(one, level.zeros + b, low - b)
            high = np.where(one, level.zeros + c, high - c)
        return low - base, high - base

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: put ``symbol`` before each pattern."""
        a, b = self._rank(symbol, low, high)
        return self._start[symbol] + a, self._start[symbol] + b
