"""Vectorised scanning of whole texts inside Spark tasks.

The helpers turn a block of texts into one byte array and find words, 64-bit
word hashes and hashes of word runs with a fixed number of NumPy passes, so the
cost per byte does not depend on how long or how many the texts are. Blocks
are cut by bytes, not rows: a few very long texts do not raise memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Bytes of text scanned at once; arrays of eight bytes per character stay small.
BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15  # odd multiplier of the polynomial word hash
_STEP = 0xD6E8FEB86659FD93  # odd multiplier that orders the words of a run

# Words are separated by space and the ASCII controls tab to carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[32, *range(9, 14)]] = True

# Letters, digits and every byte outside ASCII belong to a word, all else separates.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a block: byte range and hash of each, and where each text's words begin."""

    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one entry per text plus the total


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_symbols = mix(np.arange(1, 257, dtype=np.uint64))


def blocks(texts: list[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``limit`` bytes; a longer text is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def join_texts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """One byte array of all texts, each followed by a newline, and where each begins."""
    data = np.frombuffer(b"\n".join([*(t or b"" for t in texts), b""]), np.uint8)
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    return data, np.concatenate([[0], np.cumsum(sizes)])


class Sums:
    """Hashes of any byte ranges of one block in constant time each, from running sums."""

    def __init__(self, data: np.ndarray, table: np.ndarray = _symbols):
        up = _powers(_BASE, max(len(data), 1))[:len(data)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[data] * up)])
        self._down = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[begin]) * self._down[begin] + (end - begin).astype(np.uint64))

    def grams(self, n: int) -> np.ndarray:
        """Hash of each ``n`` consecutive bytes."""
        return mix((self._sums[n:] - self._sums[:-n]) * self._down[:len(self._sums) - n]) if len(self._sums) > n else self._sums[:0]


def find_words(texts: list[bytes | None], separators: np.ndarray, lower: bool) -> Words:
    """Words of each text: maximal runs of bytes that are no separators. Null texts have none."""
    data, starts = join_texts(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = np.concatenate([[False], ~separators[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    code = Sums(data, _symbols[_LOWER] if lower else _symbols).of(begin, end)
    return Words(begin, end, code, np.searchsorted(begin, starts))


def run_hashes(code: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, by its first word."""
    count = max(len(code) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out = out * np.uint64(_STEP) + code[j:j + count]
    return mix(out)


def whole_runs(first: np.ndarray, n: int) -> np.ndarray:
    """Whether each run of ``n`` words lies within one text, for runs as in ``run_hashes``."""
    count = max(int(first[-1]) - n + 1, 0)
    return np.repeat(first[1:], np.diff(first))[:count] >= np.arange(n, count + n)


def sliding_minimum(x: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each ``n`` consecutive values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        x = np.minimum(x[:-step], x[step:]) if len(x) > step else x[:0]
        width += step
    return x


def leftmost_minimum(x: np.ndarray, n: int) -> np.ndarray:
    """Position of the first minimum among each ``n`` consecutive hashes, judged by their upper half."""
    low = np.uint64(0xFFFFFFFF)
    return (sliding_minimum((x & ~low) | np.arange(len(x), dtype=np.uint64), n) & low).astype(np.int64)


def covered(begin: np.ndarray, n: np.ndarray | int, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of the ranges ``begin``, ``begin + n``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, begin, 1)
    np.subtract.at(steps, np.minimum(begin + n, size), 1)
    return np.cumsum(steps[:-1]) > 0


def process_cache() -> dict:
    """Values that later tasks of the same Python worker may use again."""
    return vars(sys).setdefault("_text_operator_cache", {})


def bytes_column(batch, name: str) -> list[bytes | None]:
    """A string column of an Arrow batch as UTF-8 bytes."""
    import pyarrow as pa

    return batch.column(batch.schema.get_field_index(name)).cast(pa.large_binary()).to_pylist()
