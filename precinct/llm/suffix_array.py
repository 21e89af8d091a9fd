"""Suffix arrays by induced sorting, and common prefixes in text order.

Induced sorting needs an order only for the leftmost smaller suffixes (about a
third of all); two sweeps over the first letters then place every other suffix
behind or before its successor. Here a sweep moves all suffixes that are ready at
once, one letter after the other, so that it runs in NumPy.
"""

from __future__ import annotations

import numpy as np

from precinct.llm import textscan as ts
from precinct.llm.fm_index import suffix_order

_LETTERS = 258  # end of text, end of segment, 256 bytes


def _sweep(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, up: bool) -> np.ndarray:
    """Suffixes of one type, placed in their letter's bucket from the other type's order.

    ``seeds`` are suffixes in order. Going ``up``, larger suffixes are placed from
    the smaller ones; going down, the smaller ones from the larger.
    """
    size = np.bincount(text[smaller != up], minlength=_LETTERS)
    start = np.cumsum(size) - size
    fill = start.copy()  # both directions fill a bucket in the order of the sweep
    out = np.empty(int(size.sum()), np.int32)
    letter = text[seeds]
    bounds = np.searchsorted(letter, np.arange(_LETTERS + 1))

    def place(ready: np.ndarray) -> None:
        before = ready[ready > 0] - 1
        before = before[smaller[before] != up]
        if not len(before):
            return
        key = text[before]
        order = np.argsort(key, kind="stable")
        count = np.bincount(key, minlength=_LETTERS)
        key = key[order]
        out[(fill - np.cumsum(count) + count)[key] + np.arange(len(key))] = before[order]
        fill[:] += count

    for c in range(_LETTERS) if up else range(_LETTERS - 1, -1, -1):
        done = start[c]
        while done < fill[c]:
            ready, done = out[done:fill[c]], fill[c]
            place(ready)
        own = seeds[bounds[c]:bounds[c + 1]]
        if len(own):
            place(own if up else own[::-1])
    if up:
        return out
    return out[np.repeat(2 * start + size - 1, size) - np.arange(len(out))]  # buckets were filled from their end


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``text``, whose last symbol 0 occurs nowhere else."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int32)))
    following = np.minimum.accumulate(np.where(step, np.arange(n - 1), n)[::-1])[::-1]
    smaller = np.append(step[np.minimum(following, n - 2)] > 0, True) if n > 1 else np.ones(1, bool)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        larger = _sweep(text, smaller, seeds, True)
        rest = _sweep(text, smaller, larger, False)
        rest[0] = n - 1  # nothing precedes the end of the text, which is first
        return larger, rest

    if not len(leftmost):
        return np.arange(n)[::-1].astype(np.int32)
    # Order the substrings between leftmost smaller positions, name equal ones alike,
    # and order the string of names.
    found = induce(leftmost[np.argsort(text[leftmost], kind="stable")].astype(np.int32))[1]
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    ranked = found[is_leftmost[found]]
    stop = np.full(n, n, np.int64)
    stop[leftmost[:-1]] = leftmost[1:] + 1
    code = ts.Sums(text, ts.mix(np.arange(1, _LETTERS + 1, dtype=np.uint64))).of(ranked.astype(np.int64), stop[ranked])
    name = np.zeros(n, np.int64)
    name[ranked] = np.cumsum(np.concatenate([[0], code[1:] != code[:-1]]))
    larger, rest = induce(leftmost[suffix_order(name[leftmost], len(leftmost))].astype(np.int32))
    # Under each letter the larger suffixes come before the smaller ones.
    count = [np.bincount(text[~smaller], minlength=_LETTERS), np.bincount(text[smaller], minlength=_LETTERS)]
    out = np.empty(n, np.int32)
    out[np.arange(len(larger)) + np.repeat(np.cumsum(count[1]) - count[1], count[0])] = larger
    out[np.arange(len(rest)) + np.repeat(np.cumsum(count[0]), count[1])] = rest
    return out


def common_prefixes(data: np.ndarray, stop: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix just before its own in the order and their common length.

    Common prefixes end where a segment does (``stop``, the end of each position's
    segment). A prefix is one shorter than its left neighbour's wherever the letter
    before both suffixes is the same, so only the other positions are compared.
    """
    n = len(order)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    at = np.arange(n)
    limit = np.minimum(stop - at, stop[before] - before)
    limit[order[0]] = 0
    fresh = (at == 0) | (before == 0)
    fresh[1:] |= data[at[1:] - 1] != data[before[1:] - 1]
    fresh[1:] |= (stop[1:] != stop[:-1]) | (before[1:] != before[:-1] + 1)
    live = np.flatnonzero(fresh & (limit > 0))
    length = np.zeros(n, np.int64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((n,), "<u8", padded.data, strides=(1,))
    done = 0
    while len(live):
        differ = eight[live + done] ^ eight[before[live] + done]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3)
        length[live] += same
        done += 8
        live = live[(differ == 0) & (length[live] < limit[live])]
    length = np.minimum(length, limit)
    source = np.maximum.accumulate(np.where(fresh, at, 0))
    return before, np.maximum(np.minimum(length[source] - (at - source), limit), 0)
