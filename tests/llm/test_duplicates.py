"""Repeated passages, repeated bytes, near-duplicates and benchmark hits against plain versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from precinct.llm.byte_dedup import remove_repeated_bytes
from precinct.llm.components import connected_components
from precinct.llm.decontamination import find_contamination
from precinct.llm.fm_index import FmIndex
from precinct.llm.near_duplicates import near_duplicates
from precinct.llm.passage_dedup import remove_repeated_passages
from precinct.llm.suffix_array import suffix_array

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _bytes(texts):
    return [(t or "").encode() for t in texts]


def test_passages_of_earlier_documents_are_removed(docs, no_docs, texts):
    first, want = {}, {}
    for i, text in enumerate(_bytes(texts)):
        words = WORD.findall(text)
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone[k:k + 13] = [True] * 13
        want[i] = len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    assert got == want
    assert remove_repeated_passages(no_docs).count() == 0


def test_bytes_that_start_elsewhere_are_removed(docs, no_docs, texts):
    raw = _bytes(texts)
    count = Counter(t[k:k + 200] for t in raw for k in range(len(t) - 199))
    want = {}
    for i, text in enumerate(raw):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 199):
            if count[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int((gone[:-1] & ~gone[1:]).sum())
        want[i] = len(text), int(gone.sum()), runs, bytes(b for b, g in zip(text, gone) if not g)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    assert got == want
    assert remove_repeated_bytes(no_docs).count() == 0


def test_near_duplicate_groups_hold_every_link(docs, no_docs, texts):
    sets = []
    for text in _bytes(texts):
        words = WORD.findall(text.lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(no_docs).count() == 0


def test_benchmark_windows_are_found_in_blocks_of_any_size(spark, docs, no_docs, texts):
    items = [(1, " ".join(texts[41].split()[5:40])), (2, texts[2].upper()), (3, "one two, THREE"), (4, None), (5, "..."),
             (None, texts[7]), (6, "one two, THREE"), (10, "123")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = PLAIN_WORD.findall((text or "").encode().lower())
        n = min(len(words), 13)
        for k in range(len(words) - n + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add(item)
    want = {}
    for i, text in enumerate(_bytes(texts)):
        words = PLAIN_WORD.findall(text.lower())
        hit, found = set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if items_here := windows.get(tuple(words[k:k + n])):
                    hit |= set(range(k, k + n))
                    found |= items_here
        want[i] = len(words), len(hit), sorted(str(x) for x in found if x is not None)
    for block in (8_000_000, 300):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, benchmark, block).collect()}
        assert got == want
    assert find_contamination(no_docs, benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_every_row_is_searched_once_whatever_its_id(spark, texts):
    item = " ".join(texts[41].split()[5:40])
    benchmark = spark.createDataFrame([(1, item), (2, texts[2]), (3, texts[4])], "item_id long, text string")
    rows = spark.createDataFrame([(1, item), (1, item), (1, "other"), (None, item), (None, None)], "doc_id long, text string")
    want = sorted([("1", 35, ["1"])] * 2 + [("1", 0, []), ("None", 35, ["1"]), ("None", 0, [])])
    for block in (8_000_000, 100):
        assert sorted((str(r.doc_id), r.n_hit, r["items"]) for r in find_contamination(rows, benchmark, block).collect()) == want


def test_components_of_long_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(60, 60), (70, 71), (71, 70), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(51)} | {70: 70, 71: 70}


def test_indexes_against_plain_sorting():
    draw = np.random.default_rng(2)
    for size in (1, 2, 30, 400):
        text = np.append(draw.integers(2, 5, size), 0).astype(np.uint16)
        plain = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == plain
        index = FmIndex(text.astype(np.int64), 4)
        pattern = text[:min(3, size)].astype(np.int64)
        low, high = np.array([0]), np.array([len(text)])
        for symbol in pattern[::-1]:
            low, high = index.extend(np.array([symbol]), low, high)
        count = sum(text[i:i + len(pattern)].tolist() == pattern.tolist() for i in range(len(text)))
        assert high[0] - low[0] == count
