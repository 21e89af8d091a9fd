"""Benchmark decontamination by winnowing.

Every window of thirteen consecutive words keeps the minimum hash among its
five-word grams. Equal windows keep equal minima, so a text window whose minimum
is no fingerprint of the benchmark cannot occur in it; the few others are
extended to the whole window and compared. Every shared span of at least
thirteen words is therefore found. Items of fewer words are one window each.

Documents are read once and nothing but the hits leaves the scan. The benchmark's
windows travel to the tasks in blocks of bounded size, counted before they are
built. Each block has a Python process of its own in every task, and the texts pass
from one to the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm import textscan as ts

WINDOW, GRAM = 13, 5
# Benchmark text in one block, in bytes: its windows take about ten times that in a task.
BLOCK_TEXT = 8_000_000

_HITS = "doc_id long, n_words long, spans array<struct<begin:long,end:long>>, items array<string>"


def fingerprints(items: list[str], texts: list[bytes | None]) -> dict:
    """Window hashes by window length, the items of each, and the winnowed minima."""
    words = ts.find_words(texts, ts.PUNCTUATION, lower=True)
    sizes = np.diff(words.first)
    table = {}
    for n in sorted({min(int(s), WINDOW) for s in sizes if s}):
        at = np.flatnonzero(ts.whole_runs(words.first, n))
        item = np.searchsorted(words.first, at, side="right") - 1
        keep = sizes[item] >= WINDOW if n == WINDOW else sizes[item] == n
        at, item = at[keep], item[keep]
        code = ts.run_hashes(words.hash, n)[at]
        order = np.argsort(code, kind="stable")
        least = ts.sliding_minimum(ts.run_hashes(words.hash, GRAM), WINDOW - GRAM + 1)[at] if n == WINDOW else code
        table[n] = {"code": code[order], "item": item[order], "marks": _bitmap(least)}
    return {"items": items, "windows": table}


def _bitmap(code: np.ndarray, bits: int = 22) -> np.ndarray:
    marks = np.zeros(1 << bits, bool)
    marks[code >> np.uint64(64 - bits)] = True
    return marks


def _find(texts: list[bytes | None], index: dict) -> tuple[np.ndarray, list, list]:
    """Per text: number of words, merged spans of hit words, items found."""
    words = ts.find_words(texts, ts.PUNCTUATION, lower=True)
    begins, widths, found = [], [], []
    for n, known in index["windows"].items():
        code = ts.run_hashes(words.hash, GRAM if n == WINDOW else n)
        if n == WINDOW:
            code = ts.sliding_minimum(code, WINDOW - GRAM + 1)
        at = np.flatnonzero(known["marks"][code >> np.uint64(42)])
        if not len(at):
            continue
        owner = np.searchsorted(words.first, at, side="right") - 1
        at = at[at + n <= words.first[owner + 1]]
        whole = np.zeros(len(at), np.uint64)
        for j in range(n):
            whole = whole * np.uint64(ts._STEP) + words.hash[at + j]
        whole = ts.mix(whole)
        low = np.searchsorted(known["code"], whole)
        high = np.searchsorted(known["code"], whole, side="right")
        at, low, high = (x[high > low] for x in (at, low, high))
        begins.append(at)
        widths.append(np.full(len(at), n))
        owner = np.searchsorted(words.first, at, side="right") - 1
        pairs = np.unique(np.stack([owner, low, high], 1), axis=0) if len(at) else np.zeros((0, 3), int)
        found += [(o, i) for o, a, b in pairs.tolist() for i in np.unique(known["item"][a:b]).tolist()]
    spans: list = [[] for _ in texts]
    items: list = [set() for _ in texts]
    if begins:
        hit = ts.covered(np.concatenate(begins), np.concatenate(widths), int(words.first[-1]))
        for i in {o for o, _ in found}:
            own = np.concatenate([[False], hit[words.first[i]:words.first[i + 1]], [False]])
            edges = np.flatnonzero(own[1:] != own[:-1]).tolist()
            spans[i] = [{"begin": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
        for o, i in found:
            if index["items"][i] is not None:
                items[o].add(index["items"][i])
    return np.diff(words.first), spans, [sorted(x) for x in items]


def _scan(docs: DataFrame, index: dict, last: bool) -> DataFrame:
    """Add what one block of the benchmark hits; the text stays for the next block."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kinds = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())

    def scan(batches):
        for batch in batches:
            texts = ts.bytes_column(batch, "text")
            for a, b in ts.blocks(texts):
                n, *found = _find(texts[a:b], shared.value)
                if batch.num_columns > 2:  # hits of earlier blocks
                    found = [[x + y for x, y in zip(batch.column(name).slice(a, b - a).to_pylist(), own)]
                             for name, own in zip(("spans", "items"), found)]
                kept = [] if last else [batch.column("text").slice(a, b - a)]
                yield pa.record_batch([batch.column("doc_id").slice(a, b - a), pa.array(n, pa.int64()), *map(pa.array, found, kinds), *kept],
                                      names=["doc_id", "n_words", "spans", "items", "text"][:4 + len(kept)])

    return docs.mapInArrow(scan, _HITS if last else _HITS + ", text string")


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_text: int = BLOCK_TEXT) -> DataFrame:
    """Benchmark passages in every document.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)``; other columns
    are ignored. Returns per document ``doc_id``, ``n_words``, ``n_hit`` (words
    inside a benchmark window), ``spans`` (word ranges hit, from 0) and ``items``
    (ids found, sorted as text). Null and empty texts have no words and no hits;
    items without words match nothing; an item without id counts towards hits but
    is not listed; repeated rows and rows without ``doc_id`` stay as they are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // block_text) or 1
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).collect()
        docs = _scan(docs, fingerprints([r.item for r in rows], [r.text.encode() for r in rows]), k == parts - 1)
    n_hit = F.expr("""aggregate(array_sort(spans), named_struct('n', 0L, 'upto', 0L),
        (a, s) -> named_struct('n', a.n + greatest(0L, s.end - greatest(a.upto, s.begin)),
                               'upto', greatest(a.upto, s.end)), a -> a.n)""")
    return docs.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans",
                       F.array_sort(F.array_distinct("items")).alias("items"))


def is_contaminated():
    """A document counts as contaminated when a twentieth of its words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, with a digest of the items found in each."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    found = find_contamination(read("documents"), read("benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
