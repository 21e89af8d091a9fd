"""Finding repeated windows across all documents through anchors.

A window is a fixed number of consecutive units (words or bytes). Each window
chooses an anchor: the smallest hash among its short grams. Equal windows choose
equal anchors, so a window whose anchor occurs once in the whole corpus is
unique, and windows with a common anchor can be compared apart from all others.
Neighbouring windows mostly share their anchor and travel together as a segment.

The steps are joins and shuffles on anchors and document ids; a task holds the
segments of a bounded number of bytes, or of one anchor. Equal segments of a
block are merged before the shuffle, so a passage that a third of all documents
share arrives as one segment with a list of its places.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct.llm import textscan as ts

# Segment bytes compared at once in a task.
SHARD_BYTES = 2_000_000


class Segments(NamedTuple):
    """Runs of windows with a common anchor in a block of texts; ranges count units."""

    anchor: np.ndarray
    text: np.ndarray  # row of the text
    begin: np.ndarray  # first unit within the text
    low: np.ndarray  # first and last unit within the block
    high: np.ndarray
    units: bytes  # the block's units and the bytes of each
    width: int


def cut(grams: np.ndarray, first: np.ndarray, stop: np.ndarray, size: int, gram: int, units: bytes,
        width: int) -> Segments:
    """Segments for windows of ``size`` units, in a block whose texts cover the units ``first`` to ``stop``."""
    at = ts.leftmost_minimum(grams, size - gram + 1)
    limit = np.repeat(stop, np.diff(first))[:len(at)]
    window = np.flatnonzero(np.arange(size, size + len(limit)) <= limit)
    anchor = at[window]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)])) \
        if len(window) else window
    low = window[new]
    high = window[np.concatenate([new[1:] - 1, [len(window) - 1]])] + size if len(new) else low
    text = np.searchsorted(first, low, side="right") - 1
    return Segments(grams[anchor[new]].view(np.int64), text, low - first[text], low, high, units, width)


def _anchors(split: Callable):
    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), ts.bytes_column(batch, "text")
            for a, b in ts.blocks(texts):
                found = split(texts[a:b])
                # One row for each text with the anchor and, if it comes again there, a second.
                order = np.lexsort((found.text, found.anchor))
                anchor, text = found.anchor[order], found.text[order]
                same = np.concatenate([[False], (anchor[1:] == anchor[:-1]) & (text[1:] == text[:-1])])
                third = np.concatenate([[False], same[1:] & same[:-1]])
                yield pa.record_batch([pa.array(anchor[~third]), pa.array(ids[a:b][text[~third]])], names=["anchor", "doc_id"])

    return run


def _segments(split: Callable):
    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), ts.bytes_column(batch, "text")
            marks = batch.column(2)
            for a, b in ts.blocks(texts):
                found = split(texts[a:b])
                wanted = np.unique(marks.slice(a, b - a).flatten().to_numpy())
                keep = np.flatnonzero(np.isin(found.anchor, wanted))
                w, units = found.width, found.units
                places: dict = {}
                for anchor, text, begin, low, high in zip(*(x[keep].tolist() for x in found[:5])):
                    places.setdefault((anchor, units[w * low:w * high]), []).append((text, begin))
                if not places:
                    continue
                sizes = np.fromiter(map(len, places.values()), np.int64, len(places))
                flat = np.array([p for x in places.values() for p in x], np.int64)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield pa.record_batch([pa.array([k[0] for k in places], pa.int64()),
                                       pa.array([k[1] for k in places], pa.binary()),
                                       pa.ListArray.from_arrays(offsets, pa.array(ids[a:b][flat[:, 0]], pa.int64())),
                                       pa.ListArray.from_arrays(offsets, pa.array(flat[:, 1], pa.int64()))],
                                      names=["anchor", "units", "docs", "begins"])

    return run


def _compare(resolve: Callable):
    """Hands whole anchors to ``resolve``, many at once up to the shard size."""

    def run(batches):
        held, size = [], 0
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            held.append(batch)
            size += batch.nbytes
            if size < SHARD_BYTES or anchor[0] == anchor[-1]:
                continue
            last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            held[-1] = batch.slice(0, last)
            yield from _resolve(held, resolve)
            held, size = [batch.slice(last)], 0
        if held:
            yield from _resolve(held, resolve)

    return run


def _resolve(held: list, resolve: Callable):
    table = pa.Table.from_batches(held).combine_chunks()
    if not len(table):
        return
    units: dict = {}
    kind = np.fromiter((units.setdefault(u, len(units)) for u in table["units"].to_pylist()), np.int64, len(table))
    docs = table["docs"].combine_chunks()
    kind = np.repeat(kind, docs.value_lengths().to_numpy())
    doc = docs.flatten().to_numpy()
    begin = table["begins"].combine_chunks().flatten().to_numpy()
    owner, low, high = resolve(list(units), kind, doc)
    if len(owner):
        yield pa.record_batch([pa.array(doc[owner]), pa.array(begin[owner] + low), pa.array(begin[owner] + high)],
                              names=["doc_id", "begin", "end"])


def runs_of(flag: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run of set flags with one owner."""
    at = np.flatnonzero(flag)
    if not len(at):
        return at, at
    new = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])])
    begin = np.flatnonzero(new)
    return at[begin], np.diff(np.concatenate([begin, [len(at)]]))


def repeated_spans(texts: DataFrame, split: Callable, resolve: Callable) -> DataFrame:
    """``texts(doc_id, text)`` with ``spans``, the unit ranges that repeated windows cover (null: none).

    ``split`` cuts a list of texts into segments. ``resolve(units, kind, doc)``
    gets distinct segments and their places (segment number and document id) and
    returns the ranges to report: place, first and last unit within the segment.
    Texts are shuffled once by id and serve both reading the segments and the result.
    """
    texts = texts.where("doc_id IS NOT NULL").repartition("doc_id")
    anchors = texts.mapInArrow(_anchors(split), "anchor long, doc_id long")
    again = (anchors.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
             .groupBy("doc_id").agg(F.collect_set("anchor").alias("marks")))
    segments = (texts.join(again, "doc_id").select("doc_id", "text", "marks")
                .mapInArrow(_segments(split), "anchor long, units binary, docs array<long>, begins array<long>"))
    spans = (segments.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(resolve), "doc_id long, begin long, end long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")


def span_mask(spans: pa.ListArray, first: np.ndarray) -> np.ndarray:
    """Whether each unit of a block lies in a span of its text; ``first`` as in ``cut``."""
    size = int(first[-1])
    steps = np.zeros(size + 1, np.int64)
    lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    base = np.repeat(first[:-1], lengths)
    np.add.at(steps, flat.field("begin").to_numpy() + base, 1)
    np.subtract.at(steps, flat.field("end").to_numpy() + base, 1)
    return np.cumsum(steps[:-1]) > 0
