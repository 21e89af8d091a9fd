"""Removal of passages that an earlier document already holds.

Segments that may repeat are gathered in shards (see ``repeats``). Each shard
gets a compressed full-text index over its distinct segments, and every segment
is streamed through it by backward search: windows that match up to the
threshold of thirteen words keep their range of suffixes, whose smallest
document id says where the passage came first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm import repeats
from precinct.llm import textscan as ts
from precinct.llm.fm_index import FmIndex

WINDOW, GRAM = 13, 4


def _split(texts: list[bytes | None]) -> repeats.Segments:
    words = ts.find_words(texts, ts.BLANKS, lower=False)
    units = (words.hash >> np.uint64(32)).astype(np.uint32).tobytes()
    return repeats.cut(ts.run_hashes(words.hash, GRAM), words.first, words.first[1:], WINDOW, GRAM, units, 4)


def first_documents(units: list[bytes], kind: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all segments, in order, with the smallest document that holds each.

    Returns the segment of each window and its first document.
    """
    sizes = np.fromiter((len(u) // 4 for u in units), np.int64, len(units))
    words = np.frombuffer(b"".join(units), np.uint32)
    _, symbol = np.unique(words, return_inverse=True)
    owner = np.repeat(np.arange(len(units)), sizes)
    text = np.zeros(len(words) + len(units), np.int64)  # symbol 0 ends a segment
    place = np.arange(len(words)) + owner
    text[place] = symbol + 1
    earliest = np.full(len(units), np.iinfo(np.int64).max)
    np.minimum.at(earliest, kind, doc)

    index = FmIndex(text, WINDOW)
    begin = np.cumsum(sizes) - sizes
    window = np.flatnonzero(np.arange(len(words)) - begin[owner] <= sizes[owner] - WINDOW)
    first = earliest[owner[window]]
    live, low, high = np.arange(len(window)), np.zeros(len(window), np.int64), np.full(len(window), len(text))
    for j in range(WINDOW - 1, -1, -1):
        low, high = index.extend(text[place[window[live]] + j], low, high)
        more = high - low > 1  # a range of one suffix is the window itself
        live, low, high = live[more], low[more], high[more]
    if len(live):
        holder = np.searchsorted(np.cumsum(sizes + 1), index.suffixes, side="right")
        ranges, back = np.unique(low, return_inverse=True)
        ends = np.zeros(len(ranges), np.int64)
        ends[back] = high
        bounds = np.stack([ranges, ends], 1).ravel()
        smallest = np.minimum.reduceat(np.concatenate([earliest[holder], [0]]), bounds)[::2]
        first[live] = smallest[back]
    return owner[window], first


def _later(units: list[bytes], kind: np.ndarray, doc: np.ndarray):
    """Word ranges of each place whose windows an earlier document holds."""
    segment, first = first_documents(units, kind, doc)
    count = np.bincount(segment, minlength=len(units))
    begin = np.cumsum(count) - count
    many = count[kind]
    place = np.repeat(np.arange(len(kind)), many)
    within = np.arange(len(place)) - np.repeat(np.cumsum(many) - many, many)
    later = first[begin[kind[place]] + within] < doc[place]
    at, n = repeats.runs_of(later, place)
    return place[at], within[at], within[at] + n - 1 + WINDOW


def _remove(batches):
    for batch in batches:
        ids, texts, spans = batch.column(0), ts.bytes_column(batch, "text"), batch.column(2)
        for a, b in ts.blocks(texts):
            words = ts.find_words(texts[a:b], ts.BLANKS, lower=False)
            gone = repeats.span_mask(spans.slice(a, b - a), words.first)
            data, _ = ts.join_texts(texts[a:b])
            begin, end = words.begin[~gone], words.end[~gone]
            steps = np.zeros(len(data) + 1, np.int8)
            steps[begin] = 1
            steps[end + 1] -= 1  # the separator after a word stays and becomes a space
            data = data.copy()
            data[end] = 32
            keep = np.cumsum(steps[:-1], dtype=np.int8).view(bool)
            data = data[keep].tobytes()
            left = np.concatenate([[0], np.cumsum(~gone)])[words.first]
            stop = np.concatenate([[0], np.cumsum(end - begin + 1)])[left].tolist()
            kept = [data[x:max(y - 1, x)] for x, y in zip(stop, stop[1:])]
            sizes = np.diff(words.first)
            yield pa.record_batch([ids.slice(a, b - a), pa.array(sizes), pa.array(sizes - np.diff(left)),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the words of thirteen-word passages that an earlier document holds.

    Takes ``docs(doc_id, text)`` with unique ids; other columns are ignored. Words
    are separated by ASCII white space and compared as they stand; "earlier" means
    a smaller id, and every window is judged on the input. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.
    Null and empty texts give no words and an empty text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (repeats.repeated_spans(texts, _split, _later)
            .mapInArrow(_remove, "doc_id long, n_words long, n_removed long, text string"))


def passage_removal_digest(spark, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, with a digest of what is kept."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
