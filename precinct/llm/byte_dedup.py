"""Removal of long byte strings that occur more than once in the corpus.

Segments that may repeat are gathered in shards (see ``repeats``). Each shard
sorts the suffixes of its distinct segments by induced sorting; a string of 200
bytes repeats exactly where the common prefix of two neighbouring suffixes is that
long, or where a whole segment has several places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm import repeats
from precinct.llm import textscan as ts
from precinct.llm.suffix_array import common_prefixes, suffix_array

WINDOW, GRAM = 200, 24


def _split(texts: list[bytes | None]) -> repeats.Segments:
    data, starts = ts.join_texts(texts)
    return repeats.cut(ts.Sums(data).grams(GRAM), starts, starts[1:] - 1, WINDOW, GRAM, data.tobytes(), 1)


def repeated_windows(units: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the joined segments (one separator after each) where a repeated window starts.

    ``places`` counts where each segment occurs. Returns a flag and the segment
    of each position.
    """
    data, starts = ts.join_texts(units)
    owner = np.repeat(np.arange(len(units)), np.diff(starts))
    text = np.append(data.astype(np.uint16) + 2, 0).astype(np.uint16)
    text[starts[1:] - 1] = 1
    stop = np.append(starts[1:][owner] - 1, len(data))
    before, length = common_prefixes(np.append(data, 0).astype(np.uint8), stop, suffix_array(text))
    long = np.flatnonzero(length >= WINDOW)
    flag = np.zeros(len(data), bool)
    flag[long] = True
    flag[before[long]] = True
    flag |= (places[owner] > 1) & (np.arange(len(data)) <= stop[:-1] - WINDOW)
    return flag, owner


def _again(units: list[bytes], kind: np.ndarray, doc: np.ndarray):
    """Byte ranges of each place that repeated windows cover."""
    flag, owner = repeated_windows(units, np.bincount(kind, minlength=len(units)))
    at, n = repeats.runs_of(flag, owner)
    begin = np.cumsum([0, *map(len, units)][:-1]) + np.arange(len(units))
    run_kind = owner[at]
    low = at - begin[run_kind]
    order = np.argsort(kind, kind="stable")
    first = np.searchsorted(kind[order], np.arange(len(units) + 1))
    many = np.diff(first)[run_kind]
    run = np.repeat(np.arange(len(at)), many)
    place = order[first[run_kind[run]] + np.arange(len(run)) - np.repeat(np.cumsum(many) - many, many)]
    return place, low[run], low[run] + n[run] - 1 + WINDOW


def _remove(batches):
    for batch in batches:
        ids, texts, spans = batch.column(0), ts.bytes_column(batch, "text"), batch.column(2)
        for a, b in ts.blocks(texts):
            data, starts = ts.join_texts(texts[a:b])
            gone = repeats.span_mask(spans.slice(a, b - a), starts)
            sizes = np.diff(starts) - 1
            left = np.concatenate([[0], np.cumsum(~gone)])[starts]
            kept = data[~gone].tobytes()
            opens = np.concatenate([[0], np.cumsum(gone & ~np.concatenate([[False], gone[:-1]]))])[starts]
            cuts = left.tolist()
            yield pa.record_batch([ids.slice(a, b - a), pa.array(sizes), pa.array(sizes + 1 - np.diff(left)),
                                   pa.array(np.diff(opens)),
                                   pa.array([kept[x:y - 1] for x, y in zip(cuts, cuts[1:])], pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Documents without the bytes of any 200-byte string that also starts elsewhere.

    Takes ``docs(doc_id, text)`` with unique ids; other columns are ignored. Texts
    count as UTF-8, strings never cross documents, and a second start in the same
    document counts. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs removed) and ``kept``, the remaining bytes, which may split a character.
    Null and empty texts give no bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (repeats.repeated_spans(texts, _split, _again)
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def byte_removal_digest(spark, data_dir: str) -> DataFrame:
    """How many bytes of each document occur elsewhere, with a digest of the remaining ones."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
