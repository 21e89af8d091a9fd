"""MinHash near-duplicates by a multi-index Hamming join of b-bit signatures.

A document's set holds its distinct runs of five words. Forty minimum hashes of
the set, cut to sixteen bits each, form its signature; two sets of similarity s
agree in a share s of them. The signature is split into ten chunks of four
values. If two signatures differ in at most nineteen values, some chunk differs
in at most one (pigeonhole), so each chunk is entered four times with one value
left out, and the two meet under one of the forty keys. A pair of similarity
0.75 misses all of them with probability 1.5e-6.

Documents with equal sets are collapsed first. Under each key, members are
compared with the most central one instead of with each other, on their full sets:
the original of a group of edited copies shares more keys than any copy does. What
stays apart from the largest component of its key then meets the members of that
key's groups in blocks of bounded size, which count common shingles and report one
link between two components. Every pair that shares a key is thus compared or
already connected, and no list of a group's pairs is ever made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm import textscan as ts
from precinct.llm.components import connected_components
from precinct.session import checkpoint_root

SHINGLE = 5
CHUNKS, VALUES = 10, 4
# Shingles on either side of a block in which separate members meet.
BLOCK_SHINGLES = 300_000

_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"


def shingles(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, one text after the other, and each text's count.

    A text of fewer than five words has its whole word sequence as its only
    shingle; without words it has none.
    """
    words = ts.find_words(texts, ts.BLANKS, lower=True)
    sizes = np.diff(words.first)
    code = ts.run_hashes(words.hash, SHINGLE)
    keep = ts.whole_runs(words.first, SHINGLE)
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - SHINGLE + 1, 0))
    code = code[keep]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(sizes == n)
        if len(short):
            whole = np.zeros(len(short), np.uint64)
            for j in range(n):
                whole = whole * np.uint64(ts._STEP) + words.hash[words.first[short] + j]
            owner, code = np.concatenate([owner, short]), np.concatenate([code, ts.mix(whole + np.uint64(n))])
    order = np.lexsort((code, owner))
    owner, code = owner[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return code[new], np.bincount(owner[new], minlength=len(texts))


def _signatures(code: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two set digests and the signature's keys for each text that has shingles."""
    begin = (np.cumsum(sizes) - sizes)[sizes > 0]
    digest = np.stack([np.add.reduceat(ts.mix(code + np.uint64(k)), begin) for k in (1, 2)], 1)
    least = np.empty((len(begin), CHUNKS * VALUES), np.uint64)
    for k, factor in enumerate(ts.mix(np.arange(1000, 1000 + CHUNKS * VALUES, dtype=np.uint64)) | np.uint64(1)):
        least[:, k] = np.minimum.reduceat(code * factor, begin)
    value = (ts.mix(least) & np.uint64(0xFFFF)).reshape(len(begin), CHUNKS, VALUES)
    place = np.uint64(1) << np.arange(0, 64, 16, dtype=np.uint64)
    keys = np.empty((len(begin), CHUNKS, VALUES), np.uint64)
    for out in range(VALUES):
        rest = [j for j in range(VALUES) if j != out]
        keys[:, :, out] = (value[:, :, rest] * place[:3]).sum(2, dtype=np.uint64)
    keys |= (np.arange(CHUNKS * VALUES, dtype=np.uint64) << np.uint64(48)).reshape(CHUNKS, VALUES)
    return digest, keys.reshape(len(begin), -1)


def _sign(batches):
    for batch in batches:
        ids, texts = batch.column(0), ts.bytes_column(batch, "text")
        for a, b in ts.blocks(texts):
            code, sizes = shingles(texts[a:b])
            digest, keys = np.zeros((b - a, 2), np.int64), [None] * (b - a)
            if len(code):
                some = np.flatnonzero(sizes)
                marks, own = _signatures(code, sizes)
                digest[some] = marks.view(np.int64)
                for i, k in zip(some.tolist(), own.view(np.int64)):
                    keys[i] = k
            yield pa.record_batch([ids.slice(a, b - a), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]),
                                   pa.array(digest[:, 1]), pa.array(keys, pa.list_(pa.int64()))],
                                  names=["doc_id", "n_shingles", "set_a", "set_b", "keys"])


def _similar(percent: int):
    """Keeps the pairs whose full shingle sets are similar enough."""

    def compare(batches):
        for batch in batches:
            left, right = ts.bytes_column(batch, "text_a"), ts.bytes_column(batch, "text_b")
            keep = np.zeros(len(left), bool)
            seen, theirs = None, None
            for i, (x, y) in enumerate(zip(left, right)):
                if y != seen:
                    seen, theirs = y, shingles([y])[0]
                own = shingles([x])[0]
                both = len(np.intersect1d(own, theirs, assume_unique=True))
                keep[i] = both > 0 and 100 * both >= percent * (len(own) + len(theirs) - both)
            rows = pa.array(np.flatnonzero(keep))
            yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows)], names=["a", "b"])

    return compare


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are linked, judged on whole texts."""
    rows = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return rows.select("a", "b", "text_a", "text_b").mapInArrow(_similar(percent), "a long, b long")


def _meet(percent: int):
    """Links between members that ask and members of other components in one block."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = table["text"].cast(pa.large_binary()).to_pylist()
        ids, component, asks = (table[c].to_numpy() for c in ("id", "component", "asks"))
        code, sizes = shingles(texts)
        first = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(len(texts)), sizes)
        theirs = ~asks[owner]
        order = np.argsort(code[theirs], kind="stable")
        known, holder = code[theirs][order], owner[theirs][order]
        links = []
        for i in np.flatnonzero(asks).tolist():
            own = code[first[i]:first[i + 1]]
            low = np.searchsorted(known, own)
            many = np.searchsorted(known, own, side="right") - low
            at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(int(many.sum()))
            both = np.bincount(holder[at], minlength=len(texts))
            near = np.flatnonzero((both > 0) & (100 * both >= percent * (sizes[i] + sizes - both))
                                  & (component != component[i]))
            links += [(ids[i], ids[near[k]]) for k in np.unique(component[near], return_index=True)[1].tolist()]
        links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return compare


def _separate_links(split: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links of members outside the largest component of a key, from ``split(main, id, component, size)``."""
    roles = split.groupBy("main", "id").agg(F.max("component").alias("component"), F.max("size").alias("size"))
    roles = roles.withColumn("apart", F.col("component") != F.col("main"))
    parts = lambda size: F.ceil(F.sum(size) / BLOCK_SHINGLES).cast("int")
    blocks = roles.groupBy("main").agg(parts(F.col("size")).alias("rows"),
                                       parts(F.when(F.col("apart"), F.col("size")).otherwise(0)).alias("columns"))
    roles = roles.join(blocks, "main")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    there = roles.select("main", "id", "component", F.lit(False).alias("asks"), own("rows").alias("row"),
                         every("columns").alias("column"))
    asking = roles.where("apart").select("main", "id", "component", F.lit(True).alias("asks"),
                                         every("rows").alias("row"), own("columns").alias("column"))
    met = there.unionByName(asking).join(texts.select(F.col("doc_id").alias("id"), "text"), "id")
    return met.groupBy("main", "row", "column").applyInArrow(_meet(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by similar sets of five-word shingles.

    Takes ``docs(doc_id, text)`` with unique ids; other columns are ignored.
    Documents are linked when their sets' intersection is at least ``percent``
    of their union. Returns per document ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (it is that
    id). Null texts and texts without words have no shingles and stay alone.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = texts.mapInArrow(_sign, _SIGNED).checkpoint()
    sets = (signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
            .agg(F.min(F.struct("doc_id", "keys")).alias("one"))
            .select("set_a", "set_b", "n_shingles", F.col("one.doc_id").alias("id"), "one.keys"))
    entries = sets.select("id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = entries.join(shared, "key").checkpoint()
    central = members.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = (members.join(central, "id").groupBy("key")
            .agg(F.min(F.struct((-F.col("weight")).alias("rank"), F.col("id").alias("hub"))).alias("first")))
    tested = (members.join(hubs.select("key", "first.hub"), "key").where("id <> hub")
              .select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct().checkpoint())
    links = _confirm(tested, texts, percent).checkpoint()
    groups = connected_components(links)

    # Members outside the largest component of their key still have to meet the others there.
    placed = (members.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = (parts.groupBy("key").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("top"))
            .where("parts > 1").select("key", F.col("top.component").alias("main")))
    split = placed.join(main, "key").join(sets.select("id", F.col("n_shingles").alias("size")), "id")
    groups = connected_components(links.unionByName(_separate_links(split, texts, percent)))

    member_of = (sets.select("set_a", "set_b", "n_shingles", "id").join(groups, "id", "left")
                 .select("set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component")))
    empty = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    full = (signed.where("n_shingles > 0").select("doc_id", "n_shingles", "set_a", "set_b")
            .join(member_of, ["set_a", "set_b", "n_shingles"])
            .select("doc_id", "n_shingles", F.col("component").alias("component_id")))
    return full.unionByName(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
