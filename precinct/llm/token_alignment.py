"""Alignment of two tokenizers: which of their tokens cover the same text, and how often.

Both tokenizers cut the same bytes. A token of one is linked with each token of the
other that it overlaps, and places where both cut part a text into groups. For every
pair of tokens an inverted index holds compressed bitmaps of the documents that link
them: one of all such documents, and for documents with several links one for each
binary digit of the number of further ones. Documents are numbered within containers
of bounded text, so bitmaps of one pair in different containers are merged by setting
them side by side, and their counts add up to documents and links. The bitmaps then
carry the pairs' counts back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm import textscan as ts
from precinct.session import stored

# How byte-level tokenizers cut text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A container ends at so much text or so many documents, whichever comes first.
CONTAINER_TEXT = 8_000_000
CONTAINER_DOCUMENTS = 1 << 16
BLOCK_TEXT, BLOCK_DOCUMENTS = 500_000, 10_000

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_ROWS = f"container long, slot int, {_DOCUMENT}, a int, b int, digit int, packed boolean, documents binary"


def _byte_level_tokens(definition: str) -> list[bytes]:
    """Bytes of each token of a byte-level tokenizer file, by id; special tokens have none."""
    spec = json.loads(definition)
    cuts, ids = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
    merged = [ids[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in spec["model"]["merges"]]
    if spec["normalizer"] or cuts.get("type") != "ByteLevel" or not cuts.get("use_regex", True) or merged != sorted(merged):
        raise ValueError("not a plain byte-level tokenizer whose tokens are numbered in the order of their merges")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    out = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        if token not in special:
            out[i] = bytes(letters[c] for c in token)
    return out


def _piece_tokens(model) -> list[bytes]:
    """Bytes of each piece of a sentence-piece model, by id."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]


class _Spelling:
    """Writes out long runs of numbered strings at once."""

    def __init__(self, strings: list[bytes]):
        self._letters = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self._begin = np.cumsum(self.sizes) - self.sizes

    def write(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strings one after the other, and where each ends."""
        sizes = self.sizes[ids]
        end = np.cumsum(sizes)
        return self._letters[np.repeat(self._begin[ids] - end + sizes, sizes) + np.arange(end[-1] if len(end) else 0)], end


class Aligner:
    """Both tokenizers, and what a block of texts gives: groups and links of tokens."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        import tiktoken

        self._second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = _byte_level_tokens(definition), _piece_tokens(self._second)
        ranks = {token: i for i, token in enumerate(self.tokens[0]) if token}
        self._first = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._spelt = [_Spelling(own) for own in self.tokens]
        # Each id as text with what follows it: a token of its group, the other side, or the next group.
        self._shown = _Spelling([b"%d%s" % (i, mark) for own, last in zip(self.tokens, (b"|", b";")) for mark in (b",", last) for i in range(len(own))])

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each tokenizer and their number in every text; none where those of one do not spell the text."""
        words = [t.decode("utf-8", "replace") for t in texts]
        both = [self._first.encode_ordinary(" " + w) for w in words], self._second.encode(words, num_threads=1)
        found, good = [], np.array([len(t) > 0 for t in texts], bool)
        for own, spelt in zip(both, self._spelt):
            count = np.fromiter(map(len, own), np.int64, len(own))
            ids = np.fromiter(chain.from_iterable(own), np.int64, count.sum())
            letters, end = spelt.write(ids)
            stop = np.append(0, end)[np.cumsum(count)].tolist()
            good &= [letters[a:b].tobytes() == b" " + text for text, a, b in zip(texts, [0, *stop], stop)]
            found.append((ids, count))
        return [(ids[np.repeat(good, count)], count * good) for ids, count in found]

    def align(self, texts: list[bytes | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text the numbers of tokens, groups and links and a digest of its groups; per link its text and ids."""
        ids, lengths = zip(*self.encode([t or b"" for t in texts]))
        text = [np.repeat(np.arange(len(texts)), own) for own in lengths]
        end = [np.cumsum(spelt.sizes[own]) for own, spelt in zip(ids, self._spelt)]
        # Between two places where either tokenizer cuts lies what one pair of tokens shares.
        cut = np.zeros(max((int(e[-1]) for e in end if len(e)), default=0) + 1, np.uint8)
        cut[end[0]] = 1
        cut[end[1]] += 2
        sides = cut[cut > 0]
        link = [np.cumsum(own) - own for own in (sides & 1, sides >> 1)]
        closed = [cut[e] == 3 for e in end]
        group = [np.cumsum(c) - c for c in closed]
        upto = [np.flatnonzero(c) + 1 for c in closed]
        # Groups are shown as their first tokens, then their second ones.
        base, shown = 0, np.zeros(sum(map(len, ids)), np.int64)
        for k, before in enumerate((np.append(0, upto[1])[group[0]], upto[0][group[1]])):
            shown[np.arange(len(ids[k])) + before] = base + closed[k] * len(self.tokens[k]) + ids[k]
            base += 2 * len(self.tokens[k])
        count = lambda where: np.bincount(where, minlength=len(texts))
        numbers = np.stack([*lengths, count(text[0][closed[0]]), count(text[0][link[0]])])
        letters, end = self._shown.write(shown)
        stop = np.append(0, end)[np.cumsum(numbers[0] + numbers[1])].tolist()
        digests = [hashlib.sha256(letters[a:b - 1].tobytes()).hexdigest() if b > a else "" for a, b in zip([0, *stop], stop)]
        return numbers, digests, text[0][link[0]], ids[0][link[0]], ids[1][link[1]]


def _bitmaps(keys: np.ndarray, slots: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct keys with a bitmap of the slots of each, given sorted: listed while few, else packed bits."""
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    held = np.diff(np.append(first, len(keys)))
    width = -(-size // 8)
    packed = 2 * held > width
    lengths = np.where(packed, width, 2 * held)
    stops = np.concatenate([[0], np.cumsum(lengths)])
    data = np.zeros(stops[-1], np.uint8)
    own = np.repeat(packed, held)
    listed = slots[~own].astype("<u2").view(np.uint8)
    data[~np.repeat(packed, lengths)] = listed
    bit = slots[own]
    np.bitwise_or.at(data, np.repeat(stops[:-1], held)[own] + bit // 8, (1 << bit % 8).astype(np.uint8))
    offsets = pa.py_buffer(stops.astype(np.int32).tobytes())
    return keys[first], packed, pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(data.tobytes())])


def _slots(bitmaps: pa.Array, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of each document in the bitmaps."""
    found = [(np.zeros(0, np.int64),) * 2]
    for kind in (False, True):
        rows = np.flatnonzero(packed == kind)
        some = bitmaps.take(pa.array(rows)).to_pylist()
        if not some:
            continue
        data = np.frombuffer(b"".join(some), np.uint8)
        if kind:
            row, slot = np.nonzero(np.unpackbits(data.reshape(len(rows), -1), axis=1, bitorder="little"))
            found.append((rows[row], slot))
        else:
            found.append((np.repeat(rows, [len(x) // 2 for x in some]), data.view("<u2").astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found))


class _Container:
    """Links of consecutive documents, until they are written out as bitmaps."""

    def __init__(self, number: int):
        self.number, self.slots, self.text = number, 0, 0
        self._keys, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, texts: list[bytes | None], pairs: np.ndarray, of: np.ndarray) -> None:
        keys, counts = np.unique((pairs << 16) | (of + self.slots), return_counts=True)
        self._keys, self._counts = np.append(self._keys, keys), np.append(self._counts, counts)
        self.slots, self.text = self.slots + len(texts), self.text + sum(len(t or b"") for t in texts)

    def postings(self, width: int) -> Iterator[pa.RecordBatch]:
        """Bitmaps of the documents of each pair (digit 0), and of those with each binary digit of further links."""
        order = np.argsort(self._keys)
        keys, more = self._keys[order], self._counts[order] - 1
        for digit in range(int(more.max()).bit_length() + 1 if len(keys) else 0):
            some = keys if digit == 0 else keys[(more >> digit - 1) & 1 > 0]
            pair, packed, documents = _bitmaps(some >> 16, some & 0xFFFF, self.slots)
            yield _batch(len(pair), container=np.full(len(pair), self.number), a=(pair // width).astype(np.int32),
                         b=(pair % width).astype(np.int32), digit=np.full(len(pair), digit, np.int32), packed=packed, documents=documents)


def _batch(n: int, **columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = dict(part.split() for part in _ROWS.split(", "))
    return pa.record_batch([pa.array(columns[name], kinds[kind]) if name in columns else pa.nulls(n, kinds[kind])
                            for name, kind in fields.items()], names=list(fields))


def _index(shared):
    """Rows of an inverted index for a task's documents: one for each document, and the bitmaps of each container."""

    def run(batches):
        cache = ts.process_cache()
        if cache.get("aligned") != shared.value:
            cache["aligned"], cache["aligner"] = shared.value, Aligner(*shared.value)
        aligner, width = cache["aligner"], len(cache["aligner"].tokens[1])
        box = _Container(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, texts = batch.column(0), ts.bytes_column(batch, "text")
            for a, stop in ts.blocks(texts, BLOCK_TEXT):
                for b in range(a, stop, BLOCK_DOCUMENTS):
                    own = texts[b:min(b + BLOCK_DOCUMENTS, stop)]
                    if box.text > CONTAINER_TEXT or box.slots + len(own) > CONTAINER_DOCUMENTS:
                        yield from box.postings(width)
                        box = _Container(box.number + 1)
                    numbers, digests, of, first, second = aligner.align(own)
                    yield _batch(len(own), container=np.full(len(own), box.number), slot=np.arange(len(own), dtype=np.int32) + box.slots,
                                 doc_id=ids.slice(b, len(own)), groups_sha256=digests,
                                 **dict(zip(("n_a", "n_b", "n_groups", "n_links"), numbers)))
                    box.add(own, first * width + second, of)
        yield from box.postings(width)

    return run


def index_links(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """The inverted index of token links over ``docs(doc_id, text)``, written to the checkpoint folder.

    ``definition`` is the content of a byte-level tokenizer's ``.json`` file, ``model``
    that of a sentence-piece model that puts a space before a text; the first tokenizer
    gets the text with that space. Rows with a ``slot`` describe documents, the others
    hold bitmaps.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index(shared), _ROWS), "token-links")


def count_pairs(index: DataFrame) -> DataFrame:
    """Documents and links of each pair of tokens in an index: ``a``, ``b``, ``n_docs``, ``n_links``."""
    held = F.when(F.col("packed"), F.bitmap_count("documents")).otherwise(F.octet_length("documents") / 2).cast("long")
    each = F.when(F.col("digit") == 0, 1).otherwise(F.expr("shiftleft(1L, digit - 1)"))
    return (index.where("slot IS NULL").groupBy("a", "b")
            .agg(F.sum(F.when(F.col("digit") == 0, held).otherwise(0)).alias("n_docs"), F.sum(held * each).alias("n_links")))


def _return_scores(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """The documents of one container with the sums over their links of what each pair scores."""
    size = documents.num_rows
    best, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
    row, slot = _slots(postings["documents"].combine_chunks(), postings["packed"].to_numpy())
    each = 1 << np.maximum(postings["digit"].to_numpy().astype(np.int64) - 1, 0)
    np.add.at(total, slot, (each * postings["pair_links"].to_numpy())[row])
    np.add.at(best, slot, (each * postings["is_best"].to_numpy())[row])
    at = documents["slot"].to_numpy()
    return documents.select([part.split()[0] for part in _DOCUMENT.split(", ")]).append_column("n_best", pa.array(best[at])).append_column(
        "count_sum", pa.array(total[at]))


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How two tokenizers' tokens align in each document, scored by how common their links are in all documents.

    Takes ``docs(doc_id, text)``; other columns are ignored. ``definition`` and ``model``
    are as in ``index_links``. Returns a row for each row of ``docs``: ``doc_id``,
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``groups_sha256`` (digest of
    the ids as ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links whose pair is as common as any
    of its second token) and ``count_sum`` (their pairs' links in all documents, added
    up). Texts that are null, empty or not spelt exactly by both tokenizers have no
    tokens: zeros and an empty digest. Memory grows with the longest single text.
    """
    index = index_links(docs, definition, model)
    pairs = count_pairs(index)
    most = pairs.groupBy("b").agg(F.max("n_links").alias("most"))  # at most a row for each token
    scored = pairs.join(F.broadcast(most), "b").select("a", "b", F.col("n_links").alias("pair_links"), (F.col("n_links") == F.col("most")).alias("is_best"))
    postings = index.where("slot IS NULL").select(F.col("container").alias("held_in"), "a", "b", "digit", "packed", "documents").join(scored, ["a", "b"])
    documents = index.where("slot IS NOT NULL").select("container", "slot", *[part.split()[0] for part in _DOCUMENT.split(", ")])
    return (documents.groupBy("container").cogroup(postings.groupBy("held_in"))
            .applyInArrow(_return_scores, f"{_DOCUMENT}, n_best long, count_sum long"))


def aligned_documents(spark, data_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece tokenizer over all documents.

    ``first`` and ``second`` are the paths of their files; by default ``byte_bpe_50k.json``
    and ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(first or path("byte_bpe_50k.json"), encoding="utf-8") as definition, open(second or path("piece_bpe_32k.model"), "rb") as model:
        return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), definition.read(), model.read())
