"""Spelling variants: groups of words that one inserted, deleted or replaced letter ties together.

Words are counted over all documents. Two words one edit apart differ by at most two
in the squared distance of their letter counts, so NumPy products of letter-count
matrices leave few pairs, whose letters are then compared. Only words of equal or
adjacent length can be that close. They meet in blocks of one length and equal
numbers of letters from a few classes, which an edit changes by one at most. Large
blocks are split, and a task returns a summary for each word, never the pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.llm import textscan as ts
from precinct.session import checkpoint_root

LETTERS = "[A-Za-zÀ-ÿ]"
BLOCK = 20_000  # words of one block, and visitors to it, that a task holds at once
HELD_WORDS = 300_000  # distinct words that a counting task keeps before it passes them on
TILE = 2_000
# Letters in order of how often they occur; classes are dealt out in turn, so that each gets frequent ones.
FREQUENT = "etaoinshrdlcumwfgypbvkjxqz"

# Latin-1 has one byte for each letter of a word, in code-point order; a blank replaces all else.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def _word_counts(text: bytes) -> Iterator[tuple[bytes, int]]:
    """Words with their counts, for some million letters of a text at a time."""
    letters = text.decode("utf-8", "replace").encode("latin-1", "replace").translate(_FOLD)
    start = 0
    while start < len(letters):
        end = letters.find(b" ", start + ts.BLOCK_BYTES)
        end = len(letters) if end < 0 else end
        yield from Counter(letters[start:end].split()).items()
        start = end


def count_words(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """Occurrences of each word: ``word``, ``n``.

    Takes ``docs(text)``; other columns are ignored. Words are runs of the letters A to
    Z and U+00C0 to U+00FF with A to Z in lower case; shorter ones than ``least_length``
    are left out. Null and empty texts have none.
    """
    def count(batches):
        held: Counter = Counter()

        def rows():
            words = pa.array([w.decode("latin-1") for w in held], pa.string())
            return pa.record_batch([words, pa.array(held.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in ts.bytes_column(batch, "text"):
                for w, n in _word_counts(text or b""):
                    if len(w) >= least_length:
                        held[w] += n
                if len(held) >= HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_count(words: int) -> int:
    """Letter classes that split the blocks of one length; more of them for larger vocabularies."""
    return min(9, max(2, round(math.log10(max(words, 1))) - 2))


def _class_sizes(classes: int) -> Column:
    """Letters that a word has of each class; all rare and accented letters are in the last one."""
    sizes = [F.length("word") - F.length(F.translate("word", FREQUENT[k:4 * classes:classes], "")) for k in range(classes - 1)]
    return F.array(*sizes, F.length("word") - sum(sizes, F.lit(0)))


def _visits(classes: int) -> Column:
    """Blocks in which a word meets others, and whether it lives there: every pair of blocks meets once."""
    def moved(up: int | None, down: int | None = None) -> Column:
        sizes = [F.col("sizes")[k] + F.lit(int(k == up) - int(k == down)) for k in range(classes)]
        return F.struct(F.array(*sizes).alias("block"), F.lit("near").alias("role"))

    own = [F.struct(F.col("sizes").alias("block"), F.lit(role).alias("role")) for role in ("home", "own")]
    longer = [moved(k) for k in range(classes)]
    equal = [moved(a, b) for a in range(classes) for b in range(a)]
    return F.filter(F.array(*own, *longer, *equal), lambda v: F.forall(v["block"], lambda size: size >= 0))


def _letters(words: np.ndarray) -> np.ndarray:
    """Words of one length as rows of bytes."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def _counts(letters: np.ndarray, places: np.ndarray, width: int, kind: type) -> np.ndarray:
    out = np.zeros((len(letters), width), kind)
    for k in range(letters.shape[1]):
        out[np.arange(len(letters)), places[letters[:, k]]] += 1
    return out


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``a`` and ``b`` differ by one replaced letter, or ``b`` has one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead = np.cumprod(a == b[:, :-1], 1, np.uint8).sum(1, dtype=np.int64)
    behind = np.cumprod((a == b[:, 1:])[:, ::-1], 1, np.uint8).sum(1, dtype=np.int64)
    return ahead + behind >= a.shape[1]


def near_pairs(guests: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of guests and homes one edit apart; both are rows of letters, guests of equal length or one less."""
    used = np.unique(np.concatenate([np.unique(guests), np.unique(homes)]))
    places = np.zeros(256, np.int64)
    places[used] = np.arange(len(used))
    kind = np.float32 if homes.shape[1] < 2000 else np.float64  # squares stay exact
    a, b = (_counts(x, places, len(used), kind) for x in (guests, homes))
    one = lambda x: np.ones((len(x), 1), kind)
    square = lambda x: (x ** 2).sum(1, keepdims=True)
    # The product of these rows is the squared distance with its sign turned.
    a, b = np.hstack([2 * a, -square(a), -one(a)]), np.hstack([b, one(b), square(b)]).T
    found = [(np.zeros(0, np.int64),) * 2]
    step = max(1, 20_000_000 // homes.shape[1])
    for i in range(0, a.shape[0], TILE):
        for j in range(0, b.shape[1], TILE):
            tile = a[i:i + TILE] @ b[:, j:j + TILE]
            guest, home = np.divmod(np.flatnonzero(tile >= -2), tile.shape[1])
            for k in range(0, len(guest), step):
                g, h = guest[k:k + step] + i, home[k:k + step] + j
                same = _one_edit(guests[g], homes[h])
                found.append((g[same], h[same]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _summaries(table: pa.Table) -> pa.Table:
    """Near words of each word in one block: how many, and the most frequent of them."""
    role = np.array(table["role"].to_pylist())
    words = np.array([w.encode("latin-1") for w in table["word"].to_pylist()], object)
    n = table["n"].to_numpy()
    size = np.fromiter(map(len, words), np.int64, len(words))
    home = np.flatnonzero(role == "home")
    found = [(np.zeros(0, np.int64),) * 2]
    for kind, length in {(r, s) for r, s in zip(role.tolist(), size.tolist()) if r != "home"} if len(home) else ():
        guest = np.flatnonzero((role == kind) & (size == length))
        g, h = near_pairs(_letters(words[guest]), _letters(words[home]))
        found.append((guest[g], home[h]))
        if kind == "near":  # the words of one block meet twice, others once
            found.append((home[h], guest[g]))
    of, near = (np.concatenate(part) for part in zip(*found))
    place = np.empty(len(words), np.int64)
    place[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((place[near], -n[near], of))
    of, near = of[order], near[order]
    first = np.flatnonzero(np.diff(of, prepend=-1))
    text = lambda rows: pa.array([w.decode("latin-1") for w in words[rows]], pa.string())
    return pa.table({"word": text(of[first]), "n_near": np.diff(np.append(first, len(of))),
                     "near": text(near[first]), "near_n": n[near[first]]})


def near_words(counts: DataFrame, block: int = BLOCK, classes: int | None = None) -> DataFrame:
    """For each word with others one edit away: ``n_near``, how many, and ``near``, the most frequent, with ``near_n``.

    Takes ``counts(word, n)`` with each word once, of letters up to U+00FF. Ties go to
    the word that comes first in code-point order.
    """
    classes = classes or class_count(counts.count())
    placed = (counts.withColumn("sizes", _class_sizes(classes))
              .select("word", "n", F.explode(_visits(classes)).alias("v")).select("word", "n", "v.*"))
    parts = lambda own: F.ceil(F.count_if((F.col("role") == "home") == F.lit(own)) / block).cast("int")
    blocks = placed.groupBy("block").agg(parts(True).alias("homes"), parts(False).alias("guests")).where("homes > 0")
    # A word lies in one part of its own kind and meets every part of the other kind.
    own = lambda of: F.array(F.pmod(F.xxhash64("word"), F.col(of)).cast("int"))
    every = lambda of: F.sequence(F.lit(0), F.col(of) - 1)
    at_home = F.col("role") == "home"
    met = (placed.join(blocks, "block")
           .withColumn("part", F.explode(F.when(at_home, own("homes")).otherwise(every("homes"))))
           .withColumn("turn", F.explode(F.when(at_home, every("guests")).otherwise(own("guests")))))
    found = (met.groupBy("block", "part", "turn")
             .applyInArrow(_summaries, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms. Every round doubles the steps taken."""
    at = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        on = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = at.join(on, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")).checkpoint()
        at = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return at


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: float = 5) -> DataFrame:
    """Words of all documents with the form that each is probably a variant of.

    Takes ``docs(text)``; other columns are ignored, and repeated rows count repeatedly.
    Words are counted as ``count_words`` does; those with fewer than ``least_count``
    occurrences are left out. Words are near if they differ by one inserted, deleted or
    replaced letter. A word's ``form`` is its most frequent near word if that is at least
    ``ratio`` times as frequent, else null; ties go to the first in code-point order.
    ``root`` is where following the forms ends: the word itself if it has none. Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``; no words give no rows.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_words(docs, least_length).where(F.col("n") >= least_count).checkpoint()
    known = F.col("near_n") >= ratio * F.col("n")
    forms = (counts.join(near_words(counts), "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("near")).alias("form"),
                     F.when(known, F.col("near_n")).alias("form_n")).checkpoint())
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
