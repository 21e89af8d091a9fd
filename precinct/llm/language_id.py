"""Language identification by a linear-chain conditional random field.

Every word gets a language. Its features are the three-byte grams of the word with
its borders, which include prefixes and suffixes, and the word itself as an entry
of a learned lexicon. Learned transitions tie neighbouring words, so a few foreign
words inside a sentence are told from a change of language. Forward-backward gives
each word's language probabilities, and their mean is the document's.

Chains hold up to 64 words. The field is fitted on a bounded sample of labelled
documents; in a quarter of the chains the second half comes from another document,
so that changes of language occur in training.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.llm import textscan as ts

CHAIN = 64
SLOTS = 1 << 16  # hashed features of each kind

# ASCII letters and all bytes outside ASCII belong to a word.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_PLAIN_LETTER = re.compile(rb"[A-Za-z]")


class Field(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # weights by feature and language
    lexicon: np.ndarray
    steps: np.ndarray  # weights of a language after another


class Features(NamedTuple):
    gram: np.ndarray  # slots of all grams, word after word
    begin: np.ndarray  # first gram of each word
    word: np.ndarray  # lexicon slot of each word
    first: np.ndarray  # first word of each text, and their number


def features(texts: list[bytes | None]) -> Features:
    data, _ = ts.join_texts(texts)
    words = ts.find_words(texts, _NO_LETTER, lower=True)
    plain = np.where(_NO_LETTER, 32, ts._LOWER).astype(np.uint32)[np.concatenate([[10], data, [10, 10]])]
    slot = (plain[:-2] | plain[1:-1] << 8 | plain[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(16)
    size = words.end - words.begin  # grams begin at the byte before the word and at each of its bytes but the last
    begin = np.cumsum(size) - size
    at = np.repeat(words.begin - begin, size) + np.arange(int(size.sum()))
    return Features(slot[at], begin, (words.hash >> np.uint64(48)).astype(np.int64), words.first)


def _features_by_block(texts: list[bytes], limit: int = 200_000) -> Features:
    """The features of many texts, found for some at a time to spare the driver's memory."""
    parts = [features(texts[a:b]) for a, b in ts.blocks(texts, limit)]
    grams, words = (np.cumsum([0, *(len(own) for own in column)]) for column in ([x.gram for x in parts], [x.word for x in parts]))
    return Features(np.concatenate([x.gram for x in parts]), np.concatenate([x.begin + n for x, n in zip(parts, grams)]),
                    np.concatenate([x.word for x in parts]), np.concatenate([[0], *(x.first[1:] + n for x, n in zip(parts, words))]))


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of each chain, and which places are filled."""
    sizes = np.diff(first)
    many = -(-sizes // CHAIN)
    begin = np.repeat(first[:-1] - CHAIN * (np.cumsum(many) - many), many) + CHAIN * np.arange(int(many.sum()))
    at = begin[:, None] + np.arange(CHAIN)
    filled = at < np.repeat(first[1:], many)[:, None]
    return np.where(filled, at, 0), filled


def _emissions(x: Features, field: Field) -> np.ndarray:
    if not len(x.word):
        return np.zeros((0, len(field.languages)), np.float32)
    return np.add.reduceat(field.grams[x.gram], x.begin) + field.lexicon[x.word]


def _marginals(score: np.ndarray, filled: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of each word of each chain, and the expected transitions."""
    power = np.exp(score - score.max(2, keepdims=True))
    power[~filled] = 1
    move = np.exp(steps)
    ahead, back = np.empty_like(power), np.empty_like(power)
    ahead[:, 0] = power[:, 0] / power[:, 0].sum(1, keepdims=True)
    back[:, -1] = 1
    for t in range(1, CHAIN):
        now = ahead[:, t - 1] @ move * power[:, t]
        ahead[:, t] = np.where(filled[:, t, None], now / now.sum(1, keepdims=True), ahead[:, t - 1])
        s = CHAIN - t
        now = (back[:, s] * power[:, s]) @ move.T
        back[:, s - 1] = np.where(filled[:, s, None], now / now.sum(1, keepdims=True), 1)
    both = ahead * back
    both /= both.sum(2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * move * (power[:, 1:] * back[:, 1:])[:, :, None, :]
    pairs *= filled[:, 1:, None, None] / pairs.sum((2, 3), keepdims=True)
    return both, pairs.sum((0, 1))


def fit(texts: list[bytes], labels: list[str], rounds: int = 4, rate: float = 0.3) -> Field:
    """Fit the field to texts of one language each, by gradient steps scaled to each weight's history."""
    names = sorted(set(labels))
    k = len(names)
    x = _features_by_block(texts)
    truth = np.repeat([names.index(v) for v in labels], np.diff(x.first))
    at, filled = _chains(x.first)
    order = np.random.default_rng(7).permutation(len(at))
    at, filled = at[order], filled[order]
    at[::4, CHAIN // 2:], filled[::4, CHAIN // 2:] = np.roll(at, 1, 0)[::4, CHAIN // 2:], np.roll(filled, 1, 0)[::4, CHAIN // 2:]
    filled = np.logical_and.accumulate(filled, 1)
    size = np.diff(np.append(x.begin, len(x.gram)))
    field = Field(names, *(np.zeros((n, k), np.float32) for n in (SLOTS, SLOTS, k)))
    past = [np.full_like(w, 1e-3) for w in field[1:]]
    for _ in range(rounds):
        for i in range(0, len(at), 128):
            some, full = at[i:i + 128], filled[i:i + 128]
            words = some[full]
            many = size[words]
            own = np.cumsum(many) - many
            gram = x.gram[np.repeat(x.begin[words] - own, many) + np.arange(int(many.sum()))]
            part = Features(gram, own, x.word[words], np.array([0, len(words)]))
            score = np.zeros((*full.shape, k), np.float32)
            score[full] = _emissions(part, field)
            chance, moves = _marginals(score, full, field.steps)
            goal = np.eye(k, dtype=np.float32)[truth[some]]
            seen = np.zeros((k, k))
            both = full[:, 1:]
            np.add.at(seen, (truth[some[:, :-1]][both], truth[some[:, 1:]][both]), 1)
            slope = (goal - chance)[full]
            wide = np.repeat(slope, many, 0)
            for w, g, h in zip(field[1:], (
                    np.stack([np.bincount(gram, wide[:, j], SLOTS) for j in range(k)], 1),
                    np.stack([np.bincount(part.word, slope[:, j], SLOTS) for j in range(k)], 1), seen - moves), past):
                g = g / len(some)
                h += g * g
                w += rate * g / np.sqrt(h)
    return field


def predict(texts: list[bytes | None], field: Field) -> np.ndarray:
    """Mean language probabilities of each text's words; zeros without words."""
    x = features(texts)
    at, filled = _chains(x.first)
    out = np.zeros((len(texts), len(field.languages)))
    score = _emissions(x, field)
    sums = np.zeros((len(x.word) + 1, len(field.languages)))
    for i in range(0, len(at), 4096):
        full = filled[i:i + 4096]
        chance, _ = _marginals(score[at[i:i + 4096]], full, field.steps)
        sums[at[i:i + 4096][full] + 1] = chance[full]
    sums = np.cumsum(sums, 0)
    some = np.diff(x.first) > 0
    out[some] = (sums[x.first[1:]] - sums[x.first[:-1]])[some] / np.diff(x.first)[some, None]
    return out


def sample_and_fit(docs: DataFrame, learn: Column, per_language: int = 300, longest: int = 20_000) -> Field | None:
    """Fit on at most ``per_language`` documents of each language where ``learn`` holds.

    The sample is drawn by a hash of the id among texts of at most ``longest`` bytes.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    # Only ids are ranked; the texts of the few chosen ones are read afterwards.
    chosen = (docs.where(learn & F.col("lang").isNotNull() & F.octet_length("text").between(1, longest))
              .select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= per_language))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text").collect()
    return fit([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, field: Field | None) -> DataFrame:
    """Language of every document.

    Takes ``docs(doc_id, text)``; other columns are ignored. Returns ``doc_id``,
    ``lang_pred``, ``score`` (the mean probability of that language over all words)
    and ``shares``, the same for every language of the field. Null texts, texts
    without a letter and all texts without a field are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field and tuple(field))

    def run(batches):
        own = shared.value and Field(*shared.value)
        for batch in batches:
            texts = ts.bytes_column(batch, "text")
            for a, b in ts.blocks(texts):
                part = texts[a:b]
                share = predict(part, own) if own else np.zeros((b - a, 1))
                best = share.argmax(1)
                score = share[np.arange(b - a), best]
                for i in np.flatnonzero(score > 0).tolist():  # bytes outside ASCII need not be letters
                    if not _PLAIN_LETTER.search(part[i]) and not any(c.isalpha() for c in part[i].decode("utf-8", "replace")):
                        score[i] = 0
                names = [own.languages[j] if s > 0 else "und" for j, s in zip(best.tolist(), score.tolist())]
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(names, pa.string()), pa.array(score),
                                       pa.array(list(share), pa.list_(pa.float64()))],
                                      names=["doc_id", "lang_pred", "score", "shares"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double, shares array<double>"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` folds by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside one of three folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, sample_and_fit(docs, ~held_out(3, 1)))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
