"""Text quality by a support vector machine on Naive Bayes features.

A document's features say which three-byte grams it holds, and whether a word
follows itself, up to sixteen times. Each is scaled by the
log ratio of its smoothed share in good and in bad documents, each document is
scaled to length one, and a linear hinge-loss model is fitted by dual coordinate
descent. A logistic curve, fitted on documents that the model did not see, turns
margins into scores from 0 to 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm import textscan as ts
from precinct.llm.language_id import held_out

REPEATS = (1, 2, 4, 8, 16)  # how often a word follows itself
SLOTS = (1 << 16) + len(REPEATS)


class Model(NamedTuple):
    scale: np.ndarray  # log-count ratio of each gram
    weight: np.ndarray  # weight of each scaled gram
    bias: float
    slope: float
    shift: float


def grams(texts: list[bytes | None]) -> list[np.ndarray]:
    """Slots of the grams that each text holds, each once."""
    data, starts = ts.join_texts(texts)
    wide = np.concatenate([data, [10, 10]]).astype(np.uint32)
    slot = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(16)
    words = ts.find_words(texts, ts.BLANKS, lower=False)
    longest = np.zeros(len(texts), np.int64)
    run = same = np.concatenate([words.hash[1:] == words.hash[:-1], [False]]) if len(words.hash) else np.zeros(0, bool)
    for k in range(1, REPEATS[-1] + 1):  # run: whether the word and the next k are the same
        run &= ts.whole_runs(np.append(words.first, words.first[-1] + k), k + 1)[:len(run)]
        longest[np.searchsorted(words.first, np.flatnonzero(run), side="right") - 1] = k
        run = run & np.append(same[k:], np.zeros(min(k, len(run)), bool))
    out, seen = [], np.zeros(SLOTS, bool)
    for a, b, k in zip(starts.tolist(), (starts[1:] - 3).tolist(), longest.tolist()):
        own = slot[a:b] if b > a else slot[:0]
        seen[own] = True
        seen[1 << 16:] = [k >= r for r in REPEATS]
        out.append(np.flatnonzero(seen))
        seen[own] = False
    return out


def margins(held: list[np.ndarray], model: Model) -> np.ndarray:
    square, product = model.scale ** 2, model.scale * model.weight
    return np.array([product[x].sum() / np.sqrt(square[x].sum() + 1e-9) for x in held]) + model.bias


def _descend(held: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; the bias is the weight of a constant feature."""
    weight, bias, sign = np.zeros(SLOTS), 0.0, np.where(good, 1.0, -1.0)
    value = [scale[x] / np.sqrt((scale[x] ** 2).sum() + 1e-9) for x in held]
    dual, square = np.zeros(len(held)), np.array([(v ** 2).sum() + 1 for v in value])
    draw = np.random.default_rng(5)
    for _ in range(rounds):
        for i in draw.permutation(len(held)).tolist():
            slope = sign[i] * (weight[held[i]] @ value[i] + bias) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), cost)
            if new != dual[i]:
                weight[held[i]] += (new - dual[i]) * sign[i] * value[i]
                bias += (new - dual[i]) * sign[i]
                dual[i] = new
    return weight, bias


def fit(texts: list[bytes], good: np.ndarray, cost: float = 1.0, rounds: int = 10) -> Model | None:
    """Fit to labelled texts; nothing to learn without both labels."""
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        return None
    held = grams(texts)
    count = [1.0 + sum((np.bincount(x, minlength=SLOTS) for x, g in zip(held, good) if g == side), np.zeros(SLOTS))
             for side in (True, False)]
    scale = np.log(count[0] / count[0].sum()) - np.log(count[1] / count[1].sum())
    aside = np.arange(len(held)) % 5 == 0
    weight, bias = _descend([x for x, o in zip(held, aside) if not o], good[~aside], scale, cost, rounds)
    model = Model(scale, weight, bias, 1.0, 0.0)
    margin = margins([x for x, o in zip(held, aside) if o], model)
    # Smoothed targets keep the curve finite where the labels separate completely.
    truth = np.where(good[aside], 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, w = np.stack([margin, np.ones(len(margin))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (truth - p) - 1e-3 * w)
    return model._replace(slope=float(w[0]), shift=float(w[1]))


def sample_and_fit(docs: DataFrame, labels: DataFrame, most: int = 4000, longest: int = 20_000) -> Model | None:
    """Fit on at most ``most`` labelled documents of at most ``longest`` bytes, drawn by a hash of the id.

    ``labels(doc_id, quality)`` says 1 for good and 0 for bad; null labels are left out.
    """
    chosen = (labels.select("doc_id", "quality").where("quality IS NOT NULL AND doc_id IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .where(F.octet_length("text") <= longest).select("text", "quality").collect())
    return fit([r.text.encode() for r in rows], np.array([r.quality == 1 for r in rows])) if rows else None


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Quality of every document.

    Takes ``docs(doc_id, text)``; other columns are ignored. Returns ``doc_id`` and
    ``score``, the chance that a document is good. Null and empty texts are scored
    by the model's constant; without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model and tuple(model))

    def run(batches):
        own = shared.value and Model(*shared.value)
        for batch in batches:
            texts = ts.bytes_column(batch, "text")
            for a, b in ts.blocks(texts):
                x = own.slope * margins(grams(texts[a:b]), own) + own.shift if own else np.zeros(b - a)
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))],
                                      names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside one of five folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(5, 0))
    found = score_quality(docs, sample_and_fit(docs, labels))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
