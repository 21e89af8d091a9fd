"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target number of documents over the number
it has. A document is then repeated as often as a Poisson variable with that mean
says, drawn by inverting the distribution at a hash of the document, so the mix
needs no communication between documents and comes out the same on every run.
Copies are shuffled by another hash across the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sources whose rates are sent to every task; more are joined by a shuffle.
MOST_SOURCES = 100_000


def tempered_weights(counts: DataFrame, power: float = 0.5) -> DataFrame:
    """Weights between natural shares (power 1) and equal ones (power 0), from ``counts(source, n)``."""
    return counts.select("source", F.pow("n", F.lit(power)).alias("weight"))


def source_counts(docs: DataFrame) -> DataFrame:
    """Documents of each source; documents without one form the source ''."""
    return docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.count("*").alias("n"))


def _distribution(rate: Column) -> Column:
    """Cumulative Poisson chances of 0, 1, ... repeats, up to where nothing is left."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 12).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate / k)
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["sums"])).otherwise(F.array(F.lit(2.0)))


def mix_sources(docs: DataFrame, weights: DataFrame, total: float | None = None, seed: int = 17) -> DataFrame:
    """Documents repeated so that sources come in the shares that ``weights`` asks for, in random order.

    Takes ``docs`` with ``doc_id`` and ``source`` and ``weights(source, weight)``, one
    row a source. Weights count in proportion; null, negative or missing ones as 0,
    which leaves a source out. The mix holds about ``total`` documents, by default as
    many as ``docs``. Returns the columns of ``docs`` and ``copy``, the repeat's
    number from 1, which takes the place of a column of that name. Null sources go by the name ''; equal rows are drawn alike.
    """
    counts = source_counts(docs)
    asked = weights.select(F.coalesce("source", F.lit("")).alias("source"),
                           F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    known = counts.join(asked, "source")
    sums = known.agg(F.sum("weight").alias("weight"), F.count("*").alias("sources")).first()
    size = total if total is not None else counts.agg(F.sum("n")).first()[0] or 0
    rate = F.col("weight") * F.lit(float(size) / (sums.weight or 1.0)) / F.col("n")
    rates = known.select("source", _distribution(rate).alias("chances"))
    if sums.sources <= MOST_SOURCES:
        rates = F.broadcast(rates)
    draw = lambda k, *more: F.xxhash64(F.lit(seed + k), "doc.doc_id", *more)
    uniform = (F.shiftrightunsigned(draw(0), 11).cast("double") + 0.5) / float(1 << 53)
    repeats = F.size(F.filter("chances", lambda c: c < uniform))
    copies = (docs.select(F.struct("*").alias("doc"), F.coalesce("source", F.lit("")).alias("source")).join(rates, "source")
              .select("doc", repeats.alias("n")).where("n > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")))
    return copies.orderBy(draw(1, F.col("copy"))).select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "copy"], "copy")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """All documents, mixed so that large sources weigh as the square root of their size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, tempered_weights(source_counts(docs)))
