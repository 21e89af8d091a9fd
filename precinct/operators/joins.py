"""Joins that stay balanced when one key holds a large share of the rows.

An equi-join shuffles both sides by key, so a key that holds a third of the
rows sends a third of the data to one task. :func:`salted_join` finds the
heaviest keys from a sample of the key columns, spreads the big side's rows
of those keys over several salt values, and replicates only the matching
small-side rows once per salt value. Every row still meets exactly the rows
it would meet in a plain join: the sample only decides which keys are
spread, never which rows are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
# Keys seen fewer times than this in the sample are left alone (sampling noise).
MIN_SAMPLED = 20
# At most this many of the heaviest keys are spread: the hot-key list is bounded.
MAX_HOT_KEYS = 200
# The small side of a lookup join is broadcast when its exact row count is at most this.
BROADCAST_ROWS = 1_000_000


def hot_keys(df: DataFrame, keys: Sequence[str], fraction: float = SAMPLE_FRACTION,
             seed: int = 17) -> list[tuple]:
    """The heaviest keys of a sample of ``df``: at most ``MAX_HOT_KEYS``, each seen ``MIN_SAMPLED`` times.

    One job over the key columns only; each task keeps its own top keys, so
    the result reaching the driver is bounded whatever the data size.
    """
    sample = df.select(*keys).sample(fraction=fraction, seed=seed)
    counted = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    top = (counted.filter(F.col("_n") >= MIN_SAMPLED)
                  .orderBy(F.col("_n").desc(), *keys).limit(MAX_HOT_KEYS))
    return [tuple(r[k] for k in keys) for r in top.collect()]


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                salts: int | None = None, hot: list[tuple] | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, spreading hot keys of ``big`` over ``salts`` tasks.

    ``how`` is 'inner' or 'left' (rows of ``big`` are kept). ``hot`` may be
    given; otherwise it is found with :func:`hot_keys`.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    spark = big.sparkSession
    hot = hot_keys(big, keys) if hot is None else hot
    if not hot:
        return big.join(small, list(keys), how)
    if salts is None:
        salts = max(2, min(512, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    key_schema = big.select(*keys).schema
    hot_df = spark.createDataFrame(hot, key_schema).withColumn("_hot", F.lit(True))
    # Tag big-side rows of hot keys (a map-side broadcast join against a bounded list).
    tagged = big.join(F.broadcast(hot_df), list(keys), "left")
    salted_big = tagged.withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]),
                                              F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    # Replicate only the small-side rows of hot keys, once per salt value.
    s_tagged = small.join(F.broadcast(hot_df), list(keys), "left")
    salted_small = s_tagged.withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                           .otherwise(F.array(F.lit(0)))))
    joined = salted_big.join(salted_small.drop("_hot"), list(keys) + ["_salt"], how)
    return joined.drop("_hot", "_salt")


def lookup_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a lookup table ``small`` with at most one row per key.

    ``small`` is kept and counted exactly; when it has at most
    ``broadcast_rows`` rows it is broadcast, so ``big`` is joined where it
    lies, with no shuffle and no skew. Beyond that it falls back to
    :func:`salted_join`, which shuffles both sides and spreads hot keys.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.count() <= broadcast_rows:
        return big.join(F.broadcast(small), list(keys), how)
    return salted_join(big, small, keys, how)
