"""Classifier evaluation as aggregations over ``(actual, predicted)`` rows.

Labels stay on their rows, so no zip or join by position is needed; every
measure is one aggregation whose output is bounded by the class count. Rows may
stand for several equal ones, whose number is in the column ``times``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _number(times: str | None, where: Column | None = None) -> Column:
    """How many rows there are, or those where a condition holds."""
    each = F.col(times) if times else F.lit(1)
    return F.coalesce(F.sum(each if where is None else F.when(where, each)), F.lit(0)).cast("bigint")


def accuracy(preds: DataFrame, by: list[str] | None = None, times: str | None = None) -> DataFrame:
    """``correct``, ``total`` and ``accuracy_pct`` (NULL when there are no rows), optionally per group."""
    correct = _number(times, F.col("actual") == F.col("predicted"))
    aggs = [correct.alias("correct"), _number(times).alias("total")]
    out = preds.groupBy(*by).agg(*aggs) if by else preds.agg(*aggs)
    pct = F.try_divide(F.col("correct") * F.lit(100.0), F.col("total").cast("double"))
    return out.withColumn("accuracy_pct", pct)


def confusion_matrix(preds: DataFrame, times: str | None = None) -> DataFrame:
    """``(actual, predicted, n)`` for every pair that occurs."""
    return preds.groupBy("actual", "predicted").agg(_number(times).alias("n"))


def per_class_metrics(preds: DataFrame, times: str | None = None) -> DataFrame:
    """Support, predicted count, correct count, precision and recall per class.

    Each row contributes to its actual class and (when different) to its
    predicted class; one aggregation keyed by class then gives all counts.
    """
    hit = F.col("actual") == F.col("predicted")
    each, none = (F.col(times) if times else F.lit(1)).cast("bigint"), F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("actual").alias("category"), each.alias("s"), none.alias("p"),
                 F.when(hit, each).otherwise(none).alias("c")),
        F.struct(F.col("predicted").alias("category"), none.alias("s"), each.alias("p"),
                 none.alias("c")))
    long = preds.select(F.inline(sides)).filter(F.col("category").isNotNull())
    out = long.groupBy("category").agg(
        F.sum("s").cast("bigint").alias("support"), F.sum("p").cast("bigint").alias("predicted"),
        F.sum("c").cast("bigint").alias("correct"))
    return out.select(
        "category", "support", "predicted", "correct",
        F.try_divide(F.col("correct").cast("double"), F.nullif(F.col("predicted"), F.lit(0)))
        .alias("precision"),
        F.try_divide(F.col("correct").cast("double"), F.nullif(F.col("support"), F.lit(0)))
        .alias("recall"))
