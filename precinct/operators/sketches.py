"""Approximate aggregates with stated error bounds, for sizing and quick looks.

All of them are mergeable sketches that Spark combines map-side (HyperLogLog++
for distinct counts, a quantile summary for percentiles), so a hot group
costs no more than any other and only sketch states are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 2.5 standard deviations stay
# within 2% (distinct points) and 5% (distinct incidents per area).
POINTS_RSD = 0.008
PER_GROUP_RSD = 0.02
# Quantile summary accuracy: rank error at most 1/QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(values: Column, rsd: float) -> Column:
    return F.approx_count_distinct(values, rsd)


def approx_quantiles(value: Column, quantiles: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """ARRAY of approximate quantiles; each is a value of the group."""
    return F.percentile_approx(value, quantiles, accuracy)


def frequent_values(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows, with their row counts.

    One scan: rows are counted per value with map-side combining, and the
    total (NULL values included) is the sum over that same aggregate, taken
    by a scalar subquery that reuses its shuffle rather than rescanning.
    """
    counted = df.groupBy(F.col(col)).agg(F.count(F.lit(1)).alias("n"))
    total = counted.agg(F.sum("n")).scalar()
    # NULL values count in the total but are never reported. The test is one
    # predicate over the aggregate's output, so it stays above the aggregate
    # and both uses of the aggregate share one shuffle.
    n_known = F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.col("n"))
    return counted.filter(n_known >= F.lit(min_share) * total).select(col, "n")
