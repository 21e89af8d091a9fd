"""Counts, priors and marginal tables over incident rows.

Each public function is one scan of its input and one aggregation. Several
marginals are computed together with grouping sets: Spark expands each row
once per set inside the scan stage, combines partial counts map-side, and
shuffles only the small partial results, so a key that holds a third of all
rows costs no more than any other. Totals (N, number of categories) are
taken from the same small aggregate with a window over it, never by a second
scan of the input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.functions.parsing import usable_point


def over_all_groups() -> Window:
    """Window over a whole aggregate.

    Only ever applied to aggregates whose size is bounded by small value
    domains (areas, hours, categories), never to input rows.
    """
    return Window.partitionBy()


def joint_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """How many rows share each combination of ``keys``: one row each with their number ``n``.

    Combined in every task before the shuffle. Keys from small domains give a table whose
    size does not grow with the rows, and from which other counts follow.
    """
    return rows.groupBy(*keys).agg(F.count("*").alias("n"))


def row_count(incidents: DataFrame) -> DataFrame:
    """One row: all rows, rows with a usable point, distinct non-null incident ids."""
    return incidents.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(usable_point("x", "y")).alias("point_rows"),
        F.count_distinct("incident_id").alias("incident_ids"))


def marginal_counts(df: DataFrame, dims: Mapping[str, Column], category: str | None = None,
                    category_col: str = "category") -> DataFrame:
    """Long table of per-value counts for several dimensions in one aggregation.

    Returns ``(dimension, value, n, n_c, total, categories)``: ``n`` rows with
    that value, ``n_c`` of them in ``category`` (0 when ``category`` is None),
    ``total`` all input rows and ``categories`` the distinct non-null
    categories. Dimension values are cast to a common type; NULL values of a
    dimension form no row.
    """
    names = list(dims)
    sel = df.select(*[c.alias(n) for n, c in dims.items()], F.col(category_col).alias("_cat"))
    keys = names + ["_cat"]
    sets = [[n] for n in names] + [["_cat"], []]
    target = (F.col("_cat") == F.lit(category)) if category is not None else F.lit(False)
    agg = sel.groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(target).alias("n_c"),
        F.grouping_id().alias("_gid"))
    full = (1 << len(keys)) - 1
    cat_only = full ^ 1  # only the category column is grouped
    w = over_all_groups()
    agg = (agg.withColumn("total", F.max(F.when(F.col("_gid") == full, F.col("n"))).over(w))
              .withColumn("categories", F.count_if(
                  (F.col("_gid") == cat_only) & F.col("_cat").isNotNull()).over(w)))
    # grouping_id has a 1 bit for each column that is NOT grouped.
    masks = {n: full ^ (1 << (len(keys) - 1 - i)) for i, n in enumerate(names)}
    dimension = F.lit(None).cast("string")
    value = F.lit(None)
    for n in names:
        dimension = F.when(F.col("_gid") == masks[n], F.lit(n)).otherwise(dimension)
        value = F.when(F.col("_gid") == masks[n], F.col(n)).otherwise(value)
    return (agg.withColumn("dimension", dimension).withColumn("value", value)
               .filter(F.col("dimension").isNotNull() & F.col("value").isNotNull())
               .select("dimension", "value", "n", "n_c", "total", "categories"))


def priors(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Count and share of rows per non-null value of ``key``; N counts every row."""
    counts = marginal_counts(df, {name: key})
    return counts.select(F.col("value").alias(name), F.col("n").cast("bigint").alias("n"),
                         (F.col("n") / F.col("total")).alias("prior"))


def distinct_counts(df: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    """One row of exact distinct counts of non-null values, one column per entry.

    Each column is reduced to its distinct values by its own grouping set, so
    the exact counts need one scan and a shuffle of distinct values only.
    """
    names = list(cols)
    sel = df.select(*[c.alias(n) for n, c in cols.items()])
    agg = sel.groupingSets([[n] for n in names], *names).agg(F.grouping_id().alias("_gid"))
    full = (1 << len(names)) - 1
    outs = []
    for i, n in enumerate(names):
        mask = full ^ (1 << (len(names) - 1 - i))
        outs.append(F.count_if((F.col("_gid") == mask) & F.col(n).isNotNull()).alias(n))
    return agg.agg(*outs)


def dense_counts(df: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Counts for every pair of observed ``row_key`` and ``col_key`` values, zeros included.

    One aggregation yields the observed pair counts; each ``row_key`` value
    then carries its counts as a map and is expanded over the sorted list of
    observed ``col_key`` values. The grid size is the product of two value
    domains, which is the output itself.
    """
    pairs = df.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias("n"))
    w = over_all_groups()
    cols_seen = F.array_sort(F.array_distinct(F.array_compact(
        F.collect_list(F.col(col_key)).over(w))))
    per_row = (pairs.withColumn("_cols", cols_seen)
                    .filter(F.col(row_key).isNotNull())
                    .groupBy(row_key).agg(
                        F.first("_cols").alias("_cols"),
                        F.map_from_entries(F.collect_list(F.when(
                            F.col(col_key).isNotNull(),
                            F.struct(F.col(col_key), F.col("n"))))).alias("_counts")))
    return (per_row.select(row_key, "_counts", F.explode("_cols").alias(col_key))
                   .select(row_key, col_key, F.coalesce(
                       F.try_element_at("_counts", F.col(col_key)), F.lit(0)).cast("bigint").alias("n")))
