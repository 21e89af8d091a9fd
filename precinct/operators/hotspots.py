"""Hotspot ranking: where and when a category is most likely.

For one category ``c`` and a dimension such as area or hour, each observed
value ``v`` gets the smoothed score

    score(v) = (n(c, v) + 1) / (n(v) + C) * n(v) / N

over all rows, where ``N`` is the row count and ``C`` the number of distinct
categories. Scores are not normalised; an unknown category is valid and then
ranks values by volume. The score is computed as one division of two exact
integer products, so mathematically equal scores compare equal and ties are
broken by value.

All counts come from one grouping-sets aggregation, so the input is scanned
once whatever the number of dimensions, and ranking runs on the aggregate,
whose size is bounded by the value domains (areas, hours, categories).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.operators.counts import marginal_counts, over_all_groups


def smoothed_score(n_c: Column, n: Column, categories: Column, total: Column) -> Column:
    """(n_c + 1) / (n + C) * n / N as one correctly rounded division."""
    num = ((n_c + F.lit(1)) * n).cast("double")
    den = ((n + categories) * total).cast("double")
    return num / den


def score_values(df: DataFrame, category: str, dims: Mapping[str, Column]) -> DataFrame:
    """``(dimension, value, n, n_c, score)`` for every observed value of every dimension."""
    counts = marginal_counts(df, dims, category=category)
    return counts.select(
        "dimension", "value", "n", "n_c",
        smoothed_score(F.col("n_c"), F.col("n"), F.col("categories"), F.col("total")).alias("score"))


def rank_within(df: DataFrame, partition: list[str], score: str, tie_keys: list[str],
                n: int | None) -> DataFrame:
    """Add ``rank`` (1 = best) per partition by score descending, ties by ``tie_keys`` ascending.

    A rank limit is the feature of a top-n report; ``n=None`` keeps every rank.
    """
    order = [F.col(score).desc()] + [F.col(k).asc() for k in tie_keys]
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n) if n is not None else ranked


def hotspot_report(df: DataFrame, category: str, dims: Mapping[str, Column],
                   n: int | None = 10) -> DataFrame:
    """Top ``n`` values per dimension: ``(dimension, rank, value, score)``."""
    ranked = rank_within(score_values(df, category, dims), ["dimension"], "score", ["value"], n)
    return ranked.select("dimension", F.col("rank").cast("int"), F.col("value").cast("int"), "score")


def hotspot_report_by(df: DataFrame, category: str, group: Column, group_name: str,
                      dims: Mapping[str, Column], n: int | None = 10) -> DataFrame:
    """The hotspot report computed separately within each group (such as a year).

    Every group is scored on its own rows: N is the group's row count and C
    its number of distinct categories. Rows whose group is NULL belong to no
    group. One grouping-sets aggregation (the group is in every set) gives
    all counts; group totals come from the same aggregate by a window per
    group. Returns ``(group_name, dimension, rank, value, score)``.
    """
    names = list(dims)
    sel = (df.select(group.alias(group_name), *[c.alias(k) for k, c in dims.items()],
                     F.col("category").alias("_cat"))
             .filter(F.col(group_name).isNotNull()))
    keys = [group_name] + names + ["_cat"]

    def gid_of(grouped: list[str]) -> int:
        # grouping_id has a 1 bit for each key that is NOT grouped, first key highest.
        return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in grouped)

    sets = [[group_name, k] for k in names] + [[group_name, "_cat"], [group_name]]
    agg = sel.groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_cat") == F.lit(category)).alias("n_c"),
        F.grouping_id().alias("_gid"))
    gid = F.col("_gid")
    w = Window.partitionBy(group_name)
    agg = (agg.withColumn("total", F.max(F.when(gid == gid_of([group_name]), F.col("n"))).over(w))
              .withColumn("categories", F.count_if(
                  (gid == gid_of([group_name, "_cat"])) & F.col("_cat").isNotNull()).over(w)))
    scored = None
    for k in names:
        part = (agg.filter((gid == gid_of([group_name, k])) & F.col(k).isNotNull())
                   .select(group_name, F.lit(k).alias("dimension"), F.col(k).alias("value"),
                           smoothed_score(F.col("n_c"), F.col("n"), F.col("categories"),
                                          F.col("total")).alias("score")))
        scored = part if scored is None else scored.unionByName(part)
    ranked = rank_within(scored, [group_name, "dimension"], "score", ["value"], n)
    return ranked.select(group_name, "dimension", F.col("rank").cast("int"),
                         F.col("value").cast("int"), "score")


def hotspots_for_all(df: DataFrame, dims: Mapping[str, Column], n: int | None = 10,
                     category_col: str = "category") -> DataFrame:
    """Top ``n`` values per category and dimension, for every category at once.

    One aggregation counts rows per dimension value, per (dimension value,
    category), per category and in total. Each category then scores every
    observed value of each dimension: the value list is a small array taken
    from the aggregate and the category's own pair counts a map, so values
    the category never hits keep n(c, v) = 0. The result equals the
    single-category report run once per category.
    """
    names = list(dims)
    sel = df.select(*[c.alias(k) for k, c in dims.items()], F.col(category_col).alias("_cat"))
    keys = names + ["_cat"]
    sets = [[k] for k in names] + [[k, "_cat"] for k in names] + [["_cat"], []]
    agg = sel.groupingSets(sets, *keys).agg(F.count(F.lit(1)).alias("n"),
                                           F.grouping_id().alias("_gid"))
    full = (1 << len(keys)) - 1
    cat_only = full ^ 1
    gid = F.col("_gid")
    w_all = over_all_groups()
    w_cat = Window.partitionBy("_cat")
    agg = (agg.withColumn("total", F.max(F.when(gid == full, F.col("n"))).over(w_all))
              .withColumn("categories", F.count_if((gid == cat_only) & F.col("_cat").isNotNull())
                          .over(w_all)))
    for i, k in enumerate(names):
        bit = 1 << (len(keys) - 1 - i)
        agg = (agg.withColumn(f"_vals_{k}", F.collect_list(F.when(
                   (gid == (full ^ bit)) & F.col(k).isNotNull(),
                   F.struct(F.col(k).alias("value"), F.col("n").alias("n_v")))).over(w_all))
                  .withColumn(f"_pairs_{k}", F.map_from_entries(F.collect_list(F.when(
                      (gid == (full ^ bit ^ 1)) & F.col(k).isNotNull(),
                      F.struct(F.col(k), F.col("n")))).over(w_cat))))
    cat_rows = agg.filter((gid == cat_only) & F.col("_cat").isNotNull())
    scored = None
    for k in names:
        part = (cat_rows.select(F.col("_cat").alias("category"), F.lit(k).alias("dimension"),
                                F.explode(f"_vals_{k}").alias("_v"), F.col(f"_pairs_{k}").alias("_p"),
                                "total", "categories")
                        .select("category", "dimension", F.col("_v.value").alias("value"),
                                smoothed_score(
                                    F.coalesce(F.try_element_at("_p", F.col("_v.value")), F.lit(0)),
                                    F.col("_v.n_v"), F.col("categories"), F.col("total")).alias("score")))
        scored = part if scored is None else scored.unionByName(part)
    ranked = rank_within(scored, ["category", "dimension"], "score", ["value"], n)
    return ranked.select("category", "dimension", F.col("rank").cast("int"),
                         F.col("value").cast("int"), "score")


def pair_hotspots(df: DataFrame, category: str, first: Column, second: Column,
                  names: tuple[str, str], n: int | None = 10) -> DataFrame:
    """Rank pairs of two dimensions (such as area and hour) as single values.

    Rows with a NULL in either dimension join no pair but still count in N
    and C. Ties break by the first, then the second value ascending.
    """
    a, b = names
    sel = df.select(first.alias(a), second.alias(b), F.col("category").alias("_cat"))
    agg = sel.groupingSets([[a, b], ["_cat"], []], a, b, "_cat").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_cat") == F.lit(category)).alias("n_c"),
        F.grouping_id().alias("_gid"))
    w = over_all_groups()
    agg = (agg.withColumn("total", F.max(F.when(F.col("_gid") == 7, F.col("n"))).over(w))
              .withColumn("categories", F.count_if((F.col("_gid") == 6) & F.col("_cat").isNotNull())
                          .over(w)))
    pairs = agg.filter((F.col("_gid") == 1) & F.col(a).isNotNull() & F.col(b).isNotNull())
    scored = pairs.select(a, b, smoothed_score(F.col("n_c"), F.col("n"), F.col("categories"),
                                               F.col("total")).alias("score"))
    ranked = rank_within(scored, [], "score", [a, b], n)
    return ranked.select(F.col("rank").cast("int"), F.col(a).cast("int"), F.col(b).cast("int"), "score")
