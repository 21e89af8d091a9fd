"""Categorical Naive Bayes over a few categorical features (weekday, month, hour, area).

The score of class ``c`` for a row with feature values ``x_f`` is

    n(c)/N * prod_f (n(c, f, x_f) + alpha) / (n(c) + alpha * V_f)

with counts over the training rows and ``V_f`` the number of distinct
training values of ``f``. In logs this splits into a per-class constant and
one term per feature that is non-zero only for values seen with the class:

    log_score(c) = base(c) + sum_f ln(1 + n(c, f, x_f) / alpha)        (alpha = 1 here)
    base(c)      = ln(n(c)/N) + sum_f ln(alpha) - sum_f ln(n(c) + alpha * V_f)

Training is one aggregation over the training rows. Each feature becomes a
lookup table ``value -> per-class counts`` whose size is the feature's value
domain, not the data; scoring joins the scored rows to those tables (as a
broadcast when the table's row count is under a limit, otherwise as a normal
shuffle join) and never shuffles the scored rows for the broadcast case.
Only the class list (one row per class) reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.session import checkpoint_root

# A feature table is broadcast when it has at most this many rows; above it the
# join falls back to a shuffle join, which is exact at any size.
BROADCAST_ROWS = 200_000
# Two log scores that agree to this many decimals are a tie.
TIE_DECIMALS = 9
CLASS_TOTAL = "__class__"


def feature_values(features: Mapping[str, Column]) -> Column:
    """Array of ``(feature, value)`` structs, values as text."""
    return F.array(*[F.struct(F.lit(name).alias("feature"), col.cast("string").alias("value"))
                     for name, col in features.items()])


def contingency_counts(train: DataFrame, features: Mapping[str, Column],
                       label: str = "category") -> DataFrame:
    """``(category, feature, value, n)`` for every (class, feature, value) that occurs.

    Each row is expanded once per feature inside the scan stage and combined
    map-side, so the shuffle carries only partial counts. Rows with a NULL
    feature value add nothing to that feature.
    """
    exploded = train.select(F.col(label).alias("category"),
                            F.inline(feature_values(features)))
    return (exploded.filter(F.col("value").isNotNull())
                    .groupBy("category", "feature", "value")
                    .agg(F.count(F.lit(1)).alias("n")))


@dataclass
class CategoricalNB:
    """A fitted model: class list on the driver, per-feature count tables in Spark."""

    classes: list[str]
    class_counts: list[int]
    total: int
    cardinality: dict[str, int]
    tables: dict[str, DataFrame]
    table_rows: dict[str, int]
    alpha: float = 1.0
    _cached: list[DataFrame] = field(default_factory=list, repr=False)

    def base(self, names: list[str] | None = None) -> list[float]:
        """Per class: log prior plus each feature's log likelihood of an unseen value.

        ``names`` restricts the model to some of its features: the counts of
        the others are unchanged by leaving a feature out, so a model fitted
        once scores every subset of its features exactly.
        """
        used = [self.cardinality[n] for n in (names if names is not None else self.cardinality)]
        out = []
        for n_c in self.class_counts:
            b = math.log(n_c / self.total)
            for v in used:
                b += math.log(self.alpha) - math.log(n_c + self.alpha * v)
            out.append(b)
        return out

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


def fit_categorical_nb(train: DataFrame, features: Mapping[str, Column],
                       label: str = "category", alpha: float = 1.0, times: str | None = None) -> CategoricalNB:
    """Fit on ``train`` (rows with a non-null label). One scan of the training rows.

    Rows may stand for several equal ones, whose number is in the column ``times``.
    """
    rows = train.filter(F.col(label).isNotNull())
    exploded = rows.select(
        F.col(label).alias("category"), (F.col(times) if times else F.lit(1)).alias("_times"),
        F.inline(F.array_append(feature_values(features),
                                F.struct(F.lit(CLASS_TOTAL).alias("feature"),
                                         F.lit("").alias("value")))))
    counts = (exploded.filter(F.col("value").isNotNull())
                      .groupBy("category", "feature", "value")
                      .agg(F.sum("_times").alias("n"))
                      .persist(StorageLevel.MEMORY_AND_DISK))
    class_rows = (counts.filter(F.col("feature") == CLASS_TOTAL)
                        .select("category", "n").collect())
    class_rows = sorted(class_rows, key=lambda r: r["category"])
    classes = [r["category"] for r in class_rows]
    class_counts = [int(r["n"]) for r in class_rows]
    card_rows = (counts.filter(F.col("feature") != CLASS_TOTAL)
                       .groupBy("feature").agg(F.count_distinct("value").alias("v")).collect())
    cardinality = {name: 0 for name in features}
    cardinality.update({r["feature"]: int(r["v"]) for r in card_rows})
    class_array = F.array(*[F.lit(c) for c in classes]) if classes else F.array().cast("array<string>")
    tables, sizes = {}, {}
    for name in features:
        per_value = (counts.filter(F.col("feature") == name)
                           .withColumn("_i", F.array_position(class_array, F.col("category")))
                           .groupBy("value")
                           .agg(F.map_from_entries(F.collect_list(
                               F.struct(F.col("_i"), F.col("n")))).alias("_m")))
        counts_per_class = F.transform(
            F.sequence(F.lit(1), F.lit(max(len(classes), 1))),
            lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0)).cast("bigint"))
        table = (per_value.select("value", counts_per_class.alias("counts"))
                 .withColumn("terms", F.transform(
                     "counts", lambda n: F.log((n + F.lit(alpha)) / F.lit(alpha))))
                 .persist(StorageLevel.MEMORY_AND_DISK))
        # One row per distinct non-null value: the cardinality counted above.
        sizes[name] = cardinality[name]
        tables[name] = table
    total = sum(class_counts)
    return CategoricalNB(classes, class_counts, total, cardinality, tables, sizes, alpha,
                         [counts, *tables.values()])


def _lookup(df: DataFrame, model: CategoricalNB, name: str, value: Column, out: str) -> DataFrame:
    table = model.tables[name].select(F.col("value").alias(f"_v_{name}"), F.col("terms").alias(out))
    # Each row holds one number per class.
    if model.table_rows[name] * max(len(model.classes), 1) <= BROADCAST_ROWS:
        table = F.broadcast(table)
    return (df.withColumn(f"_k_{name}", value.cast("string"))
              .join(table, F.col(f"_k_{name}") == F.col(f"_v_{name}"), "left")
              .drop(f"_k_{name}", f"_v_{name}"))


def with_class_scores(df: DataFrame, model: CategoricalNB, features: Mapping[str, Column],
                      out: str = "log_scores", where: Column | None = None,
                      decimals: int | None = None) -> DataFrame:
    """Add ``log_scores``: ARRAY<DOUBLE> of one log score per class, in class order.

    ``features`` may be any subset of the model's features; the scores are
    then those of the model fitted on that subset.

    Each feature's lookup carries ``ln(1 + n(c, f, x) / alpha)`` per class
    (NULL for values never seen in training, which add nothing), so a row's
    score for a class is a sum of five numbers. With ``where``, scores are
    computed only for rows where it holds (NULL elsewhere); ``decimals``
    rounds them.
    """
    scored = df
    names = list(features)
    for name in names:
        scored = _lookup(scored, model, name, features[name], f"_c_{name}")
    base = F.array(*[F.lit(float(b)) for b in model.base(names)])

    def add_terms(b: Column, i: Column) -> Column:
        total = b
        for name in names:
            total = total + F.coalesce(F.get(F.col(f"_c_{name}"), i), F.lit(0.0))
        return F.round(total, decimals) if decimals is not None else total

    scores = F.transform(base, add_terms)
    if where is not None:
        scores = F.when(where, scores)
    return scored.withColumn(out, scores).drop(*[f"_c_{name}" for name in names])


def predicted_class(model: CategoricalNB, rounded_scores: Column) -> Column:
    """Best class from scores already rounded to ``TIE_DECIMALS``; ties go to the first class."""
    pos = F.array_position(rounded_scores, F.array_max(rounded_scores))
    classes = F.array(*[F.lit(c) for c in model.classes])
    return F.when(pos > 0, F.element_at(classes, pos.cast("int")))


def predict(df: DataFrame, model: CategoricalNB, features: Mapping[str, Column],
            out: str = "predicted", where: Column | None = None) -> DataFrame:
    """Add the predicted class of every row (of the rows where ``where`` holds, NULL elsewhere).

    A prediction depends only on the row's feature values, and the distinct
    value combinations are bounded by the feature domains (weekdays x months
    x hours x areas) however many rows there are. So each distinct
    combination is scored once, and the predictions are joined back to the
    rows: as a broadcast when their exact count is under ``BROADCAST_ROWS``,
    otherwise as a shuffle join. Scores equal to ``TIE_DECIMALS`` places tie
    and the smaller category wins.
    """
    names = list(features)
    keys = [f"_f_{n}" for n in names]
    keyed = df.withColumns({k: features[n].cast("string") for k, n in zip(keys, names)})
    wanted = keyed.filter(where) if where is not None else keyed
    combos = wanted.select(*keys).distinct()
    scored = with_class_scores(combos, model, {n: F.col(k) for k, n in zip(keys, names)},
                               "_scores", None, TIE_DECIMALS)
    checkpoint_root(df.sparkSession)
    preds = scored.select(*[F.col(k).alias(f"_p{k}") for k in keys],
                          predicted_class(model, F.col("_scores")).alias("_pred")).checkpoint()
    if preds.count() <= BROADCAST_ROWS:
        preds = F.broadcast(preds)
    cond = None
    for k in keys:
        c = keyed[k].eqNullSafe(preds[f"_p{k}"])
        cond = c if cond is None else cond & c
    joined = keyed.join(preds, cond, "left")
    pred = F.col("_pred") if where is None else F.when(where, F.col("_pred"))
    return joined.withColumn(out, pred).drop(*keys, *[f"_p{k}" for k in keys], "_pred")


def class_scores_long(df: DataFrame, model: CategoricalNB, features: Mapping[str, Column],
                      keep: list[str]) -> DataFrame:
    """One row per input row and class: ``keep`` columns, ``category``, ``log_score``."""
    scored = with_class_scores(df, model, features, "_scores")
    classes = F.array(*[F.lit(c) for c in model.classes])
    return (scored.select(*keep, F.posexplode("_scores").alias("_pos", "log_score"))
                  .select(*keep, F.element_at(classes, F.col("_pos") + 1).alias("category"),
                          "log_score"))


def likelihood_table(model: CategoricalNB) -> DataFrame:
    """``(category, feature, value, n, likelihood)`` for every class and observed value.

    Includes one row per class and feature with value NULL: the likelihood of
    a value never seen in training.
    """
    parts = []
    spark = next(iter(model.tables.values())).sparkSession
    zeros = F.array(*[F.lit(0).cast("bigint") for _ in model.classes])
    for name, table in model.tables.items():
        seen = table.select(F.lit(name).alias("feature"), "value",
                            F.posexplode("counts").alias("_pos", "n"))
        unseen = spark.range(1).select(F.lit(name).alias("feature"),
                                       F.lit(None).cast("string").alias("value"),
                                       F.posexplode(zeros).alias("_pos", "n"))
        parts.append(seen.unionByName(unseen))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    classes = F.array(*[F.lit(c) for c in model.classes])
    class_n = F.array(*[F.lit(n) for n in model.class_counts])
    card = F.create_map(*[x for name, v in model.cardinality.items()
                          for x in (F.lit(name), F.lit(v))])
    alpha = F.lit(float(model.alpha))
    idx = F.col("_pos") + 1
    return long.select(
        F.element_at(classes, idx).alias("category"), "feature", "value",
        F.col("n").cast("bigint").alias("n"),
        ((F.col("n") + alpha)
         / (F.element_at(class_n, idx) + alpha * F.element_at(card, F.col("feature"))))
        .alias("likelihood"))
