"""Classifier features and the train/test splits of the clustered export.

Features are weekday (as written), month, hour and area. The split puts odd
ISO weeks in training and even ISO weeks in test, optionally moving a seeded
share of even-week rows into training ("top-up"). Everything here is a
narrow, per-row projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.functions.draws import uniform_draw
from precinct.functions.parsing import date_of, hour_of, iso_week

TRAIN, TEST = "train", "test"


def time_features(df: DataFrame) -> DataFrame:
    """Add ``incident_date``, ``month`` and ``hour`` parsed from the text fields."""
    return (df.withColumn("incident_date", date_of("date_text"))
              .withColumn("month", F.month("incident_date"))
              .withColumn("hour", hour_of("time_text")))


def with_iso_week(df: DataFrame, date: str = "incident_date") -> DataFrame:
    return df.withColumn("iso_week", iso_week(date))


def week_parity_split(df: DataFrame, date: str = "incident_date") -> DataFrame:
    """Add ``iso_week`` and ``split``: 'train' for odd weeks, 'test' for even, NULL without a date."""
    out = with_iso_week(df, date)
    return out.withColumn(
        "split", F.when(F.col("iso_week") % 2 == 1, F.lit(TRAIN))
                  .when(F.col("iso_week").isNotNull(), F.lit(TEST)))


def row_draw(df: DataFrame, seed: int, cols: list[str] | None = None):
    """Seeded uniform draw fixed by the row's values (identical rows share it)."""
    return uniform_draw(seed, *(cols or df.columns))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.4, 0.6), seed: int = 2300,
                 value_cols: list[str] | None = None) -> DataFrame:
    """Add ``part``: 'a' with probability ``weights[0] / sum(weights)``, else 'b'.

    The draw depends only on the seed and the row's values, so the split is
    the same whatever the file layout or partitioning.
    """
    share = weights[0] / float(sum(weights))
    draw = row_draw(df, seed, value_cols)
    return df.withColumn("part", F.when(draw < F.lit(share), F.lit("a")).otherwise(F.lit("b")))


def top_up_training(df: DataFrame, fraction: float = 0.4, seed: int = 2300,
                    value_cols: list[str] | None = None) -> DataFrame:
    """Week-parity split, then move a seeded ``fraction`` of even-week rows into training.

    ``df`` must already carry ``split`` from :func:`week_parity_split`.
    """
    if fraction <= 0:
        return df
    cols = value_cols or [c for c in df.columns if c not in ("split", "iso_week")]
    draw = uniform_draw(seed, *cols)
    return df.withColumn(
        "split", F.when((F.col("split") == TEST) & (draw < F.lit(fraction)), F.lit(TRAIN))
                  .otherwise(F.col("split")))


def classifier_rows(clustered: DataFrame) -> DataFrame:
    """Rows usable by the classifiers: a valid date and a valid hour, with features and split."""
    rows = time_features(clustered).filter(
        F.col("incident_date").isNotNull() & F.col("hour").isNotNull())
    return week_parity_split(rows)
