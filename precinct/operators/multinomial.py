"""Multinomial Naive Bayes on hashed time-and-place tokens, with Spark ML.

Each row becomes the tokens ``[weekday, month (2 digits), hour (2 digits),
area]``; equal tokens from different features are one term, and terms are
hashed into a fixed number of buckets (``HashingTF``). Labels number the
categories alphabetically (by code point) from 0. Spark ML's Naive Bayes
trains with a distributed aggregation and predicts the position of the best
class among the labels it saw in training, so predictions are mapped back
through the sorted training categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.parsing import two_digits

NUM_FEATURES = 5000


def tokens(df: DataFrame, out: str = "tokens") -> DataFrame:
    """Add the token list ``[weekday, MM, HH, area]``; NULL values give no token."""
    return df.withColumn(out, F.array_compact(F.array(
        F.col("day_of_week"), two_digits("month"), two_digits("hour"),
        F.col("cluster").cast("string"))))


def hash_features(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``tokens`` and ``features``: the term-count vector of the hashed tokens."""
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    return hashing.transform(tokens(df))


def index_labels(df: DataFrame, label: str = "category") -> StringIndexerModel:
    """Categories of ``df`` numbered from 0 in code-point order (fit collects one row per class)."""
    indexer = StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc",
                            handleInvalid="skip")
    return indexer.fit(df.filter(F.col(label).isNotNull()))


def labeled_examples(df: DataFrame, labels: StringIndexerModel) -> DataFrame:
    """``(label, features)`` pairs, with ``features`` from :func:`hash_features`."""
    return labels.transform(df).select("label", "features")


@dataclass
class MultinomialNB:
    """A fitted model, the label index it was trained with, and its training categories."""

    model: NaiveBayesModel
    labels: StringIndexerModel
    train_classes: list[str]


def fit_multinomial_nb(train: DataFrame, labels: StringIndexerModel,
                       smoothing: float = 1.0, times: str | None = None) -> MultinomialNB:
    """Train on hashed rows of ``train`` (which carry ``features``).

    Rows may stand for several equal ones, whose number is in the column ``times``.
    """
    examples = labels.transform(train).select("label", "features", (F.col(times) if times else F.lit(1)).alias("times"))
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial", weightCol="times").fit(examples)
    seen = {r[0] for r in train.select("category").distinct().collect() if r[0] is not None}
    train_classes = [c for c in labels.labels if c in seen]
    return MultinomialNB(model, labels, train_classes)


def predict_multinomial_nb(df: DataFrame, fitted: MultinomialNB, out: str = "predicted") -> DataFrame:
    """Add the predicted category of every hashed row."""
    classes = F.array(*[F.lit(c) for c in fitted.train_classes])
    scored = fitted.model.transform(df)
    return (scored.withColumn(out, F.element_at(classes, F.col("prediction").cast("int") + 1))
                  .drop("rawPrediction", "probability", "prediction"))


def model_table(spark: SparkSession, fitted: MultinomialNB) -> DataFrame:
    """One row per training class: category, label, log prior and per-bucket log likelihoods."""
    pi = fitted.model.pi.toArray().tolist()
    theta = fitted.model.theta.toArray().tolist()
    index = {c: float(i) for i, c in enumerate(fitted.labels.labels)}
    rows = [(c, index[c], pi[i], theta[i]) for i, c in enumerate(fitted.train_classes)]
    return spark.createDataFrame(
        rows, "category string, label double, log_prior double, log_likelihoods array<double>")

