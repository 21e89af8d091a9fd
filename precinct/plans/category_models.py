"""Classifiers of an incident's category: both Naive Bayes models on export part files, and a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.parsing import (
    WEEKDAYS, csv_fields, csv_line_pattern, finite_double, unquote, usable_point, whole_number)
from precinct.operators import evaluation, features as feat, multinomial as mn, naive_bayes as nb
from precinct.plans.classifier_jobs import SEED, categorical_nb_accuracy, classifier_input, nb_features
from precinct.session import scratch_path, stored
from precinct.sources import csv_lines
from precinct.sources.tables import table_path
from precinct.sources.writers import CLUSTERED_COLUMNS, CLUSTERED_HEADER, write_headerless_csv


def parse_clustered_lines(lines: DataFrame) -> DataFrame:
    """Lines ``(file_name, line_no, line)`` of a clustered export as its typed columns.

    Header copies, empty lines and lines without nine well-formed fields give no
    row; numbers that cannot be read are NULL.
    """
    data = csv_lines.drop_header_rows(lines, ",".join(CLUSTERED_HEADER)).where(
        F.col("line").rlike(csv_line_pattern(len(CLUSTERED_HEADER))))
    parsers = {"incident_id": whole_number, "x": finite_double, "y": finite_double, "cluster": whole_number}
    fields = data.select("file_name", "line_no", csv_fields("line").alias("f"))
    return fields.select("file_name", "line_no", *(
        parsers.get(name, lambda text: text)(unquote(F.col("f")[i])).alias(name)
        for i, name in enumerate(CLUSTERED_COLUMNS)))


def classify_export_parts_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              top_up: float = 0.4, seed: int = SEED) -> DataFrame:
    """Train and test both Naive Bayes classifiers on the lines of a clustered export's part files.

    Odd ISO weeks train both. The categorical model also trains on a ``top_up``
    share of the even-week lines, drawn by file and line number, and predicts the
    others; the multinomial model predicts every even-week line. Returns one row per
    even-week line: ``(file_name, line_no, actual, topped_up, categorical,
    multinomial)``. A model without training rows predicts NULL.

    Under ``output_dir`` (or a fresh folder under the checkpoint folder) lie the
    categorical predictions as headerless CSV (``predictions``) and the accuracy of
    each model (``accuracy``).
    """
    target = (output_dir or scratch_path(spark, "part-classifiers")).rstrip("/")
    lines = spark.read.parquet(table_path(data_dir, "clustered_part_lines"))
    rows = feat.classifier_rows(parse_clustered_lines(lines)).dropna(subset=["category", "day_of_week", "cluster"])
    rows = rows.withColumn("odd_week", F.col("split") == feat.TRAIN)
    rows = feat.top_up_training(rows, top_up, seed, value_cols=["file_name", "line_no"])
    rows = stored(rows.select("file_name", "line_no", "category", "day_of_week", "month", "hour", "cluster",
                              "odd_week", "split"), "part-rows")
    tested = rows.where(~F.col("odd_week")).withColumn("topped_up", F.col("split") == feat.TRAIN)

    model = nb.fit_categorical_nb(rows.where(F.col("split") == feat.TRAIN), nb_features())
    if model.classes:
        tested = nb.predict(tested, model, nb_features(), "categorical", where=~F.col("topped_up"))
    else:
        tested = tested.withColumn("categorical", F.lit(None).cast("string"))
    odd = mn.hash_features(rows.where("odd_week"))
    if odd.isEmpty():
        tested = tested.withColumn("multinomial", F.lit(None).cast("string"))
    else:
        fitted = mn.fit_multinomial_nb(odd, mn.index_labels(odd))
        tested = mn.predict_multinomial_nb(mn.hash_features(tested), fitted, "multinomial")
    out = stored(tested.select("file_name", "line_no", F.col("category").alias("actual"), "topped_up",
                               "categorical", "multinomial"), "part-predictions")
    model.release()

    write_headerless_csv(out.where(~F.col("topped_up")).select("actual", "categorical"), f"{target}/predictions")
    measured = [_accuracy(out, name) for name in ("categorical", "multinomial")]
    measured[0].unionByName(measured[1]).write.parquet(f"{target}/accuracy")
    return out


def _accuracy(preds: DataFrame, model: str) -> DataFrame:
    """One row ``(model, correct, total, accuracy_pct)`` over the rows that ``model`` predicted."""
    own = preds.select("actual", F.col(model).alias("predicted")).where("predicted IS NOT NULL")
    return evaluation.accuracy(own).select(F.lit(model).alias("model"), "*")


def _numbers() -> dict[str, Column]:
    """Time and place of a classifier row as numbers; what is missing gets a value of its own."""
    located = usable_point("x", "y") & (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    return {
        "f_weekday": F.coalesce(F.array_position(F.array(*map(F.lit, WEEKDAYS)), F.initcap("day_of_week")), F.lit(0)),
        "f_month": F.col("month"), "f_hour": F.col("hour"), "f_area": F.coalesce("cluster", F.lit(-1)),
        "f_x": F.when(located, F.col("x")).otherwise(-999.0), "f_y": F.when(located, F.col("y")).otherwise(-999.0),
    }


def category_model_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, trees: int = 20,
                       depth: int = 8, seed: int = SEED) -> DataFrame:
    """Predict categories with a random forest on weekday, month, hour, area and point.

    Odd ISO weeks train and even ones test, as for the categorical Naive Bayes
    model. Returns ``(incident_id, actual, predicted, probability)`` per test row;
    without training rows the last two are NULL. Under ``output_dir`` (or a fresh
    folder under the checkpoint folder) lie the fitted ``model`` and the
    ``accuracy`` of the forest beside that of Naive Bayes.
    """
    target = (output_dir or scratch_path(spark, "category-model")).rstrip("/")
    rows = classifier_input(spark, data_dir).withColumns(_numbers())
    train = rows.where((F.col("split") == feat.TRAIN) & F.col("category").isNotNull())
    test = rows.where(F.col("split") == feat.TEST).select("incident_id", F.col("category").alias("actual"), *_numbers())
    if train.isEmpty():
        return test.select("incident_id", "actual", F.lit(None).cast("string").alias("predicted"),
                           F.lit(None).cast("double").alias("probability"))
    # "keep" adds a spare class, so that a single category can be learned too.
    labels = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc",
                           handleInvalid="keep").fit(train)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(_numbers()), outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed),
    ]).fit(labels.transform(train)).copy()  # without the training summary, which would not go to tasks with it
    model.write().save(f"{target}/model")

    best = F.col("prediction").cast("int")
    preds = model.transform(test).select(
        "incident_id", "actual", F.element_at(F.array(*map(F.lit, labels.labels)), best + 1).alias("predicted"),
        vector_to_array("probability")[best].alias("probability"))
    preds = stored(preds, "category-predictions")
    bayes = categorical_nb_accuracy(spark, data_dir).select(F.lit("naive_bayes").alias("model"), "*")
    forest = evaluation.accuracy(preds).select(F.lit("random_forest").alias("model"), "*")
    forest.unionByName(bayes).write.parquet(f"{target}/accuracy")
    return preds
