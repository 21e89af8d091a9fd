"""Classifiers on export part files, and the random forest, held against their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from precinct.operators import features, naive_bayes
from precinct.plans import category_models as cm
from precinct.plans.classifier_jobs import nb_features
from precinct.schemas import CLUSTERED_INCIDENTS
from tests.conftest import data_dir

HEADER = "Id,Category,DayOfWeek,Date,Time,District,X,Y,Cluster"


def test_clustered_lines_are_split_into_typed_columns(spark):
    # Made-up lines, some of them deliberately damaged.
    lines = [HEADER, '7,"FRAUD, CARD",Monday,1/5/2015,7:05,,1.5,nan,3\r', "", "8,cut,Monday", "x,A,,,,,,2,four"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in cm.parse_clustered_lines(df).collect())
    assert got == [("f", 1, 7, "FRAUD, CARD", "Monday", "1/5/2015", "7:05", None, 1.5, None, 3),
                   ("f", 4, None, "A", None, None, None, None, None, 2.0, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_part_files_train_and_test_both_models(spark, tmp_path, scale):
    target = str(tmp_path / "out")
    result = cm.classify_export_parts_job(spark, data_dir(scale), target)
    got = result.toPandas()
    share, n = got.topped_up.mean(), len(got)
    assert abs(share - 0.4) <= 3 * math.sqrt(0.24 / n)
    assert got.categorical.isna().equals(got.topped_up) and got.multinomial.notna().all()
    tested = got[~got.topped_up]
    accuracy = {r.model: (r.total, r.accuracy_pct) for r in spark.read.parquet(f"{target}/accuracy").collect()}
    for model, own in (("categorical", tested), ("multinomial", got)):
        assert accuracy[model] == (len(own), pytest.approx(100 * (own.actual == own[model]).mean()))
    assert spark.read.csv(f"{target}/predictions").count() == len(tested)

    # The categorical predictions follow from the odd weeks and the topped-up lines.
    lines = spark.read.parquet(f"{data_dir(scale)}/clustered_part_lines.parquet")
    rows = features.classifier_rows(cm.parse_clustered_lines(lines)).dropna(subset=["category", "day_of_week", "cluster"])
    drawn = result.select("file_name", "line_no", "topped_up", "categorical")
    rows = rows.join(drawn, ["file_name", "line_no"], "left")
    model = naive_bayes.fit_categorical_nb(rows.where("split = 'train' OR topped_up"), nb_features())
    again = naive_bayes.predict(rows.where("NOT topped_up"), model, nb_features())
    assert again.where(~F.col("predicted").eqNullSafe(F.col("categorical"))).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forest_predicts_at_least_as_well_as_the_commonest_category(spark, tmp_path, scale):
    target = str(tmp_path / "out")
    got = cm.category_model_job(spark, data_dir(scale), target).toPandas()
    rows = cm.classifier_input(spark, data_dir(scale))
    train = rows.where("split = 'train'").select("category").toPandas().category
    assert len(got) == rows.where("split = 'test'").count()
    assert set(got.predicted) <= set(train) and got.probability.gt(0).all() and got.probability.le(1).all()
    base = (got.actual == train.mode()[0]).mean()
    assert (got.actual == got.predicted).mean() >= base - 3 * math.sqrt(base * (1 - base) / len(got))
    assert {r.model for r in spark.read.parquet(f"{target}/accuracy").collect()} == {"random_forest", "naive_bayes"}


def test_one_category_or_no_training_row(spark, tmp_path):
    tested, learned = "01/05/2015", "01/12/2015"  # ISO weeks 2 and 3
    rows = [(i, "THEFT", "Monday", day, "10:00", None, x, 0.0, 1) for i, (day, x) in
            enumerate([(learned, 1.0), (learned, None), (tested, 1.0), (tested, float("nan"))])]
    spark.createDataFrame(rows, CLUSTERED_INCIDENTS).write.parquet(str(tmp_path / "one/clustered_incidents.parquet"))
    got = cm.category_model_job(spark, str(tmp_path / "one")).collect()
    assert [(r.predicted, r.probability) for r in got] == [("THEFT", 1.0)] * 2
    spark.createDataFrame(rows[2:], CLUSTERED_INCIDENTS).write.parquet(str(tmp_path / "none/clustered_incidents.parquet"))
    got = cm.category_model_job(spark, str(tmp_path / "none")).collect()
    assert [(r.predicted, r.probability) for r in got] == [(None, None)] * 2
