"""Split and categorical Naive Bayes jobs against their DuckDB statements."""

from __future__ import annotations

import math

import pytest

from precinct.plans import classifier_jobs as cj
from tests.conftest import assert_same_rows

CASES = [
    (cj.time_features, cj.TIME_FEATURES_SQL),
    (cj.week_parity_split, cj.WEEK_PARITY_SPLIT_SQL),
    (cj.category_priors, cj.CATEGORY_PRIORS_SQL),
    (cj.contingency_counts, cj.CONTINGENCY_COUNTS_SQL),
    (cj.fit_categorical_nb, cj.FIT_CATEGORICAL_NB_SQL),
    (cj.score_categorical_nb, cj.SCORE_CATEGORICAL_NB_SQL),
    (cj.predict_categorical_nb, cj.PREDICT_CATEGORICAL_NB_SQL),
    (cj.categorical_nb_accuracy, cj.CATEGORICAL_NB_ACCURACY_SQL),
    (cj.nb_confusion_matrix, cj.NB_CONFUSION_MATRIX_SQL),
    (cj.nb_per_category_metrics, cj.NB_PER_CATEGORY_METRICS_SQL),
    (cj.nb_accuracy_by_week, cj.NB_ACCURACY_BY_WEEK_SQL),
    (cj.nb_feature_ablation, cj.NB_FEATURE_ABLATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    from tests.conftest import duck_for
    assert_same_rows(job(spark, odd), duck_for("odd"), sql)


def test_random_split_share_and_stability(spark, sf):
    parts = cj.random_split(spark, sf)
    rows = parts.collect()
    n = len(rows)
    share = sum(r["part"] == "a" for r in rows) / n
    assert abs(share - 0.4) <= 3 * math.sqrt(0.24 / n)
    again = cj.random_split(spark, sf).repartition(7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_top_up_keeps_odd_weeks_in_training(spark, sf):
    out = cj.top_up_training(spark, sf).collect()
    assert all(r["split"] == "train" for r in out if r["iso_week"] % 2 == 1)
    even = [r for r in out if r["iso_week"] % 2 == 0]
    share = sum(r["split"] == "train" for r in even) / len(even)
    assert abs(share - 0.4) <= 3 * math.sqrt(0.24 / len(even))


def test_categorical_job_writes_predictions(spark, sf, tmp_path):
    out = str(tmp_path / "preds")
    rows = cj.categorical_nb_job(spark, sf, output_dir=out)
    test = rows.filter("split = 'test'")
    written = spark.read.schema("actual string, predicted string").csv(out)
    assert written.count() == test.count() > 0
    assert rows.filter("split = 'train' AND predicted IS NOT NULL").count() == 0
    even = cj.week_parity_split(spark, sf).filter("split = 'test'").count()
    n = rows.filter("split = 'test'").count()
    assert n < even


def test_top_up_sweep_agrees_with_the_classifier(spark, sf):
    sweep = {r["top_up"]: r for r in cj.nb_top_up_sweep(spark, sf, shares=(0.0, 0.4)).collect()}
    base = cj.categorical_nb_accuracy(spark, sf).first()
    assert (sweep[0.0]["correct"], sweep[0.0]["total"]) == (base["correct"], base["total"])
    job = cj.categorical_nb_job(spark, sf, output_dir=None)
    test = job.filter("split = 'test'")
    assert sweep[0.4]["total"] == test.count()
    assert sweep[0.4]["correct"] == test.filter("actual = predicted").count()
    assert sweep[0.4]["train_rows"] == job.filter("split = 'train'").count()
    assert sweep[0.0]["train_rows"] + sweep[0.0]["total"] == sweep[0.4]["train_rows"] + sweep[0.4]["total"]
    assert sweep[0.0]["train_rows"] < sweep[0.4]["train_rows"]


def test_saved_predictions_give_the_job_accuracy(spark, sf, tmp_path):
    out = str(tmp_path / "preds")
    got = cj.categorical_nb_saved_predictions(spark, sf, output_dir=out).first()
    sweep = cj.nb_top_up_sweep(spark, sf, shares=(0.4,)).first()
    assert (got["correct"], got["total"]) == (sweep["correct"], sweep["total"])
    assert got["accuracy_pct"] == pytest.approx(sweep["accuracy_pct"])
