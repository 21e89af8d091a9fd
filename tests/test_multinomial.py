"""Multinomial Naive Bayes: labels against DuckDB, predictions against a NumPy brute force."""

from __future__ import annotations

import numpy as np

from precinct.operators import multinomial as mn
from precinct.plans import classifier_jobs as cj
from tests.conftest import assert_same_rows


def test_index_labels(spark, duck, sf):
    assert_same_rows(cj.index_labels(spark, sf), duck, cj.INDEX_LABELS_SQL)


def test_predictions_match_brute_force(spark, sf):
    rows = mn.hash_features(cj.classifier_input(spark, sf))
    labels = mn.index_labels(rows)
    train = rows.filter("split = 'train'")
    fitted = mn.fit_multinomial_nb(train, labels)
    tr = train.select("category", "features").collect()
    classes = sorted({r["category"] for r in tr})
    nf = mn.NUM_FEATURES
    counts = np.zeros((len(classes), nf))
    docs = np.zeros(len(classes))
    for r in tr:
        i = classes.index(r["category"])
        docs[i] += 1
        v = r["features"]
        counts[i, v.indices] += v.values
    log_prior = np.log(docs + 1) - np.log(docs.sum() + len(classes))
    log_like = np.log(counts + 1) - np.log(counts.sum(axis=1, keepdims=True) + nf)
    test = mn.predict_multinomial_nb(rows.filter("split = 'test'"), fitted)
    got = test.select("features", "predicted").collect()
    for r in got[:2000]:
        v = r["features"]
        score = log_prior + log_like[:, v.indices] @ v.values
        assert r["predicted"] == classes[int(np.argmax(score))]
    assert fitted.train_classes == classes


def test_job_predicts_only_training_classes(spark, sf):
    out = cj.multinomial_nb_job(spark, sf)
    train_classes = {r[0] for r in out.filter("split = 'train'").select("actual").distinct().collect()}
    preds = out.filter("split = 'test'").select("predicted").distinct().collect()
    assert {r[0] for r in preds} <= train_classes
    assert out.filter("split = 'train' AND predicted IS NOT NULL").count() == 0


def test_compare_models(spark, sf):
    rows = {r["model"]: r for r in cj.compare_nb_models(spark, sf).collect()}
    assert set(rows) == {"categorical", "multinomial"}
    assert rows["categorical"]["total"] == rows["multinomial"]["total"]
    acc = cj.categorical_nb_accuracy(spark, sf).first()
    assert rows["categorical"]["correct"] == acc["correct"]


def test_compare_with_same_top_up(spark, sf):
    rows = {r["model"]: r for r in cj.compare_nb_models(spark, sf, top_up=0.4).collect()}
    base = {r["model"]: r for r in cj.compare_nb_models(spark, sf).collect()}
    assert rows["categorical"]["total"] == rows["multinomial"]["total"] < base["categorical"]["total"]
