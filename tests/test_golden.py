"""Hand-computed results: dirty export files, hotspot scores, both classifiers, ISO weeks."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest

from precinct.plans import classifier_jobs as cj
from precinct.plans import hotspot_jobs as hj
from precinct.schemas import CLUSTERED_INCIDENTS

# Made-up clustered export rows; expected values below were worked out by hand with fractions.
ROWS = [
    (1, "THEFT", "Friday", "01/02/2015", "18:00", "NORTH", -122.41, 37.79, 1),
    (2, "THEFT", "Friday", "01/16/2015", "18:30", "NORTH", -122.41, 37.79, 1),
    (3, "THEFT", "Monday", "01/12/2015", "10:05", "NORTH", -122.41, 37.79, 1),
    (4, "THEFT", "Friday", "10/09/2015", "18:45", "SOUTH", -122.42, 37.72, 2),
    (5, "ASSAULT", "Saturday", "01/03/2015", "01:10", "SOUTH", -122.42, 37.72, 2),
    (6, "ASSAULT", "Saturday", "10/10/2015", "01:40", "SOUTH", -122.42, 37.72, 2),
    (7, "FRAUD", "Monday", "10/05/2015", "10:00", "WEST", -122.49, 37.76, 10),
    (8, "THEFT", "Friday", "01/09/2015", "18:15", "NORTH", -122.41, 37.79, 1),
    (9, "ASSAULT", "Saturday", "10/17/2015", "01:20", "SOUTH", -122.42, 37.72, 2),
    (10, "FRAUD", "Monday", "10/12/2015", "10:30", "WEST", -122.49, 37.76, 10),
    (11, "THEFT", "Sunday", "02/08/2015", "23:00", "EAST", -122.38, 37.74, 3),
]

F = Fraction


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden")
    spark.createDataFrame(ROWS, CLUSTERED_INCIDENTS).write.parquet(str(path / "clustered_incidents.parquet"))
    return str(path)


def _report(spark, folder, category):
    rows = hj.hotspot_report_job(spark, folder, category=category).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r["dimension"], r["rank"])):
        out.setdefault(r["dimension"], []).append((r["value"], r["score"]))
    return out


@pytest.mark.parametrize("category,areas,hours", [
    ("THEFT",
     [(1, F(20, 77)), (2, F(8, 77)), (3, F(1, 22)), (10, F(2, 55))],
     [(18, F(20, 77)), (10, F(1, 11)), (1, F(1, 22)), (23, F(1, 22))]),
    ("NO SUCH CATEGORY",
     [(1, F(4, 77)), (2, F(4, 77)), (10, F(2, 55)), (3, F(1, 44))],
     [(18, F(4, 77)), (1, F(1, 22)), (10, F(1, 22)), (23, F(1, 44))]),
])
def test_hotspot_scores_and_ties(spark, folder, category, areas, hours):
    got = _report(spark, folder, category)
    for dim, want in (("area", areas), ("hour", hours)):
        assert [v for v, _ in got[dim]] == [v for v, _ in want]
        for (_, score), (_, exact) in zip(got[dim], want):
            assert score == pytest.approx(float(exact), rel=1e-12)


def test_week_parity_split_of_the_rows(spark, folder):
    split = {r["incident_id"]: r["split"] for r in cj.week_parity_split(spark, folder).collect()}
    assert [split[i] for i in range(1, 12)] == ["train"] * 7 + ["test"] * 4


# Class scores before logs, per test row: ASSAULT, FRAUD, THEFT; then the prediction.
CATEGORICAL = {
    8: ((F(1, 875), F(1, 1344), F(512, 7203)), "THEFT"),
    9: ((F(27, 875), F(1, 672), F(8, 7203)), "ASSAULT"),
    10: ((F(1, 875), F(1, 84), F(16, 7203)), "FRAUD"),
    11: ((F(1, 1750), F(1, 1344), F(2, 7203)), "FRAUD"),
}


def test_categorical_scores_predictions_and_accuracy(spark, folder):
    scores = {(r["incident_id"], r["category"]): r["log_score"]
              for r in cj.score_categorical_nb(spark, folder).collect()}
    for row, (exact, _) in CATEGORICAL.items():
        for category, value in zip(("ASSAULT", "FRAUD", "THEFT"), exact):
            assert math.exp(scores[(row, category)]) == pytest.approx(float(value), rel=1e-9)
    preds = {r["incident_id"]: r["predicted"] for r in cj.predict_categorical_nb(spark, folder).collect()}
    assert preds == {row: p for row, (_, p) in CATEGORICAL.items()}
    acc = cj.categorical_nb_accuracy(spark, folder).first()
    assert (acc["correct"], acc["total"], acc["accuracy_pct"]) == (3, 4, 75.0)


# Log scores per test row (ASSAULT, FRAUD, THEFT) and the prediction of the hashed model.
MULTINOMIAL = {
    8: ((-33.892846, -35.681409, -29.229522), "THEFT"),
    9: ((-31.002474, -34.295115, -31.596646), "ASSAULT"),
    10: ((-33.199699, -30.829379, -30.785715), "THEFT"),
    11: ((-35.279140, -35.681409, -34.774700), "THEFT"),
}


def test_multinomial_log_scores_and_predictions(spark, folder):
    from pyspark.sql import functions as Fn

    from precinct.operators import features as feat
    from precinct.operators import multinomial as mn

    rows = mn.hash_features(cj.classifier_input(spark, folder))
    labels = mn.index_labels(rows)
    fitted = mn.fit_multinomial_nb(rows.filter(Fn.col("split") == feat.TRAIN), labels)
    test = rows.filter(Fn.col("split") == feat.TEST)
    raw = {r["incident_id"]: r["rawPrediction"].toArray().tolist()
           for r in fitted.model.transform(test).collect()}
    for row, (want, _) in MULTINOMIAL.items():
        assert raw[row] == pytest.approx(list(want), abs=1e-6)
    preds = cj.multinomial_predictions(cj.classifier_input(spark, folder)).filter("split = 'test'")
    assert {r["incident_id"]: r["predicted"] for r in preds.collect()} == \
        {row: p for row, (_, p) in MULTINOMIAL.items()}


@pytest.mark.parametrize("date,week,split", [
    ("12/28/2014", 52, "test"), ("12/29/2014", 1, "train"), ("01/04/2015", 1, "train"),
    ("01/05/2015", 2, "test"), ("12/31/2015", 53, "train"), ("01/03/2016", 53, "train"),
    ("01/04/2016", 1, "train"), ("01/01/2017", 52, "test"),
])
def test_iso_weeks_at_year_ends(spark, tmp_path, date, week, split):
    row = (1, "THEFT", "Monday", date, "12:00", "NORTH", -122.4, 37.7, 1)
    path = tmp_path / "clustered_incidents.parquet"
    spark.createDataFrame([row], CLUSTERED_INCIDENTS).write.parquet(str(path))
    got = cj.week_parity_split(spark, str(tmp_path)).first()
    assert (got["iso_week"], got["split"]) == (week, split)


# Made-up raw export files: a mid-file header, a part without header, empty and NaN coordinates.
PART_0 = """Id,Category,DayOfWeek,Date,Time,District,X,Y
1,THEFT,Friday,01/02/2015,07:00,NORTH,-122.41,37.79
2,"FRAUD, CARD",Friday,1/2/2015,7:30,NORTH,-122.41,37.79
Id,Category,DayOfWeek,Date,Time,District,X,Y
3,THEFT,Friday,01/02/2015,08:00,NORTH,-122.41,
4,THEFT,Friday,01/02/2015,08:00,NORTH,,37.79
5,THEFT,Friday,01/02/2015,08:00,NORTH,-122.41,NaN
"""
PART_1 = "6,ASSAULT,Monday,02/30/2015,23:59,SOUTH,-122.42,37.72\n"


def test_dirty_export_parts_load_and_attach(spark, tmp_path):
    import datetime

    from precinct.plans import clustering_jobs as cl
    from precinct.plans import ingest_jobs as ij
    from precinct.schemas import AREA_ASSIGNMENTS, INCIDENTS

    parts = tmp_path / "parts"
    parts.mkdir()
    (parts / "part-0.csv").write_text(PART_0)
    (parts / "part-1.csv").write_text(PART_1)
    loaded = {r["incident_id"]: r for r in
              ij.ingest_export_files(spark, str(parts), str(tmp_path / "out")).collect()}
    assert sorted(loaded) == [1, 2, 3, 4, 5, 6]
    assert loaded[2]["category"] == "FRAUD, CARD"
    assert loaded[1]["hour"] == loaded[2]["hour"] == 7
    assert loaded[6]["incident_date"] is None
    usable = sorted(i for i, r in loaded.items() if r["lat"] is not None and r["lon"] is not None)
    assert usable == [1, 2, 6]

    when = datetime.datetime(2015, 1, 2)
    incidents = spark.createDataFrame(
        [(i, 1, r["category"], "d", r["day_of_week"], "01/02/2015", r["time"], r["district"], "NONE",
          "a", r["lon"], r["lat"], when) for i, r in loaded.items()], INCIDENTS)
    # Assignment rows repeat per point, as saved by a fit.
    assignments = spark.createDataFrame(
        [(1, 37.79, -122.41), (1, 37.79, -122.41), (2, 37.72, -122.42)], AREA_ASSIGNMENTS)
    merged = cl.attach_clusters(incidents, assignments).collect()
    assert sorted((r["incident_id"], r["cluster"]) for r in merged) == [(1, 1), (2, 1), (6, 2)]
