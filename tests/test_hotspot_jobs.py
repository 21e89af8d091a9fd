"""Hotspot and marginal-count jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from precinct.plans import hotspot_jobs as hj
from tests.conftest import assert_same_rows

CASES = [
    (hj.cluster_priors, hj.CLUSTER_PRIORS_SQL),
    (hj.hour_priors, hj.HOUR_PRIORS_SQL),
    (hj.category_counts, hj.CATEGORY_COUNTS_SQL),
    (hj.distinct_counts, hj.DISTINCT_COUNTS_SQL),
    (hj.fill_missing_counts, hj.FILL_MISSING_COUNTS_SQL),
    (hj.filter_category, hj.FILTER_CATEGORY_SQL),
    (hj.score_areas, hj.SCORE_AREAS_SQL),
    (hj.score_hours, hj.SCORE_HOURS_SQL),
    (hj.top_areas, hj.TOP_AREAS_SQL),
    (hj.top_hours, hj.TOP_HOURS_SQL),
    (hj.hotspot_report_job, hj.HOTSPOT_REPORT_JOB_SQL),
    (hj.hotspot_all_categories, hj.HOTSPOT_ALL_CATEGORIES_SQL),
    (hj.area_hour_hotspots, hj.AREA_HOUR_HOTSPOTS_SQL),
    (hj.hotspot_report_by_district, hj.HOTSPOT_REPORT_BY_DISTRICT_SQL),
    (hj.hotspot_report_by_year, hj.HOTSPOT_REPORT_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    from tests.conftest import duck_for
    assert_same_rows(job(spark, odd), duck_for("odd"), sql)


def test_report_from_csv_parts_matches(spark, duck, sf, tmp_path):
    from precinct.sources.tables import read_clustered
    from precinct.sources.writers import write_clustered_parts

    folder = str(tmp_path / "parts")
    write_clustered_parts(read_clustered(spark, sf), folder, 4)
    files = sorted(p for p in (tmp_path / "parts").iterdir() if p.name.endswith(".csv"))
    assert len(files) == 4
    assert all(f.read_text().splitlines()[0] == "Id,Category,DayOfWeek,Date,Time,District,X,Y,Cluster"
               for f in files)
    listed = ",".join(str(f) for f in files)
    assert_same_rows(hj.hotspot_report_from_parts(spark, listed), duck, hj.HOTSPOT_REPORT_JOB_SQL)


def test_district_spellings_rank_as_one(spark, tmp_path):
    from precinct.schemas import CLUSTERED_INCIDENTS

    # Made-up rows: two spellings of one district, one row without a district.
    rows = [
        (1, "THEFT", "Monday", "01/05/2015", "10:00", "MISSION", -122.4, 37.7, 1),
        (2, "THEFT", "Monday", "01/05/2015", "11:00", "mission ", -122.4, 37.7, 1),
        (3, "ASSAULT", "Monday", "01/05/2015", "12:00", "CENTRAL", -122.4, 37.7, 2),
        (4, "THEFT", "Monday", "01/05/2015", "13:00", None, -122.4, 37.7, 2),
    ]
    folder = tmp_path / "data"
    spark.createDataFrame(rows, CLUSTERED_INCIDENTS).write.parquet(str(folder / "clustered_incidents.parquet"))
    got = [tuple(r) for r in hj.hotspot_report_by_district(spark, str(folder)).collect()]
    # N = 4 rows, C = 2 categories: MISSION (2 + 1) * 2 / ((2 + 2) * 4), CENTRAL 1 / ((1 + 2) * 4).
    assert got == [(1, "MISSION", 6 / 16), (2, "CENTRAL", 1 / 12)]


def test_single_year_report_equals_the_plain_report(spark, tmp_path):
    from pyspark.sql import functions as F

    from precinct.functions.parsing import date_of
    from tests.conftest import data_dir

    rows = spark.read.parquet(f"{data_dir('sf0.01')}/clustered_incidents.parquet")
    one_year = rows.filter(F.col("date_text").endswith("/2015"))
    folder = tmp_path / "data"
    one_year.write.parquet(str(folder / "clustered_incidents.parquet"))
    by_year = hj.hotspot_report_by_year(spark, str(folder)).filter("year = 2015").drop("year")
    dated = one_year.filter(date_of("date_text").isNotNull())
    plain = hj.hotspot_report(dated, "THEFT")
    assert sorted(map(tuple, by_year.collect())) == sorted(map(tuple, plain.collect()))
