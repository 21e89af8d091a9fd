"""Reports over time and area numbers against their DuckDB statements."""

from __future__ import annotations

import pytest

from precinct.plans import area_reports as ar
from precinct.schemas import CLUSTERED_INCIDENTS
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    (ar.hotspot_backtest, ar.HOTSPOT_BACKTEST_SQL),
    (ar.weekly_area_alerts, ar.WEEKLY_AREA_ALERTS_SQL),
    (ar.area_number_crosswalk, ar.AREA_NUMBER_CROSSWALK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck_for(scale), sql)


def test_scores_that_differ_in_the_last_place_do_not_tie(spark):
    # (n_c + 1) * n / (n + C) of two values whose quotients round to the same double.
    rows = spark.createDataFrame([(1, 10**12, 1), (1, 10**12 + 1, 1)], "n_c long, n long, categories long")
    low, high = rows.orderBy("n").select(*ar._exact_score("n_c", "n", "categories")).collect()
    assert tuple(low) < tuple(high)


def test_a_later_year_does_not_change_an_earlier_ranking(spark, tmp_path):
    # Made-up rows: area 1 leads in 2014, area 2 only from 2015 on.
    rows = [(i, "THEFT", "Monday", f"01/05/{year}", "10:00", None, 0.0, 0.0, area)
            for i, (year, area) in enumerate([(2014, 1)] * 3 + [(2015, 2)] * 2 + [(2015, 1)] + [(2016, 2)] * 4)]
    folder = tmp_path / "data"
    spark.createDataFrame(rows, CLUSTERED_INCIDENTS).write.parquet(str(folder / "clustered_incidents.parquet"))
    got = {(r.year, r.dimension): (r.incidents, r.hits) for r in ar.hotspot_backtest(spark, str(folder), 1).collect()}
    assert got == {(2015, "area"): (3, 1), (2015, "hour"): (3, 3), (2016, "area"): (4, 0), (2016, "hour"): (4, 4)}
