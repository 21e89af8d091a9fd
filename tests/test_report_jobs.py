"""Reports over incidents and the clustered export, against DuckDB and error bounds."""

from __future__ import annotations


import pytest

from precinct.plans import report_jobs as rj
from tests.conftest import assert_same_rows

CASES = [
    (rj.latest_offence_versions, rj.LATEST_OFFENCE_VERSIONS_SQL),
    (rj.category_monthly_trend, rj.CATEGORY_MONTHLY_TREND_SQL),
    (rj.incident_validation_report, rj.INCIDENT_VALIDATION_REPORT_SQL),
    (rj.category_weekday_hour_profile, rj.CATEGORY_WEEKDAY_HOUR_PROFILE_SQL),
    (rj.area_profile, rj.AREA_PROFILE_SQL),
    (rj.approx_top_addresses, rj.APPROX_TOP_ADDRESSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    from tests.conftest import duck_for
    assert_same_rows(job(spark, odd), duck_for("odd"), sql)


def test_latest_versions_idempotent(spark, sf):
    from precinct.operators.versions import latest_versions
    once = rj.latest_offence_versions(spark, sf)
    assert once.count() == latest_versions(once).count()


def test_approx_distinct_points_within_bound(spark, sf, duck):
    exact = duck.execute("SELECT count(*), count(DISTINCT (y, x)) FROM incidents WHERE x IS NOT NULL "
                         "AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)").fetchone()
    row = rj.approx_distinct_points(spark, sf).first()
    assert row["rows"] == exact[0]
    assert abs(row["points"] - exact[1]) <= 0.02 * exact[1]


def test_approx_incidents_per_area_within_bound(spark, sf, duck):
    exact = dict(duck.execute("SELECT cluster, count(DISTINCT incident_id) FROM clustered_incidents "
                              "GROUP BY cluster").fetchall())
    for r in rj.approx_distinct_incidents_per_area(spark, sf).collect():
        assert abs(r["incidents"] - exact[r["cluster"]]) <= 0.05 * exact[r["cluster"]]


def test_delay_quantiles_rank_bound(spark, sf, duck):
    delays = {}
    for cat, d in duck.execute(rj.REPORT_DELAYS_SQL).fetchall():
        delays.setdefault(cat, []).append(d)
    for r in rj.approx_report_delay_quantiles(spark, sf).collect():
        vals = sorted(delays[r["category"]])
        n = len(vals)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(v < got - 1e-9 for v in vals)
            hi = sum(v <= got + 1e-9 for v in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r["category"], q)
