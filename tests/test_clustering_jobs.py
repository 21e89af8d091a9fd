"""Clustering jobs against DuckDB statements and k-means laws."""

from __future__ import annotations

import math

import pytest

from precinct.plans import clustering_jobs as cl
from tests.conftest import assert_same_rows

CASES = [
    (cl.read_points, cl.READ_POINTS_SQL),
    (cl.drop_missing_coordinates, cl.DROP_MISSING_COORDINATES_SQL),
    (cl.row_count, cl.ROW_COUNT_SQL),
    (cl.assign_nearest_centroid, cl.ASSIGN_NEAREST_CENTROID_SQL),
    (cl.update_centroids, cl.UPDATE_CENTROIDS_SQL),
    (cl.distortion, cl.DISTORTION_SQL),
    (cl.write_assignments_csv, cl.WRITE_ASSIGNMENTS_CSV_SQL),
    (cl.attach_clusters_job, cl.ATTACH_CLUSTERS_JOB_SQL),
    (cl.write_clustered_parts, cl.WRITE_CLUSTERED_PARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


def test_seed_centroids_distinct_and_stable(spark, sf):
    a = cl.seed_centroids(spark, sf).orderBy("cluster").collect()
    assert [r["cluster"] for r in a] == list(range(1, 41))
    assert len({(r["lat"], r["lon"]) for r in a}) == 40
    b = cl.seed_centroids(spark, sf).orderBy("cluster").collect()
    assert a == b


def test_sample_points_size(spark, sf, duck):
    n = duck.execute("SELECT count(*) FROM incidents WHERE x IS NOT NULL AND y IS NOT NULL "
                     "AND NOT isnan(x) AND NOT isnan(y)").fetchone()[0]
    got = cl.sample_points(spark, sf).count()
    assert abs(got - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0], ids=["broadcast", "salted-shuffle"])
def test_attach_clusters_both_join_paths(spark, duck, sf, broadcast_rows):
    from precinct.sources.tables import read_assignments, read_incidents

    merged = cl.attach_clusters(read_incidents(spark, sf), read_assignments(spark, sf), broadcast_rows)
    assert_same_rows(merged, duck, cl.ATTACH_CLUSTERS_JOB_SQL)
