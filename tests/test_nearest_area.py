"""Nearest places against brute force: the job on the tables, the search on ties and extremes."""

from __future__ import annotations

import numpy as np
import pytest

from precinct.functions.place_tree import PlaceTree
from precinct.operators.nearest_places import attach_nearest, nearest_places
from precinct.plans.nearest_area import ATTACH_NEAREST_AREA_SQL, attach_nearest_area_job
from precinct.sources.writers import read_clustered_parts
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, tmp_path, scale):
    target = str(tmp_path / "out")
    got = attach_nearest_area_job(spark, data_dir(scale), target)
    assert_same_rows(got, duck_for(scale), ATTACH_NEAREST_AREA_SQL)
    assert read_clustered_parts(spark, target).count() == got.count()


def test_ties_far_points_and_few_places(spark):
    points = spark.createDataFrame([(x / 4, y / 4) for x in range(-8, 9) for y in range(-8, 9)] + [(1e9, -1e9), (0.0, 0.0)],
                                   "x double, y double")
    places = [(float(x), float(y), 10 * x + y) for x in (-1, 0, 1) for y in (-1, 0, 1)] + [(0.0, 0.0, -5), (1e6, 3.0, 1)]
    for own in (places, places[:1], []):
        got = [tuple(r) for r in nearest_places(points, spark.createDataFrame(own, "x double, y double, cluster int")).collect()]
        want = []
        for x, y in {tuple(p) for p in points.collect()} if own else []:
            d2, cluster = min(((x - a) ** 2 + (y - b) ** 2, c) for a, b, c in own)
            want.append((x, y, cluster, d2**0.5))
        assert sorted(got) == sorted(want)
        for most in (0, 100):  # by the grid and by the tree
            rows = attach_nearest(points, spark.createDataFrame(own, "x double, y double, cluster int"), most).collect()
            assert {tuple(r) for r in rows} == set(want) and len(rows) == (points.count() if own else 0)


def _most_rows(step) -> int:
    """The most rows that any step of an executed plan gave."""
    rows = step.metrics().get("numOutputRows")
    inner = [getattr(step, name)() for kind, name in (("AdaptiveSparkPlanExec", "executedPlan"), ("QueryStageExec", "plan"))
             if step.getClass().getSimpleName().endswith(kind)]
    below = step.children()
    inner += [below.apply(i) for i in range(below.size())]
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, inner)])


def test_each_point_meets_few_of_many_places(spark):
    draw = np.random.default_rng(5)
    places, points = draw.random((20_000, 2)), draw.random((4_000, 2))
    area = draw.integers(0, 40, len(places))
    table = spark.createDataFrame([(float(x), float(y), int(c)) for (x, y), c in zip(places, area)], "x double, y double, cluster int")
    wanted = spark.createDataFrame(points.tolist(), "x double, y double")
    for scouts in ({}, {"scouts": 2_000}):  # all places, and a sample of them
        found = nearest_places(wanted, table, **scouts)
        got = {(r.x, r.y): (r.cluster, r.distance) for r in found.collect()}
        for x, y in points:
            square = (x - places[:, 0]) ** 2 + (y - places[:, 1]) ** 2
            cluster, distance = got[x, y]
            assert cluster == area[square.argmin()] and distance == pytest.approx(square.min() ** 0.5)
        assert len(got) == len(points)
        assert _most_rows(found._jdf.queryExecution().executedPlan()) < 3 * len(points) + len(places)


def test_tree_equals_all_distances():
    draw = np.random.default_rng(3)
    for size in (1, 15, 17, 1000, 5000):
        x, y = draw.integers(0, 60, (2, size)) / 4
        area = draw.integers(-5, 40, size).astype(np.int32)
        px, py = draw.integers(-20, 300, (2, 700)) / 16
        square = (px[:, None] - x) ** 2 + (py[:, None] - y) ** 2
        want = np.where(square == square.min(1, keepdims=True), area, 99).min(1)
        got, best = PlaceTree(x, y, area).nearest(px, py)
        assert (got == want).all() and (best == square.min(1)).all()
