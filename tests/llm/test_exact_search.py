"""Exact search against all scores, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from precinct.llm import exact_search as es

VECTORS = "vec_id long, vector array<long>, rank int, score long, shard int, asks string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, 3, "x") for i, v in rows], VECTORS)


def _plain(known, asking, count):
    out = {}
    for q, a in asking:
        scores = sorted({(-sum(x * y for x, y in zip(a, b)), i) for i, b in known if i != q})[:count]
        out |= {(q, k): (i, -s) for k, (s, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("size, most", [(40, 3), (40, 10 ** 7), (2, 100)])
def test_search_equals_all_scores(spark, size, most):
    draw = np.random.default_rng(size + most)
    rows = [(i, draw.integers(-most, most + 1, size).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]  # copies of one vector
    asking = [r for r in rows if r[0] % 9 == 7] + [(5000, [0] * size)]
    odd = [(6000, None), (6001, [1] * (size + 1)), (6002, [None] * size), (None, [1] * size), rows[3]]
    want = _plain(rows, asking, 6)
    for shard, turn in ((10_000, 10_000), (90, 11)):
        got = es.largest_products(_frame(spark, rows + odd), _frame(spark, asking + odd[:4]), 6, shard, turn).collect()
        assert len(got) == len(want)
        assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == want


def test_most_queries_stop_before_the_lists_end(monkeypatch):
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 30, (3000, 32)).astype(np.int64)
    stops = []
    read = es._read
    monkeypatch.setattr(es, "_read", lambda v: (stops.append(1) or x for x in read(v)))
    found = {k: rows.tolist() for k, rows, _ in es.search_lists(np.arange(3000), vectors, np.arange(50), vectors[:50], 5)}
    assert len(found) == 50 and len(stops) < len(es.STOPS)


def test_few_or_no_vectors(spark):
    one = [(1, [2, 3])]
    assert es.largest_products(_frame(spark, []), _frame(spark, one)).count() == 0
    assert es.largest_products(_frame(spark, one), _frame(spark, one)).count() == 0
    assert es.largest_products(_frame(spark, one), _frame(spark, [])).count() == 0
    got = es.largest_products(_frame(spark, [*one, (2, [0, -1])]), _frame(spark, one)).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, -3)]


def test_embeddings_are_rounded_down(spark):
    rows = [(1, [0.01, -0.01]), (2, [float("nan"), 1.0]), (3, None), (4, [float("inf"), 0.0]), (5, [None, 1.0])]
    got = es.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [(r.vec_id, r.vector) for r in got] == [(1, [2, -3])]
