"""Lookup and salted joins give exactly the rows of a plain join, however skewed the keys."""

from __future__ import annotations

import pytest

from precinct.operators.joins import hot_keys, lookup_join, salted_join


def _skewed(spark):
    # Made-up rows: key (1.0, 2.0) holds a third of the big side, plus keys without a match.
    big = [(i, 1.0, 2.0) for i in range(3000)]
    big += [(3000 + i, float(i % 50), float(i % 7)) for i in range(6000)]
    small = [(float(a), float(b), a * 10 + b) for a in range(40) for b in range(7)]
    big_df = spark.createDataFrame(big, "id long, y double, x double")
    small_df = spark.createDataFrame(small, "y double, x double, cluster int")
    return big_df, small_df


def _rows(df):
    return sorted(tuple(r) for r in df.select("id", "y", "x", "cluster").collect())


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0], ids=["broadcast", "salted"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_equals_plain_join(spark, broadcast_rows, how):
    big, small = _skewed(spark)
    want = _rows(big.join(small, ["y", "x"], how))
    assert _rows(lookup_join(big, small, ["y", "x"], how, broadcast_rows)) == want


def test_hot_key_is_found_and_spread(spark):
    big, small = _skewed(spark)
    assert (1.0, 2.0) in hot_keys(big, ["y", "x"], fraction=0.1)
    joined = salted_join(big, small, ["y", "x"], "inner", salts=8)
    assert _rows(joined) == _rows(big.join(small, ["y", "x"], "inner"))
