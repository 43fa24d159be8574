"""Nearest vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions.jsonx import parse_vector
from tidewater.operators import nearest


def check(found, vectors, k):
    """Distances equal those of brute force at every rank, and each belongs to the neighbour listed."""
    ids = np.array(sorted(vectors))
    got = {}
    for r in found:
        got.setdefault(r.vec_id, []).append((r["rank"], r.neighbour_id, r.d2))
    for i in ids:
        near = sorted(((vectors[i] - vectors[j]) ** 2).sum() for j in ids if j != i and len(vectors[j]) == len(vectors[i]))[:k]
        mine = sorted(got.pop(i, []))
        assert [m[0] for m in mine] == list(range(1, len(near) + 1)) and len({m[1] for m in mine} - {i}) == len(near)
        assert np.allclose([m[2] for m in mine], near, rtol=1e-9, atol=0)
        assert all(m[2] == ((vectors[i] - vectors[m[1]]) ** 2).sum() for m in mine)
    assert not got


@pytest.mark.parametrize("rows", [7, 1024])
def test_matches_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(nearest, "PIVOTS", 5)
    r = np.random.default_rng(2)
    middles = r.normal(size=(12, 6)) * 20
    vectors = {int(i): middles[i % 12] + r.normal(size=6) for i in range(0, 900, 3)}
    vectors |= {i: np.ones(6) for i in range(1000, 1060)}  # copies
    vectors |= {2000: np.array([1.0]), 2001: np.array([3.0]), 2002: np.array([1.0, 2.0])}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id long, vector array<double>").repartition(4)
    check(nearest.nearest_vectors(df, 4, rows).collect(), vectors, 4)


def test_vectors_from_text_take_part_only_if_every_number_is_finite(spark):
    texts = ["1,2", " 1 , 2.5 ", "4e0,-2", "", None, "1,x", "1,NaN", "Infinity,2", "1,,2", "7"]
    lines = spark.createDataFrame(list(enumerate(texts)), "vec_id long, line string")
    got = nearest.nearest_vectors(nearest.usable_vectors(lines, "vec_id", parse_vector(F.col("line"))))
    assert sorted((r.vec_id, r["rank"], r.neighbour_id, r.d2) for r in got.collect()) == [
        (0, 1, 1, 0.25), (0, 2, 2, 25.0), (1, 1, 0, 0.25), (1, 2, 2, 29.25), (2, 1, 0, 25.0), (2, 2, 1, 29.25),
    ]


def test_no_vectors(spark):
    assert nearest.nearest_vectors(spark.createDataFrame([], "id long, vector array<double>")).collect() == []


def test_vectors_are_not_shuffled_to_each_other(spark):
    df = spark.range(100).selectExpr("id", "array(cast(id as double), id % 7.0d) as vector")
    plan = nearest.nearest_vectors(df, 3, 16)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # of the neighbours found, to rank them
