"""Merging and counting intervals, against plain Python and rows written out by hand."""

from __future__ import annotations

import random

import pytest

from tidewater.operators import intervals


def test_touching_intervals_merge_and_others_do_not(spark):
    rows = [("a", 1, 5), ("a", 5, 9), ("a", 10, 12), ("b", 2, 3), (None, 0, 0), (None, 0, 4), ("c", -(2**63), 2**63 - 1), ("c", 7, 8)]
    got = intervals.merged_intervals(spark.createDataFrame(rows, "k string, s long, e long"), ["k"], "s", "e")
    assert {tuple(r) for r in got.collect()} == {
        ("a", 1, 9, 2), ("a", 10, 12, 1), ("b", 2, 3, 1), (None, 0, 4, 2), ("c", -(2**63), 2**63 - 1, 2),
    }


@pytest.mark.parametrize("gap", [0, 2])
def test_one_key_with_most_intervals_over_many_partitions(spark, gap):
    r = random.Random(gap)
    rows = [(r.choice("aaaab"), s := r.randint(0, 5000), s + r.choice([0, 1, 3, 60 if r.random() < 0.1 else 2])) for _ in range(800)]
    want = []
    for k, s, e in sorted(rows):
        if want and want[-1][0] == k and s <= want[-1][2] + gap:
            want[-1] = (k, want[-1][1], max(want[-1][2], e), want[-1][3] + 1)
        else:
            want.append((k, s, e, 1))
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all shuffle partitions
    try:
        got = intervals.merged_intervals(spark.createDataFrame(rows, "k string, s long, e long"), ["k"], "s", "e", gap).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert sorted(tuple(x) for x in got) == want


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_points_are_counted_with_both_ends(spark, keys):
    r = random.Random(8)
    points = [(r.choice(["a", "b", None]), r.choice([r.randint(0, 90), None])) for _ in range(400)]
    spans = [(i, r.choice(["a", "b", None]), s := r.randint(-5, 95), s + r.randint(0, 40)) for i in range(60)]
    got = intervals.count_in_intervals(
        spark.createDataFrame(points, "k string, t long"), spark.createDataFrame(spans, "i long, k string, s long, e long"), "t", "s", "e", ["i"], keys
    )
    inside = lambda k, s, e: sum(t is not None and s <= t <= e and (not keys or k == p) for p, t in points)
    assert {(x.i, x.points) for x in got.collect()} == {(i, inside(k, s, e)) for i, k, s, e in spans}
