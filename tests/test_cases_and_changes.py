"""Anomaly cases, steady calls, weekly sales changes and current values of topics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tidewater.plans import incidents, sales, topics, users

from conftest import MEDIUM, ODD, assert_same_rows

CASES = [
    (incidents.anomaly_cases, incidents.ANOMALY_CASES_SQL),
    (users.proxy_beacons, users.PROXY_BEACONS_SQL),
    (sales.node_sales_changes, sales.NODE_SALES_CHANGES_SQL),
    (topics.topic_current_values, topics.TOPIC_CURRENT_VALUES_SQL),
]


@pytest.mark.parametrize("folder", [MEDIUM, ODD], ids=["usual", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, job, sql, folder):
    assert assert_same_rows(job(spark, folder), sql, folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cases_by_hand(spark):
    windows = spark.createDataFrame([(i, "c") for i in range(1, 7)], "an_row_id long, cluster_identifier string")
    # 3-1-2 is a chain, 4 and 5 only meet through an unknown anomaly, and 6 has no links.
    links = [(3, 10), (1, 10), (1, 11), (2, 11), (2, 11), (2, 12), (4, 20), (9, 20), (9, 21), (5, 21), (4, None), (5, None)]
    got = incidents.cases(windows, spark.createDataFrame(links, "an_row_id long, ds_row_id long"))
    assert rows(got) == [(1, "c", 1, 3, 3, 2), (2, "c", 1, 3, 3, 1), (3, "c", 1, 3, 3, 1), (4, "c", 4, 1, 1, 0), (5, "c", 5, 1, 1, 0), (6, "c", 6, 1, 0, 0)]


def test_cases_without_links(spark):
    windows = spark.createDataFrame([(1, "c")], "an_row_id long, cluster_identifier string")
    assert rows(incidents.cases(windows, spark.createDataFrame([], "an_row_id long, ds_row_id long"))) == [(1, "c", 1, 1, 0, 0)]


def test_steady_calls_by_hand(spark):
    line = lambda time, host: ("u", "01/02/2025", time, host, "1")
    lines = [line(f"10:{m:02}", "clock") for m in (0, 10, 20, 30, 30, 40)] + [line(f"10:{m:02}", "page") for m in (0, 1, 3, 7, 15)]
    lines += [line("10:00", "rare"), line("10:61", "clock"), line("11:00", None)]
    got = users.steady_calls(spark.createDataFrame(lines, "cs_username string, date string, time string, cs_host string, Id string"))
    at = lambda minute: dt.datetime(2025, 2, 1, 10, minute)
    assert rows(got) == [("u", "clock", 5, at(0), at(40), 10.0, 0.0), ("u", "page", 5, at(0), at(15), 3.0, 1.5 / 3)]


def test_weekly_changes_by_hand(spark):
    nodes = spark.createDataFrame([(1, []), (2, [1]), (3, [1, None]), (4, [1])], "id int, parents array<int>")
    sold = lambda node, price, day: (node, Decimal(price) if price else None, dt.datetime(2025, 1, day, 12))
    # Weeks start on 6, 13 and 20 January; nothing is sold in the second.
    facts = [sold(2, "5", 6), sold(4, "5", 12), sold(3, "1", 12), sold(2, "7", 20), sold(4, "-2", 21), sold(9, "8", 27), sold(2, None, 28)]
    got = sales.weekly_changes(spark.createDataFrame(facts, "product int, price decimal(18,2), sold_at timestamp"), nodes)
    a, b = dt.date(2025, 1, 13), dt.date(2025, 1, 20)
    assert sorted(tuple(r) for r in got.where("node_id != 3").collect()) == [
        (1, a, 0, -11, 2, -5), (1, b, 5, 5, 2, 7), (2, a, 0, -5, None, None), (2, b, 7, 7, None, None), (4, a, 0, -5, None, None), (4, b, -2, -2, None, None),
    ]


def test_an_old_record_does_not_bring_back_a_deleted_key(spark, tmp_path):
    schema = "topic string, partition int, offset long, key string, value string, timestamp timestamp"
    at = lambda second: dt.datetime(2025, 1, 1, 0, 0, second)
    first = [("t", 0, 1, "a", "x", at(1)), ("t", 0, 3, "a", None, at(3)), ("t", 0, 4, "", "y", at(4)), ("t", 0, 5, None, "z", at(5))]
    second = [("t", 0, 2, "a", "old", at(2)), ("t", 0, 4, "", "y", at(4)), ("t", 1, 0, "b", "n", at(4))]
    third = [("t", 0, 6, "a", "back", at(6)), ("t", 1, 1, "b", None, at(4))]
    found = []
    for part in (first, second, third):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        found.append([r[1:3] for r in rows(topics.follow_changes(stream, str(tmp_path / "state")))])
    assert found == [[("", "y")], [("", "y"), ("b", "n")], [("", "y"), ("a", "back")]]
