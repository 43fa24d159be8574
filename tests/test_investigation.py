"""Incident periods, common values, user sessions, hour scores and user clusters."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidewater.operators import segments
from tidewater.plans import incidents, users

from conftest import MEDIUM, ODD, assert_same_rows

CASES = [
    (incidents.cluster_incident_periods, incidents.CLUSTER_INCIDENT_PERIODS_SQL),
    (incidents.anomaly_common_values, incidents.ANOMALY_COMMON_VALUES_SQL),
    (users.proxy_user_sessions, users.PROXY_USER_SESSIONS_SQL),
    (users.proxy_hour_scores, users.PROXY_HOUR_SCORES_SQL),
]


@pytest.mark.parametrize("folder", [MEDIUM, ODD], ids=["usual", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, job, sql, folder):
    assert assert_same_rows(job(spark, folder), sql, folder)


def at(ms):
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)


@pytest.fixture(scope="module")
def small(spark):
    """Three anomalies of one cluster, of which two touch, one of another and two with bad windows."""
    windows = [(1, "c", 1, 5), (2, "c", 5, 9), (3, "c", 20, 30), (4, "d", 0, 100), (5, "c", None, 9), (6, "c", 9, 8)]
    rows = [(10, at(1), "u", "h"), (11, at(5), "v", None), (12, at(9), "v", "h"), (13, at(9.001), "v", "h"), (14, at(25), None, None), (15, None, "u", "h")]
    links = [(1, 10), (1, 10), (1, 11), (2, 11), (2, 12), (2, 14), (3, 14), (4, 99), (4, 15), (9, 10), (5, 10)]
    return (
        spark.createDataFrame(windows, "an_row_id long, cluster_identifier string, before_start_date long, after_end_date long"),
        spark.createDataFrame(rows, "ds_row_id long, datetime timestamp, cs_username string, cs_host string"),
        spark.createDataFrame(links, "an_row_id long, ds_row_id long"),
    )


def test_incident_periods_by_hand(small):
    assert sorted(tuple(r) for r in incidents.incident_periods(*small).collect()) == [("c", 1, 9, 2, 3, 3), ("c", 20, 30, 1, 1, 1), ("d", 0, 100, 1, 5, 0)]


def test_common_values_by_hand(small):
    assert sorted(tuple(r) for r in incidents.common_values(*small, ["cs_username", "cs_host"]).collect()) == [
        (1, "cs_host", "h", 1, 2, 1, 2), (1, "cs_username", "u", 1, 2, 1, 2),
        (2, "cs_host", "h", 1, 2, 1, 2), (2, "cs_username", "v", 2, 2, 2, 2),
    ]


def test_sessions_by_hand(spark):
    line = lambda user, time, id_, host: (user, "01/02/2025", time, id_, host)
    rows = [
        line("a", "10:00", "1", "h"), line("a", "10:30", "1", None), line("a", "11:01", "2", "h"), line("a ", "10:10", "3", "x"),
        line("a", "25:00", "4", "h"), line(None, "10:00", "5", "h"), ("a", "31/02/2025", "10:00", "6", "h"), ("cs_username", "date", "time", "Id", "cs_host"),
        ("a", "02/02/2025", "00:05", "7", "y"), line("a", "23:50", "8", "z"),
    ]
    got = users.user_sessions(spark.createDataFrame(rows, "cs_username string, date string, time string, Id string, cs_host string"))
    day = dt.datetime(2025, 2, 1)
    clock = lambda h, m: day + dt.timedelta(hours=h, minutes=m)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", clock(10, 0), clock(10, 30), 1, 1), ("a", clock(11, 1), clock(11, 1), 1, 1),
        ("a", clock(23, 50), clock(24, 5), 2, 2), ("a ", clock(10, 10), clock(10, 10), 1, 1),
    ]


@pytest.mark.parametrize("folder", [MEDIUM, ODD], ids=["usual", "odd"])
def test_user_clusters_are_settled_and_close(spark, folder):
    rows = users.proxy_user_clusters(spark, folder).toPandas()
    x = np.log1p(rows[users.PROFILE].to_numpy(float))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    assert sorted(rows.cluster.unique()) == list(range(1, 9))
    means = np.stack([x[rows.cluster == c].mean(axis=0) for c in range(1, 9)])
    away = np.linalg.norm(x[:, None] - means, axis=2)
    own = away[np.arange(len(x)), rows.cluster - 1]
    assert (own <= 1.01 * away.min(axis=1) + 1e-12).mean() >= 0.99
    assert (own**2).sum() <= (x**2).sum() / 2
    counts = rows.groupby("cs_username").first()
    assert_same_rows(
        spark.createDataFrame(counts.reset_index()[["cs_username", *users.PROFILE]]),
        "SELECT cs_username, count(*), count(DISTINCT cs_host), count(*) FILTER (WHERE s_action = 'TCP_DENIED') FROM "
        "(SELECT DISTINCT ON (src_file, src_line) * FROM proxy_log) WHERE Id <> 'Id' AND cs_username IS NOT NULL GROUP BY ALL",
        folder,
    )


def test_each_different_point_gets_a_cluster_when_there_are_few(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5), (1, 5), (40, 5), (900, 5)], "a long, b long")
    segments.learn_clusters(rows, ["a", "b"], 3, str(tmp_path / "model"))
    placed = segments.load_clusters(str(tmp_path / "model"))(rows).collect()
    assert len({r.cluster for r in placed}) == 3 and placed[0].cluster == placed[1].cluster and placed[0].__fields__ == ["a", "b", "cluster"]
