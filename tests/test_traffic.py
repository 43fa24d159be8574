from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.plans import traffic as t
from tidewater.sources import files

from conftest import MEDIUM, ODD, SMALL, assert_same_rows

CASES = [
    (t.traffic_time_parts, t.TRAFFIC_TIME_PARTS_SQL),
    (t.traffic_tumbling_by_hour, t.TRAFFIC_TUMBLING_BY_HOUR_SQL),
    (t.traffic_sliding_totals, t.TRAFFIC_SLIDING_TOTALS_SQL),
    (t.traffic_stream_restart, t.TRAFFIC_STREAM_RESTART_SQL),
    (t.traffic_closed_windows, t.TRAFFIC_CLOSED_WINDOWS_SQL),
    (t.traffic_to_csv, t.TRAFFIC_TO_CSV_SQL),
    (t.traffic_file_relay, t.TRAFFIC_FILE_RELAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, job, sql):
    assert_same_rows(job(spark, MEDIUM), sql, MEDIUM)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, job, sql):
    assert_same_rows(job(spark, ODD), sql, ODD)


def test_streaming_watermark_matches_arrival_batches(spark):
    """Spark's own watermark, one trigger per arrival batch, agrees with the batch form."""
    from tidewater.session import scratch_path
    from tidewater.streaming import jobs, windows

    df = t.traffic(spark, SMALL)
    arrivals = sorted(r[0] for r in df.select("arrived_at").distinct().collect())[:12]
    df = df.where(F.col("arrived_at").isin(arrivals))
    folder = scratch_path(spark, "closed-check")
    for arrived in arrivals:
        df.where(F.col("arrived_at") == arrived).coalesce(1).write.mode("append").parquet(f"{folder}/traffic.parquet")
    stream = files.table_stream(spark, folder, "traffic", max_files=1)
    closed = windows.closed_windows(stream, "datetime", "1 minute", "1 minute", t.known_bytes())
    jobs.write_batches(closed, f"{folder}/out", f"{folder}/cp", output_mode="append")
    got = {
        (r["window"]["start"], r["rows"], r["bytes"])
        for r in jobs.read_batches(spark, f"{folder}/out").collect()
    }
    kept, _ = windows.closed_windows_by_arrival(df, "datetime", "arrived_at", 60, 60, t.known_bytes())
    want = {(r["window_start"], r["rows"], r["bytes"]) for r in kept.collect()}
    # Append mode only emits windows the final watermark has closed; those must agree exactly.
    assert got and got <= want


def test_each_window_is_emitted_once_over_restarts(spark):
    """Arrivals in several runs, one of them split over two, against the stored table's windows and late rows."""
    from tidewater.session import scratch_path
    from tidewater.streaming import windows

    args = ("datetime", "arrived_at", 60, 60, t.known_bytes())
    df = t.traffic(spark, MEDIUM)
    folder, job = scratch_path(spark, "closing"), scratch_path(spark, "closing-job")
    arrivals = sorted(r[0] for r in df.select("arrived_at").distinct().collect())
    a, b = arrivals[len(arrivals) // 3], arrivals[len(arrivals) // 2]
    shared = (F.col("arrived_at") == b) & (F.col("sc_bytes") % 2 == 0)
    parts = [F.col("arrived_at") < a, F.col("arrived_at").between(a, b) & ~F.coalesce(shared, F.lit(False)), (F.col("arrived_at") > b) | shared]
    for part in parts:
        df.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/traffic.parquet")
        before = {r.window_start for r in windows.emitted_windows(spark, job).collect()} if part is not parts[0] else set()
        windows.close_windows(t.traffic_stream(spark, folder), job, *args)
        emitted = [r.window_start for r in windows.emitted_windows(spark, job).collect()]
        assert before < set(emitted) and len(emitted) == len(set(emitted))
    kept, late = windows.closed_windows_by_arrival(df, *args)
    assert sorted(windows.emitted_windows(spark, job, ended=True).collect()) == sorted(kept.collect())
    late = sorted(tuple(r) for r in late.collect())
    assert late and sorted(tuple(r) for r in windows.late_rows(spark, job).collect()) == late


def test_windows_close_by_hand(spark, tmp_path):
    """A row for a window that the watermark has passed is late; one for a window that ends later still counts."""
    import datetime as dt

    from tidewater.streaming import windows

    clock = lambda minute, second=0: dt.datetime(2025, 1, 1, 10, minute, second)
    rows = [(clock(0, 5), clock(1), 1), (clock(2, 30), clock(2), 2), (clock(0, 50), clock(3), 4), (clock(1, 59), clock(3), None), (clock(2), clock(4), -1)]
    df = spark.createDataFrame(rows, "datetime timestamp, arrived_at timestamp, sc_bytes long")
    kept, late = windows.closed_windows_by_arrival(df, "datetime", "arrived_at", 60, 60, t.known_bytes())
    assert sorted(tuple(r) for r in kept.collect()) == [(clock(0), 1, 1), (clock(1), 1, None), (clock(2), 2, 2)]
    assert [tuple(r) for r in late.collect()] == [(clock(3), 1)]


def test_restart_takes_only_new_files(spark):
    """Files that land between two runs count once, those that were there before are not read again."""
    from tidewater.session import scratch_path

    folder = scratch_path(spark, "restart-check")
    early, late = t.traffic(spark, SMALL).randomSplit([0.5, 0.5], seed=3)
    for part in (early, late):
        part.repartition(3).write.mode("append").parquet(f"{folder}/traffic.parquet")
        totals = t.minute_totals(t.traffic_stream(spark, folder), f"{folder}/job")
    assert_same_rows(totals, t.TRAFFIC_STREAM_RESTART_SQL, SMALL)


def test_relay_copies_files_unchanged_and_keeps_equal_names_apart(spark, tmp_path):
    from tidewater.streaming.delivery import relay_files

    source, target = tmp_path / "in", tmp_path / "out"
    for folder in ("day=1", "day=2"):
        (source / folder).mkdir(parents=True)
        (source / folder / "a.bin").write_bytes(folder.encode() * 1000)
    (source / "day=1" / "skip.txt").write_text("x")
    for _ in range(2):
        relay_files(spark, str(source), str(target), str(tmp_path / "checkpoint"), "*.bin")
    copied = {str(p.relative_to(target)): p.read_bytes() for p in target.rglob("*.bin")}
    assert copied == {f"{d}/a.bin": d.encode() * 1000 for d in ("day=1", "day=2")}
    assert not list(target.rglob("skip.txt"))
