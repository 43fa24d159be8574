"""Values that are easily lost on the way: control characters, empty strings, long windows, chains."""

import datetime as dt
import gzip
import io
import tarfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions.cells import is_digits
from tidewater.functions.edits import parse_edits
from tidewater.functions.text import tokenize
from tidewater.operators.components import connected_components
from tidewater.operators.traceback import counts_in_windows, rows_in_windows
from tidewater.sources import files

# Made-up cells for the test.
CELLS = [None, "", "\\N", " padded ", 'a "quoted" one', "two\nlines", "back\rwards"]


def test_csv_keeps_every_cell(spark, tmp_path):
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(CELLS)], "id string, cell string")
    files.write_csv(df, f"{tmp_path}/cells")
    back = {r.id: r.cell for r in files.read_csv(spark, f"{tmp_path}/cells", schema=df.schema).collect()}
    assert back == {str(i): c for i, c in enumerate(CELLS)}


def test_lines_end_at_line_feeds_only(spark, tmp_path):
    files.write_lines(spark.createDataFrame([("a\rb",), ("",)], "value string"), f"{tmp_path}/lines")
    assert sorted(r.value for r in files.read_lines(spark, f"{tmp_path}/lines").collect()) == ["", "a\rb"]


def test_edits_with_control_characters_parse(spark):
    # Made-up chat lines for the test.
    lines = ["\u0002[[A]] M http://x * bob * (+5) hi", "[[A\u0001B]] M http://x * bob * (-5) hi\u0001there"]
    rows = parse_edits(spark.createDataFrame([(x,) for x in lines], "m string"), "m", []).collect()
    assert sorted((r.title, r.byte_diff, r.summary) for r in rows) == [("A", 5, "hi"), ("A\u0001B", -5, "hi\u0001there")]


def test_patterns_reach_the_end_of_the_text(spark):
    row = spark.range(1).select(is_digits(F.lit("12\n")), tokenize(F.lit("  \r"))).first()
    assert row[0] is False and row[1] == ["", "", "\r"]


def test_a_shuffled_chain_is_one_component(spark):
    order = [i * 387 % 1009 for i in range(1009)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = connected_components(edges).collect()
    assert len(found) == 1009 and {r.component for r in found} == {0}


def test_a_window_may_end_in_the_year_9999(spark):
    rows = spark.createDataFrame([(i, dt.datetime(2025, 3, 1 + i % 28, i % 24)) for i in range(100)], "row int, datetime timestamp")
    far = 253402300799000
    windows = spark.createDataFrame([(1, 0, far), (2, 1741000000000, 1741000060000), (3, far, far)], "an_row_id long, before_start_date long, after_end_date long")
    found = rows_in_windows(rows, windows).groupBy("an_row_id").count().collect()
    assert {r.an_row_id: r["count"] for r in found if r.an_row_id != 2} == {1: 100}


def test_a_stream_reads_a_folder_of_part_files(spark, tmp_path):
    spark.range(10).repartition(3).write.parquet(f"{tmp_path}/numbers.parquet")
    stream = files.table_stream(spark, str(tmp_path), "numbers")
    query = stream.writeStream.format("memory").queryName("numbers_read").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("numbers_read").count() == 10


def test_keys_in_windows_are_counted_before_they_meet_the_windows(spark):
    """Windows of very different lengths, with rows on their bounds; nothing is shuffled after the join."""
    r = np.random.default_rng(8)
    hour = 3_600_000
    rows = [(i, int(t), f"u{i % 7}" if i % 11 else None) for i, t in enumerate(r.integers(0, 900 * hour, 600))]
    spans = [(int(a), int(a + n)) for a, n in zip(r.integers(-9 * hour, 900 * hour, 60), 10 ** r.uniform(0, 10, 60))]
    spans += [(rows[5][1], rows[5][1]), (-(10**15), 10**15), (None, 5), (7, 5), (901 * hour, 902 * hour)]
    df = spark.createDataFrame(rows, "id long, ms long, user string").selectExpr("id", "timestamp_millis(ms) as datetime", "user")
    windows = spark.createDataFrame([(i, *s) for i, s in enumerate(spans)], "an_row_id long, before_start_date long, after_end_date long")
    counted = counts_in_windows(df, windows, "user")
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[0]
    total = Counter(u for _, _, u in rows)
    want = Counter((w, u) for w, (a, b) in enumerate(spans) if a is not None for _, t, u in rows if u and a <= t <= b)
    assert {(c.an_row_id, c.user): (c.rows_inside, c.all_rows) for c in counted.collect()} == {k: (n, total[k[1]]) for k, n in want.items()}
