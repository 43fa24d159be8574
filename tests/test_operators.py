"""Library operators that no named job exercises on its own: keyed tables, files, paging, joins."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import keyed, paging, prepare
from tidewater.sources import files

from conftest import SMALL


def test_upsert_later_version_wins_and_missing_columns_keep(spark):
    base = spark.createDataFrame([(1, "a", 10, 1), (2, "b", 20, 1)], "k int, s string, n int, v int")
    # Changes omit column n: it keeps its base value; a null in s replaces it.
    changes = spark.createDataFrame([(1, None, 2), (3, "c", 1), (2, "late", 0)], "k int, s string, v int")
    out = {r["k"]: (r["s"], r["n"], r["v"]) for r in keyed.upsert(base, changes, "k", "v").collect()}
    assert out == {1: (None, 10, 2), 2: ("b", 20, 1), 3: ("c", None, 1)}


def test_upsert_changes_win_ties(spark):
    base = spark.createDataFrame([(1, "old", 5)], "k int, s string, v int")
    changes = spark.createDataFrame([(1, "new", 5)], "k int, s string, v int")
    assert keyed.upsert(base, changes, "k", "v").first()["s"] == "new"


def test_cells_round_trip(spark):
    df = spark.createDataFrame([("1", "x", None), ("2", None, "y")], "id string, a string, b string")
    cells = keyed.rows_to_cells(df, "id", ["a", "b"])
    back = keyed.cells_to_rows(cells, ["a", "b"]).orderBy("id").collect()
    assert [tuple(r) for r in back] == [("1", "x", None), ("2", None, "y")]


def test_counters_any_split(spark):
    rows = spark.createDataFrame([("u", 1), ("u", 2), ("v", 3), ("u", 4)], "k string, x int")
    inc = {"n": F.lit(1).cast("long"), "s": F.col("x").cast("long")}
    whole = {r["k"]: (r["n"], r["s"]) for r in keyed.counters(rows, ["k"], inc).collect()}
    first = keyed.counters(rows.where("x < 3"), ["k"], inc)
    rest = keyed.counters(rows.where("x >= 3"), ["k"], inc)
    split = {r["k"]: (r["n"], r["s"]) for r in keyed.apply_counters(first, rest, ["k"]).collect()}
    assert whole == split


def test_keyed_table_rejects_null_keys(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "k int, s string")
    bad = keyed.create_keyed_table(df, str(tmp_path / "t"), "k")
    assert bad.count() == 1
    assert keyed.scan_keyed(spark, str(tmp_path / "t"), df.schema).count() == 1


def test_read_directory_decodes_gzip_and_skips_decoys(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("h\n1\n2\n")
    with gzip.open(folder / "b.csv.gz", "wt") as f:
        f.write("h\n3\n")
    (folder / "notes.txt").write_text("skip me\n")
    out = files.read_directory(spark, str(folder), "*csv*")
    got = sorted((r["file_name"], r["value"]) for r in out.collect())
    assert got == [("a.csv", "1"), ("a.csv", "2"), ("a.csv", "h"), ("b.csv.gz", "3"), ("b.csv.gz", "h")]
    assert all(r["file_size"] > 0 for r in out.select("file_size").collect())


def test_csv_to_parquet_infers_and_rejects_same_target(spark, tmp_path):
    src = str(tmp_path / "csv")
    spark.createDataFrame([("1", "2.5")], "a string, b string").write.option("header", True).csv(src)
    out = files.csv_to_parquet(spark, src, str(tmp_path / "pq"))
    assert dict(out.dtypes) == {"a": "int", "b": "double"}
    with pytest.raises(ValueError):
        files.csv_to_parquet(spark, src, src)


def test_append_rows_aligns_to_stored_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "id long, s string").write.parquet(path)
    files.append_rows(spark.createDataFrame([("b", 2)], "s string, id int"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b")]


def test_avro_round_trip(spark, tmp_path):
    df = spark.read.parquet(os.path.join(SMALL, "orders.parquet"))
    files.write_avro(df, str(tmp_path / "a"))
    back = files.read_avro(spark, str(tmp_path / "a"))
    assert back.count() == df.count() and back.columns == df.columns


def test_joins_and_semi_join(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, s string")
    ids = spark.createDataFrame([(1,), (1,), (4,)], "id int")
    assert paging.join_ids(rows, ids, "id").count() == 2
    assert paging.attach_rows(ids, rows, "id").where("s IS NULL").count() == 1
    assert paging.filter_by_ids(rows, ids, "id").count() == 1
    assert paging.intersect_rows(rows.select("id"), ids).count() == 1


def test_deep_slice_uses_dense_numbers(spark):
    df = spark.range(0, 250_000).select((F.col("id") * 7 % 250_000).alias("k"))
    got = [r["k"] for r in paging.slice_rows(df, ["k"], 120_000, 5).collect()]
    assert got == [120_000, 120_001, 120_002, 120_003, 120_004]


def test_keyset_pages_cover_each_id_once(spark):
    df = spark.range(0, 95).select((F.col("id") * 3).alias("k"))
    pages = paging.page_numbers(df, "k", 10).collect()
    assert sorted(r["k"] for r in pages) == list(range(0, 285, 3))
    counts = {}
    for r in pages:
        counts[r["page"]] = counts.get(r["page"], 0) + 1
    assert all(c == 10 for p, c in counts.items() if p != max(counts)) and counts[max(counts)] == 5


def test_prepare_helpers(spark):
    df = spark.createDataFrame([("Id", None), ("1", None), (None, "x")], "Id string, t string")
    dropped = prepare.drop_repeated_headers(df, "Id")
    assert dropped.count() == 2
    filled = prepare.fill_empty(dropped).collect()
    assert {r["t"] for r in filled} == {"", "x"}
    tokens = spark.createDataFrame([(["a", "b"],)], "tok array<string>")
    row = tokens.select(*prepare.apply_fields("tok", [("second", 1), ("first", 0), ("third", 2)])).first()
    assert tuple(row) == ("a", "b", None) and row.__fields__ == ["first", "second", "third"]


def test_sample_is_stable_and_reproducible(spark):
    df = spark.range(0, 5000)
    a = {r["id"] for r in prepare.sample_ids(df, "id", 0.2, 0).collect()}
    b = {r["id"] for r in prepare.sample_ids(df.repartition(7), "id", 0.2, 0).collect()}
    assert a == b and 800 < len(a) < 1200


def test_cast_fields_reports_first_failure(spark):
    df = spark.createDataFrame([("1", "2025-03-01"), ("x", "bad"), ("2", "nope")], "a string, d string")
    out = prepare.cast_fields(
        df, {"a_int": F.col("a").try_cast("int"), "d_ts": F.try_to_timestamp("d", F.lit("yyyy-MM-dd"))}, ["a", "d"]
    ).collect()
    assert [r["failed"] for r in out] == [None, "a_int", "d_ts"]
