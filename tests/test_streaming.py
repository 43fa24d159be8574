from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.jsonx import parse_object, typed_field
from tidewater.plans import proxy, topics, traffic
from tidewater.session import scratch_path
from tidewater.sources import files
from tidewater.streaming import jobs, stateful

from conftest import MEDIUM, SMALL, assert_same_rows


STREAM_JOBS = [
    ("traffic", traffic.traffic_tumbling_by_hour, traffic.TRAFFIC_TUMBLING_BY_HOUR_SQL),
    ("traffic", traffic.traffic_to_csv, traffic.TRAFFIC_TO_CSV_SQL),
    ("traffic", traffic.traffic_file_relay, traffic.TRAFFIC_FILE_RELAY_SQL),
    ("topic_records", topics.topic_ingest, topics.TOPIC_INGEST_SQL),
    ("topic_records", topics.running_word_counts, topics.RUNNING_WORD_COUNTS_SQL),
    ("topic_records", topics.edit_bytes_running_sum, topics.EDIT_BYTES_RUNNING_SUM_SQL),
    ("topic_records", topics.message_fan_out, topics.MESSAGE_FAN_OUT_SQL),
    ("proxy_log", proxy.proxy_incremental_ingest, proxy.PROXY_INCREMENTAL_INGEST_SQL),
]


@pytest.mark.parametrize("table,job,sql", STREAM_JOBS, ids=[j[1].__name__ for j in STREAM_JOBS])
def test_tables_of_many_files_and_of_none_with_rows(spark, table, job, sql):
    folder = scratch_path(spark, "many-files")
    files.table(spark, SMALL, table).repartition(5).write.parquet(f"{folder}/{table}.parquet")
    assert_same_rows(job(spark, folder), sql, SMALL)
    empty = scratch_path(spark, "no-rows")
    files.table(spark, SMALL, table).limit(0).write.parquet(f"{empty}/{table}.parquet")
    seeded = 2 if job is topics.running_word_counts else 0
    assert job(spark, empty).count() == seeded


def test_running_sums_survive_a_restart(spark):
    """Both running totals, fed in three parts with a restart after each, equal one run over all."""
    folder = scratch_path(spark, "running-sum-check")
    records = topics.topic_records(spark, MEDIUM)
    day = F.date_format("timestamp", "yyyyMMdd")
    for part in (day < "20250310", (day >= "20250310") & (day < "20250320"), day >= "20250320"):
        records.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")
        stream = files.table_stream(spark, folder, "topic_records")
        topics.running_edit_bytes(stream, f"{folder}/plain")
        edits = stream.where(F.col("topic") == topics.EDITS_TOPIC).dropDuplicates(["partition", "offset"]).select(
            "timestamp", "partition", "offset", F.lit(0).alias("k"),
            typed_field(parse_object("value"), "byteDiff", "bigint").alias("byte_diff"),
        ).where(F.col("byte_diff").isNotNull())
        summed = stateful.running_sum(edits, ["k"], "byte_diff", ["timestamp", "partition", "offset"])
        jobs.write_batches(summed, f"{folder}/keyed/out", f"{folder}/keyed/checkpoint")
    for name in ("plain", "keyed"):
        out = jobs.read_batches(spark, f"{folder}/{name}/out").select("partition", "offset", "byte_diff", "running_total")
        assert_same_rows(out, topics.EDIT_BYTES_RUNNING_SUM_SQL, MEDIUM)


def test_per_batch_counts_reset(spark):
    folder = scratch_path(spark, "per-batch")
    df = topics.topic_records(spark, SMALL).where(F.col("topic") == topics.LINES_TOPIC)
    for part in range(3):
        df.where(F.col("offset") % 3 == part).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")
    stream = files.table_stream(spark, folder, "topic_records", max_files=1)
    stateful.per_batch_counts(topics.words(stream.select("value")), ["word"], f"{folder}/out", f"{folder}/cp")
    per_batch = jobs.read_batches(spark, f"{folder}/out")
    total = per_batch.groupBy("word").agg(F.sum("count").alias("n"))
    want = topics.words(df.select("value")).groupBy("word").count()
    assert sorted(map(tuple, total.collect())) == sorted(map(tuple, want.collect()))
    assert per_batch.select("batch").distinct().count() == 3


def test_json_helpers(spark):
    from tidewater.functions.jsonx import json_field, json_to_map, parse_vector

    # Made-up JSON records for the test.
    df = spark.createDataFrame([('{"k": 5, "s": "x", "n": {"a": 1}}', "1.5, 2,x")], "j string, v string")
    row = df.select(
        json_field("j", "$.k", "int").alias("k"), json_field("j", "$.s").alias("s"),
        json_to_map("j").alias("m"), parse_vector("v").alias("vec"),
    ).first()
    assert row["k"] == 5 and row["s"] == "x" and row["m"]["n"] == '{"a":1}'
    assert row["vec"] == [1.5, 2.0, None]


def test_object_fields_keep_the_text_of_values(spark):
    from tidewater.functions.jsonx import object_fields

    # Made-up JSON texts for the test.
    cases = {
        '{"a": 1.50, "b":1e3,"c" : {"x": 1.0, "y":[1, 2]} , "d":null, "e":"q\\u0041, }", "f":true}': {
            "a": "1.50", "b": "1e3", "c": '{"x": 1.0, "y":[1, 2]}', "d": None, "e": "qA, }", "f": "true"},
        " {} ": {}, '{"a":1,"a":2}': {"a": "2"}, '{"a":1} junk': None, '{"a":': None, "[1]": None, "": None, '{"a":NaN}': None,
        "[" * 100_000: None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "value string")
    assert {r[0]: r[1] for r in df.select("value", object_fields("value")).collect()} == cases


def test_basics(spark):
    from tidewater.operators import basics

    df = spark.createDataFrame([(1, "a b"), (2, None), (3, "zz")], "id int, t string")
    assert basics.filter_contains(df, "t", "a").count() == 1
    assert basics.filter_any(df, [F.col("id") == 1, F.col("t") == "zz"]).count() == 2
    assert basics.filter_range(df, "id", 2, 3).count() == 2
    assert basics.lookup(df, "id", [1, 3], ["t"]).columns == ["t"]
    assert basics.high_water_mark(df.where("id > 9"), "id").first()[0] is None
    assert basics.count_by_key(df, ["t"]).count() == 3
