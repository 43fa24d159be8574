from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tidewater.plans import documents, feed, topics
from tidewater.streaming import jobs

from conftest import MEDIUM, ODD, SMALL, assert_same_rows

CASES = [
    (feed.irc_edit_parse, feed.IRC_EDIT_PARSE_SQL),
    (feed.edit_display, feed.EDIT_DISPLAY_SQL),
    (feed.edits_by_user, feed.EDITS_BY_USER_SQL),
    (feed.edits_to_topic, feed.EDITS_TO_TOPIC_SQL),
    (feed.feed_message_envelopes, feed.FEED_MESSAGE_ENVELOPES_SQL),
    (feed.feed_text_round_trip, feed.FEED_TEXT_ROUND_TRIP_SQL),
    (topics.edit_events_decode, topics.EDIT_EVENTS_DECODE_SQL),
    (topics.edit_json_map, topics.EDIT_JSON_MAP_SQL),
    (topics.edit_bytes_running_sum, topics.EDIT_BYTES_RUNNING_SUM_SQL),
    (topics.topic_batch_word_counts, topics.TOPIC_BATCH_WORD_COUNTS_SQL),
    (topics.running_word_counts, topics.RUNNING_WORD_COUNTS_SQL),
    (topics.offset_ranges, topics.OFFSET_RANGES_SQL),
    (topics.topic_backlog, topics.TOPIC_BACKLOG_SQL),
    (topics.topic_ingest, topics.TOPIC_INGEST_SQL),
    (topics.topic_avro_round_trip, topics.TOPIC_AVRO_ROUND_TRIP_SQL),
    (topics.message_routing, topics.MESSAGE_ROUTING_SQL),
    (topics.message_fan_out, topics.MESSAGE_FAN_OUT_SQL),
    (documents.document_word_counts, documents.DOCUMENT_WORD_COUNTS_SQL),
    (documents.keyword_line_counts, documents.KEYWORD_LINE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, job, sql):
    assert_same_rows(job(spark, MEDIUM), sql, MEDIUM)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, job, sql):
    assert_same_rows(job(spark, ODD), sql, ODD)


def test_tokenize_java_semantics(spark):
    from tidewater.functions.text import tokenize

    rows = spark.createDataFrame([("a  b ",), ("",), ("   ",), (" x",), (None,)], "v string")
    got = [r[0] for r in rows.select(tokenize("v")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "x"], None]


def test_edit_parse_edge_cases(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.edits import parse_edit

    # Made-up edit lines for the test.
    lines = [
        ("[[Talk:A]] M http://x * bob * (+12) fixed typo",),
        ("[[B]]  http://y * amy * (-3) log line",),
        ("[[C]] N http://z * cy * (x12) bad bytes",),
        ("[[D]] N http://z * cy * (+99999999999) too big",),
        ("junk",),
    ]
    df = spark.createDataFrame(lines, "m string").select(parse_edit(F.col("m")).alias("e"))
    got = [r["e"] for r in df.collect()]
    assert got[0]["title"] == "Talk:A" and got[0]["byte_diff"] == 12 and got[0]["user"] == "bob"
    assert got[1]["byte_diff"] == -3 and got[1]["flags"] == ""
    assert got[2] is None and got[3] is None and got[4] is None


def test_restarts_land_and_count_each_record_once(spark):
    """Three runs whose files repeat records of earlier ones, against one pass over all records."""
    from tidewater.session import scratch_path
    from tidewater.sources import files, topics as topic_io

    folder = scratch_path(spark, "ingest-restart")
    df = topics.topic_records(spark, SMALL)
    for low, high in ((0, 40), (20, 70), (10, 10**9), (5, 30)):
        df.where(F.col("offset").between(low, high)).repartition(2).write.mode("append").parquet(f"{folder}/topic_records.parquet")
        stream = files.table_stream(spark, folder, "topic_records", max_files=1)
        landed = topics.land_records(stream, f"{folder}/landing")
        counts = topics.count_words(stream, f"{folder}/words")
    assert_same_rows(landed, topics.TOPIC_INGEST_SQL.replace("SELECT topic", "SELECT DISTINCT topic"), SMALL)
    assert landed.count() == topic_io.distinct_records(df).count()
    want = topics.words(topics.records_of(df, topics.LINES_TOPIC).select("value")).groupBy("word").count()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))
    # What the stream remembers is one range per topic partition, not the records.
    assert jobs.last_batch(spark, f"{folder}/landing/seen").count() == df.select("topic", "partition").distinct().count()


def test_seen_records_by_hand(spark, tmp_path):
    from tidewater.streaming.seen import drop_seen

    state = str(tmp_path)
    batch = lambda *offsets: spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    taken = lambda i, *offsets: sorted(r.offset for r in drop_seen(batch(*offsets), i, state, ["topic", "partition"]).collect())
    assert taken(0, 1, 2, 2, 5) == [1, 2, 5]
    assert taken(1, 2, 3, 5, 7) == [3, 7]
    assert taken(1, 2, 3, 5, 7) == [3, 7]  # a repeated batch
    assert taken(2, 4, 6, 7) == [4, 6]
    assert [tuple(r) for r in spark.read.parquet(f"{state}/batch=2").collect()] == [("t", 0, 1, 7)]


def test_a_batch_replaces_only_its_own_counts(spark, tmp_path):
    counts = lambda *rows: spark.createDataFrame(rows, "batch int, word string, count long")
    topics.write_by_batch(counts((1, "a", 1), (1, "b", 1), (2, "a", 5)), str(tmp_path / "counts"))
    topics.write_by_batch(counts((1, "a", 2)), str(tmp_path / "counts"))
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "counts")).select("batch", "word", "count").collect()) == [(1, "a", 2), (2, "a", 5)]


def _java_split(s: str) -> list[str]:
    """String.split(" ") as Java does it: trailing empty strings removed, an empty input kept."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenize_matches_java_split_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tidewater.functions.text import tokenize

    texts: list[str] = []

    @settings(max_examples=200, deadline=None)
    @given(st.text(alphabet=" ab,\\té", max_size=12))
    def collect(t):
        texts.append(t)

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(tokenize("v")).collect()]
    assert got == [_java_split(t) for t in texts]
