"""Jobs over ``topic_records``: records as read from a message topic.

Topic ``edit-events`` carries JSON edits keyed by editor; topic ``text-lines`` carries lines of
words. Records with the same (topic, partition, offset) are redeliveries of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.jsonx import object_fields, parse_object, typed_field
from tidewater.functions.text import tokenize
from tidewater.session import scratch_path, use_utc
from tidewater.sources import files, topics
from tidewater.streaming import jobs
from tidewater.streaming.seen import drop_seen
from tidewater.streaming.stateful import foreach_batch

EDITS_TOPIC = "edit-events"
LINES_TOPIC = "text-lines"

# Message routes: source topic to destination queue.
ROUTES = [("edit-events", "edits-out"), ("text-lines", "lines-out")]

# The starting state of the running word counts.
WORD_SEED = [("hello", 1), ("world", 1)]

def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.table(spark, base_dir, "topic_records")


def records_of(df: DataFrame, topic: str) -> DataFrame:
    return topics.distinct_records(df.where(F.col("topic") == topic))


# Fields of an edit record and their JSON types.
EDIT_FIELDS = [
    ("type", "type", "string"), ("title", "title", "string"), ("user", "user", "string"),
    ("diffUrl", "diff_url", "string"), ("summary", "summary", "string"), ("byteDiff", "byte_diff", "int"),
    ("isMinor", "is_minor", "boolean"), ("isNew", "is_new", "boolean"),
    ("isUnpatrolled", "is_unpatrolled", "boolean"), ("isBotEdit", "is_bot", "boolean"),
]


def edit_events_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed edit fields; a field of another JSON type, a missing one or a value that is not a
    JSON object gives null, and the row stays."""
    df = records_of(topic_records(spark, base_dir), EDITS_TOPIC).select(
        "partition", "offset", "key", "value", parse_object("value").alias("__obj")
    )
    return df.select(
        "partition", "offset", "key",
        *[typed_field(F.col("__obj"), src, kind).alias(out) for src, out, kind in EDIT_FIELDS],
        F.col("value").alias("raw_value"),
    )


def edit_json_map(spark: SparkSession, base_dir: str) -> DataFrame:
    df = records_of(topic_records(spark, base_dir), EDITS_TOPIC)
    return df.select("partition", "offset", object_fields("value").alias("fields"))


def running_edit_bytes(records: DataFrame, folder: str) -> None:
    """One run of the running byteDiff total over a stream of topic records; its state lies in ``folder``."""
    from tidewater.streaming.stateful import running_total_stream

    used = records.where(F.col("topic") == EDITS_TOPIC).select(
        "timestamp", "partition", "offset", typed_field(parse_object("value"), "byteDiff", "bigint").alias("byte_diff")
    )
    running_total_stream(
        used, ["timestamp", "partition", "offset"], "byte_diff", f"{folder}/out", f"{folder}/checkpoint",
        record_key=["partition", "offset"],
    )


def edit_bytes_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running byteDiff total over the edit records in (timestamp, partition, offset) order.

    Each run takes all files that have landed as one batch, puts its records in order and goes on
    from the total that the run before it left, so later files are expected to hold later records.
    """
    folder = scratch_path(spark, "edit-bytes-running")
    running_edit_bytes(files.table_stream(spark, base_dir, "topic_records"), folder)
    out = jobs.read_batches(spark, f"{folder}/out")
    return out.select("partition", "offset", "byte_diff", "running_total")


def words(records: DataFrame) -> DataFrame:
    """One row per word of each record's value (Java split semantics); null values give none."""
    return records.select("*", F.explode(tokenize("value")).alias("word"))


def write_by_batch(results: DataFrame, path: str) -> None:
    """Write each ``batch`` of ``results`` to a folder of its own, in place of what that batch left there before."""
    results.repartition("batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def topic_batch_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per one-minute batch of record time, each batch stored under its id."""
    use_utc(spark)
    df = records_of(topic_records(spark, base_dir), LINES_TOPIC)
    counts = (
        words(df.select(F.date_trunc("minute", "timestamp").alias("batch"), "value"))
        .groupBy("batch", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    path = scratch_path(spark, "batch-word-counts")
    write_by_batch(counts, path)
    return spark.read.schema(counts.schema).parquet(path).select(*counts.columns)


def count_words(records: DataFrame, folder: str) -> DataFrame:
    """One run of the word counts over a stream of topic records; returns the counts of all runs so far.

    Each batch adds its own counts under its id, so a word's count is a sum of at most one row per batch.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        fresh = drop_seen(batch, batch_id, f"{folder}/seen", topics.RECORD_KEY[:2])
        counted = words(fresh.select("value")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        counted.write.mode("overwrite").parquet(f"{folder}/counts/batch={batch_id}")

    foreach_batch(records.where(F.col("topic") == LINES_TOPIC), count, f"{folder}/checkpoint")
    return jobs.read_batches(records.sparkSession, f"{folder}/counts").groupBy("word").agg(F.sum("count").alias("count"))


def running_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative word counts of the text-lines topic read as a stream, plus the seed."""
    stream = files.table_stream(spark, base_dir, "topic_records", jobs.FILES_PER_TRIGGER)
    final = count_words(stream, scratch_path(spark, "running-word-counts"))
    seed = spark.createDataFrame(WORD_SEED, "word string, seed bigint")
    return final.join(seed, "word", "full").select(
        "word", (F.coalesce("count", F.lit(0)) + F.coalesce("seed", F.lit(0))).alias("count")
    )


def offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    df = topic_records(spark, base_dir)
    return df.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("records"),
    )


def topic_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    ranges = offset_ranges(spark, base_dir)
    return ranges.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum(F.col("until_offset") - F.col("from_offset")).alias("backlog"),
    )


def land_records(records: DataFrame, folder: str) -> DataFrame:
    """One run of the raw load of a stream of topic records; returns all that has landed so far.

    Each batch lands under its id, by topic, without the records that were there before. Source progress is
    committed only through the checkpoint.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = drop_seen(batch, batch_id, f"{folder}/seen", topics.RECORD_KEY[:2])
        fresh.write.mode("overwrite").partitionBy("topic").parquet(f"{folder}/raw/batch={batch_id}")

    foreach_batch(records, land, f"{folder}/checkpoint")
    landed = records.sparkSession.read.schema(topics.TOPIC_SCHEMA).option("basePath", f"{folder}/raw").parquet(f"{folder}/raw/batch=*")
    return landed.select("topic", "partition", "offset", "key", "value", "timestamp")


def topic_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land both topics as a raw table by topic, once per record."""
    return land_records(files.table_stream(spark, base_dir, "topic_records"), scratch_path(spark, "topic-ingest"))


def topic_avro_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    df = topic_records(spark, base_dir)
    path = scratch_path(spark, "topic-avro")
    files.write_avro(df, path)
    return files.read_avro(spark, path, df.schema)


def message_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward each distinct message to the queue of its topic, as text; written per queue."""
    routes = F.broadcast(spark.createDataFrame(ROUTES, "topic string, queue string"))
    msgs = topics.distinct_records(topic_records(spark, base_dir))
    routed = msgs.join(routes, "topic", "inner").select(
        "queue", "partition", "offset", "key", F.coalesce(F.col("value"), F.lit("")).alias("payload")
    )
    path = scratch_path(spark, "routed")
    routed.write.mode("errorifexists").partitionBy("queue").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select("queue", "partition", "offset", "key", "payload")


def message_fan_out(spark: SparkSession, base_dir: str, subscribers: int = 3) -> DataFrame:
    """Deliver every message to each subscriber: each micro-batch is persisted once and written
    to every subscriber's sink under its batch id, so a retried batch is not delivered twice."""
    folder = scratch_path(spark, "fan-out")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        fresh = drop_seen(batch, batch_id, f"{folder}/seen", topics.RECORD_KEY[:2])
        fresh = fresh.select("topic", "partition", "offset", "value").persist()
        for s in range(1, subscribers + 1):
            fresh.write.mode("overwrite").parquet(f"{folder}/delivered/subscriber={s}/batch={batch_id}")
        fresh.unpersist()

    foreach_batch(files.table_stream(spark, base_dir, "topic_records"), deliver, f"{folder}/checkpoint")
    out = spark.read.option("basePath", f"{folder}/delivered").parquet(f"{folder}/delivered/subscriber=*/batch=*")
    return out.select(F.col("subscriber").cast("int").alias("subscriber"), "topic", "partition", "offset", "value")


def follow_changes(records: DataFrame, folder: str) -> DataFrame:
    """One run over a stream of topic records; returns the current value of every key after all runs so far.

    The state keeps each key's last record, deletions too, so that an older record that arrives later can't
    bring a deleted key back. Each batch writes only the keys that it touched, under its id.
    """
    last = F.max_by(F.struct("value", F.col("timestamp").alias("updated_at"), "partition", "offset"), F.struct("timestamp", "partition", "offset"))
    latest = records.where("key is not null").groupBy("topic", "key").agg(last.alias("last"))
    jobs.write_batches(latest, f"{folder}/table", f"{folder}/checkpoint", output_mode="update")
    table = jobs.latest_from_changelog(jobs.read_batches(records.sparkSession, f"{folder}/table"), ["topic", "key"])
    return table.where("last.value is not null").select("topic", "key", "last.*")


def topic_current_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topics as tables: the last value of every key, without deleted keys."""
    stream = files.table_stream(spark, base_dir, "topic_records", jobs.FILES_PER_TRIGGER)
    return follow_changes(stream, scratch_path(spark, "current-values"))


_DISTINCT = "(SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM topic_records)"
_EDITS = (
    "(SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS v "
    f"FROM {_DISTINCT} WHERE topic = 'edit-events')"
)
_LINES = f"(SELECT * FROM {_DISTINCT} WHERE topic = 'text-lines')"
_OBJ = "coalesce(json_type(v) = 'OBJECT', false)"


def _str(field: str) -> str:
    return f"CASE WHEN {_OBJ} AND json_type(v, '$.{field}') = 'VARCHAR' THEN json_extract_string(v, '$.{field}') END"


def _bool(field: str) -> str:
    return f"CASE WHEN {_OBJ} AND json_type(v, '$.{field}') = 'BOOLEAN' THEN CAST(json_extract(v, '$.{field}') AS BOOLEAN) END"


_BYTES = (
    f"CASE WHEN {_OBJ} AND json_type(v, '$.byteDiff') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract(v, '$.byteDiff') AS {t}) END"
)
_TOKENS = "CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END"

# Reference SQL: decoded edit records.
EDIT_EVENTS_DECODE_SQL = (
    f"SELECT \"partition\", \"offset\", key, {_str('type')} AS type, {_str('title')} AS title, {_str('user')} AS \"user\", "
    f"{_str('diffUrl')} AS diff_url, {_str('summary')} AS summary, {_BYTES.format(t='INTEGER')} AS byte_diff, "
    f"{_bool('isMinor')} AS is_minor, {_bool('isNew')} AS is_new, {_bool('isUnpatrolled')} AS is_unpatrolled, "
    f"{_bool('isBotEdit')} AS is_bot, value AS raw_value FROM {_EDITS}"
)

# Reference SQL: each edit value as a text map.
EDIT_JSON_MAP_SQL = (
    f"SELECT \"partition\", \"offset\", CASE WHEN {_OBJ} THEN map_from_entries(list_transform(json_keys(v), "
    "lambda k: {'k': k, 'v': json_extract_string(v, '$.\"' || k || '\"')})) END AS fields FROM " + _EDITS
)

# Reference SQL: running byteDiff total in (timestamp, partition, offset) order.
EDIT_BYTES_RUNNING_SUM_SQL = (
    "SELECT \"partition\", \"offset\", byte_diff, sum(byte_diff) OVER (ORDER BY \"timestamp\", \"partition\", \"offset\" "
    "ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total FROM (SELECT \"timestamp\", \"partition\", \"offset\", "
    f"{_BYTES.format(t='BIGINT')} AS byte_diff FROM {_EDITS}) WHERE byte_diff IS NOT NULL"
)

# Reference SQL: word counts per minute of record time.
TOPIC_BATCH_WORD_COUNTS_SQL = (
    "SELECT batch, word, count(*) AS count FROM (SELECT date_trunc('minute', \"timestamp\") AS batch, "
    f"unnest({_TOKENS}) AS word FROM {_LINES}) GROUP BY ALL"
)

# Reference SQL: word counts over all distinct lines plus the seed.
RUNNING_WORD_COUNTS_SQL = (
    f"SELECT word, sum(n)::BIGINT AS count FROM (SELECT unnest({_TOKENS}) AS word, 1 AS n FROM {_LINES} "
    "UNION ALL SELECT 'hello', 1 UNION ALL SELECT 'world', 1) GROUP BY word"
)

# Reference SQL: offset range per topic partition.
OFFSET_RANGES_SQL = (
    "SELECT topic, \"partition\", min(\"offset\") AS from_offset, max(\"offset\") + 1 AS until_offset, "
    "count(DISTINCT \"offset\") AS records FROM topic_records GROUP BY ALL"
)

# Reference SQL: backlog per topic.
TOPIC_BACKLOG_SQL = (
    "SELECT topic, count(*) AS partitions, sum(u - f)::BIGINT AS backlog FROM (SELECT topic, \"partition\", "
    "min(\"offset\") AS f, max(\"offset\") + 1 AS u FROM topic_records GROUP BY ALL) GROUP BY topic"
)

# Reference SQL: one row per distinct record.
TOPIC_INGEST_SQL = f"SELECT topic, \"partition\", \"offset\", key, value, \"timestamp\" FROM {_DISTINCT}"

# Reference SQL: every stored record.
TOPIC_AVRO_ROUND_TRIP_SQL = "SELECT * FROM topic_records"

# Reference SQL: routed distinct messages.
MESSAGE_ROUTING_SQL = (
    "SELECT CASE topic WHEN 'edit-events' THEN 'edits-out' ELSE 'lines-out' END AS queue, \"partition\", \"offset\", "
    f"key, coalesce(value, '') AS payload FROM {_DISTINCT} WHERE topic IN ('edit-events', 'text-lines')"
)

# Reference SQL: every distinct message for each of three subscribers.
MESSAGE_FAN_OUT_SQL = (
    "SELECT s.subscriber, m.topic, m.\"partition\", m.\"offset\", m.value FROM "
    f"(SELECT unnest([1, 2, 3]) AS subscriber) s, {_DISTINCT} m"
)

# Reference SQL: each key's last record, unless it deletes the key.
TOPIC_CURRENT_VALUES_SQL = (
    "SELECT * FROM (SELECT DISTINCT ON (topic, key) topic, key, value, \"timestamp\" AS updated_at, \"partition\", \"offset\" FROM topic_records "
    "WHERE key IS NOT NULL ORDER BY topic, key, \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) WHERE value IS NOT NULL"
)
