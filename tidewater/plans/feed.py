"""Edit-feed jobs over ``irc_feed``: raw chat-relay records whose message is an edit line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import edits
from tidewater.operators.sequence import with_sequence
from tidewater.session import scratch_path, use_utc
from tidewater.sources import files, topics
from tidewater.streaming import jobs

def irc_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.table(spark, base_dir, "irc_feed")


def parsed_edits(feed: DataFrame) -> DataFrame:
    """Parsed, classified edits; messages that do not parse are dropped."""
    fields = edits.parse_edits(
        feed, "message", [F.timestamp_millis("timestamp").alias("event_time"), F.col("channel")]
    )
    return fields.select(
        "event_time", "channel", "title", "flags", "diff_url", "user", "byte_diff", "summary",
        *edits.classify(F.col("flags"), F.col("title")),
    )


def irc_edit_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed edit records, dealt by user: a user's edits lie together, but for very busy users, whom Spark splits."""
    return parsed_edits(irc_feed(spark, base_dir)).hint("rebalance", "user")


def edit_display(spark: SparkSession, base_dir: str) -> DataFrame:
    e = parsed_edits(irc_feed(spark, base_dir))
    line = edits.display_line(
        F.col("is_new"), F.col("is_minor"), F.col("is_bot"), F.col("is_unpatrolled"), F.col("type"),
        F.col("user"), F.col("summary"), F.col("title"), F.col("byte_diff"), F.col("diff_url"),
    )
    return e.select("event_time", line.alias("line"))


def edits_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of EDIT-type edits per user, read as a stream; the final changelog state.

    Each micro-batch emits the users whose counts changed (update mode); the final table is the
    last emitted count per user.
    """
    folder = scratch_path(spark, "edits-by-user")
    stream = files.table_stream(spark, base_dir, "irc_feed", jobs.FILES_PER_TRIGGER)
    counts = (
        parsed_edits(stream)
        .where(F.col("type") == "EDIT")
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("edits"))
    )
    jobs.write_batches(counts, f"{folder}/changelog", f"{folder}/checkpoint", output_mode="update")
    changelog = jobs.read_batches(spark, f"{folder}/changelog")
    return jobs.latest_from_changelog(changelog, ["user"])


def top_edited_titles(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` titles with the most ordinary edits of each UTC day and channel; ties by title."""
    use_utc(spark)
    e = parsed_edits(irc_feed(spark, base_dir)).where(F.col("type") == "EDIT")
    counts = e.groupBy(F.to_date("event_time").alias("day"), "channel", "title").agg(F.count(F.lit(1)).alias("edits"))
    rank = F.row_number().over(Window.partitionBy("day", "channel").orderBy(F.desc("edits"), "title"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= n).select("day", "channel", "rank", "title", "edits")


def feed_unparsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each line of the feed that is no edit line occurs, counted by a stream over its files."""
    folder = scratch_path(spark, "unparsed-lines")
    stream = files.table_stream(spark, base_dir, "irc_feed", jobs.FILES_PER_TRIGGER)
    lines = stream.select(F.explode(F.split("message", "\n", -1)).alias("line"))
    counts = lines.where(edits.parse_edit("line").isNull()).groupBy("line").agg(F.count(F.lit(1)).alias("count"))
    jobs.write_batches(counts, f"{folder}/changelog", f"{folder}/checkpoint", output_mode="update")
    return jobs.latest_from_changelog(jobs.read_batches(spark, f"{folder}/changelog"), ["line"])


def edits_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish parsed edits as JSON keyed by user, then read the topic back and decode it."""
    e = parsed_edits(irc_feed(spark, base_dir))
    path = scratch_path(spark, "edits-topic")
    topics.write_topic(e, path, "edits", F.col("user"), edits.edit_json())
    back = topics.read_topic(spark, path)
    decoded = back.select("key", F.from_json("value", edits.EDIT_JSON_SCHEMA).alias("v"))
    return decoded.select(
        "key",
        F.col("v.title").alias("title"),
        F.col("v.diffUrl").alias("diff_url"),
        F.col("v.user").alias("user"),
        F.col("v.byteDiff").alias("byte_diff"),
        F.col("v.summary").alias("summary"),
        F.col("v.isNew").alias("is_new"),
        F.col("v.isMinor").alias("is_minor"),
        F.col("v.isUnpatrolled").alias("is_unpatrolled"),
        F.col("v.isBotEdit").alias("is_bot"),
        F.col("v.type").alias("type"),
    )


def feed_message_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number records from 1 and wrap each message as ``id___message``, then unwrap it."""
    from tidewater.functions.envelope import unwrap_id, unwrap_payload, wrap

    feed = irc_feed(spark, base_dir)
    order = [
        F.col("timestamp").asc_nulls_first(), F.col("message").asc_nulls_first(), F.col("channel").asc_nulls_first(),
        F.col("user.nick").asc_nulls_first(), F.col("user.username").asc_nulls_first(), F.col("user.host").asc_nulls_first(),
    ]
    numbered = with_sequence(feed.select("timestamp", "message", "channel", "user"), order, name="id", offset=1)
    env = numbered.select("id", wrap(F.col("id"), F.col("message")).alias("envelope"))
    return env.select("id", "envelope", unwrap_id("envelope").alias("unwrapped_id"), unwrap_payload("envelope").alias("payload"))


def feed_text_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    path = scratch_path(spark, "feed-lines")
    files.write_lines(irc_feed(spark, base_dir), path, "message")
    return files.read_lines(spark, path)


_PAT = edits.EDIT_PATTERN.replace("'", "''")
_PARSE = (
    "SELECT make_timestamptz(\"timestamp\" * 1000) AS event_time, channel, "
    + ", ".join(f"regexp_extract(message, '{_PAT}', {i + 1}) AS {n}" for i, n in enumerate(["title", "flags", "diff_url", "user", "bt", "summary"]))
    + f" FROM irc_feed WHERE regexp_matches(message, '{_PAT}')"
)
_TYPED = (
    "SELECT event_time, channel, title, flags, diff_url, \"user\", CAST(bt AS INTEGER) AS byte_diff, summary, "
    "contains(flags, 'N') AS is_new, contains(flags, 'M') AS is_minor, contains(flags, '!') AS is_unpatrolled, "
    "contains(flags, 'B') AS is_bot, CASE WHEN starts_with(title, 'Special:') THEN 'SPECIAL' "
    "WHEN starts_with(title, 'Talk:') THEN 'TALK' ELSE 'EDIT' END AS type "
    f"FROM ({_PARSE}) WHERE regexp_full_match(bt, '[+-]?[0-9]+') AND TRY_CAST(bt AS INTEGER) IS NOT NULL"
)

# Reference SQL: parsed, typed edit records.
IRC_EDIT_PARSE_SQL = _TYPED

# Reference SQL: display line per parsed record.
EDIT_DISPLAY_SQL = (
    "SELECT event_time, '[' || (CASE WHEN is_new THEN 'NEW ' ELSE '' END) || (CASE WHEN is_minor THEN 'MINOR ' ELSE '' END) "
    "|| (CASE WHEN is_bot THEN 'BOT ' ELSE '' END) || (CASE WHEN is_unpatrolled THEN 'unpatrolled ' ELSE '' END) "
    "|| type || ' by ' || \"user\" || '] SUMMARY:' || summary || ' TITLE: ' || title || ', DIFF[' || CAST(byte_diff AS VARCHAR) "
    f"|| ']: ' || diff_url || ' ' AS line FROM ({_TYPED})"
)

# Reference SQL: EDIT-type edits per user over the whole feed.
EDITS_BY_USER_SQL = f"SELECT \"user\", count(*) AS edits FROM ({_TYPED}) WHERE type = 'EDIT' GROUP BY \"user\""

# Reference SQL: the ten most edited titles per day and channel.
TOP_EDITED_TITLES_SQL = (
    "SELECT day, channel, rank, title, edits FROM (SELECT *, CAST(row_number() OVER (PARTITION BY day, channel ORDER BY edits DESC, title) AS INTEGER) AS rank "
    "FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, channel, title, count(*) AS edits "
    f"FROM ({_TYPED}) WHERE type = 'EDIT' GROUP BY ALL)) WHERE rank <= 10"
)

# Reference SQL: lines that are no edit lines.
FEED_UNPARSED_LINES_SQL = (
    "SELECT line, count(*) AS count FROM (SELECT unnest(string_split(message, chr(10))) AS line FROM irc_feed) "
    f"WHERE TRY_CAST(regexp_extract(line, '{_PAT}', 5) AS INTEGER) IS NULL "
    f"OR NOT regexp_full_match(regexp_extract(line, '{_PAT}', 5), '[+-]?[0-9]+') GROUP BY line"
)

# Reference SQL: the published records decoded (one per parsed record).
EDITS_TO_TOPIC_SQL = (
    "SELECT \"user\" AS key, title, diff_url, \"user\", byte_diff, summary, is_new, is_minor, is_unpatrolled, is_bot, type "
    f"FROM ({_TYPED})"
)

# Reference SQL: numbered envelopes and their unwrapped parts.
FEED_MESSAGE_ENVELOPES_SQL = (
    "SELECT id, CAST(id AS VARCHAR) || '___' || message AS envelope, id AS unwrapped_id, message AS payload FROM "
    "(SELECT row_number() OVER (ORDER BY \"timestamp\" NULLS FIRST, message NULLS FIRST, channel NULLS FIRST, "
    "\"user\".nick NULLS FIRST, \"user\".username NULLS FIRST, \"user\".host NULLS FIRST) AS id, message FROM irc_feed)"
)

# Reference SQL: the messages as lines.
FEED_TEXT_ROUND_TRIP_SQL = "SELECT message AS value FROM irc_feed"
