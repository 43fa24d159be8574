"""How proxy users behave: their sessions, unusual hours and groups of similar users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import cells
from tidewater.operators.intervals import with_period
from tidewater.operators.segments import learn_clusters, load_clusters
from tidewater.plans.proxy import distinct_lines, is_header, proxy_log
from tidewater.session import scratch_path, use_utc


def timed_lines(df: DataFrame) -> DataFrame:
    """Lines of a known user at a real time, as ``minute`` since 1970; header lines have no time."""
    minute = F.unix_date(cells.day_value("date")).cast("long") * 1440 + cells.clock_minutes("time")
    return df.where("cs_username is not null").withColumn("minute", minute).where("minute is not null")


def _at(minute: str):
    return F.timestamp_seconds(F.col(minute) * 60)


def user_sessions(lines: DataFrame, gap: int = 30) -> DataFrame:
    """Each user's requests split where more than ``gap`` minutes pass without one.

    Sessions are found among the different minutes in which a user is active, so repeated lines and very
    busy users weigh no more there than quiet ones.
    """
    timed = timed_lines(lines)
    active = timed.select("cs_username", "minute").distinct()
    sessions = with_period(active, ["cs_username"], "minute", "minute", gap, "first")
    return timed.join(sessions, ["cs_username", "minute"]).groupBy("cs_username", "first").agg(
        F.max("minute").alias("last"), F.count_distinct("Id").alias("requests"), F.count_distinct("cs_host").alias("hosts")
    ).select("cs_username", _at("first").alias("session_start"), _at("last").alias("session_end"), "requests", "hosts")


def proxy_user_sessions(spark: SparkSession, base_dir: str, gap: int = 30) -> DataFrame:
    use_utc(spark)
    return user_sessions(proxy_log(spark, base_dir), gap)


def proxy_hour_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each active hour of a user is from that user's usual number of requests, in standard deviations."""
    use_utc(spark)
    hours = distinct_lines(timed_lines(proxy_log(spark, base_dir)).select("src_file", "src_line", "cs_username", "minute")).groupBy(
        "cs_username", F.floor(F.col("minute") / 60).alias("hour")
    ).agg(F.count(F.lit(1)).alias("requests"))
    usual = hours.groupBy("cs_username").agg(F.avg("requests").alias("usual"), F.stddev_pop("requests").alias("spread"), (F.min("requests") == F.max("requests")).alias("even"))
    score = F.when(~F.col("even"), (F.col("requests") - F.col("usual")) / F.col("spread"))
    return hours.join(usual, "cs_username").select(
        "cs_username", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "requests", "usual", score.alias("score")
    )


def steady_calls(lines: DataFrame, min_visits: int = 5) -> DataFrame:
    """How steadily each user calls each host: programs that call home do so at fixed intervals.

    A visit is a minute with at least one request, so busy pages and repeated lines count once. ``unsteadiness``
    is the median distance of the gaps between visits from their median, as a share of it: 0 is a clock.
    """
    pair = ["cs_username", "cs_host"]
    visits = timed_lines(lines).where("cs_host is not null").select(*pair, "minute").distinct()
    of_pair = Window.partitionBy(*pair)
    gaps = visits.withColumn("gap", F.col("minute") - F.lag("minute").over(of_pair.orderBy("minute")))
    usual = gaps.select("*", F.count(F.lit(1)).over(of_pair).alias("visits"), F.median("gap").over(of_pair).alias("median_gap"))
    return usual.where(F.col("visits") >= min_visits).groupBy(*pair).agg(
        F.first("visits").alias("visits"), F.min("minute").alias("first"), F.max("minute").alias("last"),
        F.first("median_gap").alias("median_gap"), F.median(F.abs(F.col("gap") - F.col("median_gap"))).alias("away"),
    ).select(
        *pair, "visits", _at("first").alias("first_visit"), _at("last").alias("last_visit"), "median_gap",
        (F.col("away") / F.col("median_gap")).alias("unsteadiness"),
    )


def proxy_beacons(spark: SparkSession, base_dir: str, min_visits: int = 5) -> DataFrame:
    use_utc(spark)
    return steady_calls(proxy_log(spark, base_dir), min_visits)


# What a user's profile counts, in the order that the model takes it.
PROFILE = ["requests", "hosts", "denied"]


def user_profiles(lines: DataFrame) -> DataFrame:
    """Requests, different hosts and denied requests per user; copies of a line count once."""
    narrow = lines.where(~is_header() & F.col("cs_username").isNotNull()).select(
        "src_file", "src_line", "cs_username", "cs_host", (F.col("s_action") == "TCP_DENIED").alias("refused")
    )
    return distinct_lines(narrow).groupBy("cs_username").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("cs_host").alias("hosts"), F.count_if("refused").alias("denied")
    )


def proxy_user_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Users grouped by their profiles: the model is learnt and saved, then read back to place every user."""
    profiles_path, model_path = scratch_path(spark, "user-profiles"), scratch_path(spark, "user-clusters")
    user_profiles(proxy_log(spark, base_dir)).write.parquet(profiles_path)
    profiles = spark.read.parquet(profiles_path)
    learn_clusters(profiles, PROFILE, k, model_path)
    return load_clusters(model_path)(profiles).select("cs_username", *PROFILE, "cluster")


_MINUTES = (
    "(SELECT *, try_strptime(CASE WHEN regexp_full_match(date, '\\d\\d/\\d\\d/\\d{4}') AND regexp_full_match(time, '\\d\\d:\\d\\d') "
    "THEN date || ' ' || time END, '%d/%m/%Y %H:%M') AS t FROM proxy_log WHERE cs_username IS NOT NULL)"
)

# Reference SQL: sessions with pauses of at most 30 minutes.
PROXY_USER_SESSIONS_SQL = (
    f"WITH m AS (SELECT * FROM {_MINUTES} WHERE t IS NOT NULL), "
    "o AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM m WINDOW w AS (PARTITION BY cs_username ORDER BY t)), "
    "s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY cs_username ORDER BY t RANGE UNBOUNDED PRECEDING) AS k FROM o) "
    "SELECT cs_username, timezone('UTC', min(t)) AS session_start, timezone('UTC', max(t)) AS session_end, count(DISTINCT Id) AS requests, "
    "count(DISTINCT cs_host) AS hosts FROM s GROUP BY cs_username, k"
)

# Reference SQL: requests per user and hour against the user's mean.
PROXY_HOUR_SCORES_SQL = (
    f"WITH h AS (SELECT cs_username, date_trunc('hour', t) AS hour, count(DISTINCT (src_file, src_line)) AS requests FROM {_MINUTES} "
    "WHERE t IS NOT NULL GROUP BY ALL) SELECT cs_username, timezone('UTC', hour) AS hour, requests, avg(requests) OVER w AS usual, "
    "(requests - avg(requests) OVER w) / nullif(stddev_pop(requests) OVER w, 0) AS score FROM h WINDOW w AS (PARTITION BY cs_username)"
)

# Reference SQL: gaps between the minutes in which a user calls a host, for pairs with five or more.
PROXY_BEACONS_SQL = (
    f"WITH v AS (SELECT DISTINCT cs_username, cs_host, t FROM {_MINUTES} WHERE t IS NOT NULL AND cs_host IS NOT NULL), "
    "g AS (SELECT *, date_diff('minute', lag(t) OVER (PARTITION BY cs_username, cs_host ORDER BY t), t) AS gap FROM v), "
    "m AS (SELECT cs_username, cs_host, count(*) AS visits, min(t) AS a, max(t) AS b, median(gap) AS m FROM g GROUP BY ALL HAVING count(*) >= 5) "
    "SELECT cs_username, cs_host, visits, timezone('UTC', a) AS first_visit, timezone('UTC', b) AS last_visit, m AS median_gap, "
    "median(abs(gap - m) / m) AS unsteadiness FROM g JOIN m USING (cs_username, cs_host) GROUP BY ALL"
)
