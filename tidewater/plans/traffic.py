"""Traffic stream jobs: ``traffic`` is read as a stream of files that land in a folder.

Each job reads the table's own files, one or many, and takes files that land later when it runs again
with the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path, stream_partitions, use_utc
from tidewater.sources import files
from tidewater.sources.files import CSV_NULL
from tidewater.streaming import jobs, windows

# Header CSV: RFC 4180 quoting, nulls as empty unquoted fields, empty strings as "", and timestamps
# with microseconds, so nothing is lost on the way through text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
READ_OPTIONS = CSV_OPTIONS | {"nullValue": CSV_NULL, "multiLine": "true"}


def traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.table(spark, base_dir, "traffic")


def known_bytes() -> Column:
    """sc_bytes with -1 (unknown) as null."""
    return F.when(F.col("sc_bytes") != -1, F.col("sc_bytes"))


def traffic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.table_stream(spark, base_dir, "traffic", jobs.FILES_PER_TRIGGER)


def traffic_time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidewater.functions.time import time_parts

    use_utc(spark)
    return traffic(spark, base_dir).select("datetime", *time_parts(F.col("datetime")))


def traffic_tumbling_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    folder = scratch_path(spark, "traffic-tumbling")
    totals = windows.window_totals(traffic_stream(spark, base_dir), "datetime", "1 minute", ["s_action"], known_bytes())
    jobs.write_batches(totals, f"{folder}/results", f"{folder}/checkpoint", output_mode="complete")
    return jobs.last_batch(spark, f"{folder}/results").select(
        F.col("window.start").alias("window_start"), F.hour("window.start").alias("hour"), "s_action", "rows", "bytes"
    )


def traffic_sliding_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    folder = scratch_path(spark, "traffic-sliding")
    totals = windows.window_totals(
        traffic_stream(spark, base_dir), "datetime", "30 days", ["s_action"], known_bytes(), slide="1 day"
    )
    jobs.write_batches(totals, f"{folder}/results", f"{folder}/checkpoint", output_mode="complete")
    return jobs.last_batch(spark, f"{folder}/results").select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "s_action", "rows", "bytes"
    )


def minute_totals(stream: DataFrame, folder: str) -> DataFrame:
    """One run of the per-minute totals: takes the files that landed since the last run with this
    ``folder``, emits changed totals (update mode), and returns the last value of each key."""
    totals = windows.window_totals(stream, "datetime", "1 minute", ["s_action"], known_bytes())
    jobs.write_batches(totals, f"{folder}/changelog", f"{folder}/checkpoint", output_mode="update")
    changelog = jobs.read_batches(stream.sparkSession, f"{folder}/changelog").select(
        F.col("window.start").alias("window_start"), "s_action", "rows", "bytes", "batch"
    )
    return jobs.latest_from_changelog(changelog, ["window_start", "s_action"])


def traffic_stream_restart(spark: SparkSession, base_dir: str, stops: int = 1) -> DataFrame:
    """Per-minute totals by a stream that ends and starts again from its checkpoint ``stops`` times."""
    use_utc(spark)
    folder = scratch_path(spark, "traffic-restart")
    for _ in range(stops):
        minute_totals(traffic_stream(spark, base_dir), folder)
    return minute_totals(traffic_stream(spark, base_dir), folder)


def traffic_closed_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute windows that the stream emits once a one-minute watermark has closed them, and those open at its end.

    The watermark moves with every arrival; rows that come too late are counted per arrival beside the windows.
    """
    use_utc(spark)
    folder = scratch_path(spark, "traffic-closed")
    windows.close_windows(traffic_stream(spark, base_dir), folder, "datetime", "arrived_at", 60, 60, known_bytes())
    return windows.emitted_windows(spark, folder, ended=True)


def traffic_to_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append each batch of the traffic stream to a header CSV folder, then read it back."""
    use_utc(spark)
    folder = scratch_path(spark, "traffic-csv")
    stream = traffic_stream(spark, base_dir).select("datetime", "s_action", "sc_bytes", "file_name")
    with stream_partitions(spark):
        query = (
            stream.writeStream.format("csv")
            .options(**CSV_OPTIONS)
            .option("path", f"{folder}/out")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.schema(stream.schema).options(**READ_OPTIONS).csv(f"{folder}/out")


def traffic_file_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poll the table's folder and copy each new part file to the target once; report what was passed."""
    from tidewater.streaming.delivery import relay_files

    use_utc(spark)
    folder = scratch_path(spark, "traffic-relay")
    source, pattern = files.table_files(spark, base_dir, "traffic")
    relay_files(spark, source, f"{folder}/target", f"{folder}/checkpoint", pattern)
    relayed = spark.read.schema(traffic(spark, base_dir).schema).parquet(f"{folder}/target")
    return relayed.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("rows"))


_BYTES = "CASE WHEN sc_bytes <> -1 THEN sc_bytes END"

# Reference SQL: per-minute totals by action with the hour of the window.
TRAFFIC_TUMBLING_BY_HOUR_SQL = (
    "SELECT time_bucket(INTERVAL 1 MINUTE, datetime) AS window_start, CAST(hour(timezone('UTC', time_bucket(INTERVAL 1 MINUTE, datetime))) AS INTEGER) AS hour, "
    f"s_action, count(*) AS rows, sum({_BYTES})::BIGINT AS bytes FROM traffic GROUP BY ALL"
)

# Reference SQL: per-minute totals by action.
TRAFFIC_STREAM_RESTART_SQL = (
    f"SELECT time_bucket(INTERVAL 1 MINUTE, datetime) AS window_start, s_action, count(*) AS rows, sum({_BYTES})::BIGINT AS bytes "
    "FROM traffic GROUP BY ALL"
)

# Reference SQL: 30-day windows sliding by a day.
TRAFFIC_SLIDING_TOTALS_SQL = (
    "SELECT s AS window_start, s + INTERVAL 30 DAY AS window_end, s_action, count(*) AS rows, sum(b)::BIGINT AS bytes FROM "
    f"(SELECT s_action, {_BYTES} AS b, unnest(generate_series(date_trunc('day', timezone('UTC', datetime)) - INTERVAL 29 DAY, "
    "date_trunc('day', timezone('UTC', datetime)), INTERVAL 1 DAY)) AS s0 FROM traffic), LATERAL (SELECT timezone('UTC', s0) AS s) "
    "GROUP BY ALL"
)

# Reference SQL: watermark-closed one-minute windows.
TRAFFIC_CLOSED_WINDOWS_SQL = (
    "WITH b AS (SELECT arrived_at, max(datetime) AS m FROM traffic GROUP BY arrived_at), "
    "w AS (SELECT arrived_at, max(m) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS wm FROM b), "
    "r AS (SELECT t.*, time_bucket(INTERVAL 1 MINUTE, t.datetime) AS ws, w.wm FROM traffic t JOIN w USING (arrived_at)) "
    f"SELECT ws AS window_start, count(*) AS rows, sum({_BYTES})::BIGINT AS bytes FROM r "
    "WHERE wm IS NULL OR ws + INTERVAL 1 MINUTE > wm GROUP BY ws"
)

# Reference SQL: every row read back from CSV.
TRAFFIC_TO_CSV_SQL = "SELECT datetime, s_action, sc_bytes, file_name FROM traffic"

# Reference SQL: each file with its arrival and row count.
TRAFFIC_FILE_RELAY_SQL = "SELECT file_name, arrived_at, count(*) AS rows FROM traffic GROUP BY ALL"

# Reference SQL: time parts of every row.
TRAFFIC_TIME_PARTS_SQL = (
    "SELECT datetime, date_trunc('minute', datetime) AS minute, datetime + INTERVAL 5 MINUTE AS plus_5m, "
    "datetime - INTERVAL 30 SECOND AS minus_30s, strftime(timezone('UTC', datetime), '%Y-%m-%d %H:%M:%S') AS text, "
    "CAST(hour(timezone('UTC', datetime)) AS INTEGER) AS hour FROM traffic"
)
