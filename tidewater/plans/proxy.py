"""Jobs over ``proxy_log``: web-proxy CSV lines as the reader gets them, every cell a string.

Each row carries its provenance (``src_file``, ``src_line``); rows equal there are exact copies of
one line. Jobs that count lines deduplicate on that pair; jobs that count stored rows do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import cells
from tidewater.operators import integrity as ix
from tidewater.operators import basics, keyed, paging, prepare
from tidewater.operators.sequence import with_sequence, with_unique_id
from tidewater.session import scratch_path, stream_partitions, table_path, use_utc
from tidewater.sources import files
from tidewater.streaming.jobs import FILES_PER_TRIGGER

PROXY = "proxy_log"
LOG_COLUMNS = [
    "Id", "cs_username", "date", "time", "sc_status", "time_taken",
    "sc_bytes", "cs_bytes", "cs_host", "s_action", "cs_method",
]
PROVENANCE = ["src_file", "src_line"]
ALL_COLUMNS = LOG_COLUMNS + PROVENANCE
PROXY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LOG_COLUMNS]
    + [T.StructField("src_file", T.StringType(), True), T.StructField("src_line", T.LongType(), True)]
)
HEADER_ID = "Id"


def proxy_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.table(spark, base_dir, PROXY)


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (src_file, src_line): exact copies collapse to one."""
    return df.dropDuplicates(PROVENANCE)


def is_header(df_col: str = "Id"):
    return F.col(df_col).eqNullSafe(F.lit(HEADER_ID))


# ---------------------------------------------------------------- counts and filters

def action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return proxy_log(spark, base_dir).groupBy("s_action").agg(F.count(F.lit(1)).alias("rows"))


def host_contains_filter(spark: SparkSession, base_dir: str, text: str = "static") -> DataFrame:
    """Rows whose host contains ``text`` as a literal, case-sensitive substring."""
    return proxy_log(spark, base_dir).where(F.col("cs_host").contains(F.lit(text)))


def zero_byte_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return proxy_log(spark, base_dir).where(cells.is_zero("cs_bytes") | cells.is_zero("sc_bytes"))


def users_in_both_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with at least one TCP_DENIED and one TCP_HIT row (one aggregate, partial per task)."""
    df = proxy_log(spark, base_dir).where(
        F.col("cs_username").isNotNull() & F.col("s_action").isin("TCP_DENIED", "TCP_HIT")
    )
    return (
        df.groupBy("cs_username")
        .agg(
            F.max(F.col("s_action") == "TCP_DENIED").alias("denied"),
            F.max(F.col("s_action") == "TCP_HIT").alias("hit"),
        )
        .where(F.col("denied") & F.col("hit"))
        .select("cs_username")
    )


def host_request_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request and byte counters per (user, host); header lines excluded, copies counted."""
    df = proxy_log(spark, base_dir).where(~is_header())
    increments = {"requests": F.lit(1).cast("long"), "bytes": F.coalesce(cells.numeric_value("sc_bytes"), F.lit(0.0))}
    return keyed.counters(df, ["cs_username", "cs_host"], increments)


def user_lookup(spark: SparkSession, base_dir: str, users: list[str] | None = None) -> DataFrame:
    df = proxy_log(spark, base_dir)
    if users is None:
        top = (
            df.where(F.col("cs_username").isNotNull() & (F.col("cs_username") != "svc-sync01"))
            .groupBy("cs_username")
            .count()
            .orderBy(F.desc("count"), "cs_username")
            .limit(1)
            .collect()
        )
        users = ["svc-sync01"] + [r["cs_username"] for r in top]
    return basics.lookup(df, "cs_username", users, ["Id", "cs_username", "date", "time", "cs_host", "s_action"])


# ---------------------------------------------------------------- per-line checks

def proxy_invalid_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    df = distinct_lines(proxy_log(spark, base_dir))
    return df.select("src_file", "src_line", "Id", ix.invalid_columns(df, LOG_COLUMNS).alias("invalid"))


def proxy_mask_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    df = distinct_lines(proxy_log(spark, base_dir))
    return df.select(ix.mask_value(LOG_COLUMNS).alias("mask")).groupBy("mask").agg(F.count(F.lit(1)).alias("rows"))


def proxy_first_violation(spark: SparkSession, base_dir: str) -> DataFrame:
    """First failing rule per distinct line: zero cs_bytes, else zero sc_bytes."""
    rule = ix.first_violation([("cs_bytes", cells.is_zero("cs_bytes")), ("sc_bytes", cells.is_zero("sc_bytes"))])
    df = proxy_log(spark, base_dir).select("src_file", "src_line", "Id", rule.alias("column"))
    return distinct_lines(df.where(F.col("column").isNotNull()))


def proxy_file_audit(spark: SparkSession, base_dir: str, expected_files: list[str] | None = None) -> DataFrame:
    """Per landed file: rows, distinct lines, header lines, copies, ids and invalid cells.

    Two aggregates: per line (copies collapse, cells counted once), then per file. When
    ``expected_files`` is given, a file with no rows fails the load.
    """
    df = proxy_log(spark, base_dir)
    invalid = sum(F.when(F.col(c) == ix.INVALID_MARKER, 1).otherwise(0) for c in LOG_COLUMNS)
    per_line = df.groupBy(*PROVENANCE).agg(
        F.count(F.lit(1)).alias("n"),
        F.any_value("Id").alias("Id"),
        F.max(invalid).alias("invalid_cells"),
    )
    audit = per_line.groupBy("src_file").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.when(is_header(), F.col("n")).otherwise(0)).alias("headers"),
        F.count_distinct(F.when(~is_header(), F.col("Id"))).alias("ids"),
        F.sum("invalid_cells").alias("invalid_cells"),
    )
    audit = audit.select(
        "src_file",
        F.col("rows").cast("long").alias("rows"),
        "distinct_lines",
        F.col("headers").cast("long").alias("headers"),
        (F.col("rows") - F.col("distinct_lines")).cast("long").alias("copies"),
        "ids",
        F.col("invalid_cells").cast("long").alias("invalid_cells"),
    )
    if expected_files is not None:
        present = {r["src_file"] for r in audit.select("src_file").collect()}
        empty = sorted(set(expected_files) - present)
        if empty:
            raise ValueError(f"files with no rows: {empty[:10]}")
    return audit


def proxy_resent_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids sent more than once with different cells: how many versions and where they came from.

    A version is a distinct combination of the eleven log columns among non-header rows; exact
    copies are one version. One row per id with at least two versions.
    """
    df = proxy_log(spark, base_dir).where(~is_header())
    return (
        df.groupBy("Id")
        .agg(
            F.count_distinct(F.struct(*[F.col(c) for c in LOG_COLUMNS])).alias("versions"),
            F.count_distinct(F.struct(*PROVENANCE)).alias("lines"),
            F.min("src_file").alias("first_file"),
            F.max("src_file").alias("last_file"),
        )
        .where(F.col("versions") > 1)
    )


# ---------------------------------------------------------------- typed and keyed loads

def _marker(c: str):
    return F.col(c).eqNullSafe(F.lit(ix.INVALID_MARKER))


def checked_rows(df: DataFrame) -> DataFrame:
    """Typed columns plus ``failed``: the first column (in log order) that fails its type."""
    typed = {
        "key": cells.as_long_id("Id"),
        "day": cells.day_value("date"),
        "minutes": cells.clock_minutes("time"),
        "sc_status_t": F.when(cells.is_integer("sc_status"), F.col("sc_status").try_cast("int")),
        "time_taken_t": cells.numeric_value("time_taken"),
        "sc_bytes_t": cells.numeric_value("sc_bytes"),
        "cs_bytes_t": cells.numeric_value("cs_bytes"),
    }
    out = df.select(*df.columns, *[c.alias(n) for n, c in typed.items()])
    checks = [
        ("Id", F.col("key").isNull()),
        ("cs_username", _marker("cs_username")),
        ("date", F.col("day").isNull()),
        ("time", F.col("minutes").isNull()),
        ("sc_status", F.col("sc_status_t").isNull()),
        ("time_taken", F.col("time_taken_t").isNull()),
        ("sc_bytes", F.col("sc_bytes_t").isNull()),
        ("cs_bytes", F.col("cs_bytes_t").isNull()),
        ("cs_host", _marker("cs_host")),
        ("s_action", _marker("s_action")),
        ("cs_method", _marker("cs_method")),
    ]
    event_time = F.timestamp_seconds(
        F.unix_timestamp(F.col("day").cast("timestamp")) + F.col("minutes").cast("long") * 60
    )
    return out.select(
        *out.columns, ix.first_violation(checks).alias("failed"), event_time.alias("event_time")
    )


def typed_columns() -> list:
    return [
        F.col("key").alias("id"), F.col("cs_username"), F.col("event_time"), F.col("sc_status_t").alias("sc_status"),
        F.col("time_taken_t").alias("time_taken"), F.col("sc_bytes_t").alias("sc_bytes"),
        F.col("cs_bytes_t").alias("cs_bytes"), F.col("cs_host"), F.col("s_action"), F.col("cs_method"),
        F.col("src_file"), F.col("src_line"),
    ]


def split_typed(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Check rows once and write them to one table partitioned by outcome.

    Returns (typed good rows, quarantined raw rows with their first failing column); each is a
    partition-pruned read of the same write.
    """
    checked = checked_rows(df).withColumn(
        "outcome", F.when(F.col("failed").isNull(), F.lit("typed")).otherwise(F.lit("quarantine"))
    )
    checked.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = df.sparkSession.read.schema(checked.schema).parquet(path)
    good = stored.where(F.col("outcome") == "typed").select(*typed_columns())
    bad = stored.where(F.col("outcome") == "quarantine").select(*ALL_COLUMNS, F.col("failed").alias("reason"))
    return good, bad


def proxy_typed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    raw = spark.read.schema(PROXY_SCHEMA).parquet(table_path(base_dir, PROXY))
    good, _ = split_typed(distinct_lines(raw), scratch_path(spark, "proxy-typed"))
    return good


def proxy_keyed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed by ``Id`` as a long; the last write in (src_file, src_line) order wins.

    The key is carried as ``key`` while stored: column names are case-insensitive, so ``id``
    and ``Id`` cannot both be referenced by name inside one plan. The result has both, so it comes
    from a session of its own that tells capitals apart; otherwise it could not be written.
    """
    df = proxy_log(spark, base_dir).withColumn("key", cells.as_long_id("Id"))
    good, _rejected = keyed.reject_null_keys(df, "key")
    latest = keyed.latest_per_key(good, "key", PROVENANCE).select("key", *ALL_COLUMNS)
    path = scratch_path(spark, "proxy-keyed")
    keyed.create_keyed_table(latest, path, "key")
    schema = T.StructType([T.StructField("key", T.LongType(), True)] + PROXY_SCHEMA.fields)
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", True)
    stored = keyed.scan_keyed(exact, path, schema)
    return stored.select(F.col("key").alias("id"), *[F.col(c) for c in ALL_COLUMNS])


def ingest_proxy_files(stream: DataFrame, folder: str) -> None:
    """Read new files once, check and split every row, and record the batch.

    Each micro-batch writes its checked rows under ``checked/batch=<id>`` partitioned into typed
    rows and quarantined rows with their first failing column; the checkpoint makes a restarted
    job continue with the files it has not read yet.
    """

    def check(batch: DataFrame, batch_id: int) -> None:
        split_typed(distinct_lines(batch), f"{folder}/checked/batch={batch_id}")

    with stream_partitions(stream.sparkSession):
        query = (
            stream.writeStream.foreachBatch(check)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def keyed_from_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert by id over every checked batch: the last good write in file order wins."""
    columns = checked_rows(spark.createDataFrame([], PROXY_SCHEMA)).schema
    checked = spark.read.schema(columns.add("outcome", "string")).parquet(f"{folder}/checked")
    good = checked.where(F.col("outcome") == "typed").select(
        F.col("key").alias("id"), "event_time", F.col("sc_status_t").alias("sc_status"),
        F.col("sc_bytes_t").alias("sc_bytes"), F.col("cs_bytes_t").alias("cs_bytes"),
        "cs_username", "cs_host", "s_action", "src_file", "src_line",
    )
    return keyed.latest_per_key(good, "id", PROVENANCE)


def proxy_incremental_ingest(spark: SparkSession, base_dir: str, stops: int = 1) -> DataFrame:
    """Ingest proxy files as they land, ending and starting again from the checkpoint ``stops`` times."""
    use_utc(spark)
    folder = scratch_path(spark, "proxy-ingest")
    for _ in range(stops + 1):
        ingest_proxy_files(files.table_stream(spark, base_dir, PROXY, FILES_PER_TRIGGER), folder)
    table = keyed_from_checked(spark, folder)
    table.repartition("id").sortWithinPartitions("id").write.mode("errorifexists").parquet(f"{folder}/keyed")
    return spark.read.parquet(f"{folder}/keyed")


# ---------------------------------------------------------------- sequences, pages, slices

def sequenced_lines(df: DataFrame, offset: int = 0) -> DataFrame:
    """Header lines dropped, null cells made empty, rows numbered densely in file order.

    Each row is handled as the token array a split line gives, and the field list is applied to
    it by position.
    """
    rows = prepare.fill_empty(prepare.drop_repeated_headers(df, "Id"))
    tokens = F.array(*[F.col(c).cast("string") for c in ALL_COLUMNS])
    fields = list(zip(ALL_COLUMNS, range(len(ALL_COLUMNS))))
    shaped = rows.select(*prepare.apply_fields(tokens, fields)).withColumn(
        "src_line", F.col("src_line").cast("long")
    )
    return with_sequence(shaped, PROVENANCE, name="seq", offset=offset)


def proxy_sequence_load(spark: SparkSession, base_dir: str, offset: int = 0) -> DataFrame:
    seq = sequenced_lines(proxy_log(spark, base_dir), offset)
    # The numbered rows are also written back as delimited text lines (unit separator).
    files.write_lines(
        seq, scratch_path(spark, "proxy-sequence-lines"),
        prepare.render_delimited(["seq"] + ALL_COLUMNS, "\u001f"),
    )
    return seq


def proxy_sequence_page(spark: SparkSession, base_dir: str, start: int = 1000, size: int = 1000) -> DataFrame:
    return paging.range_page(sequenced_lines(proxy_log(spark, base_dir)), "seq", start, size)


def proxy_row_slice(spark: SparkSession, base_dir: str, skip: int = 1000, n: int = 100) -> DataFrame:
    return paging.slice_rows(proxy_log(spark, base_dir), PROVENANCE, skip, n)


def proxy_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return paging.preview(proxy_log(spark, base_dir), PROVENANCE, n)


def proxy_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_unique_id(proxy_log(spark, base_dir), "row_id")


# ---------------------------------------------------------------- landing times

def proxy_late_lines(spark: SparkSession, base_dir: str, hours: int = 2) -> DataFrame:
    """Per file, its lines and those that landed more than ``hours`` after their own date and time.

    Files that only the listing or only the log knows are there too. Lines are counted per file and
    minute before the landing time is joined to them.
    """
    use_utc(spark)
    own = cells.day_and_clock("date", "time").alias("own")
    minutes = proxy_log(spark, base_dir).select(*PROVENANCE, own).dropDuplicates(PROVENANCE).groupBy("src_file", "own").agg(
        F.count(F.lit(1)).alias("n")
    )
    late = F.col("landed_at") > F.col("own") + F.make_interval(hours=F.lit(hours))
    counts = minutes.join(files.table(spark, base_dir, "proxy_files"), "src_file", "full").groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"),
        *[
            F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).alias(name)
            for name, which in [("lines", F.lit(True)), ("undated_lines", F.col("own").isNull()), ("late_lines", late)]
        ],
    )
    return counts.withColumn("late_lines", F.when(F.col("landed_at").isNotNull(), F.col("late_lines")))


# Reference SQL: lines per file that landed over two hours late.
PROXY_LATE_LINES_SQL = (
    "WITH l AS (SELECT DISTINCT src_file, src_line, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}') "
    "THEN timezone('UTC', try_strptime(date || ' ' || time, '%d/%m/%Y %H:%M')) END AS own FROM proxy_log) "
    "SELECT coalesce(l.src_file, f.src_file) AS src_file, any_value(landed_at) AS landed_at, count(src_line) AS lines, "
    "count(*) FILTER (src_line IS NOT NULL AND own IS NULL) AS undated_lines, "
    "CASE WHEN any_value(landed_at) IS NOT NULL THEN count(*) FILTER (landed_at > own + INTERVAL 2 HOUR) END AS late_lines "
    "FROM l FULL JOIN proxy_files f ON l.src_file = f.src_file GROUP BY 1"
)


# ---------------------------------------------------------------- samples

def proxy_sample_ids(spark: SparkSession, base_dir: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    ids = proxy_log(spark, base_dir).select(cells.as_long_id("Id").alias("id"))
    return prepare.sample_ids(ids, "id", fraction, seed)


def proxy_sampled_rows(spark: SparkSession, base_dir: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Full rows of the sampled ids by a semi-join on the id (each row at most once)."""
    rows = proxy_log(spark, base_dir).withColumn("key", cells.as_long_id("Id"))
    ids = proxy_sample_ids(spark, base_dir, fraction, seed).withColumnRenamed("id", "key")
    return paging.filter_by_ids(rows, ids, "key").select(*ALL_COLUMNS)


def proxy_user_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    df = distinct_lines(proxy_log(spark, base_dir))
    valid = df.where(cells.is_digits("Id") & cells.day_value("date").isNotNull() & F.col("cs_username").isNotNull())
    return valid.groupBy("cs_username", cells.day_value("date").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("s_action") == "TCP_DENIED").alias("denied"),
        F.coalesce(F.sum(cells.numeric_value("sc_bytes")), F.lit(0.0)).alias("bytes"),
    )


# ---------------------------------------------------------------- storage round trips

def proxy_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    path = scratch_path(spark, "proxy-csv")
    files.write_csv(proxy_log(spark, base_dir), path)
    return files.read_csv(spark, path, schema=PROXY_SCHEMA)


def proxy_compaction(spark: SparkSession, base_dir: str, n_files: int = 4) -> DataFrame:
    out = files.compact(spark, table_path(base_dir, PROXY), scratch_path(spark, "proxy-compact"), n_files)
    if out is None:
        raise FileNotFoundError(table_path(base_dir, PROXY))
    return out


# ---------------------------------------------------------------- reference SQL

_NUM = r"regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
_ZERO = "coalesce(" + _NUM + " AND TRY_CAST(trim({c}) AS DOUBLE) = 0, false)"
_DEDUP = "(SELECT DISTINCT ON (src_file, src_line) * FROM proxy_log)"
_SELECT_ALL = ", ".join(f'"{c}"' for c in ALL_COLUMNS)

# Reference SQL: rows per stored s_action value.
ACTION_COUNTS_SQL = "SELECT s_action, count(*) AS rows FROM proxy_log GROUP BY s_action"

# Reference SQL: hosts containing the literal text 'static'.
HOST_CONTAINS_SQL = "SELECT * FROM proxy_log WHERE contains(cs_host, 'static')"

# Reference SQL: rows with a numeric zero in cs_bytes or sc_bytes.
ZERO_BYTE_ROWS_SQL = f"SELECT * FROM proxy_log WHERE {_ZERO.format(c='cs_bytes')} OR {_ZERO.format(c='sc_bytes')}"

# Reference SQL: users seen with both actions.
USERS_IN_BOTH_ACTIONS_SQL = (
    "SELECT cs_username FROM proxy_log WHERE s_action = 'TCP_DENIED' AND cs_username IS NOT NULL "
    "INTERSECT SELECT cs_username FROM proxy_log WHERE s_action = 'TCP_HIT' AND cs_username IS NOT NULL"
)

# Reference SQL: counters per (user, host) without header lines.
HOST_REQUEST_COUNTERS_SQL = (
    "SELECT cs_username, cs_host, count(*) AS requests, "
    "coalesce(sum(CASE WHEN " + _NUM.format(c="sc_bytes") + " THEN TRY_CAST(trim(sc_bytes) AS DOUBLE) END), 0.0) AS bytes "
    "FROM proxy_log WHERE \"Id\" IS DISTINCT FROM 'Id' GROUP BY cs_username, cs_host"
)

# Reference SQL: invalid column names per distinct line.
PROXY_INVALID_COLUMNS_SQL = (
    "SELECT src_file, src_line, \"Id\", list_filter(["
    + ", ".join(f"CASE WHEN \"{c}\" = 'not_valid' THEN '{c}' END" for c in LOG_COLUMNS)
    + f"], lambda x: x IS NOT NULL) AS invalid FROM {_DEDUP}"
)

# Reference SQL: distinct lines per violation mask.
PROXY_MASK_COUNTS_SQL = (
    "SELECT mask, count(*) AS rows FROM (SELECT ("
    + " + ".join(f"(CASE WHEN \"{c}\" = 'not_valid' THEN {1 << i} ELSE 0 END)" for i, c in enumerate(LOG_COLUMNS))
    + f")::BIGINT AS mask FROM {_DEDUP}) GROUP BY mask"
)

# Reference SQL: first failing byte rule per distinct line.
PROXY_FIRST_VIOLATION_SQL = (
    "SELECT src_file, src_line, \"Id\", CASE WHEN " + _ZERO.format(c="cs_bytes") + " THEN 'cs_bytes' ELSE 'sc_bytes' END AS \"column\" "
    f"FROM {_DEDUP} WHERE {_ZERO.format(c='cs_bytes')} OR {_ZERO.format(c='sc_bytes')}"
)

# Reference SQL: per-file audit counts.
PROXY_FILE_AUDIT_SQL = (
    "WITH lines AS (SELECT src_file, src_line, count(*) AS n, any_value(\"Id\") AS id, max("
    + " + ".join(f"(CASE WHEN \"{c}\" = 'not_valid' THEN 1 ELSE 0 END)" for c in LOG_COLUMNS)
    + ") AS bad FROM proxy_log GROUP BY src_file, src_line) "
    "SELECT src_file, sum(n)::BIGINT AS rows, count(*) AS distinct_lines, "
    "sum(CASE WHEN id = 'Id' THEN n ELSE 0 END)::BIGINT AS headers, (sum(n) - count(*))::BIGINT AS copies, "
    "count(DISTINCT CASE WHEN id IS DISTINCT FROM 'Id' THEN id END) AS ids, sum(bad)::BIGINT AS invalid_cells "
    "FROM lines GROUP BY src_file"
)

# Reference SQL: stable 20% sample of digit ids with seed 0.
PROXY_SAMPLE_IDS_SQL = (
    "SELECT DISTINCT CAST(\"Id\" AS BIGINT) AS id FROM proxy_log WHERE regexp_full_match(\"Id\", '[0-9]+') "
    "AND CAST(('0x' || substr(md5('0:' || CAST(CAST(\"Id\" AS BIGINT) AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.2 * 4294967296"
)

# Reference SQL: full rows of the sampled ids.
PROXY_SAMPLED_ROWS_SQL = (
    f"SELECT {_SELECT_ALL} FROM proxy_log WHERE regexp_full_match(\"Id\", '[0-9]+') AND CAST(\"Id\" AS BIGINT) IN ("
    + PROXY_SAMPLE_IDS_SQL + ")"
)

# Reference SQL: requests, denials and bytes per user and day.
PROXY_USER_DAILY_SQL = (
    "SELECT cs_username, CAST(try_strptime(\"date\", '%d/%m/%Y') AS DATE) AS day, count(*) AS requests, "
    "count(*) FILTER (WHERE s_action = 'TCP_DENIED') AS denied, "
    "coalesce(sum(CASE WHEN " + _NUM.format(c="sc_bytes") + " THEN TRY_CAST(trim(sc_bytes) AS DOUBLE) END), 0.0) AS bytes "
    f"FROM {_DEDUP} WHERE regexp_full_match(\"Id\", '[0-9]+') AND regexp_full_match(\"date\", '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "AND try_strptime(\"date\", '%d/%m/%Y') IS NOT NULL AND cs_username IS NOT NULL GROUP BY ALL"
)

# Reference SQL: the rows of svc-sync01 and the most frequent other user.
USER_LOOKUP_SQL = (
    "WITH other AS (SELECT cs_username FROM proxy_log WHERE cs_username IS NOT NULL AND cs_username <> 'svc-sync01' "
    "GROUP BY cs_username ORDER BY count(*) DESC, cs_username LIMIT 1) "
    "SELECT \"Id\", cs_username, \"date\", \"time\", cs_host, s_action FROM proxy_log "
    "WHERE cs_username = 'svc-sync01' OR cs_username IN (SELECT cs_username FROM other)"
)

# Reference SQL: the last digit-id write per id in file order.
PROXY_KEYED_LOAD_SQL = (
    f"SELECT CAST(\"Id\" AS BIGINT) AS id, {_SELECT_ALL} FROM (SELECT *, row_number() OVER "
    "(PARTITION BY CAST(\"Id\" AS BIGINT) ORDER BY src_file DESC, src_line DESC) AS rn FROM proxy_log "
    "WHERE regexp_full_match(\"Id\", '[0-9]+')) WHERE rn = 1"
)

_SEQ_ROWS = (
    "SELECT row_number() OVER (ORDER BY src_file, src_line) - 1 AS seq, "
    + ", ".join(f"coalesce(\"{c}\", '') AS \"{c}\"" for c in LOG_COLUMNS + ["src_file"])
    + ", src_line FROM proxy_log WHERE \"Id\" IS DISTINCT FROM 'Id'"
)

# Reference SQL: header lines dropped, nulls empty, dense numbering from 0 in file order.
PROXY_SEQUENCE_LOAD_SQL = _SEQ_ROWS

# Reference SQL: sequence numbers 1000 to 1999.
PROXY_SEQUENCE_PAGE_SQL = f"SELECT * FROM ({_SEQ_ROWS}) WHERE seq >= 1000 AND seq < 2000"

# Reference SQL: the 1001st to 1100th rows in file order (copies are identical, so ties do not matter).
PROXY_ROW_SLICE_SQL = f"SELECT {_SELECT_ALL} FROM proxy_log ORDER BY src_file, src_line LIMIT 100 OFFSET 1000"

# Reference SQL: the first 20 rows in file order.
PROXY_PREVIEW_SQL = f"SELECT {_SELECT_ALL} FROM proxy_log ORDER BY src_file, src_line LIMIT 20"

# Reference SQL: every stored row (round trips and compaction keep the multiset).
PROXY_ALL_ROWS_SQL = f"SELECT {_SELECT_ALL} FROM proxy_log"

# Reference SQL: typed good rows of distinct lines.
PROXY_TYPED_LOAD_SQL = (
    "SELECT CAST(\"Id\" AS BIGINT) AS id, cs_username, "
    "strptime(\"date\" || ' ' || \"time\", '%d/%m/%Y %H:%M')::TIMESTAMPTZ AS event_time, "
    "CAST(sc_status AS INTEGER) AS sc_status, CAST(trim(time_taken) AS DOUBLE) AS time_taken, "
    "CAST(trim(sc_bytes) AS DOUBLE) AS sc_bytes, CAST(trim(cs_bytes) AS DOUBLE) AS cs_bytes, "
    f"cs_host, s_action, cs_method, src_file, src_line FROM {_DEDUP} WHERE "
    "regexp_full_match(\"Id\", '[0-9]+') AND TRY_CAST(\"Id\" AS BIGINT) IS NOT NULL "
    "AND regexp_full_match(\"date\", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(\"date\", '%d/%m/%Y') IS NOT NULL "
    "AND regexp_full_match(\"time\", '[0-9]{2}:[0-9]{2}') AND try_strptime(\"time\", '%H:%M') IS NOT NULL "
    "AND regexp_full_match(sc_status, '[+-]?[0-9]+') AND TRY_CAST(sc_status AS INTEGER) IS NOT NULL "
    "AND " + " AND ".join(_NUM.format(c=c) for c in ["time_taken", "sc_bytes", "cs_bytes"])
    + " AND " + " AND ".join(f"\"{c}\" IS DISTINCT FROM 'not_valid'" for c in LOG_COLUMNS)
)

# Reference SQL: the last good row per id in file order.
PROXY_INCREMENTAL_INGEST_SQL = (
    "SELECT id, event_time, sc_status, sc_bytes, cs_bytes, cs_username, cs_host, s_action, src_file, src_line FROM ("
    "SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_file DESC, src_line DESC) AS rn FROM ("
    + PROXY_TYPED_LOAD_SQL + ")) WHERE rn = 1"
)

# Reference SQL: ids with more than one distinct version of their cells.
PROXY_RESENT_IDS_SQL = (
    "SELECT \"Id\", count(DISTINCT {" + ", ".join(f"'{c}': \"{c}\"" for c in LOG_COLUMNS) + "}) AS versions, "
    "count(DISTINCT {'f': src_file, 'l': src_line}) AS lines, min(src_file) AS first_file, max(src_file) AS last_file "
    "FROM proxy_log WHERE \"Id\" IS DISTINCT FROM 'Id' GROUP BY \"Id\" HAVING versions > 1"
)
