"""Reviewing anomalies: incident periods of a cluster, and what an anomaly's records have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.operators.intervals import count_in_intervals, with_period
from tidewater.operators.traceback import valid_windows
from tidewater.plans.traceback import anomalies, anomaly_links, ds_records
from tidewater.session import scratch_path

# Milliseconds that still fit a 64-bit number of microseconds.
_MOST_MS = (2**63 - 1) // 1000

FIELDS = ["cs_username", "cs_host", "s_action"]


def _micros(ms: str) -> Column:
    return F.greatest(F.least(F.col(ms), F.lit(_MOST_MS)), F.lit(-_MOST_MS)) * 1000


def _inside(row_time: str, start: str, end: str) -> Column:
    return F.col(row_time).between(_micros(start), _micros(end))


def incident_periods(windows: DataFrame, rows: DataFrame, links: DataFrame) -> DataFrame:
    """Periods in which a cluster has anomalies: their windows, merged where they share a millisecond.

    ``rows`` counts the records in the period, ``linked_rows`` those of them that any of the period's anomalies
    links to. Records are counted in the order of time, never paired with the periods they lie in.
    """
    spark = windows.sparkSession
    valid = valid_windows(windows, "before_start_date", "after_end_date")
    path = scratch_path(spark, "incident-windows")
    with_period(
        valid.select("cluster_identifier", "an_row_id", "before_start_date", "after_end_date"),
        ["cluster_identifier"], "before_start_date", "after_end_date",
    ).write.parquet(path)
    placed = spark.read.parquet(path)
    key = ["cluster_identifier", "period_start"]
    periods = placed.groupBy(*key).agg(F.max("after_end_date").alias("period_end"), F.count(F.lit(1)).alias("anomalies"))
    timed = rows.select("ds_row_id", F.unix_micros("datetime").alias("us"))
    bounds = periods.select(*key, _micros("period_start").alias("start"), _micros("period_end").alias("end"))
    counted = count_in_intervals(timed, bounds, "us", "start", "end", key, name="rows")
    linked = (
        links.join(placed.select("an_row_id", *key), "an_row_id").select(*key, "ds_row_id").distinct()
        .join(periods.select(*key, "period_end"), key).join(timed, "ds_row_id")
        .where(_inside("us", "period_start", "period_end")).groupBy(*key).agg(F.count(F.lit(1)).alias("linked_rows"))
    )
    return periods.join(counted, key).join(linked, key, "left").select(
        "cluster_identifier", "period_start", "period_end", "anomalies", "rows", F.coalesce("linked_rows", F.lit(0)).alias("linked_rows")
    )


def cluster_incident_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return incident_periods(anomalies(spark, base_dir), ds_records(spark, base_dir), anomaly_links(spark, base_dir))


def common_values(windows: DataFrame, rows: DataFrame, links: DataFrame, fields: list[str]) -> DataFrame:
    """The commonest value of each field among the records that an anomaly links to inside its window.

    Beside it stands how common the value is among all records in the window: ``rows_with_value`` of
    ``rows_in_window``. These are differences of running counts per value, so the records of a window are
    never listed, however many windows overlap.
    """
    valid = valid_windows(windows, "before_start_date", "after_end_date").select("an_row_id", "before_start_date", "after_end_date")
    bounds = valid.select("an_row_id", _micros("before_start_date").alias("start"), _micros("after_end_date").alias("end"))
    timed = rows.select("ds_row_id", F.unix_micros("datetime").alias("us"), *fields)
    linked = links.select("an_row_id", "ds_row_id").distinct().join(valid, "an_row_id").join(timed, "ds_row_id")
    linked = linked.where(_inside("us", "before_start_date", "after_end_date"))
    sizes = linked.groupBy("an_row_id").agg(F.count(F.lit(1)).alias("linked_rows"))
    values = linked.unpivot("an_row_id", fields, "field", "value").where("value is not null")
    counts = values.groupBy("an_row_id", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    # The smallest of (-count, value) is the commonest value, ties by the order of their code points.
    first = counts.groupBy("an_row_id", "field").agg(F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("first"))
    path = scratch_path(windows.sparkSession, "common-values")
    first.select("an_row_id", "field", "first.value", (-F.col("first.less")).alias("linked_with_value")).write.parquet(path)
    common = windows.sparkSession.read.parquet(path)
    asked = common.select("field", "value").distinct()
    held = timed.unpivot("us", fields, "field", "value").join(asked, ["field", "value"], "left_semi")
    with_value = count_in_intervals(
        held, common.join(bounds, "an_row_id"), "us", "start", "end", ["an_row_id"], ["field", "value"], "rows_with_value"
    )
    in_window = count_in_intervals(timed, bounds, "us", "start", "end", ["an_row_id"], name="rows_in_window")
    return common.join(with_value, ["an_row_id", "field", "value"]).join(sizes, "an_row_id").join(in_window, "an_row_id").select(
        "an_row_id", "field", "value", "linked_with_value", "linked_rows", "rows_with_value", "rows_in_window"
    )


def anomaly_common_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return common_values(anomalies(spark, base_dir), ds_records(spark, base_dir), anomaly_links(spark, base_dir), FIELDS)


def cases(windows: DataFrame, links: DataFrame) -> DataFrame:
    """Anomalies that share records, directly or through others, grouped into cases for one review each.

    A record ties its anomalies to the smallest of them rather than to each other, so a record that thousands
    of anomalies link to costs a row for each. Links of unknown anomalies and links without a record tie nothing.
    """
    spark = windows.sparkSession
    path = scratch_path(spark, "case-links")
    known = links.where("ds_row_id is not null").join(windows.select("an_row_id"), "an_row_id", "left_semi").distinct()
    known.write.parquet(path)
    known = spark.read.parquet(path)
    records = known.groupBy("ds_row_id").agg(F.min("an_row_id").alias("least"), F.count(F.lit(1)).alias("holders"))
    shared = known.join(records.where("holders > 1"), "ds_row_id")
    of = connected_components(shared.select("an_row_id", "least").distinct()).toDF("an_row_id", "component")
    own = shared.groupBy("an_row_id").agg(F.count(F.lit(1)).alias("shared_records"))
    placed = windows.select("an_row_id", "cluster_identifier").join(of, "an_row_id", "left").join(own, "an_row_id", "left").select(
        "an_row_id", "cluster_identifier", F.coalesce("component", "an_row_id").alias("case_id"), F.coalesce("shared_records", F.lit(0)).alias("shared_records")
    )
    held = records.join(of, records["least"] == of["an_row_id"], "left").groupBy(F.coalesce("component", "least").alias("case_id")).agg(
        F.count(F.lit(1)).alias("case_records")
    )
    sizes = placed.groupBy("case_id").agg(F.count(F.lit(1)).alias("case_anomalies")).join(held, "case_id", "left")
    return placed.join(sizes, "case_id").select(
        "an_row_id", "cluster_identifier", "case_id", "case_anomalies", F.coalesce("case_records", F.lit(0)).alias("case_records"), "shared_records"
    )


def anomaly_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return cases(anomalies(spark, base_dir), anomaly_links(spark, base_dir))


_VALID = (
    "SELECT * FROM anomalies WHERE before_start_date IS NOT NULL AND after_end_date IS NOT NULL AND before_start_date <= after_end_date"
)

# Reference SQL: merged windows per cluster with the records in them and the linked ones.
CLUSTER_INCIDENT_PERIODS_SQL = (
    f"WITH v AS ({_VALID}), o AS (SELECT *, coalesce(before_start_date > max(after_end_date) OVER (PARTITION BY cluster_identifier "
    "ORDER BY before_start_date, after_end_date, an_row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM v), "
    "n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY cluster_identifier ORDER BY before_start_date, after_end_date, an_row_id "
    "ROWS UNBOUNDED PRECEDING) AS k FROM o), "
    "p AS (SELECT cluster_identifier, k, min(before_start_date) AS s, max(after_end_date) AS e, count(*) AS c FROM n GROUP BY ALL) "
    "SELECT cluster_identifier, s AS period_start, e AS period_end, c AS anomalies, "
    "(SELECT count(*) FROM ds_records r WHERE epoch_us(r.datetime) BETWEEN s * 1000 AND e * 1000) AS rows, "
    "(SELECT count(DISTINCT r.ds_row_id) FROM ds_records r JOIN anomaly_links l USING (ds_row_id) JOIN n USING (an_row_id) "
    "WHERE n.cluster_identifier = p.cluster_identifier AND n.k = p.k AND epoch_us(r.datetime) BETWEEN s * 1000 AND e * 1000) AS linked_rows FROM p"
)

# Reference SQL: the commonest value per field among an anomaly's linked rows, and how common it is in the window.
ANOMALY_COMMON_VALUES_SQL = (
    f"WITH i AS (SELECT a.an_row_id, r.*, EXISTS (SELECT 1 FROM anomaly_links l WHERE l.an_row_id = a.an_row_id AND l.ds_row_id = r.ds_row_id) "
    f"AS linked FROM ({_VALID}) a JOIN ds_records r ON epoch_us(r.datetime) BETWEEN a.before_start_date * 1000 AND a.after_end_date * 1000), "
    "u AS (UNPIVOT (SELECT an_row_id, linked, cs_username, cs_host, s_action FROM i) ON cs_username, cs_host, s_action INTO NAME field VALUE value), "
    "c AS (SELECT an_row_id, field, value, count(*) FILTER (WHERE linked) AS k, count(*) AS n FROM u GROUP BY ALL), "
    "t AS (SELECT an_row_id, count(*) FILTER (WHERE linked) AS linked_rows, count(*) AS rows_in_window FROM i GROUP BY ALL) "
    "SELECT an_row_id, field, value, k AS linked_with_value, linked_rows, n AS rows_with_value, rows_in_window FROM c JOIN t USING (an_row_id) "
    "WHERE k > 0 QUALIFY row_number() OVER (PARTITION BY an_row_id, field ORDER BY k DESC, value) = 1"
)

# Reference SQL: cases by following shared records from each anomaly to every other that it reaches.
ANOMALY_CASES_SQL = (
    "WITH RECURSIVE l AS (SELECT DISTINCT an_row_id AS a, ds_row_id AS r FROM anomaly_links WHERE ds_row_id IS NOT NULL "
    "AND an_row_id IN (SELECT an_row_id FROM anomalies)), e AS (SELECT DISTINCT x.a AS a, y.a AS b FROM l x JOIN l y USING (r)), "
    "p AS (SELECT an_row_id AS a, an_row_id AS b FROM anomalies UNION SELECT p.a, e.b FROM p JOIN e ON p.b = e.a), "
    "c AS (SELECT a, min(b) AS c FROM p GROUP BY a) "
    "SELECT a.an_row_id, a.cluster_identifier, c.c AS case_id, (SELECT count(*) FROM c d WHERE d.c = c.c) AS case_anomalies, "
    "(SELECT count(DISTINCT l.r) FROM l JOIN c d ON d.a = l.a WHERE d.c = c.c) AS case_records, "
    "(SELECT count(*) FROM l WHERE l.a = a.an_row_id AND EXISTS (SELECT 1 FROM l m WHERE m.r = l.r AND m.a <> l.a)) AS shared_records "
    "FROM anomalies a JOIN c ON c.a = a.an_row_id"
)
