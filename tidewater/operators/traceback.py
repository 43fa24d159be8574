"""Anomaly traceback: every row inside an anomaly's time window, flagged when the anomaly links it.

A bare range condition plans as a nested loop. Instead time is cut into stretches, and a window belongs to the
stretch that it starts in, of a length no shorter than its own, so it ends in the next one at the latest. Each row
goes to its own stretch and the one before, and an equi-join on the stretch is followed by the exact range test.
A window is in one stretch, so no pair can be produced twice, and all of a window's rows come out together.
The pairs can be many times the rows, so nothing is shuffled after they are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bucket width bounds, in milliseconds.
MIN_BUCKET_MS = 60_000
MAX_BUCKET_MS = 7 * 24 * 3_600_000

# Where keys are counted, each stretch of time is dealt out in so many parts by key.
PARTS = 16


def valid_windows(anomalies: DataFrame, start: str, end: str) -> DataFrame:
    """Anomalies whose bounds are both present and ordered."""
    return anomalies.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))


def pick_bucket_ms(windows: DataFrame, start: str, end: str) -> int:
    """A bucket width near the median window length (one small aggregate)."""
    row = windows.agg(F.percentile_approx(F.col(end) - F.col(start), 0.5).alias("m")).collect()[0]
    median = row["m"] or MIN_BUCKET_MS
    return int(min(max(median, MIN_BUCKET_MS), MAX_BUCKET_MS))


def _stretches(windows: DataFrame, start: str, end: str, first: int, last: int, shortest: int) -> tuple[DataFrame, list[int]]:
    """Windows that reach into the time from ``first`` to ``last``, with the stretch that each starts in.

    ``__lo`` and ``__hi`` are a window's bounds within that time, ``__begin`` and ``__step`` its stretch's start and
    length, all in microseconds. The lengths in use are returned too.
    """
    steps = [shortest]
    while steps[-1] < last - first:
        steps.append(steps[-1] * 4)
    length, level = F.col("__hi") - F.col("__lo"), F.lit(steps[-1])
    for step in reversed(steps[:-1]):
        level = F.when(length <= step, step).otherwise(level)
    bound = lambda c: F.col(c).cast("decimal(38,0)") * 1000
    cut = windows.withColumn("__lo", F.greatest(bound(start), F.lit(first)).cast("long")).withColumn(
        "__hi", F.least(bound(end), F.lit(last)).cast("long")
    ).where("__lo <= __hi").withColumn("__step", level.cast("long"))
    used = sorted(r[0] for r in cut.select("__step").distinct().collect())
    return cut.withColumn("__begin", _begin("__lo")), used


def _begin(time: str) -> Column:
    return F.col(time) - F.pmod(F.col(time), F.col("__step"))


def _placed(rows: DataFrame, used: list[int]) -> DataFrame:
    """Rows with a time ``__us``, once for each stretch whose windows may hold it."""
    placed = rows.withColumn("__step", F.explode(F.array(*[F.lit(s) for s in used]).cast("array<bigint>")))
    return placed.withColumn("__begin", F.explode(F.array(_begin("__us"), _begin("__us") - F.col("__step"))))


def rows_in_windows(
    rows: DataFrame,
    anomalies: DataFrame,
    ts: str = "datetime",
    window_id: str = "an_row_id",
    start: str = "before_start_date",
    end: str = "after_end_date",
    bucket_ms: int | None = None,
) -> DataFrame:
    """``(window_id, *rows columns)`` for every row whose time lies in the window (inclusive).

    Window bounds are epoch milliseconds; row times are compared at full (microsecond) precision. ``bucket_ms`` is
    the length of the shortest stretches. Each window's rows are in one partition.
    """
    windows = valid_windows(anomalies, start, end).select(window_id, start, end)
    shortest = bucket_ms or pick_bucket_ms(windows, start, end)
    timed = rows.where(F.col(ts).isNotNull()).withColumn("__us", F.unix_micros(F.col(ts)))
    first, last = timed.agg(F.min("__us"), F.max("__us")).first()
    if first is None:
        first, last = 0, -1
    cut, used = _stretches(windows, start, end, first, last, shortest * 1000)
    # The hint keeps Spark from joining the rows where they are, which would scatter each window's rows.
    cut = cut.select(window_id, "__lo", "__hi", "__step", "__begin").hint("merge")
    met = _placed(timed, used).join(cut, ["__step", "__begin"]).where("__us >= __lo and __us <= __hi")
    return met.select(window_id, *rows.columns)


def counts_in_windows(
    rows: DataFrame, anomalies: DataFrame, key: str, ts: str = "datetime", start: str = "before_start_date", end: str = "after_end_date"
) -> DataFrame:
    """Each window's columns with every ``key`` that has a row inside: ``rows_inside``, and ``all_rows`` of that key.

    Each key's times in two stretches are gathered first and then meet the windows, so the work before the result
    grows with the rows, not with the pairs of windows and keys.
    """
    windows = valid_windows(anomalies, start, end)
    shortest = pick_bucket_ms(windows, start, end) * 1000
    timed = rows.where(F.col(ts).isNotNull() & F.col(key).isNotNull()).select(key, F.unix_micros(ts).alias("__us"))
    first, last = timed.agg(F.min("__us"), F.max("__us")).first()
    if first is None:
        first, last = 0, -1
    cut, used = _stretches(windows, start, end, first, last, shortest)
    cut = cut.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    totals = timed.groupBy(key).agg(F.count(F.lit(1)).alias("all_rows"))
    placed = _placed(timed.join(totals, key), used)
    times = placed.groupBy("__step", "__begin", key).agg(
        F.collect_list("__us").alias("__times"), F.min("__us").alias("__first"), F.max("__us").alias("__last"),
        F.max("all_rows").alias("all_rows"),
    )
    times = times.withColumn("__part", F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))
    met = times.join(cut.hint("merge"), ["__step", "__begin", "__part"]).where("__first <= __hi and __last >= __lo")
    within = F.size(F.filter("__times", lambda t: (t >= F.col("__lo")) & (t <= F.col("__hi"))))
    inside = F.when((F.col("__first") >= F.col("__lo")) & (F.col("__last") <= F.col("__hi")), F.size("__times")).otherwise(within).cast("long")
    return met.select(*anomalies.columns, key, inside.alias("rows_inside"), "all_rows").where("rows_inside > 0")


def with_linking_windows(rows: DataFrame, links: DataFrame, window_id: str, row_id: str, name: str = "linked_by") -> DataFrame:
    """``rows`` with the different windows that link each one, null where none does."""
    return rows.join(links.groupBy(row_id).agg(F.collect_set(window_id).alias(name)), row_id, "left")


def flag_linked(traced: DataFrame, window_id: str, linked_by: str = "linked_by", name: str = "linked") -> DataFrame:
    """Replace the windows that link a row by ``name``: whether the row's own window is among them."""
    linked = F.coalesce(F.array_contains(linked_by, F.col(window_id)), F.lit(False))
    return traced.withColumn(name, linked).drop(linked_by)


def traceback_counts(traced: DataFrame, anomalies: DataFrame, window_id: str, extra: list[str]) -> DataFrame:
    """Rows in window and linked rows in window per anomaly; 0 for anomalies with none."""
    counts = traced.groupBy(window_id).agg(
        F.count(F.lit(1)).alias("rows_in_window"), F.count_if("linked").alias("linked_in_window")
    )
    return (
        anomalies.select(window_id, *extra)
        .join(counts, window_id, "left")
        .select(
            window_id,
            *extra,
            F.coalesce("rows_in_window", F.lit(0)).cast("long").alias("rows_in_window"),
            F.coalesce("linked_in_window", F.lit(0)).cast("long").alias("linked_in_window"),
        )
    )


def anomaly_context(anomalies: DataFrame, links: DataFrame, window_id: str, row_id: str, name: str = "linked_ids") -> DataFrame:
    """Each anomaly with the ascending distinct list of row ids it links to (empty when none)."""
    per = (
        links.select(window_id, row_id)
        .distinct()
        .groupBy(window_id)
        .agg(F.sort_array(F.collect_list(row_id)).alias(name))
    )
    joined = anomalies.join(per, window_id, "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.array().cast("array<bigint>")))
