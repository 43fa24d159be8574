"""Event-time windows over streams: tumbling, sliding and watermark-closed windows.

``window_totals`` serves a static DataFrame and a stream. ``closed_windows`` is Spark's own streaming form with
a watermark in append mode, which moves once per micro-batch. ``close_windows`` moves the watermark with every
arrival in a micro-batch, emits a window once and counts the rows that came too late;
``closed_windows_by_arrival`` is the same for a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.intervals import running_max
from tidewater.streaming.jobs import last_batch, read_batches
from tidewater.streaming.stateful import foreach_batch


def window_totals(
    df: DataFrame,
    ts: str,
    size: str,
    keys: list[str],
    value: Column,
    slide: str | None = None,
) -> DataFrame:
    """Rows and value sum per (window, keys); works on a stream or a static DataFrame."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return df.groupBy(w.alias("window"), *keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value).alias("bytes")
    )


def closed_windows(stream: DataFrame, ts: str, delay: str, size: str, value: Column) -> DataFrame:
    """Streaming windows emitted once closed by a watermark of ``delay`` (append mode)."""
    return (
        stream.withWatermark(ts, delay)
        .groupBy(F.window(ts, size).alias("window"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("bytes"))
    )


def _with_watermark(arrivals: DataFrame, delay_us: int, last: int | None = None, before: int | None = None, upto: int | None = None) -> DataFrame:
    """Add ``mark``, the largest event time that came earlier, and the ``watermark`` below it.

    ``arrivals`` has one row per ``arrival`` with its ``latest`` event time, in microseconds. Arrivals of former
    batches count by what they left: ``upto`` is the largest event time so far and ``before`` the same without
    that of ``last``, the latest arrival, which can go on in this batch.
    """
    bound = lambda v: F.lit(v).cast("long")
    former = F.when(F.col("arrival") == bound(last), bound(before)).otherwise(bound(upto))
    marked = running_max(arrivals, [], ["arrival"], "latest", "__earlier", before=True)
    return marked.withColumn("mark", F.greatest("__earlier", former)).drop("__earlier").withColumn("watermark", F.col("mark") - delay_us)


def _by_window(df: DataFrame, ts: str, arrival: str, size_us: int, value: Column) -> DataFrame:
    us = lambda c: F.unix_micros(F.col(c))
    return df.groupBy(us(arrival).alias("arrival"), (F.floor(us(ts) / size_us) * size_us).alias("start")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value).alias("bytes"), F.max(us(ts)).alias("latest")
    )


def _late(size_us: int) -> Column:
    return F.coalesce(F.col("start") + size_us <= F.col("watermark"), F.lit(False))


def _result(windows: DataFrame) -> DataFrame:
    return windows.groupBy("start").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))


def closed_windows_by_arrival(
    df: DataFrame, ts: str, arrival: str, delay_seconds: int, size_seconds: int, value: Column
) -> tuple[DataFrame, DataFrame]:
    """(closed windows, late-row counts per arrival batch) of a stored table, with watermark semantics.

    Rows with equal ``arrival`` form one batch. The watermark before a batch is the largest ``ts``
    of all earlier batches minus the delay (none for the first); a row is late when its window
    ends at or before that watermark.
    """
    size = size_seconds * 1_000_000
    sums = _by_window(df, ts, arrival, size, value)
    marks = _with_watermark(sums.groupBy("arrival").agg(F.max("latest").alias("latest")), delay_seconds * 1_000_000)
    placed = sums.join(marks.select("arrival", "watermark"), "arrival")
    kept = _result(placed.where(~_late(size))).select(F.timestamp_micros("start").alias("window_start"), "rows", "bytes")
    late = placed.where(_late(size)).groupBy(F.timestamp_micros("arrival").alias(arrival)).agg(F.sum("rows").alias("late_rows"))
    return kept, late


def close_windows(
    stream: DataFrame, folder: str, ts: str, arrival: str, delay_seconds: int, size_seconds: int, value: Column
) -> None:
    """Run a stream that emits each window once, when the watermark passes its end, and counts late rows.

    The watermark is that of ``closed_windows_by_arrival`` and moves with every arrival, however many of them a
    micro-batch takes. Each micro-batch writes under its id what it closed (``closed``), how many rows came too late
    (``late``), the windows still open (``open``) and the largest times so far (``marks``). The next one starts from
    the last two, so a repeated micro-batch replaces its own output and a restart goes on where the stream stopped.
    """
    size, delay = size_seconds * 1_000_000, delay_seconds * 1_000_000

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = lambda kind, n: f"{folder}/{kind}/batch={n}"
        write = lambda df, kind: df.write.mode("overwrite").parquet(state(kind, batch_id))
        former = tuple(spark.read.parquet(state("marks", batch_id - 1)).first()) if batch_id else (None, None, None)
        sums = _by_window(batch, ts, arrival, size, value).persist()
        marks = _with_watermark(sums.groupBy("arrival").agg(F.max("latest").alias("latest")), delay, *former).persist()
        newest, latest = marks.agg(F.max(F.struct("arrival", "mark")), F.max("latest")).first()
        last, before, upto = former
        if newest is not None:
            if last is None or newest["arrival"] >= last:
                last, before = newest["arrival"], newest["mark"]
            upto = latest if upto is None else max(upto, latest)
        placed = sums.join(marks.select("arrival", "watermark"), "arrival")
        windows = placed.where(~_late(size)).select("start", "rows", "bytes")
        if batch_id:
            windows = windows.unionByName(spark.read.parquet(state("open", batch_id - 1)))
        windows = _result(windows).persist()
        over = F.coalesce(F.col("start") + size <= F.lit(upto).cast("long") - delay, F.lit(False))
        write(windows.where(over), "closed")
        write(windows.where(~over), "open")
        write(placed.where(_late(size)).groupBy("arrival").agg(F.sum("rows").alias("late_rows")), "late")
        write(spark.createDataFrame([(last, before, upto)], "last long, before long, upto long"), "marks")
        for df in (windows, marks, sums):
            df.unpersist()

    foreach_batch(stream, step, f"{folder}/checkpoint")


def emitted_windows(spark: SparkSession, folder: str, ended: bool = False) -> DataFrame:
    """The windows that ``close_windows`` has closed; with ``ended`` also those open when the stream ended."""
    closed = read_batches(spark, f"{folder}/closed")
    if ended:
        closed = closed.drop("batch").unionByName(last_batch(spark, f"{folder}/open"))
    return closed.select(F.timestamp_micros("start").alias("window_start"), "rows", "bytes")


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that came too late for their window, per arrival."""
    late = read_batches(spark, f"{folder}/late").groupBy("arrival").agg(F.sum("late_rows").alias("late_rows"))
    return late.select(F.timestamp_micros("arrival").alias("arrival"), "late_rows")
