"""Stateful stream operators: per-record running sums, per-batch counts and generic delivery.

``running_sum`` keeps a 64-bit total per key in the state store and emits one row per input
record in ``order_by`` order within each micro-batch; the state lives in the checkpoint, so a
restarted query continues from the last committed total. A key's records are serial by nature,
so use a real key: a single global key puts every record through one task per batch. When only
totals matter, a plain streaming aggregate is the better tool.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import ship_package, stream_partitions
from tidewater.streaming.seen import drop_seen


def running_sum(
    stream: DataFrame,
    keys: Sequence[str],
    value: str,
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    name: str = "running_total",
) -> DataFrame:
    """Append-mode stream of ``keys, *carry, value, name`` with the running total per key."""
    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    keys, order_by, carry = list(keys), list(order_by), list(carry)
    fields = {f.name: f for f in stream.schema.fields}
    out_cols = keys + [c for c in dict.fromkeys(order_by + carry) if c not in keys] + [value]
    out_schema = T.StructType([fields[c] for c in out_cols] + [T.StructField(name, T.LongType(), True)])
    state_schema = T.StructType([T.StructField("total", T.LongType(), False)])

    def step(key, frames, state):
        pdf = pd.concat(list(frames), ignore_index=True)
        total = state.get[0] if state.exists else 0
        pdf = pdf.sort_values(order_by, kind="stable").reset_index(drop=True)
        sums = pdf[value].fillna(0).astype("int64").cumsum() + total
        if len(sums):
            state.update((int(sums.iloc[-1]),))
        out = pdf[out_cols].copy()
        out[name] = sums.astype("int64")
        yield out

    ship_package(stream.sparkSession)
    return stream.groupBy(*keys).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def per_batch_counts(stream: DataFrame, keys: Sequence[str], out: str, checkpoint: str):
    """Counts that reset every micro-batch, written under ``batch=<id>`` (a retry overwrites)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}"
        )

    with stream_partitions(stream.sparkSession):
        query = (
            stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return query


def run_stream(
    stream: DataFrame,
    sink: str,
    mode: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    options: dict | None = None,
    wait: bool = True,
):
    """Start a query with an output mode, trigger and checkpoint; wait for it when asked.

    ``trigger`` takes the keyword form of ``DataStreamWriter.trigger`` (default: process what is
    available now and stop). Active queries are listed by ``spark.streams.active``.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .format(fmt)
        .options(**(options or {}))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    query = writer.start(sink) if fmt not in ("memory", "console", "noop") else writer.start()
    if wait:
        query.awaitTermination()
    return query


def stream_lines(spark: SparkSession, source: str, **options) -> DataFrame:
    """Newline-delimited text as a stream with one ``value`` column.

    ``source`` is a folder of text files, or ``socket`` with ``host`` and ``port`` options for a
    TCP line source.
    """
    if source == "socket":
        return spark.readStream.format("socket").options(**options).load()
    return spark.readStream.options(**options).text(source)


def foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str):
    with stream_partitions(stream.sparkSession):
        query = (
            stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return query


def running_total_stream(
    stream: DataFrame,
    order_by: Sequence[str],
    value: str,
    out: str,
    checkpoint: str,
    name: str = "running_total",
    record_key: Sequence[str] = (),
):
    """A global running total over a stream whose batches arrive in ``order_by`` order.

    With a ``record_key`` (the columns of a topic partition, then the offset in it), records delivered again, in
    the same batch or a later one, count once. Records without a value have no total and are left out.

    Each micro-batch is numbered with the distributed prefix sum (no single task holds the batch), offset by the
    total that the previous batch left. That total is written under ``<out>/_totals/batch=<id>`` together with
    the batch's rows, so a restarted query goes on from it and a retried batch rewrites its own output.
    """
    from tidewater.operators.sequence import running_total

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if record_key:
            *keys, offset = record_key
            batch = drop_seen(batch, batch_id, f"{out}/_seen", keys, offset)
        batch = batch.where(F.col(value).isNotNull())
        carried = spark.read.parquet(f"{out}/_totals/batch={batch_id - 1}").first()[0] if batch_id else 0
        summed = running_total(batch, order_by, value, name).withColumn(name, F.col(name) + F.lit(carried))
        summed.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        added = spark.read.parquet(f"{out}/batch={batch_id}").agg(F.sum(value)).first()[0]
        spark.createDataFrame([(carried + int(added or 0),)], "total long").write.mode(
            "overwrite"
        ).parquet(f"{out}/_totals/batch={batch_id}")

    return foreach_batch(stream, step, checkpoint)
