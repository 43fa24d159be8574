"""Running Structured Streaming jobs to completion with checkpoints and idempotent batch output.

Every job here writes each micro-batch under ``batch=<id>`` with overwrite, so a batch retried
after a failure replaces its own output and never adds to it; the checkpoint records which
batches are done, so a restarted job resumes after the last committed one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import stream_partitions

# Files a stream takes into one micro-batch, so that a backlog is worked off in steps.
FILES_PER_TRIGGER = 1000


def write_batches(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    output_mode: str = "append",
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    partition_by: list[str] | None = None,
    trigger_once_available: bool = True,
):
    """Run ``stream`` and write each micro-batch (optionally transformed) to ``out/batch=<id>``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch, batch_id) if transform else batch
        writer = result.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{out}/batch={batch_id}")

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    if trigger_once_available:
        writer = writer.trigger(availableNow=True)
    with stream_partitions(stream.sparkSession):
        query = writer.start()
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    """All written batches, with their ``batch`` id as a column."""
    return spark.read.option("basePath", out).parquet(f"{out}/batch=*")


def last_batch(spark: SparkSession, out: str) -> DataFrame:
    """The result of a complete-mode job: what its last batch wrote."""
    results = read_batches(spark, out)
    last = results.agg(F.max("batch")).collect()[0][0]
    return results.where(F.col("batch") == last).drop("batch")


def latest_from_changelog(changelog: DataFrame, keys: list[str], batch_col: str = "batch") -> DataFrame:
    """The final table of an update-mode changelog: per key, the row of the last batch."""
    values = [c for c in changelog.columns if c not in keys and c != batch_col]
    best = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(batch_col)).alias("__row")
    )
    return best.select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values])
