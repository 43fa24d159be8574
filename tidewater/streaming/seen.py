"""Dropping records that a topic delivers again, with a state that doesn't grow with the records.

A record is known by its offset in a topic partition. What was taken is kept as ranges of offsets: one per
partition, plus one for each gap that never filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.intervals import merged_intervals


def drop_seen(batch: DataFrame, batch_id: int, folder: str, keys: Sequence[str], offset: str = "offset") -> DataFrame:
    """The records of a micro-batch that neither it nor an earlier one had before.

    ``keys`` name a partition, ``offset`` the place in it. The ranges taken so far are written to ``folder`` under
    the batch's id and start the next batch, so a repeated batch finds the state that it had the first time. Give it
    every record of a partition, before any filter, or the gaps between those left stay in the state.
    """
    spark, keys = batch.sparkSession, list(keys)
    fresh = batch.dropDuplicates([*keys, offset])
    taken = fresh.select(*keys, F.col(offset).alias("first"), F.col(offset).alias("last"))
    if batch_id:
        former = spark.read.schema(taken.schema).parquet(f"{folder}/batch={batch_id - 1}")
        seen = former.select(*[F.col(k).alias(f"__{k}") for k in keys], "first", "last")
        same = F.col(offset).between(F.col("first"), F.col("last"))
        for k in keys:
            same = same & (F.col(k) == F.col(f"__{k}"))
        fresh = fresh.join(seen, same, "left_anti")
        taken = taken.unionAll(former)
    merged_intervals(taken, keys, "first", "last", gap=1).drop("intervals").write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return fresh
