"""Intervals on a line: merge those that touch, and count the points that lie in each.

Both work in the order of the interval bounds, split over tasks by range, so that neither a key with very
many intervals nor a busy stretch of time ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.sequence import running_totals
from tidewater.session import ensure_checkpoint_dir


def _running_max(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, before: bool) -> DataFrame:
    """Add the largest ``value`` of a key up to each row, or ``before`` it.

    Rows carry their range partition as ``__part``. Each part of a key is worked on alone; what the parts
    before it reached is one row per part.
    """
    local = Window.partitionBy("__part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("__part", *keys).agg(F.max(value).alias("__most"))
    parts = parts.withColumn("__carried", F.max("__most").over(earlier)).drop("__most")
    joined = rows.withColumn("__local", F.max(value).over(local)).alias("r").join(
        parts.alias("p"), reduce(lambda a, b: a & b, [F.col(f"r.{k}").eqNullSafe(F.col(f"p.{k}")) for k in ("__part", *keys)]), "left"
    )
    return joined.select("r.*", F.greatest("r.__local", "p.__carried").alias(name)).drop("__local")


def _in_parts(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` dealt by range, each row with its partition, which must stay what it is while parts are joined."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()).checkpoint()


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, before: bool = False) -> DataFrame:
    """Add the largest ``value`` of a row's key up to the row in ``order``, or only ``before`` it."""
    return _running_max(_in_parts(df, [*keys, *order]), keys, order, value, name, before).select(*df.columns, name)


def with_period(intervals: DataFrame, keys: Sequence[str], start: str, end: str, gap: int = 0, name: str = "period_start") -> DataFrame:
    """Add the start of the period that each interval belongs to.

    Intervals of one key belong together when they touch or lie at most ``gap`` apart, also through
    others. ``start`` and ``end`` are whole numbers, both included, and ``start <= end``.
    """
    keys, order = list(keys), [start, end]
    reached = _running_max(_in_parts(intervals, [*keys, *order]), keys, order, end, "__reached", before=True)
    # Written as a difference, so that no bound can overflow.
    opens = F.col("__reached").isNull() | ((F.col(start) > F.col("__reached")) & (F.col(start) - F.col("__reached") > gap))
    opened = reached.withColumn("__opens", F.when(opens, F.col(start)))
    return _running_max(opened, keys, order, "__opens", name, before=False).select(*intervals.columns, name)


def merged_intervals(intervals: DataFrame, keys: Sequence[str], start: str, end: str, gap: int = 0) -> DataFrame:
    """Periods of touching intervals: the keys, ``start`` and ``end`` of each, and how many ``intervals`` it holds."""
    return with_period(intervals.select(*keys, start, end), keys, start, end, gap, "__period").groupBy(*keys, "__period").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.count(F.lit(1)).alias("intervals")
    ).drop("__period")


def count_in_intervals(
    points: DataFrame, intervals: DataFrame, at: str, start: str, end: str, id_columns: Sequence[str], keys: Sequence[str] = (), name: str = "points"
) -> DataFrame:
    """How many points lie in each interval, both ends included: ``id_columns``, ``keys`` and the count.

    With ``keys``, only points with the interval's key count. Points and bounds are put in one order, and an
    interval's count is the number of points up to its end less those before its start; no point is ever
    paired with an interval, however many overlap. Each ``id_columns`` and ``keys`` pair must be one interval.
    """
    keys, ids = list(keys), list(id_columns)
    kinds = dict(intervals.dtypes)
    # At the same place a start comes before the points and an end after them.
    mark = lambda place, side: F.struct(*keys, F.col(place).cast("long").alias("place"), F.lit(side).alias("side")).alias("__at")
    no_ids = [F.lit(None).cast(kinds[c]).alias(c) for c in ids]
    counted = points.where(F.col(at).isNotNull()).groupBy(*keys, at).agg(F.count(F.lit(1)).alias("__n"))
    bounds = [intervals.select(*ids, mark(c, side), F.lit(0).cast("long").alias("__n")) for c, side in ((start, 0), (end, 2))]
    marks = counted.select(*no_ids, mark(at, 1), "__n").unionAll(bounds[0]).unionAll(bounds[1])
    totals = running_totals(marks, ["__at"], {"__total": "__n"}).where(F.col("__at.side") != 1)
    found = totals.groupBy(*ids, *[F.col(f"__at.{k}").alias(k) for k in keys])
    return found.agg((F.max("__total") - F.min("__total")).alias(name))
