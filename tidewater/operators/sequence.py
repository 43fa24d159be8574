"""Row identity: unique increasing ids and dense sequences without a single-task window.

A global ``row_number()`` pulls every row into one task. ``with_sequence`` instead range-partitions
and sorts the rows, pins that layout with a reliable checkpoint, counts rows per partition (one
small row per partition reaches the driver), and numbers each row as the rows of earlier
partitions plus its position in its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir, ship_package

# monotonically_increasing_id puts the partition index above bit 33 and the row position below.
_POSITION_BITS = 33


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_unique_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Unique, increasing, possibly gappy long ids, materialised once so they never change."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns).checkpoint(eager=True)


def with_sequence(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "seq",
    offset: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend a dense long ``name`` running ``offset .. offset + n - 1`` in ``order_by`` order.

    Ties are numbered in an arbitrary but fixed order. The result is checkpointed, so the numbers
    do not change when it is read again.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = _order_cols(order_by)
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    pinned = (
        ranged.sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__mid"), _POSITION_BITS).cast("int")
    sizes = {int(r["p"]): int(r["count"]) for r in pinned.groupBy(part.alias("p")).count().collect()}
    starts, running = [], offset
    for p in range(max(sizes, default=0) + 1):
        starts.append(running)
        running += sizes.get(p, 0)
    # One constant array, so that a row finds its partition's start by index however many there are.
    start_of = F.expr(f"array({','.join(f'{s}L' for s in starts)})")[part]
    position = F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1).cast("long"))
    return pinned.select((start_of + position).alias(name), *df.columns)


def _pin_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def running_total(df: DataFrame, order_by: Sequence[str | Column], value: str, name: str = "running_total") -> DataFrame:
    """Add the 64-bit running sum of ``value`` over the global ``order_by`` order."""
    return running_totals(df, order_by, {name: value})


def running_totals(df: DataFrame, order_by: Sequence[str | Column], totals: dict[str, str]) -> DataFrame:
    """Add 64-bit running sums over the global ``order_by`` order: ``totals`` maps new columns to the summed ones.

    A prefix sum without a single-task window: rows are range-partitioned and pinned sorted, the
    per-partition totals (one number per partition) give each partition's starting offset, and
    each partition then accumulates its own rows in Arrow batches. Null values add nothing.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    pinned = _pin_sorted(df, _order_cols(order_by))
    part = F.shiftright(F.col("__mid"), _POSITION_BITS)
    values = list(totals.values())
    sums = pinned.groupBy(part.alias("p")).agg(*[F.sum(F.coalesce(F.col(v).cast("long"), F.lit(0))) for v in values]).collect()
    starts, running = {}, [0] * len(values)
    for p, *added in sorted(map(tuple, sums)):
        starts[int(p)] = running
        running = [a + int(b or 0) for a, b in zip(running, added)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    schema += "".join(f", `{name}` bigint" for name in totals)
    columns, names = df.columns, list(totals)

    def accumulate(batches):
        carry = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if carry is None:
                pid = batch.column("__mid")[0].as_py() >> _POSITION_BITS
                carry = starts.get(pid, [0] * len(values))
            sums_ = [
                pc.add(pc.cumulative_sum(pc.fill_null(pc.cast(batch.column(v), pa.int64()), 0)), c)
                for v, c in zip(values, carry)
            ]
            carry = [x[-1].as_py() for x in sums_]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in columns] + sums_, names=columns + names)

    ship_package(spark)
    return pinned.mapInArrow(accumulate, schema)
