"""Keyed tables: bulk loads partitioned by key, last-write-wins upserts, cells and counters.

A DataFrame has no write order, so every upsert names a version (an ordering column or list of
columns); the row with the greatest version wins per key. Latest-per-key is an aggregate
(``max_by`` of a struct), so Spark combines partially before the shuffle and a hot key never
gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def reject_null_keys(df: DataFrame, keys: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected) by whether every key column is non-null."""
    ok = None
    for k in _cols(keys):
        cond = F.col(k).isNotNull()
        ok = cond if ok is None else ok & cond
    return df.where(ok), df.where(~ok)


def latest_per_key(df: DataFrame, keys: str | Sequence[str], version: str | Sequence[str]) -> DataFrame:
    """One row per key: the whole row with the greatest version (later writes win)."""
    keys, version = _cols(keys), _cols(version)
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(v) for v in version])
    packed = F.struct(*[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max_by(packed, order).alias("__row"))
    return best.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def upsert(
    base: DataFrame,
    changes: DataFrame,
    keys: str | Sequence[str],
    version: str | Sequence[str],
) -> DataFrame:
    """Merge changes into a keyed table: per key, the row with the greatest version wins.

    Changes win ties against the base. Columns absent from ``changes`` keep their base values.
    """
    keys = _cols(keys)
    version = _cols(version)
    missing = [c for c in base.columns if c not in changes.columns]
    if missing:
        kept = base.select(*keys, *missing)
        changes = changes.join(kept, on=keys, how="left").select(
            *[F.col(c) for c in base.columns if c in changes.columns or c in missing]
        )
    tagged = base.withColumn("__src", F.lit(0)).unionByName(
        changes.select(*base.columns).withColumn("__src", F.lit(1))
    )
    return latest_per_key(tagged, keys, version + ["__src"]).drop("__src")


def create_keyed_table(
    df: DataFrame,
    path: str,
    keys: str | Sequence[str],
    fmt: str = "parquet",
    options: dict | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Bulk-load a table partitioned and sorted by its key; rows with a null key are returned."""
    keys = _cols(keys)
    good, bad = reject_null_keys(df, keys)
    (
        good.repartition(*[F.col(k) for k in keys])
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .format(fmt)
        .options(**(options or {}))
        .save(path)
    )
    return bad


def scan_keyed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Full scan into the given schema (columns by name, types cast)."""
    return spark.read.format(fmt).load(path).to(schema)


def rows_to_cells(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Named cells under a row key: ``id, name, value`` for every non-null cell."""
    entries = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
    return (
        df.select(F.col(f"`{key}`").cast("string").alias("id"), F.inline(entries))
        .where(F.col("value").isNotNull())
    )


def write_cells(cells: DataFrame, path: str) -> None:
    """Store cells partitioned and sorted by row key, so one row's cells sit together."""
    cells.repartition("id").sortWithinPartitions("id", "name").write.mode("overwrite").parquet(path)


def read_cells(spark: SparkSession, path: str, row_key: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Read cells back, all of them or one row's, optionally only some names."""
    cells = spark.read.parquet(path)
    if row_key is not None:
        cells = cells.where(F.col("id") == row_key)
    if names is not None:
        cells = cells.where(F.col("name").isin(list(names)))
    return cells


def cells_to_rows(cells: DataFrame, names: Sequence[str], key: str = "id") -> DataFrame:
    """Regroup cells into rows, one column per name, null where no cell exists."""
    return cells.groupBy(key).pivot("name", list(names)).agg(F.first("value"))


def apply_counters(base: DataFrame, deltas: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Add counter deltas to a counter table per key (numeric columns are summed)."""
    keys = _cols(keys)
    values = [c for c in base.columns if c not in keys]
    both = base.unionByName(deltas.select(*base.columns))
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def counters(df: DataFrame, keys: str | Sequence[str], increments: dict[str, Column]) -> DataFrame:
    """Counter table from a stream of increments: each row adds its values under its key."""
    return df.groupBy(*_cols(keys)).agg(*[F.sum(v).alias(n) for n, v in increments.items()])
