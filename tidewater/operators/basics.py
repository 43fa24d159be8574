"""Small table operators: projection, predicates, lookups and simple aggregates.

Each is a thin, composable wrapper over one DataFrame call, kept so jobs read as a sequence of
named steps. All of them stay in Catalyst: predicates on plain columns are pushed to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: Sequence[str] | None = None, rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all columns when None), then rename."""
    out = df.select(*keep) if keep is not None else df
    return out.withColumnsRenamed(rename) if rename else out


def filter_any(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Rows where any condition holds (null counts as false)."""
    cond = F.lit(False)
    for c in conditions:
        cond = cond | F.coalesce(c, F.lit(False))
    return df.where(cond)


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Case-sensitive literal substring filter; null never matches."""
    return df.where(F.col(col).contains(F.lit(text)))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """``lo <= col <= hi``, both ends inclusive."""
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def lookup(df: DataFrame, col: str, values: Sequence, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` (an IN list pushed to the scan), projected."""
    out = df.where(F.col(col).isin(list(values)))
    return out.select(*columns) if columns else out


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key (nulls form their own group); partial counts per task before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def high_water_mark(df: DataFrame, col: str, name: str = "high_water_mark") -> DataFrame:
    """Largest value of ``col``; null for an empty table."""
    return df.agg(F.max(col).alias(name))


def from_records(spark, rows: Sequence[Sequence], schema) -> DataFrame:
    """A small literal table from local values."""
    return spark.createDataFrame([tuple(r) for r in rows], schema)
