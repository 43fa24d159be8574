"""Paging, slicing and id joins.

Paging follows one rule: find the page's ids first (a bounded top-k), then fetch only those rows
with a broadcast semi-join. Joining the full id list to the table first and paging afterwards moves
the whole table through a shuffle for one page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import with_sequence


def keyset_page(df: DataFrame, key: str, start=None, size: int = 1000) -> DataFrame:
    """The ``size`` rows with the smallest ``key >= start`` (``start=None``: no lower bound).

    Planned as a filtered scan feeding ``TakeOrderedAndProject``: each task keeps its own top
    ``size`` rows and only those reach the final merge.
    """
    rows = df if start is None else df.where(F.col(key) >= F.lit(start))
    return rows.orderBy(key).limit(size)


def range_page(df: DataFrame, key: str, start: int, size: int) -> DataFrame:
    """Rows with ``start <= key < start + size``: two comparisons pushed to the scan."""
    return df.where((F.col(key) >= start) & (F.col(key) < start + size)).orderBy(key)


def page_numbers(df: DataFrame, key: str, size: int, name: str = "page") -> DataFrame:
    """Every row with the number of its keyset page: ``rank div size`` over ascending ``key``.

    With unique keys this is exactly the walk that starts each page after the last key of the
    previous one. The rank comes from a dense sequence, not a single-partition window.
    """
    seq = with_sequence(df, [key], name="__rank")
    return seq.select(*df.columns, F.floor(F.col("__rank") / F.lit(size)).cast("long").alias(name))


def fetch_page(df: DataFrame, page_ids: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in a bounded page of ids (broadcast semi-join).

    ``page_ids`` must come from a ``limit``; its size bound is what makes the broadcast safe.
    """
    return df.join(F.broadcast(page_ids), on=on, how="left_semi")


def join_ids(df: DataFrame, ids: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join from ids to rows; repeated ids repeat rows."""
    return ids.join(df, on=on, how="inner")


def attach_rows(ids: DataFrame, df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left outer join from ids to full rows; unmatched ids keep nulls."""
    return ids.join(df, on=on, how="left")


def filter_by_ids(df: DataFrame, ids: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Semi-join: rows of ``df`` whose key occurs in ``ids``; each row at most once."""
    return df.join(ids, on=on, how="left_semi")


def slice_rows(df: DataFrame, order_by: Sequence[str | Column], skip: int, n: int) -> DataFrame:
    """Rows at positions ``skip .. skip + n - 1`` of the ordered table.

    The rows are numbered densely and a range is taken, so no single task ever holds ``skip`` rows.
    """
    seq = with_sequence(df, order_by, name="__pos")
    return range_page(seq, "__pos", skip, n).drop("__pos")


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> DataFrame:
    return df.orderBy(*order_by).limit(n)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs (matching columns)."""
    return a.intersect(b)
