"""Render rows as text lines: quoted CSV and bracketed lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(col: str) -> Column:
    return F.col(col).cast("string")


def csv_line(columns: Sequence[str]) -> Column:
    """Every non-null field in double quotes (inner quotes doubled), a null field empty."""
    parts = [
        F.coalesce(F.concat(F.lit('"'), F.replace(_text(c), F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))
        for c in columns
    ]
    return F.concat_ws(",", *parts)


def bracket_line(columns: Sequence[str], null_text: str = "null") -> Column:
    """``[a, b, c]`` with nulls written as ``null``."""
    parts = [F.coalesce(_text(c), F.lit(null_text)) for c in columns]
    return F.concat(F.lit("["), F.concat_ws(", ", *parts), F.lit("]"))
