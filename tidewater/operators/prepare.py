"""Preparing raw rows: header removal, null filling, field lists, typed casts and stable samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_repeated_headers(df: DataFrame, column: str, header_text: str | None = None) -> DataFrame:
    """Drop rows whose ``column`` equals its header text (null-safe: null cells stay)."""
    text = header_text if header_text is not None else column
    return df.where(~F.col(column).eqNullSafe(F.lit(text)))


def fill_empty(df: DataFrame) -> DataFrame:
    """Null strings become empty strings; other types are untouched."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.na.fill("", subset=strings)


def apply_fields(tokens: str | Column, fields: Sequence[tuple[str, int]]) -> list[Column]:
    """Columns from a token array by descriptor position, ordered by position.

    ``fields`` holds ``(name, position)`` pairs; a missing token gives null.
    """
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    return [F.get(arr, pos).alias(name) for name, pos in sorted(fields, key=lambda f: f[1])]


def cast_fields(df: DataFrame, casts: dict[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns from raw cells, plus ``failed``: the first field whose cast failed.

    ``casts`` maps an output name to a typed Column that is null exactly when its cell fails
    (``try_cast``, ``try_to_timestamp`` and the like). Good rows have ``failed`` null; bad rows
    keep their raw ``keep`` columns so they can go to a quarantine with their reason.
    """
    failing = F.coalesce(
        *[F.when(c.isNull(), F.lit(name)) for name, c in casts.items()], F.lit(None).cast("string")
    )
    return df.select(*keep, *[c.alias(name) for name, c in casts.items()], failing.alias("failed"))


def hash_fraction_filter(id_col: str | Column, fraction: float, seed: int = 0) -> Column:
    """Bernoulli sample predicate any engine can reproduce.

    ``u`` is the first eight hex digits of ``md5("<seed>:<id>")`` as an unsigned 32-bit integer;
    a row is kept when ``u < fraction * 2^32``. It depends on the id only, never on partitioning.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return u < F.lit(fraction * (1 << 32))


def sample_ids(df: DataFrame, id_col: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Distinct ids kept by ``hash_fraction_filter`` (filtered before the distinct shuffle)."""
    return df.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).where(
        hash_fraction_filter("id", fraction, seed)
    ).distinct()


def render_delimited(cols: Sequence[str], sep: str) -> Column:
    """Row as one delimited text line (cells must not hold the separator)."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
