"""Column helpers for raw text cells: numbers, digits, dates and times as they arrive in logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number such as 0.0, 12 or 2.7e+11 (after trimming surrounding spaces).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DAY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
CLOCK_PATTERN = r"^[0-9]{2}:[0-9]{2}\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_numeric(col: str | Column) -> Column:
    """True when the whole trimmed text is a decimal or exponent number; false for null."""
    return F.coalesce(F.trim(_c(col)).rlike(NUMBER_PATTERN), F.lit(False))


def numeric_value(col: str | Column) -> Column:
    """The cell as a double when numeric, else null."""
    return F.when(is_numeric(col), F.trim(_c(col)).try_cast("double"))


def is_zero(col: str | Column) -> Column:
    """Numeric and equal to zero (0, 0.0, 0e0, ...)."""
    return F.coalesce(is_numeric(col) & (numeric_value(col) == 0), F.lit(False))


def is_digits(col: str | Column) -> Column:
    return F.coalesce(_c(col).rlike(DIGITS_PATTERN), F.lit(False))


def as_long_id(col: str | Column) -> Column:
    """Digits-only text as a long; null for anything else or for values beyond a long."""
    return F.when(is_digits(col), _c(col).try_cast("long"))


def is_integer(col: str | Column) -> Column:
    return F.coalesce(_c(col).rlike(INTEGER_PATTERN) & _c(col).try_cast("int").isNotNull(), F.lit(False))


def day_value(col: str | Column, pattern: str = "dd/MM/yyyy") -> Column:
    """A real calendar day written as dd/MM/yyyy, else null (31/02/2025 is null)."""
    c = _c(col)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_timestamp(c, F.lit(pattern)).cast("date"))


def clock_minutes(col: str | Column) -> Column:
    """Minutes after midnight of a real HH:mm time, else null."""
    c = _c(col)
    hh = F.substring(c, 1, 2).try_cast("int")
    mm = F.substring(c, 4, 2).try_cast("int")
    ok = c.rlike(CLOCK_PATTERN) & (hh < 24) & (mm < 60)
    return F.when(ok, hh * 60 + mm)


def day_and_clock(day: str | Column, clock: str | Column) -> Column:
    """Timestamp of a dd/MM/yyyy day and an HH:mm time, in the session time zone (set UTC)."""
    d = day_value(day)
    m = clock_minutes(clock)
    return F.when(
        d.isNotNull() & m.isNotNull(),
        F.timestamp_seconds(F.unix_timestamp(d.cast("timestamp")) + m.cast("long") * 60),
    )
