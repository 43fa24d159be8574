"""Numbered message envelopes: ``<id>___<payload>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "___"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wrap(id_col: str | Column, payload: str | Column) -> Column:
    return F.concat(_c(id_col).cast("string"), F.lit(SEPARATOR), _c(payload))


def unwrap_id(envelope: str | Column) -> Column:
    """The text before the first underscore, as a long."""
    return F.substring_index(_c(envelope), "_", 1).try_cast("long")


def unwrap_payload(envelope: str | Column) -> Column:
    """Everything after the first separator (the payload may itself hold separators)."""
    return F.get(F.split(_c(envelope), SEPARATOR, 2), 1)
