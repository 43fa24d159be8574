"""Text splitting with the semantics of a Java ``String.split(" ")``.

Leading and inner empty tokens stay and trailing ones go: ``"a  b "`` gives ``a, "", b``. An empty
string gives one empty token; a string of spaces only gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokenize(col: str | Column) -> Column:
    """Split on single spaces after removing trailing spaces (null stays null)."""
    c = _c(col)
    return F.when(c.rlike(r"^ +\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(c), " ", -1)
    )


def lines(col: str | Column) -> Column:
    """Split text into lines at newline characters (every line kept, empty ones included)."""
    return F.split(_c(col), "\n", -1)


def count_lines_containing(df, line_col: str, keywords: list[str]):
    """Per keyword, the number of lines containing it (case-sensitive), in one aggregate pass."""
    aggs = [F.count_if(F.col(line_col).contains(F.lit(k))).alias(f"k{i}") for i, k in enumerate(keywords)]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("lines")) for i, k in enumerate(keywords)])
    return wide.select(F.inline(entries))
