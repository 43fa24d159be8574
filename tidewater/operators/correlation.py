"""Correlations of all pairs of columns, each over the rows in which both have a number.

Every pair has rows of its own, so its means are its own too. Blocks of rows give each pair's count, means
and sums of squared and multiplied distances from those means; two such summaries add up exactly
(Chan, Golub and LeVeque, 1983).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ship_package

#: Rows that are summarised together; a block holds this many numbers per column.
BLOCK = 1024

_SUMMARY = ["mean_a", "mean_b", "square_a", "square_b", "product", "low_a", "high_a", "low_b", "high_b"]


def _of_column(x: np.ndarray, a: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts and summaries (one row per ``_SUMMARY`` name) of column ``a`` with every later column."""
    rows = x[~np.isnan(x[:, a])]
    b = rows[:, a + 1:]
    both = ~np.isnan(b)
    own = np.where(both, rows[:, a:a + 1], np.nan)
    n = both.sum(axis=0)
    some = np.maximum(n, 1)
    with np.errstate(over="ignore", invalid="ignore"):
        mean_a, mean_b = np.where(both, own, 0).sum(axis=0) / some, np.where(both, b, 0).sum(axis=0) / some
        da, db = np.where(both, own - mean_a, 0), np.where(both, b - mean_b, 0)
        sums = [mean_a, mean_b, (da * da).sum(axis=0), (db * db).sum(axis=0), (da * db).sum(axis=0)]
    edges = [f(np.where(both, v, e), axis=0, initial=e) for v in (own, b) for f, e in ((np.min, np.inf), (np.max, -np.inf))]
    return n, np.stack(sums + edges)


def _merged(n: np.ndarray, s: np.ndarray, m: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The summaries of two sets of rows as one."""
    total = n + m
    share = m / np.maximum(total, 1)
    with np.errstate(over="ignore", invalid="ignore"):
        da, db = np.where((n > 0) & (m > 0), t[:2] - s[:2], 0)
        out = s + t
        out[:2] = np.where(n == 0, t[:2], np.where(m == 0, s[:2], s[:2] + (t[:2] - s[:2]) * share))
        out[2:5] += np.stack([da * da, db * db, da * db]) * (n * share)
    out[5::2], out[6::2] = np.minimum(s[5::2], t[5::2]), np.maximum(s[6::2], t[6::2])
    return total, out


def _summaries(width: int):
    first, second = np.triu_indices(width, 1)

    def summaries(batches):
        n, s = np.zeros(len(first), np.int64), np.zeros((len(_SUMMARY), len(first)))
        s[5::2], s[6::2] = np.inf, -np.inf
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1)
            for at in range(0, len(x), BLOCK):
                parts = [_of_column(x[at:at + BLOCK], a) for a in range(width - 1)]
                n, s = _merged(n, s, np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts], axis=1))
        used = n > 0
        columns = {"a": first[used].astype(np.int32), "b": second[used].astype(np.int32), "n": n[used]}
        yield pa.record_batch(columns | {name: s[i, used] for i, name in enumerate(_SUMMARY)})

    return summaries


def column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_a, column_b, rows, correlation`` for every pair of ``columns`` with two or more common rows.

    The columns are doubles; null and NaN are missing. The correlation is Pearson's, and null where either
    column has a single value in the pair's rows or its squares leave the range of a double. A task returns one
    row per pair, however many rows it reads.
    """
    columns = list(columns)
    if len(columns) < 2:
        raise ValueError("correlations need two or more columns")
    spark = df.sparkSession
    ship_package(spark)
    cells = [F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in columns]
    # Distances from a middle value keep the digits that raw means of large numbers would lose.
    middle = df.agg(*[F.percentile_approx(c, 0.5, 100) for c in cells]).first()
    numbers = df.select(*[(c - F.lit(m or 0.0)).alias(f"c{i}") for i, (c, m) in enumerate(zip(cells, middle))])
    parts = numbers.mapInArrow(_summaries(len(columns)), "a int, b int, n long, " + ", ".join(f"{c} double" for c in _SUMMARY))
    # The tasks' summaries of a pair are put together around the pair's common means.
    listed = parts.groupBy("a", "b").agg(
        F.sum("n").alias("rows"), F.collect_list(F.struct("n", *_SUMMARY[:5])).alias("parts"),
        ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias("vary"),
    ).where("rows > 1")
    total = lambda term: F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + term(p))
    means = listed.select("*", *[total(lambda p, m=m: p[m] * (p["n"] / F.col("rows"))).alias(m) for m in _SUMMARY[:2]])
    away = lambda p, m: p[m] - F.col(m)
    sums = means.select(
        "a", "b", "rows", "vary",
        total(lambda p: p["square_a"] + p["n"] * away(p, "mean_a") * away(p, "mean_a")).alias("aa"),
        total(lambda p: p["square_b"] + p["n"] * away(p, "mean_b") * away(p, "mean_b")).alias("bb"),
        total(lambda p: p["product"] + p["n"] * away(p, "mean_a") * away(p, "mean_b")).alias("ab"),
    )
    value = F.try_divide(F.col("ab"), F.sqrt("aa") * F.sqrt("bb"))
    names = F.array(*[F.lit(c) for c in columns])
    return sums.select(
        names[F.col("a")].alias("column_a"), names[F.col("b")].alias("column_b"), "rows",
        F.when(F.col("vary") & ~F.isnan(value), F.greatest(F.least(value, F.lit(1.0)), F.lit(-1.0))).alias("correlation"),
    )
