"""Shared fixtures: a local Spark session and a comparison against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ.setdefault("TZ", "UTC")

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidewater-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tidewater-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


def _norm(v):
    """Comparable form of a value; floats stay floats and are matched with a tolerance later."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        return float("nan") if math.isnan(v) else v + 0.0
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((_norm(k), _norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _shape(v):
    """The row with every float blanked: rows that differ only by rounding share a shape."""
    if isinstance(v, float):
        return "<f>"
    if isinstance(v, tuple):
        return tuple(_shape(x) for x in v)
    return v


def _floats(v, out):
    if isinstance(v, float):
        out.append(v)
    elif isinstance(v, tuple):
        for x in v:
            _floats(x, out)
    return out


def _close(a: list[float], b: list[float]) -> bool:
    return len(a) == len(b) and all(
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6) for x, y in zip(a, b)
    )


def same_multiset(got: list[tuple], want: list[tuple]) -> tuple[list, list]:
    """Rows only in ``got`` and only in ``want``, floats compared with a relative tolerance."""
    groups: dict = {}
    for side, rows in ((0, got), (1, want)):
        for r in rows:
            n = tuple(_norm(x) for x in r)
            groups.setdefault(repr(_shape(n)), ([], []))[side].append(_floats(n, []))
    only_got, only_want = [], []
    for key, (a, b) in groups.items():
        a.sort()
        b.sort()
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            only_got.append((key, a[:3]))
            only_want.append((key, b[:3]))
    return only_got, only_want


def duck_rows(sql: str, base_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW \"{name[:-8]}\" AS SELECT * FROM read_parquet('{os.path.join(base_dir, name)}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql: str, base_dir: str, columns: list[str] | None = None):
    got = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    want = duck_rows(sql, base_dir)
    extra, missing = same_multiset(got, want)
    if extra or missing:
        extra, missing = extra[:5], missing[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(want)}\nonly in spark: {extra}\nonly in duckdb: {missing}"
        )
    return got
