"""Document search and column correlations against plain-Python versions."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import duckdb
import numpy as np
import pytest

from tidewater.operators.correlation import column_correlations
from tidewater.operators.search import search, write_search_index
from tidewater.plans import documents, integrity

from conftest import MEDIUM, ODD


def plain_words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text or "")
    return [w.lower() for w in kept.split()]


def plain_scores(docs, query):
    held = {i: Counter(w) for i, t in docs if (w := plain_words(t))}
    mean = sum(c.total() for c in held.values()) / max(1, len(held))
    scores = Counter()
    for word in set(plain_words(query)):
        n = sum(word in c for c in held.values())
        for i, c in held.items():
            if f := c[word]:
                scores[i] += math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * c.total() / mean))
    return scores


def check(found, docs, queries, k):
    for query in queries:
        want = plain_scores(docs, query)
        got = sorted((r["rank"], r[2], r.score) for r in found if r.search == query)
        assert [r[0] for r in got] == list(range(1, min(k, len(want)) + 1))
        assert all(math.isclose(s, want[i], abs_tol=1e-9) for _, i, s in got) and len({i for _, i, _ in got}) == len(got)
        assert np.allclose([s for *_, s in got], sorted(want.values(), reverse=True)[:k], atol=1e-9)


@pytest.mark.parametrize("folder", [MEDIUM, ODD], ids=["usual", "odd"])
def test_document_search(spark, folder):
    docs = duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall()
    found = documents.document_search(spark, folder).collect()
    assert found
    check(found, docs, ["worthless", "the license", "un des der"], 10)


def test_search_of_odd_texts(spark, tmp_path):
    docs = [(1, "Red apple, red!"), (2, "RED"), (3, None), (4, ""), (5, "... !"), (6, "Äpfel 12 café"), (7, "café a_b"), (8, "red " * 5000)]
    write_search_index(spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path / "index"))
    queries = ["red", "RED red apple", "äPFEL b", "café", "none of these", "?", ""]
    check(search(spark, str(tmp_path / "index"), [*queries, "red"], 2).collect(), docs, queries, 2)


def test_search_of_no_documents(spark, tmp_path):
    write_search_index(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "index"))
    assert search(spark, str(tmp_path / "index"), ["red"]).count() == 0


def plain_correlations(x):
    out = {}
    for a in range(x.shape[1]):
        for b in range(a + 1, x.shape[1]):
            both = x[~np.isnan(x[:, a]) & ~np.isnan(x[:, b])][:, [a, b]].astype(np.longdouble)
            if len(both) > 1:
                d = both - both.mean(axis=0)
                flat = (both == both[0]).all(axis=0).any()
                out[a, b] = len(both), None if flat else float((d[:, 0] * d[:, 1]).sum() / np.sqrt((d[:, 0] ** 2).sum() * (d[:, 1] ** 2).sum()))
    return out


def same(found, want, names):
    got = {(names.index(r.column_a), names.index(r.column_b)): (r.rows, r.correlation) for r in found}
    assert got.keys() == want.keys()
    for pair, (rows, value) in want.items():
        assert got[pair][0] == rows and (got[pair][1] is None) == (value is None), pair
        assert value is None or abs(got[pair][1] - value) < 1e-9, pair


@pytest.mark.parametrize("folder", [MEDIUM, ODD], ids=["usual", "odd"])
def test_wide_column_correlations(spark, folder):
    names = integrity.WIDE_COLUMNS[1:]
    number = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    cells = duckdb.sql(f"SELECT {', '.join(names)} FROM '{folder}/wide_records.parquet'").fetchall()
    x = np.array([[float(c) if c is not None and number.fullmatch(str(c)) else np.nan for c in row] for row in cells])
    same(integrity.wide_column_correlations(spark, folder).collect(), plain_correlations(np.where(np.isinf(x), np.nan, x)), names)


def test_correlations_far_from_zero_and_of_flat_columns(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(5000, 6))
    x[:, 1] = 1e9 + x[:, 0] + x[:, 1]
    x[:, 2] = 0.1
    x[:, 3] = np.where(rng.random(5000) < 0.5, np.nan, 3 - x[:, 0])
    x[7, 4] = 1e60
    x[:, 5] = np.nan
    x[:1, 5] = 1
    names = ["a", "b.c", "flat", "half", "spike", "one"]
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in x], ", ".join(f"`{n}` double" for n in names))
    same(column_correlations(df.repartition(7), names).collect(), plain_correlations(x), names)
    assert column_correlations(df.limit(0), names).count() == 0
