"""Ranked search against scoring every document in plain Python."""

import math
import os
import random
import re
from collections import Counter

import pytest

from conftest import ODD
from tidewater.llm import ranked_search

SCHEMA = "doc_id long, text string, `id` string, `often.x` int"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return Counter(t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


def plain_search(docs, items, k=20):
    docs = [(i, c) for i, t in docs if (c := terms(t)) and i is not None]
    n, total = len(docs), sum(sum(c.values()) for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
            score = sum(often * weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, often in terms(text).items() if t in c)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up(n=700, seed=5):
    """Texts with common and rare words, copies, other scripts, no terms at all, and a very long one."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdé0Ж") for _ in range(r.randint(1, 5))) for _ in range(400)]
    text = lambda: "-".join(r.choice(words[:r.choice([5, 400])]) for _ in range(r.randint(1, 60)))
    texts = [text() for _ in range(n)] + [None, "", "-- !", "A a b", "İstanbul ΣΑΣ", " ".join(words) * 300]
    return [(i * 7 % 5003, t, "x", 1) for i, t in enumerate(texts + texts[:30])] + [(None, "a", "x", 1)]


@pytest.mark.parametrize("together", [ranked_search.QUERY_CHARACTERS, 300])
def test_matches_plain_search(spark, monkeypatch, together):
    monkeypatch.setattr(ranked_search, "QUERY_CHARACTERS", together)
    docs = made_up()
    items = [(i, docs[i * 3][1]) for i in range(12)] + [(50, "nothing-like-it zzzz"), (51, None), (52, "a a a b"), (53, ""), (54, "ΣΑΣ")]
    asked = spark.createDataFrame([*items, items[0], (None, "a")], "item_id long, text string")
    got = ranked_search.best_matches(spark.createDataFrame(docs, SCHEMA).repartition(3), asked).collect()
    assert sorted(tuple(r) for r in got) == plain_search([d[:2] for d in docs], items)


def test_whole_folder(spark):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(os.path.join(ODD, f"{name}.parquet")).select(*columns).collect()]
    got = sorted(tuple(r) for r in ranked_search.benchmark_matches(spark, ODD).collect())
    assert got == plain_search(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(made_up(20), SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_matches(docs.limit(0), items).collect() == []
    assert ranked_search.best_matches(docs, items.limit(0)).collect() == []
