"""The digest index: groups of equal texts, deliveries over time and odd rows."""

import hashlib
import os
import re

import pytest

from conftest import ODD
from tidewater.llm import exact_copies

SCHEMA = "doc_id long, text string, `digest` string, `row.id` int"


def folder(tmp_path, name="index"):
    return str(tmp_path / name)


def test_groups_match_brute_force(spark):
    groups = {}
    for r in spark.read.parquet(os.path.join(ODD, "documents.parquet")).collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    want = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_copies.document_copies(spark, ODD).collect()} == want


def test_only_new_texts_of_each_delivery_stay(spark, tmp_path):
    long = "word " * 400_000
    first = [(5, "a  b", "x", 1), (3, "a\tb", "y", 2), (None, "a b", "z", 3), (7, None, None, None), (8, "", None, None), (9, long, None, None)]
    second = [(1, "a b", "x", 1), (2, "c", "y", 2), (2, "c", "y", 2), (None, "d", "z", 3), (None, "d", "w", 4), (4, long + " ", None, None)]
    path = folder(tmp_path)
    kept = lambda rows, name: exact_copies.drop_copies(spark.createDataFrame(rows, SCHEMA), path, name).collect()
    got = kept(first, "monday")
    assert sorted(r.doc_id for r in got) == [3, 7, 9] and got[0].__fields__ == ["doc_id", "text", "digest", "row.id"]
    for _ in range(2):  # a delivery that is added again has the same result
        got = kept(second, "tuesday's")
        assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "d"), (2, "c")]
    assert kept(first, "wednesday") == []


def test_index_is_found_again_by_a_session_that_does_not_know_it(spark, tmp_path):
    path = folder(tmp_path)
    exact_copies.drop_copies(spark.createDataFrame([(1, "a", "", 0)], SCHEMA), path, "one")
    name = exact_copies.open_index(spark, path)
    spark.sql(f"DROP TABLE {name}")  # leaves the files, as the end of a session does
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        left = exact_copies.drop_copies(spark.createDataFrame([(2, "a", "", 0), (3, "b", "", 0)], SCHEMA), path, "two").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert [r.doc_id for r in left] == [3]


@pytest.mark.parametrize("call", [
    lambda df, path: exact_copies.drop_copies(df, path, "none"), exact_copies.text_groups,
])
def test_empty_tables(spark, tmp_path, call):
    assert call(spark.createDataFrame([], SCHEMA), folder(tmp_path)).collect() == []
