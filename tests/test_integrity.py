from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import integrity as ix
from tidewater.plans import integrity as plans

from conftest import MEDIUM, SMALL, ODD, assert_same_rows


@pytest.mark.parametrize("base", [SMALL, ODD])
def test_index_matches_cells(spark, base):
    index = plans.integrity_index_build(spark, base)
    assert index.columns == ["id", "mask_0", "mask_1", "mask_2"]
    assert_same_rows(index, plans.INDEX_SQL, base)
    assert ix.index_layout(index)[0][0] == "Id"


def test_ids_invalid_in_sign_bit_column(spark):
    # T63 is bit 63 of word 0: the sign bit.
    got = plans.ids_invalid_in_column(spark, MEDIUM, "T63")
    rows = assert_same_rows(got, plans.IDS_INVALID_IN_T63_SQL, MEDIUM)
    ids = [r[0] for r in got.collect()]
    assert ids == sorted(ids) and len(rows) > 0


def test_pages(spark):
    got = plans.invalid_rows_pages(spark, MEDIUM, "T63", 1000)
    assert_same_rows(got, plans.INVALID_ROWS_PAGES_SQL, MEDIUM)
    small = plans.invalid_rows_pages(spark, MEDIUM, "T100", 7).collect()
    pages = sorted(r["page"] for r in small)
    counts = {p: pages.count(p) for p in set(pages)}
    assert all(c == 7 for p, c in counts.items() if p != max(counts))


@pytest.mark.parametrize("base", [SMALL, ODD])
def test_pairs_and_lists(spark, base):
    assert_same_rows(plans.invalid_cell_pairs(spark, base), plans.INVALID_CELL_PAIRS_SQL, base)
    assert_same_rows(plans.wide_invalid_columns(spark, base), plans.WIDE_INVALID_COLUMNS_SQL, base)
    assert_same_rows(plans.invalid_counts_by_column(spark, base), plans.INVALID_COUNTS_BY_COLUMN_SQL, base)


def test_cells(spark):
    assert_same_rows(plans.wide_cells(spark, SMALL), plans.WIDE_CELLS_SQL, SMALL)


def test_flagship_page(spark):
    page = plans.invalid_rows_page(spark, SMALL, "T63", None, 10).collect()
    assert 0 < len(page) <= 10
    assert all(r["T63"] == "not_valid" for r in page)
    ids = [int(r["Id"]) for r in page]
    assert ids == sorted(ids)


@settings(max_examples=8, deadline=None)
@given(n_cols=st.sampled_from([1, 63, 64, 65, 128]), seed=st.integers(0, 1000))
def test_masks_decode_to_input(spark, n_cols, seed):
    import random

    rnd = random.Random(seed)
    names = ["id"] + [f"c{i}" for i in range(1, n_cols)]
    rows = [[str(r)] + [rnd.choice(["x", "not_valid", None]) for _ in range(n_cols - 1)] for r in range(6)]
    df = spark.createDataFrame(rows, ",".join(f"`{n}` string" for n in names))
    masks = ix.encode_mask(df, "id", names, keep_clean=True)
    assert len([c for c in masks.columns if c.startswith("mask_")]) == (n_cols + 63) // 64
    pairs = {(r["column"], r["id"]) for r in ix.decode_pairs(masks).collect()}
    want = {(names[j], i) for i, row in enumerate(rows) for j, v in enumerate(row) if v == "not_valid"}
    assert pairs == want


def test_unknown_column_is_an_error(spark):
    df = spark.createDataFrame([("1", "not_valid")], "id string, a string")
    masks = ix.encode_mask(df, "id")
    with pytest.raises(KeyError):
        ix.ids_invalid_in(masks, "nope")


def test_flagship_page_against_sql(spark):
    assert_same_rows(plans.invalid_rows_page(spark, MEDIUM), plans.INVALID_ROWS_PAGE_SQL, MEDIUM)


@pytest.mark.parametrize("base", [MEDIUM, ODD])
def test_mask_counts(spark, base):
    assert_same_rows(plans.wide_mask_counts(spark, base), plans.WIDE_MASK_COUNTS_SQL, base)


def test_nineteen_hundred_columns(spark):
    """A very wide table: 30 words, every invalid cell decoded once, bit 63 of each word intact."""
    names = ["Id"] + [f"T{i}" for i in range(1, 1900)]
    cells = [f"CAST(id AS STRING) AS Id"] + [
        f"CASE WHEN pmod(xxhash64(id, {i}), 50) = 0 THEN 'not_valid' ELSE 'x' END AS T{i}" for i in range(1, 1900)
    ]
    df = spark.range(0, 120).selectExpr(*cells)
    masks = ix.encode_mask(df, "Id", names, keep_clean=True)
    assert len([c for c in masks.columns if c.startswith("mask_")]) == 30
    pairs = ix.decode_pairs(masks)
    per_column = {r["column"]: r["n"] for r in pairs.groupBy("column").count().withColumnRenamed("count", "n").collect()}
    counts = {r["column"]: r["invalid_rows"] for r in ix.invalid_counts(df, names).collect() if r["invalid_rows"]}
    assert per_column == counts
    t127 = {r["id"] for r in ix.ids_invalid_in(masks, "T127").collect()}
    assert t127 == {int(r["Id"]) for r in df.where("T127 = 'not_valid'").select("Id").collect()}
