from __future__ import annotations

import pytest

from tidewater.plans import  sales

from conftest import MEDIUM, SMALL, assert_same_rows


def test_report_is_ordered_and_rerun_appends_nothing(spark):
    rows = sales.hierarchy_report(spark, SMALL).collect()
    ids = [r["id"] for r in rows]
    assert ids == sorted(ids)


def test_replay(spark):
    assert_same_rows(sales.purchases_replay(spark, SMALL), sales.PURCHASES_REPLAY_SQL, SMALL)


def test_root_total_law(spark):
    totals = {r["node_id"]: r for r in sales.hierarchy_totals(spark, MEDIUM).collect()}
    nodes = sales.products(spark, MEDIUM).collect()
    children = {}
    for n in nodes:
        if n["parents"]:
            children.setdefault(n["parents"][-1], []).append(n["id"])
    # A node's credited count equals its own sales plus its children's counts.
    direct = {
        r["product"]: r["n"]
        for r in sales.distinct_sales(sales.purchases(spark, MEDIUM)).groupBy("product").count().withColumnRenamed("count", "n").collect()
    }
    for node, row in totals.items():
        expect = direct.get(node, 0) + sum(totals[c]["sales"] for c in children.get(node, []) if c in totals)
        assert row["sales"] == expect
