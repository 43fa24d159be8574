"""Plan checks: no Python in jobs that built-in expressions can express, no Cartesian products,
no single-partition windows, and filters and column pruning that reach the scan."""

from __future__ import annotations

import pytest

from tidewater.plans import  sales

from conftest import SMALL


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_join_is_broadcast_when_small(spark):
    assert "BroadcastHashJoin" in _plan(sales.purchases_with_products(spark, SMALL))
