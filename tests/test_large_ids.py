"""Jobs over ids beyond 32 bits, beside one busy customer with a small id. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tallyframe.operators.lines import order_customers
from tallyframe.plans import revenue as revenue_plans
from tallyframe.plans import sales as sales_plans
from tallyframe.plans import streams as stream_plans
from tallyframe.sources.tables import SCHEMAS, Tables

FAR = 10**12
DAY = datetime(2024, 5, 1)


@pytest.fixture()
def shop(spark, scratch) -> str:
    """Customers 1 and FAR; 40 orders of the first, one of the second and one of an unknown customer, a line each."""
    owners = [1] * 40 + [FAR, FAR + 1]
    tables = {
        "customers": [(c, f"Company {c}", "Ann", None, "Oslo", "NO", "1", DAY) for c in (1, FAR)],
        "order_headers": [(o, c, 1, 1, DAY, DAY, None, Decimal(1), "Oslo", "NO", True, None) for o, c in enumerate(owners)],
        "order_lines": [(o, o, 1, Decimal(10), 1, None, Decimal(10), DAY) for o in range(len(owners))],
        "loans": [(n, c, Decimal(100), 5.0, 12, DAY.date(), None, DAY) for n, c in enumerate(owners)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_customer_history(spark, shop):
    found = sales_plans.customer_history(spark, shop, f"{shop}/out").collect()
    assert {r["master_id"]: r["order_count"] for r in found} == {1: 40, FAR: 1}


def test_customer_master(spark, shop):
    found = sales_plans.customer_master(spark, shop, f"{shop}/out").collect()
    assert {r["master_id"]: (r["order_count"], r["loan_count"]) for r in found} == {1: (40, 40), FAR: (1, 1)}


def test_orders_of_known_customers(spark, shop):
    t = Tables(spark, shop)
    found = order_customers(t.order_headers, t.customers).collect()
    assert {r["order_id"]: r["customer_id"] for r in found} == dict.fromkeys(range(40), 1) | {40: FAR}


def test_line_customers(spark, shop):
    found = revenue_plans.line_customers(spark, shop).collect()
    assert {r["line_id"]: r["customer_id"] for r in found} == dict.fromkeys(range(40), 1) | {40: FAR}


def test_orphan_lines(spark, shop):
    found = revenue_plans.orphan_lines(spark, shop).collect()
    assert [(r["line_id"], r["reason"]) for r in found] == [(41, "no_customer")]


def test_revenue_stream_monthly(spark, shop):
    found = stream_plans.revenue_stream_monthly(spark, shop, f"{shop}/out").collect()
    assert [(r["line_count"], r["customer_count"], r["net_amount"]) for r in found] == [(41, 2, 410)]
