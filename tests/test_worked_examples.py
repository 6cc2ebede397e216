"""Hand-built rows with known answers for revenue, loans and the star schema."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from tallyframe.operators import loans as loan_ops
from tallyframe.operators import revenue as rev
from tallyframe.operators import warehouse as wh
from tallyframe.sources.tables import CUSTOMERS, LOANS, ORDER_HEADERS, ORDER_LINES


def frame(spark, schema, rows):
    """Rows given as dicts; missing columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def line(order_id, price, qty, disc, total, at, line_id=None):
    return dict(
        line_id=line_id or hash((order_id, at)) % 10**9, order_id=order_id, product_id=1,
        unit_price=D(price), quantity=qty, discount=D(disc) if disc is not None else None,
        line_total=D(total), modified_at=at,
    )


@pytest.fixture()
def revenue_tables(spark):
    lines = frame(spark, ORDER_LINES, [
        line(10, "100", 2, "0", "200", datetime(2006, 3, 1, 0, 0, 0)),
        line(10, "50", 1, "0.10", "45", datetime(2006, 3, 15)),
        line(11, "19.9999", 3, "0.15", "50.999745", datetime(2006, 3, 31, 23, 59, 59)),
        line(12, "10", 5, "0", "50", datetime(2006, 3, 20)),
        line(13, "70", 1, "0.50", "35", datetime(2006, 3, 10)),
        line(12, "30", 1, "0", "30", datetime(2006, 4, 1)),
        line(12, "40", 1, "0", "40", datetime(2005, 3, 15)),
    ])
    headers = frame(spark, ORDER_HEADERS, [
        dict(order_id=10, customer_id=1), dict(order_id=11, customer_id=1),
        dict(order_id=12, customer_id=2), dict(order_id=13, customer_id=99),
    ])
    customers = frame(spark, CUSTOMERS, [dict(customer_id=1), dict(customer_id=2)])
    return lines, headers, customers


def test_monthly_revenue_march(revenue_tables):
    row = rev.monthly_revenue(*revenue_tables, datetime(2006, 3, 9, 10, 30), "shop").collect()
    assert len(row) == 1
    r = row[0]
    assert (r.year, r.month) == (2006, 3)
    assert r.snapshot_at == datetime(2006, 3, 9, 10, 30)
    assert (r.gross_amount, r.discount_amount, r.net_amount) == (D("359.9997"), D("14.0000"), D("345.9997"))
    assert (r.line_count, r.discounted_line_count, r.customer_count) == (4, 3, 2)


def test_monthly_revenue_years_back_and_empty_month(revenue_tables):
    shifted = rev.monthly_revenue(*revenue_tables, datetime(2023, 3, 2), "shop", years_back=17).first()
    assert (shifted.year, shifted.line_count, shifted.snapshot_at) == (2006, 4, datetime(2006, 3, 2))
    empty = rev.monthly_revenue(*revenue_tables, datetime(2006, 5, 1), "shop").collect()
    assert len(empty) == 1
    e = empty[0]
    assert (e.year, e.month, e.gross_amount, e.net_amount) == (None, None, None, None)
    assert (e.line_count, e.discounted_line_count, e.customer_count) == (0, 0, 0)


def test_leap_day_shift_clamps(revenue_tables):
    r = rev.monthly_revenue(*revenue_tables, datetime(2024, 2, 29, 8, 0), "shop", years_back=1).first()
    assert r.snapshot_at == datetime(2023, 2, 28, 8, 0)


def test_history_row_equals_single_month(revenue_tables):
    hist = {(r.year, r.month): r for r in rev.revenue_history(*revenue_tables, datetime(2030, 1, 1), "s").collect()}
    assert set(hist) == {(2006, 3), (2006, 4), (2005, 3)}
    march = rev.monthly_revenue(*revenue_tables, datetime(2006, 3, 5), "s").first()
    assert hist[(2006, 3)].asDict() | {"snapshot_at": None} == march.asDict() | {"snapshot_at": None}


def loans_frame(spark, rows):
    return frame(spark, LOANS, [
        dict(loan_id=i + 1, customer_id=1, amount=D(a) if a is not None else None, annual_rate_pct=r,
             term_months=n, start_date=date(2023, 1, 15), email="x@example.com", applied_at=datetime(2023, 1, 1))
        for i, (a, r, n) in enumerate(rows)
    ])


FIRST_LOAN = [
    (1, "2023-01-15", "1400.00", "126.36", "17.50", "108.86", "1291.14"),
    (2, "2023-02-14", "1291.14", "126.36", "16.14", "110.22", "1180.92"),
    (3, "2023-03-16", "1180.92", "126.36", "14.76", "111.60", "1069.32"),
    (4, "2023-04-15", "1069.32", "126.36", "13.37", "113.00", "956.32"),
    (5, "2023-05-15", "956.32", "126.36", "11.95", "114.41", "841.91"),
    (6, "2023-06-14", "841.91", "126.36", "10.52", "115.84", "726.08"),
    (7, "2023-07-14", "726.08", "126.36", "9.08", "117.29", "608.79"),
    (8, "2023-08-13", "608.79", "126.36", "7.61", "118.75", "490.04"),
    (9, "2023-09-12", "490.04", "126.36", "6.13", "120.24", "369.80"),
    (10, "2023-10-12", "369.80", "126.36", "4.62", "121.74", "248.06"),
    (11, "2023-11-11", "248.06", "126.36", "3.10", "123.26", "124.80"),
    (12, "2023-12-11", "124.80", "126.36", "1.56", "124.80", "0.00"),
]


def as_text(row):
    return (row.period, row.payment_date.isoformat(), *[str(v) for v in row[3:]])


def test_first_example_schedule(spark):
    sched = loan_ops.amortization_schedule(loans_frame(spark, [("1400", 15.0, 12)])).orderBy("period").collect()
    assert [as_text(r) for r in sched] == FIRST_LOAN


def test_second_example_schedule_has_no_negative_zero(spark):
    sched = loan_ops.amortization_schedule(loans_frame(spark, [("2500", 10.0, 5)])).orderBy("period").collect()
    assert [str(r.closing_balance) for r in sched] == ["2008.26", "1512.43", "1012.46", "508.33", "0.00"]
    assert [str(r.interest) for r in sched] == ["20.83", "16.74", "12.60", "8.44", "4.24"]


@pytest.mark.parametrize(
    "amount,rate,term,payment,residual",
    [
        ("1400", 15.0, 12, "126.3616", "0.0004"),
        ("2500", 10.0, 5, "512.5692", "-0.0003"),
        ("250000", 6.5, 360, "1580.1701", "-0.0465"),
        ("1000", 12.0, 1, "1010.0000", "0.0000"),
        ("1200", 0.0, 12, "100.0000", "0.0000"),
    ],
)
def test_payment_and_residual(spark, amount, rate, term, payment, residual):
    loans = loans_frame(spark, [(amount, rate, term)])
    assert str(loan_ops.loan_payments(loans).first().payment) == payment
    assert str(loan_ops.loan_interest_totals(loans).first().final_balance) == residual


def test_invalid_loans_are_quarantined_in_rule_order(spark):
    loans = loans_frame(spark, [("1000", 12.0, 0), (None, -1.0, 0), ("5", float("nan"), 3), ("5", 1.0, None)])
    reasons = {r.loan_id: r.reason for r in loan_ops.loan_quarantine(loans).collect()}
    assert reasons == {1: "bad_term", 2: "bad_amount", 3: "bad_rate", 4: "bad_term"}
    assert loan_ops.amortization_schedule(loans).count() == 0


def test_statement_is_well_formed_and_ordered(spark):
    import xml.etree.ElementTree as ET

    html = loan_ops.loan_statements(loans_frame(spark, [("1400", 15.0, 12)])).first().html
    document = ET.fromstring(html)
    assert document.find("head/title").text == loan_ops.STATEMENT_TITLE
    tables = document.findall(".//table")
    assert len(tables) == 1
    rows = tables[0].findall("tr")
    assert [th.text for th in rows[0].findall("th")] == list(loan_ops.STATEMENT_HEADINGS)
    cells = [[td.text for td in tr.findall("td")] for tr in rows[1:]]
    assert [tuple([int(c[0])] + c[1:]) for c in cells] == FIRST_LOAN


def test_statement_escapes_title(spark):
    loans = loans_frame(spark, [("100", 1.0, 1)])
    html = loan_ops.loan_statements(loans, title="A <b> & C").first().html
    assert "A &lt;b&gt; &amp; C" in html and "<b>" not in html


def test_balance_as_of_and_implied_rate(spark):
    loans = loans_frame(spark, [("1400", 15.0, 12)])
    b = loan_ops.loan_balance_as_of(loans, date(2023, 2, 14)).first()
    assert (b.periods_paid, str(b.outstanding)) == (2, "1180.92")
    before = loan_ops.loan_balance_as_of(loans, date(2023, 1, 14)).first()
    assert (before.periods_paid, str(before.outstanding)) == (0, "1400.00")
    implied = loan_ops.implied_annual_rate(loans).first()
    j = implied.implied_rate_pct / 1200
    assert abs(1400 * j / (1 - (1 + j) ** -12) - 126.36) < 1e-9
    assert abs(implied.implied_rate_pct - 15.0) < 0.01


@pytest.fixture()
def star_tables(spark):
    headers = frame(spark, ORDER_HEADERS, [
        dict(order_id=1, customer_id=1, employee_id=1, shipper_id=1, order_date=datetime(1996, 7, 4), freight=D("10.00")),
        dict(order_id=2, customer_id=1, employee_id=1, shipper_id=1, order_date=datetime(1996, 7, 4), freight=D("10.00")),
        dict(order_id=3, customer_id=1, employee_id=1, shipper_id=1, order_date=datetime(1996, 7, 4), freight=D("12.50")),
        dict(order_id=4, customer_id=2, employee_id=2, shipper_id=2, order_date=datetime(1996, 12, 31), freight=D("5.00")),
        dict(order_id=5, customer_id=2, employee_id=3, shipper_id=2),
    ])
    lines = frame(spark, ORDER_LINES, [
        line(1, "14.00", 12, "0", "0", datetime(1996, 7, 4), 1),
        line(1, "9.80", 10, "0.25", "0", datetime(1996, 7, 4), 2),
        line(2, "20.00", 1, "0", "0", datetime(1996, 7, 4), 3),
        line(3, "0.25", 1, "0.5", "0", datetime(1996, 7, 4), 4),
        line(5, "10.00", 2, "0", "0", datetime(1996, 7, 4), 5),
    ])
    return headers, lines


def test_fact_merges_orders_and_adds_freight_once(star_tables):
    rows = wh.fact_orders(*star_tables).collect()
    assert len(rows) == 3  # order 4 has no lines
    by_freight = {r.freight: r for r in rows}

    def measures(r):
        return (r.order_count, r.line_count, r.gross_amount, r.discount_amount, r.subtotal, r.freight, r.total)

    assert measures(by_freight[D("10.00")]) == (2, 3, D("286.00"), D("24.50"), D("261.50"), D("10.00"), D("271.50"))
    assert measures(by_freight[D("12.50")]) == (1, 1, D("0.25"), D("0.13"), D("0.13"), D("12.50"), D("12.63"))
    undated = by_freight[None]
    assert undated.date_id is None
    assert measures(undated) == (1, 1, D("20.00"), D("0.00"), D("20.00"), None, None)


def test_fact_by_order_and_merge_gaps(star_tables):
    per_order = {r.order_id: r for r in wh.fact_orders_by_order(*star_tables).collect()}
    assert sorted(per_order) == [1, 2, 3, 5]
    assert per_order[1].total == D("261.50") - D("20.00") + D("10.00")
    gaps = wh.fact_merge_gaps(wh.fact_orders(*star_tables)).collect()
    assert [(g.order_count, g.freight_all_orders, g.understated) for g in gaps] == [(2, D("20.00"), D("10.00"))]


def test_dim_date_names(star_tables):
    rows = {r.date_id: r for r in wh.dim_date(star_tables[0]).collect()}
    assert tuple(rows[datetime(1996, 7, 4)])[1:] == (1996, 7, 3, "July", "Thursday")
    assert tuple(rows[datetime(1996, 12, 31)])[1:] == (1996, 12, 4, "December", "Tuesday")
    assert tuple(rows[None]) == (None,) * 6


def test_employee_regions_bridge(spark):
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3), (2, 3)], "employee_id bigint, territory_id int")
    territories = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "territory_id int, region_id int")
    regions = spark.createDataFrame([(10, "East"), (20, "West")], "region_id int, region_description string")
    pairs = sorted(tuple(r) for r in wh.employee_regions(bridge, territories, regions).collect())
    assert pairs == [(1, "East"), (2, "East"), (2, "West")]
    conflicts = wh.employee_region_conflicts(wh.employee_regions(bridge, territories, regions)).collect()
    assert [(r.employee_id, r.region_count, r.regions) for r in conflicts] == [(2, 2, ["East", "West"])]


def test_types_of_declared_tables():
    assert dict((f.name, f.dataType) for f in ORDER_LINES.fields)["discount"] == T.DecimalType(5, 4)
