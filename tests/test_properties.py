"""Random inputs checked against plain-Python versions of the same rules."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.operators import loans as loan_ops
from tallyframe.operators import revenue as rev
from tallyframe.sources.tables import CUSTOMERS, LOANS, ORDER_HEADERS, ORDER_LINES

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def half_away(x: float) -> int:
    return math.floor(x + 0.5) if x >= 0 else -math.floor(-x + 0.5)


def cents(units: int) -> Decimal:
    return (Decimal(units) / 10000).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def python_schedule(amount: Decimal, rate_pct: float, term: int, start: date) -> list[tuple]:
    i = (rate_pct / 12.0) / 100.0
    a = float(amount)
    payment = half_away((a / term if i == 0 else a * i / (1.0 - (1.0 + i) ** -term)) * 10000.0)
    balance = int(amount * 10000)
    rows = []
    for k in range(1, term + 1):
        interest = half_away(float(balance) * i)
        closing = balance - (payment - interest)
        rows.append((
            k, start + timedelta(days=30 * (k - 1)), cents(balance), cents(payment),
            cents(interest), cents(payment - interest), cents(closing),
        ))
        balance = closing
    return rows


loan = st.tuples(
    st.integers(min_value=1, max_value=50_000_000).map(lambda n: Decimal(n) / 100),
    st.sampled_from([0.0, 0.5, 3.25, 6.5, 9.99, 15.0, 19.5, 29.75]),
    st.integers(min_value=1, max_value=360),
)


@SETTINGS
@given(st.lists(loan, min_size=1, max_size=12))
def test_schedule_matches_python_recurrence(spark, loans):
    start = date(2024, 1, 31)
    rows = [
        (i + 1, None, amount, rate, term, start, None, datetime(2024, 1, 1))
        for i, (amount, rate, term) in enumerate(loans)
    ]
    sched = loan_ops.amortization_schedule(spark.createDataFrame(rows, LOANS)).collect()
    got = {}
    for r in sched:
        got.setdefault(r.loan_id, []).append(tuple(r)[1:])
    for i, (amount, rate, term) in enumerate(loans):
        assert sorted(got[i + 1]) == python_schedule(amount, rate, term, start)


money = st.integers(min_value=0, max_value=5_000_000).map(lambda n: Decimal(n) / 10000)
line = st.tuples(
    st.integers(min_value=1, max_value=6),  # order
    money,
    st.integers(min_value=-2, max_value=40),  # quantity, bad values included
    st.one_of(st.none(), st.sampled_from([Decimal("0"), Decimal("0.05"), Decimal("0.1234"), Decimal("0.25")])),
    st.integers(min_value=0, max_value=90),  # day offset
)


@SETTINGS
@given(st.lists(line, min_size=0, max_size=40))
def test_monthly_revenue_matches_brute_force(spark, lines):
    base = datetime(2024, 2, 1)
    line_rows = [
        (n, order, 1, price, qty, disc, (price * qty * (1 - (disc or 0))).quantize(Decimal("0.000001")),
         base + timedelta(days=day, hours=n % 24))
        for n, (order, price, qty, disc, day) in enumerate(lines)
    ]
    headers = spark.createDataFrame(
        [(o, c, None, None, None, None, None, None, None, "X", True, None) for o, c in [(1, 10), (2, 10), (3, 11), (4, 99), (5, None)]],
        ORDER_HEADERS,
    )
    customers = spark.createDataFrame([(10, "A", None, None, None, None, "1", None), (11, "B", None, None, None, None, "2", None)], CUSTOMERS)
    df = spark.createDataFrame(line_rows, ORDER_LINES)
    known = {1: 10, 2: 10, 3: 11}
    for as_of in (datetime(2024, 2, 10), datetime(2024, 3, 5), datetime(2024, 4, 20)):
        month = [r for r in line_rows if (r[7].year, r[7].month) == (as_of.year, as_of.month)]
        joined = [r for r in month if r[1] in known]
        got = rev.monthly_revenue(df, headers, customers, as_of, "s").first()
        assert (got.year, got.month) == ((as_of.year, as_of.month) if month else (None, None))
        assert got.line_count == len(joined)
        assert got.discounted_line_count == sum(1 for r in month if r[5] not in (None, 0))
        assert got.customer_count == len({known[r[1]] for r in joined})
        gross = sum((r[3] * r[4] for r in joined), Decimal(0)) if joined else None
        assert got.gross_amount == gross
        disc = [(r[3] * r[4] * r[5]).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) for r in joined if r[5] is not None]
        assert got.discount_amount == (sum(disc, Decimal(0)) if disc else None)
        net = sum((r[6] for r in joined), Decimal(0)) if joined else None
        assert got.net_amount == (net.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) if net is not None else None)
