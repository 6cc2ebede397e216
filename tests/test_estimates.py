"""Estimates stay within their stated error of exact answers computed another way."""

from __future__ import annotations

import re
import unicodedata
from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyframe.operators import estimates as est
from tallyframe.operators import lines as line_ops
from tallyframe.sources.tables import CUSTOMERS, ORDER_HEADERS, ORDER_LINES, Tables


def test_customer_estimates_within_five_percent_and_exact_when_small(spark, tiny, odd):
    for folder in (tiny, odd):
        t = Tables(spark, folder)
        exact = (
            line_ops.line_customers(t.order_lines, t.order_headers, t.customers)
            .groupBy(F.year("modified_at").alias("year"), F.month("modified_at").alias("month"))
            .agg(F.count_distinct("customer_id").alias("exact"))
        )
        got = est.approx_customers_per_month(t.order_lines, t.order_headers, t.customers)
        joined = exact.join(got, ["year", "month"], "full").collect()
        assert joined and all(r.exact is not None and r.customers_estimate is not None for r in joined)
        for r in joined:
            if r.exact <= 100:
                assert r.customers_estimate == r.exact
            assert abs(r.customers_estimate - r.exact) <= 0.05 * r.exact


def test_quantiles_have_small_rank_error(spark, odd):
    lines = Tables(spark, odd).order_lines.where(F.col("line_total").isNotNull())
    got = est.approx_line_net_quantiles(lines).collect()
    month = F.year("modified_at") * 100 + F.month("modified_at")
    for r in got:
        values = [row[0] for row in lines.where(month == r.year * 100 + r.month).select("line_total").collect()]
        assert r.row_count == len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            share = sum(1 for x in values if x <= v) / len(values)
            assert abs(share - p) <= 0.01 + 1 / len(values)


def test_heavy_hitters(spark, odd):
    lines = Tables(spark, odd).order_lines
    n = lines.count()
    counts = {r.product_id: r[1] for r in lines.groupBy("product_id").count().collect()}
    listed = {r.product_id: r.estimated_rows for r in est.approx_top_products(lines).collect()}
    assert {p for p, c in counts.items() if c >= 0.02 * n} <= set(listed)
    assert all(counts[p] >= 0.01 * n and abs(c - counts[p]) <= 0.001 * n for p, c in listed.items())


def brute_force_key(name: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).strip()).casefold()


def test_name_duplicates_match_brute_force(spark, odd):
    customers = Tables(spark, odd).customers
    rows = [(r.customer_id, r.company_name) for r in customers.collect() if r.company_name is not None]
    groups: dict[str, set[int]] = {}
    for cid, name in rows:
        groups.setdefault(brute_force_key(name), set()).add(cid)
    expected = {
        cid: (brute_force_key(name), len(groups[brute_force_key(name)]), min(groups[brute_force_key(name)]))
        for cid, name in rows
        if len(groups[brute_force_key(name)]) > 1
    }
    got = {r.customer_id: (r.name_key, r.group_size, r.canonical_id) for r in est.customer_name_duplicates(customers).collect()}
    assert got == expected


def test_name_key_folds_case_space_and_width_but_not_accents(spark):
    # made-up company names for the test
    names = spark.createDataFrame(
        [(1, "Acme  Trading"), (2, " ACME trading "), (3, "Ａｃｍｅ Trading"), (4, "Acmé Trading"), (5, None)],
        "customer_id bigint, company_name string",
    )
    got = {r.customer_id: r.canonical_id for r in est.customer_name_duplicates(names).collect()}
    assert got == {1: 1, 2: 1, 3: 1}


def test_full_sample_reproduces_exact_net(spark, tiny):
    t = Tables(spark, tiny)
    sampled = est.sampled_monthly_revenue(t.order_lines, t.order_headers, t.customers, fraction=1.0)
    exact = (
        line_ops.line_customers(t.order_lines, t.order_headers, t.customers)
        .groupBy(F.year("modified_at").alias("year"), F.month("modified_at").alias("month"))
        .agg(F.sum("line_total").alias("exact"))
    )
    for r in sampled.join(exact, ["year", "month"]).collect():
        assert abs(D(r.estimated_net) - r.exact) < D("0.01") and r.std_error == 0


def test_forecast_continues_a_linear_series(spark):
    # made-up history: one country whose monthly net grows by 100 each month
    lines = spark.createDataFrame(
        [(i, i, 1, D(1000 + 100 * i), 1, None, D(0), None) for i in range(12)], ORDER_LINES
    ).withColumn("modified_at", F.lit("2023-01-01").cast("timestamp_ntz"))
    headers = spark.createDataFrame(
        [(i, 7, None, None, None, None, None, None, None, "X", True, None) for i in range(12)], ORDER_HEADERS
    ).withColumn("order_date", F.make_timestamp_ntz(F.lit(2023), (F.col("order_id") + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    customers = spark.createDataFrame([(7, "Co", None, None, None, " Xland ", "1", None)], CUSTOMERS)
    got = est.revenue_forecast(lines, headers, customers, horizon=2).orderBy("month").collect()
    assert [(r.country_key, r.year, r.month) for r in got] == [("xland", 2024, 1), ("xland", 2024, 2)]
    assert [round(r.forecast_net, 6) for r in got] == [2200.0, 2300.0]


def test_segments_score_every_customer_once(spark, tiny):
    t = Tables(spark, tiny)
    seg = est.customer_segments(t.order_lines, t.order_headers, date(2025, 1, 1))
    assert seg.count() == seg.select("customer_id").distinct().count()
    bounds = seg.agg(*[F.min(c) for c in ("r_score", "f_score", "m_score")], *[F.max(c) for c in ("r_score", "f_score", "m_score")]).first()
    assert min(bounds[:3]) >= 1 and max(bounds[3:]) <= 5
