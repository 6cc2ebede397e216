"""Laws the queries must keep on the sample tables: coverage, idempotence, order independence."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import sorted_rows

from tallyframe.operators import lines as line_ops
from tallyframe.operators import loans as loan_ops
from tallyframe.operators import revenue as rev
from tallyframe.operators import warehouse as wh
from tallyframe.plans import loans as loan_plans
from tallyframe.plans import lines as line_plans
from tallyframe.plans import warehouse as warehouse_plans
from tallyframe.sources.tables import SchemaMismatch, Tables


def rows(df):
    return sorted_rows(df)


def test_line_customers_and_orphans_cover_every_line(spark, odd):
    t = Tables(spark, odd)
    joined = line_ops.line_customers(t.order_lines, t.order_headers, t.customers).count()
    orphans = line_ops.orphan_lines(t.order_lines, t.order_headers, t.customers)
    assert joined + orphans.count() == t.order_lines.count()
    assert {r.reason for r in orphans.select("reason").distinct().collect()} <= {"no_order", "no_customer"}


def test_history_line_counts_plus_orphans_equal_rows(spark, odd):
    t = Tables(spark, odd)
    hist = rev.revenue_history(t.order_lines, t.order_headers, t.customers, datetime(2030, 1, 1), "s")
    total = hist.agg(F.sum("line_count")).first()[0]
    orphans = line_ops.orphan_lines(t.order_lines, t.order_headers, t.customers).count()
    assert total + orphans == t.order_lines.count()


def test_current_lines_ignore_order_and_repetition(spark, odd):
    lines = Tables(spark, odd).order_lines
    once = line_ops.current_lines(lines)
    assert once.count() == lines.select("line_id").distinct().count()
    twice = line_ops.current_lines(lines.unionByName(lines).repartition(5))
    assert rows(once) == rows(twice)


def test_distinct_lines_idempotent(spark, odd):
    lines = Tables(spark, odd).order_lines
    once = line_ops.distinct_lines(lines)
    assert rows(once) == rows(line_ops.distinct_lines(once))
    assert once.count() == lines.select("line_id", "modified_at").distinct().count()


def test_upsert_equals_current_lines_for_any_cutoff(spark, odd, scratch):
    current = rows(line_ops.current_lines(Tables(spark, odd).order_lines))
    for i, cutoff in enumerate([datetime(2019, 6, 1), datetime(2023, 1, 1), datetime(2030, 1, 1)]):
        out = f"{scratch}/upsert-{i}"
        assert rows(line_plans.order_lines_upsert(spark, odd, cutoff, out)) == current
        # the same batch merged a second time changes nothing
        assert rows(line_plans.order_lines_upsert(spark, odd, cutoff, out)) == current


def test_ingest_partitions_distinct_rows_and_is_rerunnable(spark, odd, scratch):
    lines = Tables(spark, odd).order_lines
    clean = line_plans.order_lines_ingest(spark, odd, scratch)
    rejected = line_ops.quarantined_lines(lines)
    assert clean.count() + rejected.count() == line_ops.distinct_lines(lines).count()
    again = line_plans.order_lines_ingest(spark, odd, scratch)
    assert rows(again) == rows(clean)


def test_fact_by_order_rolls_up_to_fact(spark, odd):
    t = Tables(spark, odd)
    fact = wh.fact_orders(t.order_headers, t.order_lines)
    rolled = wh.fact_orders_by_order(t.order_headers, t.order_lines).groupBy(*wh.FACT_KEYS).agg(
        F.sum("line_count").alias("line_count")
    )
    assert rows(fact.select(*wh.FACT_KEYS, "line_count")) == rows(rolled.select(*wh.FACT_KEYS, "line_count"))


def test_incremental_fact_equals_full_fact_and_resumes(spark, tiny, scratch):
    full = rows(warehouse_plans.fact_orders(spark, tiny))
    cutoffs = [datetime(2020, 1, 1), datetime(2022, 6, 1), datetime(2024, 3, 1)]
    # lines up to 2021 first; the others arrive after that run has finished, and another cutoff is added
    t = Tables(spark, tiny)
    early = t.order_lines.where("modified_at < timestamp_ntz'2021-05-01'")
    warehouse_plans.refresh_fact_incrementally(t.order_headers, early, cutoffs[:1], scratch)
    resumed = warehouse_plans.refresh_fact_incrementally(t.order_headers, t.order_lines, cutoffs, scratch)
    assert rows(resumed) == full
    rerun = warehouse_plans.refresh_fact_incrementally(t.order_headers, t.order_lines, cutoffs, scratch)
    assert rows(rerun) == full


def test_schedule_links_periods(spark, tiny):
    sched = loan_ops.amortization_schedule(Tables(spark, tiny).loans).alias("a")
    nxt = sched.alias("b")
    linked = sched.join(
        nxt, (F.col("a.loan_id") == F.col("b.loan_id")) & (F.col("b.period") == F.col("a.period") + 1)
    )
    assert linked.where(F.col("a.closing_balance") != F.col("b.opening_balance")).count() == 0
    assert linked.where(F.datediff("b.payment_date", "a.payment_date") != 30).count() == 0
    counts = sched.groupBy("loan_id").agg(F.count("*").alias("n"), F.max("period").alias("m"))
    assert counts.where(F.col("n") != F.col("m")).count() == 0


def test_statements_do_not_depend_on_partitioning(spark, tiny):
    loans = Tables(spark, tiny).loans
    a = rows(loan_ops.loan_statements(loans.repartition(7)))
    b = rows(loan_ops.loan_statements(loans.coalesce(1)))
    assert a == b


def test_statements_from_stored_schedule_match(spark, tiny):
    loans = Tables(spark, tiny).loans
    direct = rows(loan_ops.loan_statements(loans))
    stored = rows(loan_ops.statements_from_schedule(loan_ops.amortization_schedule(loans).repartition(5)))
    assert direct == stored


def test_quarantine_and_payments_partition_loans(spark, odd):
    loans = Tables(spark, odd).loans
    assert (
        loan_ops.loan_quarantine(loans).count() + loan_ops.loan_payments(loans).count()
        == loan_ops.distinct_loans(loans).count()
    )


def test_recipient_check_ignores_case_and_edge_spaces(spark):
    # made-up addresses for the test
    loans = spark.createDataFrame(
        [(1, " Ann@Example.COM "), (2, "ann@example.com"), (3, "a b@x.org"), (4, "@x.org"), (5, "a@x."),
         (6, "a@@x.org"), (7, "a@.org"), (8, "a@x.y."), (9, "a@xorg")],
        "loan_id bigint, email string",
    ).select(
        "loan_id", F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("decimal(19,4)").alias("amount"),
        F.lit(None).cast("double").alias("annual_rate_pct"), F.lit(None).cast("int").alias("term_months"),
        F.lit(None).cast("date").alias("start_date"), "email", F.lit(None).cast("timestamp_ntz").alias("applied_at"),
    )
    checked = {r.loan_id: (r.normalized, r.is_valid) for r in loan_ops.recipient_check(loans).collect()}
    assert checked[1] == checked[2] == ("ann@example.com", True)
    assert [checked[i][1] for i in (3, 4, 5, 6, 7, 9)] == [False] * 6
    assert checked[8][1] is True  # a dot inside the domain, whatever its ends


def test_ingest_refuses_a_feed_with_other_types(spark, tiny, scratch):
    folder = f"{scratch}/feed"
    Tables(spark, tiny).order_lines.withColumn("quantity", F.col("quantity").cast("int")).write.parquet(
        f"{folder}/order_lines.parquet"
    )
    with pytest.raises(SchemaMismatch):
        line_plans.order_lines_ingest(spark, folder, f"{scratch}/out")


def test_implied_rate_reproduces_the_shown_payment(spark, odd):
    loans = Tables(spark, odd).loans
    got = loan_ops.implied_annual_rate(loans).join(
        loan_ops.valid_loans(loans).select("loan_id", "amount", "term_months"), "loan_id"
    ).collect()
    assert got
    for r in got:
        amount, n, shown = float(r.amount), r.term_months, float(r.shown_payment)
        if shown <= amount / n:
            assert r.implied_rate_pct is None
            continue
        j = r.implied_rate_pct / 1200
        assert r.implied_rate_pct > 0
        assert abs(amount * j / (1 - (1 + j) ** -n) - shown) <= 1e-9 * shown


def test_star_schema_rerun_replaces_the_tables(spark, tiny, scratch):
    first = warehouse_plans.order_warehouse(spark, tiny, "star_rerun", f"{scratch}/star")
    expected = rows(warehouse_plans.fact_orders(spark, tiny))
    assert rows(first) == expected
    again = warehouse_plans.order_warehouse(spark, tiny, "star_rerun", f"{scratch}/star")
    assert rows(again) == expected
    for name, query in [
        ("dim_shipper", warehouse_plans.dim_shipper), ("dim_customer", warehouse_plans.dim_customer),
        ("dim_employee", warehouse_plans.dim_employee), ("dim_date", warehouse_plans.dim_date),
    ]:
        assert rows(spark.table(f"star_rerun.{name}")) == rows(query(spark, tiny))


def test_another_subject_or_feed_is_worked_out_anew(spark, tiny, odd, scratch):
    for subject in ("A", "B", "A"):
        sent = loan_plans.loan_statement_run(spark, odd, subject, f"{scratch}/statements")
        assert [r[0] for r in sent.select("subject").distinct().collect()] == [subject]
    for folder in (odd, tiny):
        clean = line_plans.order_lines_ingest(spark, folder, f"{scratch}/lines")
        assert rows(clean) == rows(line_plans.order_lines_ingest(spark, folder, f"{scratch}/other"))
