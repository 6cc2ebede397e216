"""Lines stored by month: single-month reads, reruns, changed months, and what late lines do to a ledger."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import sorted_rows
from tallyframe.operators import revenue as rev
from tallyframe.plans import ledger as ledger_plans
from tallyframe.plans import revenue as revenue_plans
from tallyframe.sources.months import read_by_month, store_by_month
from tallyframe.sources.tables import ORDER_LINES, Tables

JUNE = datetime(2024, 6, 15)


@pytest.fixture()
def stored(spark, tiny, scratch):
    store_by_month(Tables(spark, tiny).order_lines, scratch, file_rows=20)
    return scratch


def test_every_row_is_stored_unchanged(spark, tiny, stored):
    lines = Tables(spark, tiny).order_lines
    assert sorted_rows(read_by_month(spark, stored).select(ORDER_LINES.fieldNames())) == sorted_rows(lines)
    assert read_by_month(spark, stored).where(F.col("modified_on") != F.to_date("modified_at")).count() == 0


def test_a_monthly_job_reads_one_month(spark, tiny, stored):
    june = read_by_month(spark, stored, JUNE)
    read = {f.split("month_start=")[1][:10] for f in june.select("line_id", F.input_file_name().alias("f")).select("f").distinct().toPandas()["f"]}
    assert read == {"2024-06-01"}
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan
    expected = revenue_plans.monthly_revenue(spark, tiny, JUNE, 0)
    assert sorted_rows(revenue_plans.monthly_revenue(spark, tiny, JUNE, 0, by_month=stored)) == sorted_rows(expected)
    runs = [datetime(2024, 1, 15), datetime(2031, 1, 1)]
    assert sorted_rows(ledger_plans.revenue_ledger_append(spark, tiny, runs, by_month=stored)) == sorted_rows(
        ledger_plans.revenue_ledger_append(spark, tiny, runs)
    )


def test_only_changed_months_are_written(spark, tiny, stored):
    lines = Tables(spark, tiny).order_lines
    assert store_by_month(lines, stored) == []
    late = lines.limit(1).withColumn("modified_at", F.lit("2024-06-30 23:59:59").cast("timestamp_ntz"))
    more = lines.unionByName(late)
    assert store_by_month(more, stored) == [date(2024, 6, 1)]
    assert sorted_rows(read_by_month(spark, stored).select(ORDER_LINES.fieldNames())) == sorted_rows(more)


def test_drift_equals_a_rerun_per_snapshot(spark, odd):
    """Snapshots on any days, several in one month, one before and one after all of a month's lines."""
    t = Tables(spark, odd)
    snapshots = [datetime(2022, 3, 4, 5), datetime(2022, 3, 20), datetime(2022, 5, 1), datetime(2022, 7, 31, 23, 59, 59, 999999), datetime(2035, 1, 1)]
    found = {(r["year"], r["month"]): r for r in rev.ledger_month_drift(t.order_lines, t.order_headers, t.customers, snapshots).collect()}
    assert set(found) == {(2022, 3), (2022, 5)}
    for as_of in snapshots[1:3]:
        seen = t.order_lines.where(F.col("modified_at") <= F.lit(str(as_of)).cast("timestamp_ntz"))
        then = rev.monthly_revenue(seen, t.order_headers, t.customers, as_of, "s").first()
        now = rev.monthly_revenue(t.order_lines, t.order_headers, t.customers, as_of, "s").first()
        row = found[as_of.year, as_of.month]
        assert (row["snapshot_at"], row["ledger_net_amount"], row["ledger_line_count"]) == (as_of, then["net_amount"], then["line_count"])
        assert (row["current_net_amount"], row["current_line_count"]) == (now["net_amount"], now["line_count"])
        assert row["net_change"] == now["net_amount"] - (then["net_amount"] or Decimal(0))
    assert rev.ledger_month_drift(t.order_lines, t.order_headers, t.customers, []).count() == 0
