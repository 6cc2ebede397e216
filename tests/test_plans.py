"""Physical plans keep the shape the jobs are designed for."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.revenue import month_lines
from tallyframe.plans import estimates, lines, loans, revenue, sales, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        revenue.monthly_revenue, revenue.revenue_history, lines.current_order_lines, lines.late_line_changes,
        sales.revenue_by_country_month, sales.top_customers_by_year, warehouse.fact_orders,
        warehouse.warehouse_star_report, loans.amortization_schedule, loans.loan_statements,
        loans.implied_annual_rate, estimates.approx_customers_per_month, estimates.customer_segments,
    ],
)
def test_no_python_in_job_plans(spark, tiny, query):
    plan = executed(query(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES)


def test_name_matching_uses_one_arrow_udf(spark, tiny):
    plan = executed(estimates.customer_name_duplicates(spark, tiny))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_schedule_and_statements_shuffle_once(spark, tiny):
    for query in (loans.amortization_schedule, loans.loan_statements, loans.statement_outbox):
        plan = executed(query(spark, tiny))
        assert plan.count("Exchange hashpartitioning(loan_id") == 1
        assert plan.count("Exchange") == 1


def test_month_filter_reaches_the_scan(spark, tiny):
    plan = revenue.monthly_revenue(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "order_lines.parquet" in line][0]
    assert "GreaterThanOrEqual(modified_at" in scan and "LessThan(modified_at" in scan


def test_month_is_read_alone_where_lines_have_a_day(spark, tiny, tmp_path):
    lines = spark.read.parquet(f"{tiny}/order_lines.parquet")
    path = f"file://{tmp_path}/by-day"
    lines.withColumn("day", F.to_date("modified_at")).repartitionByRange(16, "day").write.parquet(path)
    clustered, month = spark.read.parquet(path), lines.where("modified_at IS NOT NULL").first()["modified_at"]

    def run(df):
        """The result and the rows that the scan handed on."""
        rows = df._jdf.collectAsList().size()
        return rows, df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()

    every, scanned = run(month_lines(clustered, month))
    again, read = run(month_lines(clustered, month, day_column="day"))
    assert every == again > 0
    assert read < scanned / 4


def test_customers_are_looked_up_after_summing(spark, tiny):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for query in (revenue.revenue_history, estimates.approx_customers_per_month, estimates.sampled_monthly_revenue):
            plan = query(spark, tiny)._jdf.queryExecution().optimizedPlan().toString().split("\n")
            lookup = next(k for k, line in enumerate(plan) if "Join" in line)
            assert "customer_id" in plan[lookup]
            assert "Aggregate [" in plan[lookup + 1] or "Aggregate [" in plan[lookup + 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_latest_version_and_top_k_limit_before_shuffle(spark, tiny):
    for query in (lines.current_order_lines, sales.top_customers_by_year, sales.top_products_by_month):
        assert "WindowGroupLimit" in executed(query(spark, tiny)) and "Partial" in executed(query(spark, tiny))


def test_fact_joins_headers_after_summing_lines(spark, tiny):
    plan = warehouse.fact_orders(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [order_id" in plan[join_at:]


@pytest.mark.parametrize(
    "query",
    [
        revenue.monthly_revenue, revenue.revenue_history, sales.revenue_by_employee_year,
        sales.customer_activity_span, loans.loan_cashflow_by_month, lines.line_change_history,
    ],
)
def test_distinct_counts_without_expand(spark, tiny, query):
    assert "Expand" not in executed(query(spark, tiny))


def test_cube_repeats_no_customers_for_its_splits(spark, tiny):
    """Splits are made from sums over all customers, so no task holds every customer many times."""
    keys = re.findall(r"keys=\[([^\]]*)\]", sales.order_cube(spark, tiny)._jdf.queryExecution().executedPlan().toString())
    assert any("split_by" in k for k in keys)
    assert not any("split_by" in k and "customer_id" in k for k in keys)
