"""Estimate, forecast and matching queries over a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import estimates as est
from tallyframe.plans.defaults import RFM_AS_OF
from tallyframe.sources.tables import Tables


def approx_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return est.approx_customers_per_month(t.order_lines, t.order_headers, t.customers)


def approx_line_net_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return est.approx_line_net_quantiles(Tables(spark, folder).order_lines)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return est.approx_top_products(Tables(spark, folder).order_lines)


def sampled_monthly_revenue(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    t = Tables(spark, folder)
    return est.sampled_monthly_revenue(t.order_lines, t.order_headers, t.customers, fraction, seed)


def revenue_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return est.revenue_forecast(t.order_lines, t.order_headers, t.customers, horizon)


def customer_segments(spark: SparkSession, folder: str, as_of: date = RFM_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return est.customer_segments(t.order_lines, t.order_headers, as_of)


def customer_name_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return est.customer_name_duplicates(Tables(spark, folder).customers)


# Exact counts, so the heavy-hitter list is stated exactly.
APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS estimated_rows FROM order_lines
GROUP BY product_id
HAVING CAST(count(*) AS DOUBLE) >= CAST((SELECT count(*) FROM order_lines) AS DOUBLE) * 0.02e0
"""
