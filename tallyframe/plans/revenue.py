"""Revenue snapshot queries over a folder of tables, with SQL stating each result.

Each query takes ``(spark, folder)``, reads the raw tables there and runs an
operator from ``tallyframe.operators``. The SQL constants say the same result
in plain SQL over tables registered under their own names; the tests run them
on DuckDB and compare.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.calendar import month_bounds, shift_years
from tallyframe.operators import lines as line_ops
from tallyframe.operators import revenue as revenue_ops
from tallyframe.plans.defaults import HISTORY_AS_OF, REPORT_AS_OF, SOURCE, YEARS_BACK
from tallyframe.sources.months import read_by_month
from tallyframe.sources.tables import ORDER_LINES, Tables


def month_source(t: Tables, as_of: datetime, years_back: int, by_month: str | None) -> DataFrame:
    """The raw lines, or just the month's own if they are stored by month in ``by_month``."""
    if by_month is None:
        return t.order_lines
    return read_by_month(t.spark, by_month, shift_years(as_of, -years_back)).select(ORDER_LINES.fieldNames())


def monthly_revenue(
    spark: SparkSession,
    folder: str,
    as_of: datetime = REPORT_AS_OF,
    years_back: int = YEARS_BACK,
    source: str = SOURCE,
    by_month: str | None = None,
) -> DataFrame:
    """One month's snapshot; ``by_month`` names lines stored by ``store_by_month``, of which only that month is read."""
    t = Tables(spark, folder)
    lines = month_source(t, as_of, years_back, by_month)
    return revenue_ops.monthly_revenue(lines, t.order_headers, t.customers, as_of, source, years_back)


def revenue_history(
    spark: SparkSession, folder: str, as_of: datetime = HISTORY_AS_OF, source: str = SOURCE
) -> DataFrame:
    t = Tables(spark, folder)
    return revenue_ops.revenue_history(t.order_lines, t.order_headers, t.customers, as_of, source)


def revenue_history_current(
    spark: SparkSession, folder: str, as_of: datetime = HISTORY_AS_OF, source: str = SOURCE
) -> DataFrame:
    t = Tables(spark, folder)
    return revenue_ops.revenue_history_current(t.order_lines, t.order_headers, t.customers, as_of, source)


def month_lines(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_AS_OF, years_back: int = YEARS_BACK, by_month: str | None = None
) -> DataFrame:
    return revenue_ops.month_lines(month_source(Tables(spark, folder), as_of, years_back, by_month), as_of, years_back)


def discounted_month_lines(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_AS_OF, years_back: int = YEARS_BACK, by_month: str | None = None
) -> DataFrame:
    return revenue_ops.discounted_lines(month_lines(spark, folder, as_of, years_back, by_month))


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_ops.line_totals(Tables(spark, folder).order_lines)


def line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.line_amounts(Tables(spark, folder).order_lines)


def line_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return line_ops.line_customers(t.order_lines, t.order_headers, t.customers)


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return line_ops.orphan_lines(t.order_lines, t.order_headers, t.customers)


def monthly_revenue_sql(as_of: datetime, years_back: int, source: str) -> str:
    """One month's snapshot as one SELECT with scalar subqueries."""
    snap = shift_years(as_of, -years_back)
    start, nxt = month_bounds(snap)
    return f"""
WITH m AS (
  SELECT * FROM order_lines
  WHERE modified_at >= TIMESTAMP '{start}' AND modified_at < TIMESTAMP '{nxt}'
),
j AS (
  SELECT m.*, h.customer_id FROM m
  JOIN order_headers h ON m.order_id = h.order_id
  JOIN customers c ON c.customer_id = h.customer_id
)
SELECT
  TIMESTAMP '{snap}' AS snapshot_at,
  '{source}' AS source,
  CAST((SELECT CASE WHEN count(*) > 0 THEN {start.year} END FROM m) AS INTEGER) AS year,
  CAST((SELECT CASE WHEN count(*) > 0 THEN {start.month} END FROM m) AS INTEGER) AS month,
  CAST(sum(unit_price * quantity) AS DECIMAL(38,4)) AS gross_amount,
  CAST(sum(round(unit_price * quantity * discount, 4)) AS DECIMAL(38,4)) AS discount_amount,
  CAST(round(sum(line_total), 4) AS DECIMAL(38,4)) AS net_amount,
  CAST(count(*) AS BIGINT) AS line_count,
  CAST((SELECT count(*) FROM m WHERE discount <> 0) AS BIGINT) AS discounted_line_count,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM j
"""


def revenue_history_sql(as_of: datetime, source: str, lines_relation: str = "order_lines") -> str:
    """Every month's snapshot measures; ``lines_relation`` names the line rows to use."""
    return f"""
WITH l AS (
  SELECT *, year(modified_at) AS y, month(modified_at) AS mo FROM {lines_relation}
),
j AS (
  SELECT l.*, h.customer_id AS cust FROM l
  JOIN order_headers h ON l.order_id = h.order_id
  JOIN customers c ON c.customer_id = h.customer_id
),
a AS (SELECT y, mo, count(*) FILTER (WHERE discount <> 0) AS dl FROM l GROUP BY y, mo),
b AS (
  SELECT y, mo,
    sum(unit_price * quantity) AS g,
    sum(round(unit_price * quantity * discount, 4)) AS d,
    round(sum(line_total), 4) AS n,
    count(*) AS lc,
    count(DISTINCT cust) AS cc
  FROM j GROUP BY y, mo
)
SELECT
  TIMESTAMP '{as_of}' AS snapshot_at,
  '{source}' AS source,
  CAST(a.y AS INTEGER) AS year,
  CAST(a.mo AS INTEGER) AS month,
  CAST(b.g AS DECIMAL(38,4)) AS gross_amount,
  CAST(b.d AS DECIMAL(38,4)) AS discount_amount,
  CAST(b.n AS DECIMAL(38,4)) AS net_amount,
  CAST(coalesce(b.lc, 0) AS BIGINT) AS line_count,
  CAST(a.dl AS BIGINT) AS discounted_line_count,
  CAST(coalesce(b.cc, 0) AS BIGINT) AS customer_count
FROM a LEFT JOIN b ON a.y = b.y AND a.mo = b.mo
"""


CURRENT_LINES_SQL = """
SELECT * FROM order_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC) = 1
"""

MONTHLY_REVENUE_SQL = monthly_revenue_sql(REPORT_AS_OF, YEARS_BACK, SOURCE)

REVENUE_HISTORY_SQL = revenue_history_sql(HISTORY_AS_OF, SOURCE)

REVENUE_HISTORY_CURRENT_SQL = revenue_history_sql(HISTORY_AS_OF, SOURCE, f"({CURRENT_LINES_SQL})")

_REPORT_START, _REPORT_END = month_bounds(shift_years(REPORT_AS_OF, -YEARS_BACK))

MONTH_LINES_SQL = f"""
SELECT * FROM order_lines
WHERE modified_at >= TIMESTAMP '{_REPORT_START}' AND modified_at < TIMESTAMP '{_REPORT_END}'
"""

DISCOUNTED_MONTH_LINES_SQL = f"SELECT * FROM ({MONTH_LINES_SQL}) WHERE discount <> 0"

LINE_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS line_count,
  CAST(count(*) FILTER (WHERE discount <> 0) AS BIGINT) AS discounted_line_count,
  CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
  CAST(sum(unit_price * quantity) AS DECIMAL(38,4)) AS gross_amount,
  CAST(sum(round(unit_price * quantity * discount, 4)) AS DECIMAL(38,4)) AS discount_amount,
  CAST(round(sum(line_total), 4) AS DECIMAL(38,4)) AS net_amount
FROM order_lines
"""

LINE_AMOUNTS_SQL = """
SELECT line_id, order_id, modified_at,
  CAST(unit_price * quantity AS DECIMAL(38,4)) AS gross_amount,
  CAST(round(unit_price * quantity * discount, 4) AS DECIMAL(38,4)) AS discount_amount,
  CAST(unit_price * quantity - round(unit_price * quantity * discount, 4) AS DECIMAL(38,4)) AS net_amount
FROM order_lines
"""

LINE_CUSTOMERS_SQL = """
SELECT l.line_id, l.order_id, h.customer_id, l.modified_at, l.line_total
FROM order_lines l
JOIN order_headers h ON l.order_id = h.order_id
JOIN customers c ON c.customer_id = h.customer_id
"""

ORPHAN_LINES_SQL = """
SELECT l.line_id, l.order_id, l.modified_at,
  CASE WHEN h.order_id IS NULL THEN 'no_order' ELSE 'no_customer' END AS reason
FROM order_lines l
LEFT JOIN order_headers h ON l.order_id = h.order_id
LEFT JOIN customers c ON c.customer_id = h.customer_id
WHERE c.customer_id IS NULL
"""
