"""Sales analytics queries by order date, with SQL stating each result."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import companies as company_ops
from tallyframe.operators import sales as sales_ops
from tallyframe.operators import teams as team_ops
from tallyframe.operators.baskets import order_baskets
from tallyframe.operators.baskets import products_bought_together as baskets_bought_together
from tallyframe.plans.defaults import RESTATEMENT_CUTOFF, RFM_AS_OF
from tallyframe.sources.storage import run_folder, write_once
from tallyframe.sources.tables import Tables


def revenue_by_customer_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.revenue_by_customer_month(t.order_lines, t.order_headers)


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.revenue_by_country_month(t.order_lines, t.order_headers, t.customers)


def revenue_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.revenue_by_region_month(
        t.order_lines, t.order_headers, t.employee_territories, t.territories, t.regions
    )


def revenue_by_shipper_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.revenue_by_shipper_month(t.order_lines, t.order_headers)


def revenue_by_employee_year(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.revenue_by_employee_year(t.order_lines, t.order_headers)


def revenue_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.revenue_by_product_month(t.order_lines, t.order_headers, t.products)


def top_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.top_customers_by_year(t.order_lines, t.order_headers)


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.top_products_by_month(t.order_lines, t.order_headers)


def revenue_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.revenue_month_over_month(t.order_lines, t.order_headers)


def revenue_restatements(spark: SparkSession, folder: str, cutoff: datetime = RESTATEMENT_CUTOFF) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.revenue_restatements(t.order_lines, t.order_headers, cutoff)


def revenue_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.revenue_year_to_date(t.order_lines, t.order_headers)


def employee_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.employee_sales_rank(t.order_lines, t.order_headers)


def customer_rfm(spark: SparkSession, folder: str, as_of: date = RFM_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sales_ops.customer_rfm(t.order_lines, t.order_headers, as_of)


def customer_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.customer_activity_span(Tables(spark, folder).order_headers)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.customer_cohort_retention(Tables(spark, folder).order_headers)


def products_bought_together(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Pairs of products that share an order, with how much more often than chance."""
    path = f"{output or run_folder(spark, 'products_bought_together')}/baskets"
    write_once(order_baskets(Tables(spark, folder).order_lines), path)
    return baskets_bought_together(spark.read.parquet(path))


def manager_team_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Net sales per year of every manager's whole team."""
    t = Tables(spark, folder)
    team = team_ops.team_members(t.employees, output or run_folder(spark, "manager_team_sales"))
    return team_ops.manager_team_sales(t.order_lines, t.order_headers, team)


def customer_master(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One master record per company; the id map and the orders and loans with master ids are written to ``output``."""
    t, out = Tables(spark, folder), output or run_folder(spark, "customer_master")
    company_ops.master_ids(t.customers).write.mode("overwrite").parquet(f"{out}/master_ids")
    masters = spark.read.parquet(f"{out}/master_ids")
    company_ops.with_master_ids(t.order_headers, masters).write.mode("overwrite").parquet(f"{out}/order_headers")
    company_ops.with_master_ids(t.loans, masters).write.mode("overwrite").parquet(f"{out}/loans")
    return company_ops.customer_master(t.customers, t.order_headers, t.loans, masters)


def customer_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each company's contact, city and country over time; the versions and the orders tied to them are written to ``output``."""
    t, out = Tables(spark, folder), output or run_folder(spark, "customer_history")
    company_ops.master_ids(t.customers).write.mode("overwrite").parquet(f"{out}/master_ids")
    masters = spark.read.parquet(f"{out}/master_ids")
    company_ops.company_versions(t.customers, masters).write.mode("overwrite").parquet(f"{out}/versions")
    versions = spark.read.parquet(f"{out}/versions")
    company_ops.with_versions(t.order_headers, masters, versions).write.mode("overwrite").parquet(f"{out}/order_headers")
    return company_ops.customer_history(versions, spark.read.parquet(f"{out}/order_headers"))


def order_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by year, country, category and shipper with all subtotals."""
    t = Tables(spark, folder)
    return sales_ops.order_cube(t.order_lines, t.order_headers, t.customers, t.products)


# Sales rows: latest version of each line joined to a dated header, with exact net.
SALES_ROWS_CTE = """
WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC) = 1
),
s AS (
  SELECT cur.line_id, cur.order_id, cur.product_id, cur.quantity,
    h.customer_id, h.employee_id, h.shipper_id, h.order_date, h.freight,
    year(h.order_date) AS y, month(h.order_date) AS mo,
    cur.unit_price * cur.quantity * (1 - coalesce(cur.discount, 0)) AS net
  FROM cur JOIN order_headers h ON cur.order_id = h.order_id
  WHERE h.order_date IS NOT NULL
)
"""

NET_SQL = "CAST(round(sum(net), 2) AS DECIMAL(38,2))"

REVENUE_BY_CUSTOMER_MONTH_SQL = SALES_ROWS_CTE + f"""
SELECT customer_id, CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
  {NET_SQL} AS net_amount
FROM s GROUP BY customer_id, y, mo
"""

REVENUE_BY_COUNTRY_MONTH_SQL = SALES_ROWS_CTE + f"""
SELECT lower(regexp_replace(c.country, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS country_key,
  CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT s.order_id) AS BIGINT) AS order_count,
  CAST(count(DISTINCT s.customer_id) AS BIGINT) AS customer_count,
  {NET_SQL} AS net_amount
FROM s LEFT JOIN customers c ON c.customer_id = s.customer_id
GROUP BY 1, 2, 3
"""

EMPLOYEE_REGIONS_CTE = """
er AS (
  SELECT DISTINCT et.employee_id, r.region_description AS region
  FROM employee_territories et
  JOIN territories t ON et.territory_id = t.territory_id
  JOIN regions r ON r.region_id = t.region_id
)
"""

REVENUE_BY_REGION_MONTH_SQL = SALES_ROWS_CTE + "," + EMPLOYEE_REGIONS_CTE + f""",
tr AS (
  SELECT DISTINCT employee_id, regexp_replace(region, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS region
  FROM er
)
SELECT tr.region, CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT s.order_id) AS BIGINT) AS order_count,
  {NET_SQL} AS net_amount
FROM s LEFT JOIN tr ON tr.employee_id = s.employee_id
GROUP BY 1, 2, 3
"""

REVENUE_BY_SHIPPER_MONTH_SQL = SALES_ROWS_CTE + f""",
o AS (
  SELECT shipper_id, y, mo, order_id, any_value(freight) AS freight, count(*) AS lc, sum(net) AS net
  FROM s GROUP BY shipper_id, y, mo, order_id
)
SELECT shipper_id, CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month,
  CAST(sum(lc) AS BIGINT) AS line_count, CAST(count(*) AS BIGINT) AS order_count,
  {NET_SQL} AS net_amount, CAST(sum(freight) AS DECIMAL(38,4)) AS freight
FROM o GROUP BY shipper_id, y, mo
"""

REVENUE_BY_EMPLOYEE_YEAR_SQL = SALES_ROWS_CTE + f"""
SELECT employee_id, CAST(y AS INTEGER) AS year,
  CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
  {NET_SQL} AS net_amount
FROM s GROUP BY employee_id, y
"""

REVENUE_BY_PRODUCT_MONTH_SQL = SALES_ROWS_CTE + f"""
SELECT s.product_id, p.category, CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS line_count,
  {NET_SQL} AS net_amount
FROM s LEFT JOIN products p ON p.product_id = s.product_id
GROUP BY s.product_id, p.category, y, mo
"""

TOP_CUSTOMERS_BY_YEAR_SQL = SALES_ROWS_CTE + f""",
pc AS (
  SELECT y, customer_id, {NET_SQL} AS net_amount FROM s
  WHERE customer_id IS NOT NULL GROUP BY y, customer_id HAVING sum(net) IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY y ORDER BY net_amount DESC, customer_id) AS rk,
    sum(net_amount) OVER (PARTITION BY y) AS tot
  FROM pc
)
SELECT CAST(y AS INTEGER) AS year, CAST(rk AS INTEGER) AS rank, customer_id, net_amount,
  CAST(net_amount AS DOUBLE) / CAST(tot AS DOUBLE) AS share
FROM r WHERE rk <= 10
"""

TOP_PRODUCTS_BY_MONTH_SQL = SALES_ROWS_CTE + """,
pp AS (SELECT y, mo, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM s GROUP BY y, mo, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY y, mo ORDER BY units DESC, product_id) AS rk FROM pp)
SELECT CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, CAST(rk AS INTEGER) AS rank, product_id, units
FROM r WHERE rk <= 5
"""

MONTHLY_NET_CTE = SALES_ROWS_CTE + f""",
mn AS (SELECT y, mo, {NET_SQL} AS net_amount FROM s GROUP BY y, mo)
"""

REVENUE_MONTH_OVER_MONTH_SQL = MONTHLY_NET_CTE + """
SELECT CAST(a.y AS INTEGER) AS year, CAST(a.mo AS INTEGER) AS month, a.net_amount,
  b.net_amount AS prev_net_amount,
  CAST(a.net_amount - b.net_amount AS DECIMAL(38,2)) AS change,
  CASE WHEN b.net_amount IS NOT NULL AND b.net_amount <> 0
    THEN CAST(CAST(a.net_amount - b.net_amount AS DECIMAL(38,2)) AS DOUBLE) / CAST(b.net_amount AS DOUBLE) END AS pct_change
FROM mn a LEFT JOIN mn b ON b.y * 12 + b.mo = a.y * 12 + a.mo - 1
"""

def _monthly_net_sql(lines_relation: str) -> str:
    return f"""
SELECT year(h.order_date) AS y, month(h.order_date) AS mo,
  CAST(round(sum(c.unit_price * c.quantity * (1 - coalesce(c.discount, 0))), 2) AS DECIMAL(38,2)) AS net
FROM (
  SELECT * FROM {lines_relation}
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC) = 1
) c JOIN order_headers h ON c.order_id = h.order_id
WHERE h.order_date IS NOT NULL
GROUP BY 1, 2
"""


REVENUE_RESTATEMENTS_SQL = f"""
WITH cur AS ({_monthly_net_sql("order_lines")}),
rep AS ({_monthly_net_sql(f"(SELECT * FROM order_lines WHERE modified_at < TIMESTAMP '{RESTATEMENT_CUTOFF}')")}),
late AS (
  SELECT year(h.order_date) AS y, month(h.order_date) AS mo, count(*) AS n
  FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id
  WHERE l.modified_at >= TIMESTAMP '{RESTATEMENT_CUTOFF}' AND h.order_date IS NOT NULL
  GROUP BY 1, 2
),
m AS (
  SELECT coalesce(cur.y, rep.y) AS y, coalesce(cur.mo, rep.mo) AS mo, rep.net AS reported_net, cur.net AS current_net
  FROM cur FULL JOIN rep ON cur.y = rep.y AND cur.mo = rep.mo
)
SELECT CAST(m.y AS INTEGER) AS year, CAST(m.mo AS INTEGER) AS month, reported_net, current_net,
  CAST(coalesce(current_net, 0) - coalesce(reported_net, 0) AS DECIMAL(38,2)) AS change,
  CAST(coalesce(late.n, 0) AS BIGINT) AS late_rows
FROM m LEFT JOIN late ON late.y = m.y AND late.mo = m.mo
WHERE coalesce(current_net, 0) - coalesce(reported_net, 0) <> 0 OR coalesce(late.n, 0) > 0
  OR reported_net IS NULL OR current_net IS NULL
"""

REVENUE_YEAR_TO_DATE_SQL = MONTHLY_NET_CTE + """
SELECT CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, net_amount,
  CAST(sum(net_amount) OVER (PARTITION BY y ORDER BY mo ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_net_amount
FROM mn
"""

EMPLOYEE_SALES_RANK_SQL = SALES_ROWS_CTE + f""",
pe AS (
  SELECT y, employee_id, {NET_SQL} AS net_amount FROM s
  WHERE employee_id IS NOT NULL GROUP BY y, employee_id HAVING sum(net) IS NOT NULL
)
SELECT CAST(y AS INTEGER) AS year, employee_id, net_amount,
  CAST(rank() OVER (PARTITION BY y ORDER BY net_amount DESC) AS INTEGER) AS rank,
  CAST(count(*) OVER (PARTITION BY y) AS BIGINT) AS employee_count
FROM pe
"""

CUSTOMER_RFM_SQL = SALES_ROWS_CTE + f"""
SELECT customer_id,
  CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '{RFM_AS_OF}') AS INTEGER) AS recency_days,
  CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
  {NET_SQL} AS monetary
FROM s WHERE customer_id IS NOT NULL AND order_date < TIMESTAMP '{RFM_AS_OF} 00:00:00'
GROUP BY customer_id
"""

CUSTOMER_ACTIVITY_SPAN_SQL = """
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
  CAST(count(*) AS BIGINT) AS order_count,
  CAST(count(DISTINCT year(order_date) * 12 + month(order_date)) AS BIGINT) AS active_months,
  CASE WHEN count(*) > 1 THEN
    CAST(floor((epoch_us(max(order_date)) - epoch_us(min(order_date))) / 86400000000) AS DOUBLE)
    / CAST(count(*) - 1 AS DOUBLE) END AS avg_gap_days
FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS mi
  FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
c AS (SELECT customer_id, min(mi) AS cohort FROM a GROUP BY customer_id),
sz AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort)
SELECT CAST(c.cohort // 12 AS INTEGER) AS cohort_year, CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(a.mi - c.cohort AS INTEGER) AS months_since, CAST(sz.n AS BIGINT) AS cohort_size,
  CAST(count(*) AS BIGINT) AS active, CAST(count(*) AS DOUBLE) / CAST(sz.n AS DOUBLE) AS retention
FROM a JOIN c ON a.customer_id = c.customer_id JOIN sz ON sz.cohort = c.cohort
GROUP BY c.cohort, a.mi - c.cohort, sz.n
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH cur AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC) = 1),
b AS (SELECT DISTINCT order_id, product_id FROM cur),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(a.orders AS DOUBLE) * c.orders) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
"""

MANAGER_TEAM_SALES_SQL = SALES_ROWS_CTE.replace("WITH", "WITH RECURSIVE", 1) + """,
e AS (SELECT DISTINCT employee_id, reports_to FROM employees),
m AS (SELECT DISTINCT reports_to AS manager_id FROM e WHERE reports_to <> employee_id AND reports_to IN (SELECT employee_id FROM e)),
team(manager_id, employee_id) AS (
  SELECT manager_id, manager_id FROM m
  UNION
  SELECT team.manager_id, e.employee_id FROM team JOIN e ON e.reports_to = team.employee_id
),
size AS (SELECT manager_id, count(*) AS team_size FROM team GROUP BY manager_id)
SELECT team.manager_id, CAST(s.y AS INTEGER) AS year, size.team_size, CAST(count(DISTINCT s.order_id) AS BIGINT) AS order_count,
  CAST(round(sum(s.net) FILTER (WHERE s.employee_id = team.manager_id), 2) AS DECIMAL(38,2)) AS own_net_amount,
  CAST(round(sum(s.net), 2) AS DECIMAL(38,2)) AS team_net_amount
FROM team JOIN s ON s.employee_id = team.employee_id JOIN size ON size.manager_id = team.manager_id GROUP BY ALL
"""

ORDER_CUBE_SQL = SALES_ROWS_CTE + """,
d AS (
  SELECT s.*, p.category, lower(regexp_replace(c.country, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS country_key
  FROM s LEFT JOIN products p ON p.product_id = s.product_id LEFT JOIN customers c ON c.customer_id = s.customer_id
)
SELECT concat_ws(',', CASE WHEN grouping(y) = 0 THEN 'year' END, CASE WHEN grouping(country_key) = 0 THEN 'country' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(shipper_id) = 0 THEN 'shipper' END) AS split_by,
  CAST(y AS INTEGER) AS year, country_key, category, shipper_id, CAST(count(*) AS BIGINT) AS line_count,
  CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
  CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS net_amount
FROM d GROUP BY CUBE (y, country_key, category, shipper_id)
"""
