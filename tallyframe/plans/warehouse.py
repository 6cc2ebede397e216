"""Order star-schema queries, the publishing job, and SQL stating each result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.calendar import ts_literal
from tallyframe.operators import warehouse as wh
from tallyframe.plans.defaults import FACT_CUTOFFS, VIEWS_DATABASE, WAREHOUSE_DATABASE
from tallyframe.plans.sales import EMPLOYEE_REGIONS_CTE
from tallyframe.sources.storage import VersionedTable, is_complete, run_folder, write_once
from tallyframe.sources.tables import Tables
from tallyframe.sources.views import SPANISH_DAYS, SPANISH_MONTHS, define_star_views
from tallyframe.sources.warehouse import publish_star_schema


ORDER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("shipper_id", T.LongType()),
        T.StructField("date_id", T.TimestampNTZType()),
        T.StructField("freight", T.DecimalType(19, 4)),
        T.StructField("line_count", T.LongType()),
        T.StructField("gross", T.DecimalType(38, 4)),
        T.StructField("discount", T.DecimalType(38, 8)),
        T.StructField("subtotal", T.DecimalType(38, 8)),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("shipper_id", T.LongType()),
        T.StructField("date_id", T.TimestampNTZType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("gross_amount", T.DecimalType(38, 2)),
        T.StructField("discount_amount", T.DecimalType(38, 2)),
        T.StructField("subtotal", T.DecimalType(38, 2)),
        T.StructField("freight", T.DecimalType(19, 4)),
        T.StructField("total", T.DecimalType(38, 4)),
    ]
)


def dim_shipper(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dim_shipper(Tables(spark, folder).shippers)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dim_customer(Tables(spark, folder).customers)


def employee_regions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.employee_regions(t.employee_territories, t.territories, t.regions)


def dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.dim_employee(t.employees, wh.employee_regions(t.employee_territories, t.territories, t.regions))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dim_date(Tables(spark, folder).order_headers)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.fact_orders(t.order_headers, t.order_lines)


def fact_orders_by_order(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.fact_orders_by_order(t.order_headers, t.order_lines)


def order_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.order_detail(t.order_headers, t.order_lines)


def fact_merge_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.fact_merge_gaps(wh.fact_orders(t.order_headers, t.order_lines))


def employee_region_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.employee_region_conflicts(wh.employee_regions(t.employee_territories, t.territories, t.regions))


def employees_without_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    regions_of = wh.employee_regions(t.employee_territories, t.territories, t.regions)
    return wh.employees_without_region(t.employees, t.employee_territories, regions_of, t.order_headers)


def star_schema(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four dimensions and the fact, as lazy frames."""
    t = Tables(spark, folder)
    regions_of = wh.employee_regions(t.employee_territories, t.territories, t.regions)
    return {
        "dim_shipper": wh.dim_shipper(t.shippers),
        "dim_customer": wh.dim_customer(t.customers),
        "dim_employee": wh.dim_employee(t.employees, regions_of),
        "dim_date": wh.dim_date(t.order_headers),
        "fact_orders": wh.fact_orders(t.order_headers, t.order_lines),
    }


def warehouse_star_report(spark: SparkSession, folder: str) -> DataFrame:
    s = star_schema(spark, folder)
    return wh.warehouse_star_report(
        s["fact_orders"], s["dim_customer"], s["dim_employee"], s["dim_shipper"], s["dim_date"]
    )


def order_warehouse(
    spark: SparkSession, folder: str, database: str = WAREHOUSE_DATABASE, location: str | None = None
) -> DataFrame:
    """Publish the star schema as five tables of ``database``; return the fact read back."""
    where = location or run_folder(spark, "order_warehouse")
    published = publish_star_schema(spark, star_schema(spark, folder), database, where)
    return spark.table(published["fact_orders"])


def order_warehouse_views(
    spark: SparkSession, folder: str, database: str = VIEWS_DATABASE, months: Sequence[str] = SPANISH_MONTHS,
    days: Sequence[str] = SPANISH_DAYS, location: str | None = None,
) -> DataFrame:
    """Define the star schema as five views that follow their sources; report sales per month and weekday through them."""
    views = define_star_views(spark, folder, database, location or run_folder(spark, "order_warehouse_views"), months, days)
    return wh.sales_by_month_and_weekday(spark.table(views["fact_orders"]), spark.table(views["dim_date"]))


CONSUMED_SCHEMA = "low timestamp_ntz, high timestamp_ntz"


def refresh_fact_incrementally(headers: DataFrame, lines: DataFrame, cutoffs: Sequence[datetime], root: str) -> DataFrame:
    """Fold the lines written since the last run into stored per-order sums, then merge changed fact groups.

    Every run takes the lines with modified_at in [low, high): low is where the
    run before it ended, high the next cutoff, and after the last cutoff just
    past the newest line. The bounds are written to ``consumed/bounds-k`` before
    anything else and the slice's per-order sums to ``consumed/run-k``; the sums
    after run k are version k of ``{root}/order_totals``. A stopped run is taken
    up with its own bounds and never adds a slice twice, cutoffs may differ from
    call to call, and lines that arrive after a finished run are read by the
    next one. Each run rewrites only the fact groups whose orders changed.
    """
    spark = lines.sparkSession
    state = VersionedTable(spark, f"{root}/order_totals", ORDER_TOTALS_SCHEMA)
    fact = VersionedTable(spark, f"{root}/fact_orders", FACT_SCHEMA)
    if len(fact.versions()) < len(state.versions()):
        # Stopped between the two commits of a run: bring the fact level with the sums.
        fact.commit(wh.fact_from_order_state(state.read()))
    newest = lines.agg(F.max("modified_at")).first()[0]
    end = newest + timedelta(microseconds=1) if newest is not None else datetime.min

    def bounds(run: int) -> tuple[datetime | None, datetime] | None:
        path = f"{root}/consumed/bounds-{run:05d}"
        return tuple(spark.read.schema(CONSUMED_SCHEMA).parquet(path).first()) if is_complete(spark, path) else None

    run = len(state.versions())
    low = bounds(run - 1)[1] if run else None
    while bounds(run) or low is None or low < end:
        ahead = [c for c in sorted(cutoffs) if (low is None or c > low) and c < end]
        slice_ = spark.createDataFrame([(low, ahead[0] if ahead else end)], CONSUMED_SCHEMA)
        write_once(slice_, f"{root}/consumed/bounds-{run:05d}")
        low, high = bounds(run)
        window = F.col("modified_at") < ts_literal(high)
        if low is not None:
            window = window & (F.col("modified_at") >= ts_literal(low))
        delta_path = f"{root}/consumed/run-{run:05d}"
        write_once(wh.order_totals(headers, lines.where(window)), delta_path)
        delta = spark.read.schema(ORDER_TOTALS_SCHEMA).parquet(delta_path)
        state.commit(wh.merge_order_totals(state.read(), delta))
        changed = delta.select(*wh.FACT_KEYS).distinct()
        totals = state.read()
        touched = totals.join(changed, _null_safe(totals, changed, wh.FACT_KEYS), "left_semi")
        stored = fact.read()
        kept = stored.join(changed, _null_safe(stored, changed, wh.FACT_KEYS), "left_anti")
        fact.commit(kept.unionByName(wh.fact_from_order_state(touched)))
        run, low = run + 1, high
    return fact.read()


def fact_orders_incremental(
    spark: SparkSession, folder: str, cutoffs: Sequence[datetime] = FACT_CUTOFFS, output: str | None = None
) -> DataFrame:
    t = Tables(spark, folder)
    root = output or run_folder(spark, "fact_orders_incremental")
    return refresh_fact_incrementally(t.order_headers, t.order_lines, cutoffs, root)


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = left[keys[0]].eqNullSafe(right[keys[0]])
    for k in keys[1:]:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def shipping_delay_by_shipper(spark: SparkSession, folder: str) -> DataFrame:
    return wh.shipping_delay_by_shipper(Tables(spark, folder).order_headers)


def freight_by_shipper_country(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.freight_by_shipper_country(t.order_headers, t.shippers)


def order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return wh.order_calendar(Tables(spark, folder).order_headers)


def order_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.order_reference_check(t.order_headers, t.customers, t.employees, t.shippers)


DIM_SHIPPER_SQL = "SELECT shipper_id, company_name AS shipper_name FROM shippers"

DIM_CUSTOMER_SQL = "SELECT customer_id, company_name, contact_name, city, country FROM customers"

EMPLOYEE_REGIONS_SQL = "WITH " + EMPLOYEE_REGIONS_CTE + "SELECT employee_id, region FROM er"

DIM_EMPLOYEE_SQL = "WITH " + EMPLOYEE_REGIONS_CTE + """
SELECT e.employee_id, e.first_name, e.last_name, e.birth_date, e.city, e.country, er.region
FROM employees e JOIN er ON er.employee_id = e.employee_id
"""

DIM_DATE_SQL = """
SELECT DISTINCT order_date AS date_id,
  CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  CAST(quarter(order_date) AS INTEGER) AS quarter,
  monthname(order_date) AS month_name, dayname(order_date) AS day_name
FROM order_headers
"""

FACT_MEASURES_SQL = """
  CAST(count(*) AS BIGINT) AS line_count,
  CAST(round(sum(l.unit_price * l.quantity), 2) AS DECIMAL(38,2)) AS gross_amount,
  CAST(round(sum(l.unit_price * l.quantity * l.discount), 2) AS DECIMAL(38,2)) AS discount_amount,
  CAST(round(sum(l.unit_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(38,2)) AS subtotal,
  h.freight,
  CAST(CAST(round(sum(l.unit_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(38,2)) + h.freight AS DECIMAL(38,4)) AS total
"""

FACT_ORDERS_SQL = f"""
SELECT h.customer_id, h.employee_id, h.shipper_id, h.order_date AS date_id,
  CAST(count(DISTINCT h.order_id) AS BIGINT) AS order_count,
{FACT_MEASURES_SQL}
FROM order_headers h JOIN order_lines l ON l.order_id = h.order_id
GROUP BY h.customer_id, h.employee_id, h.shipper_id, h.order_date, h.freight
"""

FACT_ORDERS_BY_ORDER_SQL = f"""
SELECT h.order_id, h.customer_id, h.employee_id, h.shipper_id, h.order_date AS date_id,
{FACT_MEASURES_SQL}
FROM order_headers h JOIN order_lines l ON l.order_id = h.order_id
GROUP BY h.order_id, h.customer_id, h.employee_id, h.shipper_id, h.order_date, h.freight
"""

ORDER_DETAIL_ROWS_SQL = """
SELECT h.order_id, h.customer_id, h.employee_id, h.shipper_id, h.order_date, h.freight,
  l.line_id, l.product_id, l.unit_price, l.quantity, l.discount, l.modified_at
FROM order_headers h JOIN order_lines l ON l.order_id = h.order_id
"""

FACT_MERGE_GAPS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL})
SELECT customer_id, employee_id, shipper_id, date_id, freight, order_count,
  CAST(freight * order_count AS DECIMAL(38,4)) AS freight_all_orders,
  CAST(freight * order_count - freight AS DECIMAL(38,4)) AS understated
FROM f WHERE order_count > 1
"""

EMPLOYEE_REGION_CONFLICTS_SQL = "WITH " + EMPLOYEE_REGIONS_CTE + """
SELECT employee_id, CAST(count(*) AS BIGINT) AS region_count, list_sort(list(region)) AS regions
FROM er GROUP BY employee_id HAVING count(*) >= 2
"""

EMPLOYEES_WITHOUT_REGION_SQL = "WITH " + EMPLOYEE_REGIONS_CTE + """
SELECT e.employee_id, e.first_name, e.last_name,
  CASE WHEN e.employee_id IN (SELECT employee_id FROM employee_territories) THEN 'no_region' ELSE 'no_territory' END AS reason,
  CAST((SELECT count(*) FROM order_headers h WHERE h.employee_id = e.employee_id) AS BIGINT) AS order_count
FROM employees e WHERE e.employee_id NOT IN (SELECT employee_id FROM er)
"""

WAREHOUSE_STAR_REPORT_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
{EMPLOYEE_REGIONS_CTE},
de AS (SELECT e.employee_id, er.region FROM employees e JOIN er ON er.employee_id = e.employee_id),
dd AS ({DIM_DATE_SQL})
SELECT dd.year, de.region, s.company_name AS shipper_name,
  CAST(sum(f.order_count) AS BIGINT) AS order_count, CAST(sum(f.line_count) AS BIGINT) AS line_count,
  CAST(sum(f.subtotal) AS DECIMAL(38,2)) AS subtotal, CAST(sum(f.total) AS DECIMAL(38,4)) AS total
FROM f
JOIN customers c ON c.customer_id = f.customer_id
JOIN de ON de.employee_id = f.employee_id
JOIN shippers s ON s.shipper_id = f.shipper_id
JOIN dd ON dd.date_id = f.date_id
GROUP BY dd.year, de.region, s.company_name
"""

ORDER_WAREHOUSE_SQL = FACT_ORDERS_SQL

FACT_ORDERS_INCREMENTAL_SQL = FACT_ORDERS_SQL

SHIPPING_DELAY_BY_SHIPPER_SQL = """
WITH d AS (
  SELECT *, CAST(floor((epoch_us(shipped_date) - epoch_us(order_date)) / 86400000000) AS INTEGER) AS delay
  FROM order_headers WHERE order_date IS NOT NULL
)
SELECT shipper_id, CAST(year(order_date) AS INTEGER) AS year,
  CAST(count(*) AS BIGINT) AS order_count,
  CAST(count(*) FILTER (WHERE shipped_date IS NULL) AS BIGINT) AS unshipped,
  CASE WHEN count(delay) > 0 THEN CAST(sum(delay) AS DOUBLE) / CAST(count(delay) AS DOUBLE) END AS avg_delay_days,
  CAST(max(delay) AS INTEGER) AS max_delay_days,
  CAST(count(*) FILTER (WHERE shipped_date > required_date) AS BIGINT) AS shipped_late,
  CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS shipped_before_order
FROM d GROUP BY shipper_id, year(order_date)
"""

FREIGHT_BY_SHIPPER_COUNTRY_SQL = """
SELECT h.shipper_id, h.ship_country, s.company_name AS shipper_name,
  CAST(count(*) AS BIGINT) AS order_count, CAST(sum(h.freight) AS DECIMAL(38,4)) AS freight_total,
  CAST(count(*) FILTER (WHERE h.freight IS NULL) AS BIGINT) AS freight_missing
FROM order_headers h LEFT JOIN shippers s ON s.shipper_id = h.shipper_id
GROUP BY h.shipper_id, h.ship_country, s.company_name
"""

ORDER_CALENDAR_SQL = """
WITH d AS (
  SELECT CAST(order_date AS DATE) AS dt, count(*) AS n FROM order_headers
  WHERE order_date IS NOT NULL GROUP BY 1
),
cal AS (
  SELECT CAST(unnest(generate_series(
    CAST((SELECT min(dt) FROM d) AS TIMESTAMP), CAST((SELECT max(dt) FROM d) AS TIMESTAMP), INTERVAL 1 DAY
  )) AS DATE) AS calendar_date
)
SELECT calendar_date, CAST(year(calendar_date) AS INTEGER) AS year, CAST(month(calendar_date) AS INTEGER) AS month,
  CAST(quarter(calendar_date) AS INTEGER) AS quarter, CAST(day(calendar_date) AS INTEGER) AS day_of_month,
  monthname(calendar_date) AS month_name, dayname(calendar_date) AS day_name,
  CAST(coalesce(d.n, 0) AS BIGINT) AS order_count
FROM cal LEFT JOIN d ON d.dt = cal.calendar_date
"""

ORDER_REFERENCE_CHECK_SQL = """
SELECT order_id, 'missing_customer' AS problem, CAST(NULL AS BIGINT) AS ref_id FROM order_headers WHERE customer_id IS NULL
UNION ALL
SELECT order_id, 'unknown_customer', customer_id FROM order_headers h
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = h.customer_id)
UNION ALL
SELECT order_id, 'missing_employee', NULL FROM order_headers WHERE employee_id IS NULL
UNION ALL
SELECT order_id, 'unknown_employee', employee_id FROM order_headers h
WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = h.employee_id)
UNION ALL
SELECT order_id, 'missing_shipper', NULL FROM order_headers WHERE shipper_id IS NULL
UNION ALL
SELECT order_id, 'unknown_shipper', shipper_id FROM order_headers h
WHERE shipper_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shippers s WHERE s.shipper_id = h.shipper_id)
"""

ORDER_WAREHOUSE_VIEWS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL})
SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
  {list(SPANISH_MONTHS)}[month(date_id)] AS month_name, {list(SPANISH_DAYS)}[isodow(date_id)] AS day_name,
  CAST(sum(order_count) AS BIGINT) AS order_count, CAST(sum(line_count) AS BIGINT) AS line_count,
  CAST(sum(subtotal) AS DECIMAL(38,2)) AS subtotal, CAST(sum(total) AS DECIMAL(38,4)) AS total
FROM f WHERE date_id IS NOT NULL GROUP BY ALL
"""
