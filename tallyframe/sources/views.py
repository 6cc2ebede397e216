"""The order star schema as catalog views over the source tables' files.

A view stores only its definition. Every query through it lists the source
folders anew, so rows added to a source show at once and nothing has to be run
or refreshed. Month and day names are part of the date view's definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyframe.sources.tables import table_path

SPANISH_MONTHS = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)
SPANISH_DAYS = ("lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo")

#: One SELECT per view; names in braces stand for the source tables and the lists of names.
VIEWS = {
    "dim_shipper": "SELECT shipper_id, company_name AS shipper_name FROM {shippers}",
    "dim_customer": "SELECT customer_id, company_name, contact_name, city, country FROM {customers}",
    "dim_employee": """
SELECT e.employee_id, e.first_name, e.last_name, e.birth_date, e.city, e.country, r.region
FROM {employees} e JOIN (
  SELECT DISTINCT b.employee_id, g.region_description AS region
  FROM {employee_territories} b JOIN {territories} t ON t.territory_id = b.territory_id JOIN {regions} g ON g.region_id = t.region_id
) r ON r.employee_id = e.employee_id""",
    "dim_date": """
SELECT date_id, year(date_id) AS year, month(date_id) AS month, quarter(date_id) AS quarter,
  element_at({months}, month(date_id)) AS month_name, element_at({days}, weekday(date_id) + 1) AS day_name
FROM (SELECT DISTINCT order_date AS date_id FROM {order_headers})""",
    # Lines are summed per order first, so an order with very many lines joins as one row.
    "fact_orders": """
SELECT customer_id, employee_id, shipper_id, date_id, order_count, line_count,
  CAST(round(gross, 2) AS DECIMAL(38,2)) AS gross_amount, CAST(round(discount, 2) AS DECIMAL(38,2)) AS discount_amount,
  CAST(round(subtotal, 2) AS DECIMAL(38,2)) AS subtotal, freight,
  CAST(CAST(round(subtotal, 2) AS DECIMAL(38,2)) + freight AS DECIMAL(38,4)) AS total
FROM (
  SELECT h.customer_id, h.employee_id, h.shipper_id, h.order_date AS date_id, h.freight,
    count(*) AS order_count, sum(l.lines) AS line_count, sum(l.gross) AS gross, sum(l.discount) AS discount, sum(l.subtotal) AS subtotal
  FROM {order_headers} h JOIN (
    SELECT order_id, count(*) AS lines, sum(unit_price * quantity) AS gross, sum(unit_price * quantity * discount) AS discount,
      sum(unit_price * quantity * (CAST(1 AS DECIMAL(1,0)) - discount)) AS subtotal
    FROM {order_lines} GROUP BY order_id
  ) l ON l.order_id = h.order_id
  GROUP BY h.customer_id, h.employee_id, h.shipper_id, h.order_date, h.freight
)""",
}
SOURCES = ("shippers", "customers", "employees", "employee_territories", "territories", "regions", "order_headers", "order_lines")


def _names(values: Sequence[str], count: int) -> str:
    if len(values) != count:
        raise ValueError(f"expected {count} names, got {len(values)}")
    escaped = (v.replace("\\", "\\\\").replace("'", "\\'") for v in values)
    return "array(" + ", ".join(f"'{v}'" for v in escaped) + ")"


def define_star_views(
    spark: SparkSession, folder: str, database: str, location: str,
    months: Sequence[str] = SPANISH_MONTHS, days: Sequence[str] = SPANISH_DAYS,
) -> dict[str, str]:
    """Create the database if it is missing and (re)define its five views; returns their qualified names.

    ``months`` starts with January, ``days`` with Monday.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    parts = {name: "parquet.`" + table_path(folder, name).replace("`", "``") + "`" for name in SOURCES}
    parts |= {"months": _names(months, 12), "days": _names(days, 7)}
    names = {view: f"`{database}`.`{view}`" for view in VIEWS}
    for view, select in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {names[view]} AS {select.format(**parts)}")
    return names
