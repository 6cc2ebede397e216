"""Order line queries: versions, data-quality checks, ingestion and upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.calendar import ts_literal
from tallyframe.operators import lines as line_ops
from tallyframe.plans.defaults import LATE_MIN_DAYS, UPSERT_CUTOFF
from tallyframe.plans.revenue import CURRENT_LINES_SQL
from tallyframe.sources.months import read_by_month, store_by_month, stored_months
from tallyframe.sources.storage import VersionedTable, input_mark, run_folder, write_once
from tallyframe.sources.tables import ORDER_LINES, Tables, read_checked


def order_lines_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The order line table as stored, read with its declared schema."""
    return Tables(spark, folder).order_lines


def distinct_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.distinct_lines(Tables(spark, folder).order_lines)


def current_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.current_lines(Tables(spark, folder).order_lines)


def order_line_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.line_key_violations(Tables(spark, folder).order_lines)


def order_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.quarantined_lines(Tables(spark, folder).order_lines)


def line_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.line_total_mismatches(Tables(spark, folder).order_lines)


def late_line_changes(spark: SparkSession, folder: str, min_days: int = LATE_MIN_DAYS) -> DataFrame:
    t = Tables(spark, folder)
    return line_ops.late_line_changes(t.order_lines, t.order_headers, min_days)


def line_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.line_change_history(Tables(spark, folder).order_lines)


def discount_usage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.discount_usage_by_month(Tables(spark, folder).order_lines)


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return line_ops.orders_without_lines(t.order_headers, t.order_lines)


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return line_ops.order_size_distribution(t.order_lines, t.order_headers)


def ingest_order_lines(feed: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the distinct valid rows and the rejected rows; return the clean table.

    Both outputs are deterministic functions of the feed. Each goes to a folder
    named for the feed's files and is written there at most once (``_SUCCESS``
    marks a finished write): a rerun or a resumed load leaves them unchanged and
    never duplicates rows, and another feed is loaded into folders of its own.
    """
    spark, mark = feed.sparkSession, input_mark(feed)
    clean_path, quarantine_path = f"{clean_path}/{mark}", f"{quarantine_path}/{mark}"
    write_once(line_ops.clean_lines(feed), clean_path)
    write_once(line_ops.quarantined_lines(feed), quarantine_path)
    return spark.read.schema(ORDER_LINES).parquet(clean_path)


def order_lines_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the line feed with its declared schema (failing on a mismatch) into a clean table."""
    out = output or run_folder(spark, "order_lines_ingest")
    feed = read_checked(spark, folder, "order_lines")
    return ingest_order_lines(feed, f"{out}/clean", f"{out}/quarantine")


def upsert_current_lines(target: VersionedTable, batch: DataFrame) -> DataFrame:
    """Merge a batch of line rows into a current-lines table by line id, newest winning.

    The new version is the latest row per line id over the stored rows and
    the batch together, written as a new table version; merging the same batch
    again gives the same rows.
    """
    merged = line_ops.current_lines(target.read().unionByName(batch.select(*line_ops.LINE_COLUMNS)))
    target.commit(merged)
    return target.read()


def order_lines_upsert(
    spark: SparkSession, folder: str, cutoff: datetime = UPSERT_CUTOFF, output: str | None = None
) -> DataFrame:
    """Build a current-lines table from rows before ``cutoff``, then merge the rest in."""
    lines = Tables(spark, folder).order_lines
    target = VersionedTable(spark, output or run_folder(spark, "order_lines_upsert"), ORDER_LINES)
    before = F.col("modified_at") < ts_literal(cutoff)
    if not target.exists():
        target.commit(line_ops.current_lines(lines.where(before)))
    return upsert_current_lines(target, lines.where(~before))


def order_lines_by_month(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store the line feed by month of modification and list what each month holds, read from the stored table."""
    out = output or run_folder(spark, "order_lines_by_month")
    store_by_month(Tables(spark, folder).order_lines, out)
    return stored_months(read_by_month(spark, out))


ORDER_LINES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', modified_at) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT line_id) AS BIGINT) AS line_count, CAST(sum(line_total) AS DECIMAL(38,6)) AS line_total_sum,
  min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM order_lines GROUP BY ALL
"""

ORDER_LINES_SCAN_SQL = "SELECT * FROM order_lines"

DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

CURRENT_ORDER_LINES_SQL = CURRENT_LINES_SQL

ORDER_LINE_KEY_VIOLATIONS_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL)
SELECT line_id,
  CAST(sum(copies) AS BIGINT) AS row_count,
  CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(count(DISTINCT modified_at) AS BIGINT) AS version_count
FROM r GROUP BY line_id
HAVING sum(copies) >= 2 OR line_id IS NULL
"""

VALID_LINE_SQL = (
    "unit_price IS NOT NULL AND quantity > 0 AND (discount IS NULL OR (discount >= 0 AND discount <= 1))"
)

ORDER_LINES_INGEST_SQL = f"SELECT DISTINCT * FROM order_lines WHERE {VALID_LINE_SQL}"

ORDER_LINES_QUARANTINE_SQL = """
SELECT line_id, order_id, unit_price, quantity, discount, modified_at,
  CASE WHEN unit_price IS NULL THEN 'null_price'
       WHEN quantity <= 0 THEN 'bad_quantity'
       ELSE 'bad_discount' END AS reason
FROM (SELECT DISTINCT * FROM order_lines)
WHERE unit_price IS NULL OR quantity <= 0 OR discount < 0 OR discount > 1
"""

ORDER_LINES_UPSERT_SQL = CURRENT_LINES_SQL

LINE_TOTAL_MISMATCHES_SQL = """
WITH e AS (
  SELECT *, CAST(round(unit_price * quantity * (1 - coalesce(discount, 0)), 6) AS DECIMAL(38,6)) AS expected_total
  FROM (SELECT DISTINCT * FROM order_lines) WHERE unit_price IS NOT NULL
)
SELECT line_id, modified_at, line_total, expected_total,
  CAST(line_total - expected_total AS DECIMAL(38,6)) AS difference
FROM e WHERE line_total IS NULL OR line_total <> expected_total
"""

LATE_LINE_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines),
j AS (
  SELECT d.line_id, d.order_id, h.order_date, d.modified_at,
    CAST(floor((epoch_us(d.modified_at) - epoch_us(h.order_date)) / 86400000000) AS INTEGER) AS days_late,
    CAST((year(d.modified_at) * 12 + month(d.modified_at)) - (year(h.order_date) * 12 + month(h.order_date)) AS INTEGER) AS months_apart
  FROM d JOIN order_headers h ON d.order_id = h.order_id
  WHERE h.order_date IS NOT NULL
)
SELECT * FROM j WHERE days_late >= {LATE_MIN_DAYS}
"""

LINE_CHANGE_HISTORY_SQL = """
WITH v AS (
  SELECT line_id, min(modified_at) AS first_at, max(modified_at) AS last_at,
    count(DISTINCT modified_at) AS version_count
  FROM order_lines GROUP BY line_id HAVING count(DISTINCT modified_at) >= 2
),
f AS (SELECT DISTINCT line_id, modified_at, quantity, discount, line_total FROM order_lines)
SELECT v.line_id, v.first_at, v.last_at, CAST(v.version_count AS BIGINT) AS version_count,
  a.quantity AS first_quantity, b.quantity AS last_quantity,
  a.discount AS first_discount, b.discount AS last_discount,
  a.line_total AS first_line_total, b.line_total AS last_line_total,
  CAST(b.line_total - a.line_total AS DECIMAL(38,6)) AS total_change
FROM v
JOIN f a ON a.line_id = v.line_id AND a.modified_at = v.first_at
JOIN f b ON b.line_id = v.line_id AND b.modified_at = v.last_at
"""

DISCOUNT_USAGE_BY_MONTH_SQL = """
SELECT CAST(year(modified_at) AS INTEGER) AS year, CAST(month(modified_at) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS line_count,
  CAST(count(*) FILTER (WHERE discount <> 0) AS BIGINT) AS discounted_lines,
  CAST(count(*) FILTER (WHERE discount IS NULL) AS BIGINT) AS missing_discount,
  CASE WHEN count(discount) > 0 THEN CAST(sum(discount) AS DOUBLE) / CAST(count(discount) AS DOUBLE) END AS avg_discount,
  CAST(count(*) FILTER (WHERE discount <> 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share_discounted
FROM order_lines GROUP BY 1, 2
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, customer_id, employee_id, order_date, freight FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id)
"""

ORDER_SIZE_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT order_id, count(DISTINCT line_id) AS n FROM order_lines
  WHERE order_id IN (SELECT order_id FROM order_headers) GROUP BY order_id
)
SELECT CAST(n AS BIGINT) AS lines_per_order, CAST(count(*) AS BIGINT) AS order_count FROM c GROUP BY n
"""
