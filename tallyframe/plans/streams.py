"""Streaming queries: consume a table as a stream until it is exhausted, then read the result.

Each query runs its stream with an ``availableNow`` trigger, so it processes
everything present (in as many micro-batches as the source options allow) and
stops; a scheduled or continuous deployment starts the same writer without
that trigger. Checkpoints and sinks go to a fresh folder under the shared
checkpoint folder unless the caller names one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.defaults import STATEMENT_SUBJECT
from tallyframe.plans.lines import DISTINCT_ORDER_LINES_SQL
from tallyframe.plans.loans import STATEMENT_OUTBOX_SQL
from tallyframe.plans.revenue import CURRENT_LINES_SQL, HISTORY_AS_OF, SOURCE, revenue_history_sql
from tallyframe.plans.warehouse import FACT_ORDERS_SQL
from tallyframe.sources.storage import run_folder
from tallyframe.sources.tables import SCHEMAS, Tables
from tallyframe.streaming import jobs
from tallyframe.streaming.jobs import OUTBOX_SCHEMA, StreamRun, read_stream


def _run(spark: SparkSession, job: str, output: str | None) -> StreamRun:
    return StreamRun(output or run_folder(spark, job))


def revenue_stream_monthly(
    spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly revenue measures kept up to date from the line stream; returns them once consumed."""
    t = Tables(spark, folder)
    run = _run(spark, "revenue_stream_monthly", output)
    lines = read_stream(spark, folder, "order_lines", max_files_per_trigger)
    _, sink = jobs.revenue_stream_monthly(lines, t.order_headers, t.customers, run)
    return sink.read()


def fact_orders_stream(
    spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The order fact kept up to date from the line stream joined to the headers."""
    t = Tables(spark, folder)
    run = _run(spark, "fact_orders_stream", output)
    lines = read_stream(spark, folder, "order_lines", max_files_per_trigger)
    _, sink = jobs.fact_orders_stream(lines, t.order_headers, run)
    return sink.read()


def order_lines_stream_dedup(
    spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The line stream with rows delivered before dropped; returns the sink's rows."""
    run = _run(spark, "order_lines_stream_dedup", output)
    jobs.dedup_lines_stream(read_stream(spark, folder, "order_lines", max_files_per_trigger), run)
    return spark.read.schema(SCHEMAS["order_lines"]).parquet(run.sink)


def current_lines_stream(
    spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A current-lines table merged from the line stream, newest version winning."""
    run = _run(spark, "current_lines_stream", output)
    _, target = jobs.current_lines_stream(read_stream(spark, folder, "order_lines", max_files_per_trigger), run)
    return target.read()


def revenue_daily_windows(
    spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily window totals of the line stream, late rows included."""
    run = _run(spark, "revenue_daily_windows", output)
    _, sink = jobs.revenue_daily_windows(read_stream(spark, folder, "order_lines", max_files_per_trigger), run)
    return sink.read()


def late_lines_watermark(
    spark: SparkSession,
    folder: str,
    lateness_hours: int = 48,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily totals with a lateness limit: final and open days, and rows set aside as late."""
    run = _run(spark, "late_lines_watermark", output)
    jobs.late_lines_watermark(read_stream(spark, folder, "order_lines", max_files_per_trigger), run, lateness_hours)
    return jobs.daily_totals_with_late_rows(spark, run)


def loan_statement_stream(
    spark: SparkSession,
    folder: str,
    subject: str = STATEMENT_SUBJECT,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Outbox messages appended as loan requests stream in, each loan once."""
    run = _run(spark, "loan_statement_stream", output)
    jobs.loan_statement_stream(read_stream(spark, folder, "loans", max_files_per_trigger), run, subject)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(run.sink)


REVENUE_STREAM_MONTHLY_SQL = f"""
SELECT year, month, gross_amount, discount_amount, net_amount, line_count, discounted_line_count, customer_count
FROM ({revenue_history_sql(HISTORY_AS_OF, SOURCE)})
"""

FACT_ORDERS_STREAM_SQL = FACT_ORDERS_SQL

ORDER_LINES_STREAM_DEDUP_SQL = DISTINCT_ORDER_LINES_SQL

CURRENT_LINES_STREAM_SQL = CURRENT_LINES_SQL

REVENUE_DAILY_WINDOWS_SQL = """
SELECT date_trunc('day', modified_at) AS window_start,
  date_trunc('day', modified_at) + INTERVAL 1 DAY AS window_end,
  CAST(count(*) AS BIGINT) AS line_count,
  CAST(sum(line_total) AS DECIMAL(38,6)) AS line_total_sum,
  CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders
FROM order_lines GROUP BY 1, 2
"""

LOAN_STATEMENT_STREAM_SQL = STATEMENT_OUTBOX_SQL
