"""Revenue ledger jobs: append, backfill, merge and clear, each reading the ledger back."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import revenue as revenue_ops
from tallyframe.plans.defaults import HISTORY_AS_OF, LEDGER_CLEAR_RUNS, LEDGER_RUNS, SOURCE
from tallyframe.plans.revenue import month_source, monthly_revenue_sql, revenue_history_sql
from tallyframe.sources.ledger import Ledger
from tallyframe.sources.storage import run_folder
from tallyframe.sources.tables import Tables


def _ledger(spark: SparkSession, location: str | None, job: str) -> Ledger:
    return Ledger(spark, location or run_folder(spark, job)).create()


def _snapshot(t: Tables, as_of: datetime, source: str, by_month: str | None) -> DataFrame:
    """A month's snapshot, from that month's files alone if the lines are stored by month."""
    return revenue_ops.monthly_revenue(month_source(t, as_of, 0, by_month), t.order_headers, t.customers, as_of, source, 0)


def revenue_ledger_append(
    spark: SparkSession,
    folder: str,
    runs: Sequence[datetime] = LEDGER_RUNS,
    source: str = SOURCE,
    location: str | None = None,
    by_month: str | None = None,
) -> DataFrame:
    """Append one snapshot per run time, in order, and read the ledger back."""
    t = Tables(spark, folder)
    ledger = _ledger(spark, location, "revenue_ledger_append")
    for as_of in runs:
        ledger.append(_snapshot(t, as_of, source, by_month))
    return ledger.read()


def revenue_ledger_backfill(
    spark: SparkSession,
    folder: str,
    as_of: datetime = HISTORY_AS_OF,
    source: str = SOURCE,
    location: str | None = None,
    months_per_commit: int = 0,
) -> DataFrame:
    """Fill the ledger with every month of history; resumable, never writing a month twice."""
    t = Tables(spark, folder)
    ledger = _ledger(spark, location, "revenue_ledger_backfill")
    history = revenue_ops.revenue_history(t.order_lines, t.order_headers, t.customers, as_of, source)
    ledger.backfill(history, months_per_commit)
    return ledger.read()


def revenue_ledger_merge(
    spark: SparkSession,
    folder: str,
    runs: Sequence[datetime] = LEDGER_RUNS,
    source: str = SOURCE,
    location: str | None = None,
    by_month: str | None = None,
) -> DataFrame:
    """Upsert one snapshot per run time by (source, month) and read the ledger back."""
    t = Tables(spark, folder)
    ledger = _ledger(spark, location, "revenue_ledger_merge")
    for as_of in runs:
        ledger.merge(_snapshot(t, as_of, source, by_month))
    return ledger.read()


def revenue_ledger_clear(
    spark: SparkSession,
    folder: str,
    runs: Sequence[datetime] = LEDGER_CLEAR_RUNS,
    source: str = SOURCE,
    location: str | None = None,
    by_month: str | None = None,
) -> DataFrame:
    """Append two snapshots, clear the ledger, append a third; read the ledger back."""
    first, second, third = runs
    t = Tables(spark, folder)
    ledger = _ledger(spark, location, "revenue_ledger_clear")
    ledger.append(_snapshot(t, first, source, by_month))
    ledger.append(_snapshot(t, second, source, by_month))
    ledger.clear()
    ledger.append(_snapshot(t, third, source, by_month))
    return ledger.read()


def ledger_month_drift(spark: SparkSession, folder: str, snapshots: Sequence[datetime] | None = None) -> DataFrame:
    """Months whose snapshot no longer matches, because lines were written after it was taken."""
    t = Tables(spark, folder)
    return revenue_ops.ledger_month_drift(t.order_lines, t.order_headers, t.customers, snapshots)


def _numbered(selects: list[tuple[int, str]]) -> str:
    return "\nUNION ALL\n".join(f"SELECT {i} AS id, * FROM ({sql})" for i, sql in selects)


def _final_columns(body: str) -> str:
    return f"""
SELECT CAST(id AS BIGINT) AS id, snapshot_at, source, year, month, gross_amount, discount_amount,
  net_amount, line_count, discounted_line_count, customer_count
FROM ({body})
"""


REVENUE_LEDGER_APPEND_SQL = _final_columns(
    _numbered([(i + 1, monthly_revenue_sql(a, 0, SOURCE)) for i, a in enumerate(LEDGER_RUNS)])
)

REVENUE_LEDGER_BACKFILL_SQL = _final_columns(
    f"SELECT row_number() OVER (ORDER BY year, month) AS id, * FROM ({revenue_history_sql(HISTORY_AS_OF, SOURCE)})"
)


def _merge_runs(runs: Sequence[datetime]) -> list[tuple[int, str]]:
    """Months in order of first appearance, each with the last run time given for it."""
    last: dict[tuple[int, int], datetime] = {}
    first_seen: list[tuple[int, int]] = []
    for a in runs:
        key = (a.year, a.month)
        if key not in last:
            first_seen.append(key)
        last[key] = a
    return [(i + 1, monthly_revenue_sql(last[k], 0, SOURCE)) for i, k in enumerate(first_seen)]


REVENUE_LEDGER_MERGE_SQL = _final_columns(
    "SELECT row_number() OVER (ORDER BY id) AS id, * EXCLUDE (id) FROM ("
    + _numbered(_merge_runs(LEDGER_RUNS))
    + ") WHERE year IS NOT NULL"
)

REVENUE_LEDGER_CLEAR_SQL = _final_columns(_numbered([(3, monthly_revenue_sql(LEDGER_CLEAR_RUNS[2], 0, SOURCE))]))

# Both sides by the same statement, once over the lines written by noon of the month's 15th.
_THEN_LINES = "(SELECT * FROM order_lines WHERE modified_at <= date_trunc('month', modified_at) + INTERVAL 14 DAY + INTERVAL 12 HOUR)"
LEDGER_MONTH_DRIFT_SQL = f"""
WITH now AS ({revenue_history_sql(HISTORY_AS_OF, SOURCE)}),
seen AS ({revenue_history_sql(HISTORY_AS_OF, SOURCE, _THEN_LINES)})
SELECT now.year, now.month, make_timestamp(now.year, now.month, 15, 12, 0, 0) AS snapshot_at,
  seen.net_amount AS ledger_net_amount, now.net_amount AS current_net_amount,
  CAST(coalesce(now.net_amount, 0) - coalesce(seen.net_amount, 0) AS DECIMAL(38,4)) AS net_change,
  CAST(coalesce(seen.line_count, 0) AS BIGINT) AS ledger_line_count, now.line_count AS current_line_count
FROM now LEFT JOIN seen ON seen.year = now.year AND seen.month = now.month
WHERE now.gross_amount IS DISTINCT FROM seen.gross_amount OR now.discount_amount IS DISTINCT FROM seen.discount_amount
  OR now.net_amount IS DISTINCT FROM seen.net_amount OR now.line_count <> coalesce(seen.line_count, 0)
  OR now.discounted_line_count <> coalesce(seen.discounted_line_count, 0) OR now.customer_count <> coalesce(seen.customer_count, 0)
"""
