"""The payment reminder job, and SQL stating its result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import reminders
from tallyframe.plans.loans import OUTBOX_RECIPIENT_CHECK_SQL, SCHEDULE_CTES
from tallyframe.sources.storage import run_folder
from tallyframe.sources.tables import Tables

#: Days on which the job runs when the caller names none.
RUN_DATES = (date(2024, 6, 3), date(2024, 6, 5), date(2024, 6, 10))


def payment_reminder_run(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = RUN_DATES, output: str | None = None
) -> DataFrame:
    """The stored outbox after a run on each of ``run_dates``: one message per run and recipient with payments soon due.

    ``output`` is the outbox to go on with; a new one is begun without it.
    """
    output = output or run_folder(spark, "payment_reminders")
    for day in run_dates:
        reminders.remind(Tables(spark, folder).loans, day, output)
    return reminders.read_outbox(spark, output).drop("payments")


# Every payment belongs to the first run whose week holds it.
PAYMENT_REMINDER_RUN_SQL = SCHEDULE_CTES + f""",
rc AS ({OUTBOX_RECIPIENT_CHECK_SQL}),
runs(run_date) AS (VALUES {", ".join(f"(DATE '{day}')" for day in RUN_DATES)}),
due AS (
  SELECT rc.normalized AS recipient, sc.loan_id, sc.payment_date, sc.payment, min(runs.run_date) AS reminded_on
  FROM sc JOIN rc ON rc.loan_id = sc.loan_id AND rc.is_valid
    JOIN runs ON sc.payment_date BETWEEN runs.run_date AND runs.run_date + {reminders.DAYS_AHEAD - 1}
  GROUP BY ALL
)
SELECT reminded_on, recipient, CAST(count(*) AS BIGINT) AS payment_count, CAST(sum(payment) AS DECIMAL(38,2)) AS amount_due,
  min(payment_date) AS first_due, max(payment_date) AS last_due,
  '{reminders.BODY_START}' || string_agg(
    '<tr><td>' || CAST(loan_id AS VARCHAR) || '</td><td>' || strftime(payment_date, '%Y-%m-%d') || '</td><td>'
    || CAST(payment AS VARCHAR) || '</td></tr>', '' ORDER BY payment_date, loan_id
  ) || '{reminders.BODY_END}' AS body
FROM due GROUP BY reminded_on, recipient
"""
