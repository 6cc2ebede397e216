"""Loan portfolio queries, the statement job, and SQL stating each result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import loans as loan_ops
from tallyframe.plans.defaults import BALANCE_AS_OF, MARKET_RATES, STATEMENT_SUBJECT, VALUE_AS_OF
from tallyframe.sources.storage import input_mark, run_folder, write_once
from tallyframe.sources.tables import Tables


def loan_payments(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.loan_payments(Tables(spark, folder).loans)


def amortization_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.amortization_schedule(Tables(spark, folder).loans)


def loan_statements(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.loan_statements(Tables(spark, folder).loans)


def statement_outbox(spark: SparkSession, folder: str, subject: str = STATEMENT_SUBJECT) -> DataFrame:
    return loan_ops.outbox_from_balances(loan_ops.with_balances(Tables(spark, folder).loans), subject)


def loan_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.loan_quarantine(Tables(spark, folder).loans)


def loan_interest_totals(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.loan_interest_totals(Tables(spark, folder).loans)


def loan_portfolio_value(
    spark: SparkSession, folder: str, as_of: date = VALUE_AS_OF, market_rates: Sequence[float] = MARKET_RATES
) -> DataFrame:
    """The portfolio's remaining payments valued at several market rates."""
    return loan_ops.loan_portfolio_value(loan_ops.amortization_schedule(Tables(spark, folder).loans), as_of, market_rates)


def loan_schedule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each re-submitted request changes its loan's payment, interest and last date."""
    t = Tables(spark, folder)
    return loan_ops.loan_schedule_changes(t.loans, t.loan_resubmissions)


def loan_residuals(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.loan_residuals(Tables(spark, folder).loans)


def loan_cashflow_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.loan_cashflow_by_month(loan_ops.amortization_schedule(Tables(spark, folder).loans))


def loan_balance_as_of(spark: SparkSession, folder: str, as_of: date = BALANCE_AS_OF) -> DataFrame:
    return loan_ops.loan_balance_as_of(Tables(spark, folder).loans, as_of)


def loan_portfolio_bands(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.loan_portfolio_bands(Tables(spark, folder).loans)


def implied_annual_rate(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.implied_annual_rate(Tables(spark, folder).loans)


def customer_loan_exposure(spark: SparkSession, folder: str, as_of: date = BALANCE_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return loan_ops.customer_loan_exposure(t.loans, t.customers, as_of)


def outbox_recipient_check(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.recipient_check(Tables(spark, folder).loans)


def loan_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return loan_ops.loan_key_violations(Tables(spark, folder).loans)


def run_statements(loans: DataFrame, output: str, subject: str = STATEMENT_SUBJECT) -> DataFrame:
    """The statement job: quarantine, schedule and outbox tables under ``output``.

    They lie in a folder named for the loans' files and the subject, so other
    loans or another subject are worked out anew. Steps, each written once (a committed ``_SUCCESS`` marks it done, so a
    restarted run skips it and a half-written one is redone):

    1. ``quarantine``: requests that cannot be scheduled, with the rule broken.
    2. ``balances``: valid distinct loans with their folded balance arrays;
       the later steps read this table instead of recomputing the fold.
    3. ``schedule``: one row per loan and period.
    4. ``outbox``: one addressed message per loan with an e-mail.

    The outbox is replaced whole, never appended to, so no loan's message is
    ever present twice. Returns the outbox as written.
    """
    spark = loans.sparkSession
    output = f"{output}/{input_mark(loans, subject)}"
    write_once(loan_ops.loan_quarantine(loans), f"{output}/quarantine")
    write_once(loan_ops.with_balances(loans), f"{output}/balances")
    balanced = spark.read.parquet(f"{output}/balances")
    write_once(loan_ops.schedule_from_balances(balanced), f"{output}/schedule")
    write_once(loan_ops.outbox_from_balances(balanced, subject), f"{output}/outbox")
    return spark.read.parquet(f"{output}/outbox")


def loan_statement_run(
    spark: SparkSession, folder: str, subject: str = STATEMENT_SUBJECT, output: str | None = None
) -> DataFrame:
    return run_statements(Tables(spark, folder).loans, output or run_folder(spark, "loan_statement_run"), subject)


def _statement_sql_parts() -> tuple[str, str]:
    before, after = loan_ops.statement_frame()
    return before.replace("'", "''"), after.replace("'", "''")


def _cents(units: str) -> str:
    return f"CAST(round(CAST({units} AS DECIMAL(19,0)) * 0.0001, 2) AS DECIMAL(19,2))"


def _units(x: str) -> str:
    """Nearest integer to the double expression ``x``, ties away from zero."""
    return f"CAST(CASE WHEN ({x}) >= 0 THEN floor(({x}) + 0.5e0) ELSE -floor(-({x}) + 0.5e0) END AS BIGINT)"


LOAN_REASON_SQL = """
CASE WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
     WHEN annual_rate_pct IS NULL OR isnan(annual_rate_pct) OR annual_rate_pct < 0 THEN 'bad_rate'
     WHEN term_months IS NULL OR term_months < 1 THEN 'bad_term' END
"""

_PAYMENT_X = (
    "CASE WHEN i = 0 THEN CAST(amount AS DOUBLE) / CAST(term_months AS DOUBLE) "
    "ELSE CAST(amount AS DOUBLE) * i / (1e0 - pow(1e0 + i, -CAST(term_months AS DOUBLE))) END * 10000e0"
)


def _interest(balance: str) -> str:
    return _units(f"CAST({balance} AS DOUBLE) * i")


# Valid distinct loans (vl), with rate and payment (pay), and the schedule in
# ten-thousandths (su) and in cents (sc), built by a recursive query.
SCHEDULE_CTES = f"""
WITH RECURSIVE
d AS (SELECT DISTINCT * FROM loans),
vl AS (SELECT * FROM d WHERE ({LOAN_REASON_SQL}) IS NULL),
r AS (SELECT *, (annual_rate_pct / 12e0) / 100e0 AS i FROM vl),
pay AS (SELECT *, {_units(_PAYMENT_X)} AS pu, CAST(amount * 10000 AS BIGINT) AS b0 FROM r),
su(loan_id, k, n, i, pu, start_date, opening, closing) AS (
  SELECT loan_id, 1, term_months, i, pu, start_date, b0,
    b0 - (pu - {_interest("b0")})
  FROM pay
  UNION ALL
  SELECT loan_id, k + 1, n, i, pu, start_date, closing,
    closing - (pu - {_interest("closing")})
  FROM su WHERE k < n
),
sc AS (
  SELECT loan_id, CAST(k AS INTEGER) AS period, CAST(start_date + CAST(30 * (k - 1) AS INTEGER) AS DATE) AS payment_date,
    {_cents("opening")} AS opening_balance,
    {_cents("pu")} AS payment,
    {_cents("closing - opening + pu")} AS interest,
    {_cents("opening - closing")} AS principal_paid,
    {_cents("closing")} AS closing_balance,
    k, n, closing
  FROM su
)
"""

LOAN_PAYMENTS_SQL = SCHEDULE_CTES + """
SELECT loan_id, i AS monthly_rate, CAST(CAST(pu AS DECIMAL(19,0)) * 0.0001 AS DECIMAL(19,4)) AS payment FROM pay
"""

AMORTIZATION_SCHEDULE_SQL = SCHEDULE_CTES + """
SELECT loan_id, period, payment_date, opening_balance, payment, interest, principal_paid, closing_balance FROM sc
"""

_BEFORE, _AFTER = _statement_sql_parts()

STATEMENTS_CTE = f""",
st AS (
  SELECT loan_id, '{_BEFORE}' || string_agg(
    '<tr><td>' || CAST(period AS VARCHAR) || '</td><td>' || strftime(payment_date, '%Y-%m-%d')
    || '</td><td>' || CAST(opening_balance AS VARCHAR) || '</td><td>' || CAST(payment AS VARCHAR)
    || '</td><td>' || CAST(interest AS VARCHAR) || '</td><td>' || CAST(principal_paid AS VARCHAR)
    || '</td><td>' || CAST(closing_balance AS VARCHAR) || '</td></tr>', '' ORDER BY period
  ) || '{_AFTER}' AS html
  FROM sc GROUP BY loan_id
)
"""

LOAN_STATEMENTS_SQL = SCHEDULE_CTES + STATEMENTS_CTE + "SELECT loan_id, html FROM st"

STATEMENT_OUTBOX_SQL = SCHEDULE_CTES + STATEMENTS_CTE + f"""
SELECT vl.loan_id, vl.email AS recipient, '{STATEMENT_SUBJECT}' AS subject, st.html AS body, 'HTML' AS body_format
FROM vl JOIN st ON st.loan_id = vl.loan_id WHERE vl.email IS NOT NULL
"""

LOAN_STATEMENT_RUN_SQL = STATEMENT_OUTBOX_SQL

# The schedule's statement over all requests instead of loans, numbered in order of loan and time.
LOAN_SCHEDULE_CHANGES_SQL = SCHEDULE_CTES.replace("d AS (SELECT DISTINCT * FROM loans)", """q AS (
  SELECT DISTINCT loan_id AS loan, NULL::BIGINT AS resubmission_id, amount, annual_rate_pct, term_months, start_date, applied_at FROM loans
  UNION ALL
  SELECT DISTINCT loan_id, resubmission_id, amount, annual_rate_pct, term_months, start_date, applied_at
  FROM loan_resubmissions WHERE loan_id IN (SELECT loan_id FROM loans)
),
d AS (SELECT *, row_number() OVER (ORDER BY loan, resubmission_id IS NOT NULL, applied_at, resubmission_id) AS loan_id FROM q)""") + """,
t AS (SELECT loan_id, max(payment) AS payment, sum(interest) AS interest, max(payment_date) AS last_date FROM sc GROUP BY loan_id),
o AS (
  SELECT vl.*, t.* EXCLUDE (loan_id), lag(vl.amount) OVER w AS old_amount, lag(vl.annual_rate_pct) OVER w AS old_rate,
    lag(vl.term_months) OVER w AS old_term, lag(t.payment) OVER w AS old_payment, lag(t.interest) OVER w AS old_interest,
    lag(t.last_date) OVER w AS old_last_date
  FROM vl JOIN t ON t.loan_id = vl.loan_id WINDOW w AS (PARTITION BY vl.loan ORDER BY vl.loan_id)
)
SELECT loan AS loan_id, resubmission_id, applied_at, old_payment, payment AS new_payment,
  CAST(payment - old_payment AS DECIMAL(19,2)) AS payment_change, CAST(old_interest AS DECIMAL(38,2)) AS old_interest,
  CAST(interest AS DECIMAL(38,2)) AS new_interest, CAST(interest - old_interest AS DECIMAL(38,2)) AS interest_change,
  old_last_date, last_date AS new_last_date
FROM o WHERE old_amount IS NOT NULL AND (old_amount <> amount OR old_rate <> annual_rate_pct OR old_term <> term_months)
"""

LOAN_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT loan_id, amount, annual_rate_pct, term_months, {LOAN_REASON_SQL} AS reason
  FROM (SELECT DISTINCT * FROM loans)
) WHERE reason IS NOT NULL
"""

LOAN_INTEREST_TOTALS_SQL = SCHEDULE_CTES + """
SELECT loan_id, CAST(max(n) AS INTEGER) AS periods,
  CAST(sum(payment) AS DECIMAL(38,2)) AS total_paid,
  CAST(sum(interest) AS DECIMAL(38,2)) AS total_interest,
  CAST(sum(principal_paid) AS DECIMAL(38,2)) AS total_principal,
  CAST(CAST(arg_max(closing, k) AS DECIMAL(19,0)) * 0.0001 AS DECIMAL(19,4)) AS final_balance
FROM sc GROUP BY loan_id
"""

LOAN_RESIDUALS_SQL = SCHEDULE_CTES + f"""
SELECT loan_id, CAST(CAST(closing AS DECIMAL(19,0)) * 0.0001 AS DECIMAL(19,4)) AS final_balance,
  {_cents("closing")} AS shown_closing
FROM sc WHERE k = n AND closing <> 0
"""

LOAN_CASHFLOW_BY_MONTH_SQL = SCHEDULE_CTES + """
SELECT CAST(year(payment_date) AS INTEGER) AS year, CAST(month(payment_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS payment_count, CAST(count(DISTINCT loan_id) AS BIGINT) AS loan_count,
  CAST(sum(payment) AS DECIMAL(38,2)) AS payments, CAST(sum(interest) AS DECIMAL(38,2)) AS interest,
  CAST(sum(principal_paid) AS DECIMAL(38,2)) AS principal
FROM sc GROUP BY 1, 2
"""

BALANCE_CTE = f""",
bal AS (
  SELECT p.loan_id, p.customer_id, p.amount, CAST(count(sc.k) AS INTEGER) AS periods_paid,
    coalesce(arg_max(sc.closing_balance, sc.k), CAST(round(p.amount, 2) AS DECIMAL(19,2))) AS outstanding
  FROM pay p LEFT JOIN sc ON sc.loan_id = p.loan_id AND sc.payment_date <= DATE '{BALANCE_AS_OF}'
  GROUP BY p.loan_id, p.customer_id, p.amount
)
"""

LOAN_BALANCE_AS_OF_SQL = SCHEDULE_CTES + BALANCE_CTE + """
SELECT loan_id, periods_paid, CAST(outstanding AS DECIMAL(19,2)) AS outstanding FROM bal
"""

CUSTOMER_LOAN_EXPOSURE_SQL = SCHEDULE_CTES + BALANCE_CTE + """
SELECT bal.customer_id, c.company_name, CAST(count(*) AS BIGINT) AS loan_count,
  CAST(sum(bal.amount) AS DECIMAL(38,4)) AS total_amount,
  CAST(sum(bal.outstanding) AS DECIMAL(38,2)) AS outstanding,
  CAST(count(*) FILTER (WHERE bal.outstanding <> 0) AS BIGINT) AS open_loans
FROM bal LEFT JOIN customers c ON c.customer_id = bal.customer_id
GROUP BY bal.customer_id, c.company_name
"""

LOAN_PORTFOLIO_BANDS_SQL = SCHEDULE_CTES + """,
ti AS (SELECT loan_id, sum(interest) AS total_interest FROM sc GROUP BY loan_id)
SELECT CAST(floor(annual_rate_pct / 5) * 5 AS INTEGER) AS rate_band, term_months,
  CAST(count(*) AS BIGINT) AS loan_count, CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount,
  CAST(sum(ti.total_interest) AS DECIMAL(38,2)) AS total_interest
FROM vl JOIN ti ON ti.loan_id = vl.loan_id
GROUP BY 1, 2
"""

OUTBOX_RECIPIENT_CHECK_SQL = """
WITH n AS (
  SELECT loan_id, email,
    lower(regexp_replace(email, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS normalized
  FROM (SELECT DISTINCT * FROM loans) WHERE email IS NOT NULL
)
SELECT loan_id, email, normalized,
  (length(normalized) - length(replace(normalized, '@', '')) = 1
   AND strpos(normalized, '@') > 1
   AND NOT regexp_matches(normalized, '[ \\t\\n\\r\\f\\x0B]')
   AND regexp_matches(split_part(normalized, '@', 2), '^.+[.].+$')) AS is_valid
FROM n
"""

LOAN_KEY_VIOLATIONS_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM loans GROUP BY ALL)
SELECT loan_id, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM r GROUP BY loan_id HAVING sum(copies) >= 2 OR loan_id IS NULL
"""
