"""Fixed-payment loan schedules, statements and portfolio reports.

A loan of amount A at annual percentage r for n months pays a fixed amount
P = A·i / (1 − (1 + i)^−n) each month, with i = (r / 12) / 100 (or A / n at a
zero rate), rounded to four places. Each period charges interest
m(B·i) on the opening balance B, four places, and the rest of the payment
reduces the balance. The last payment is not adjusted, so a small residual
can remain; every amount is rounded to cents separately, on output only.

The balance recurrence depends on the previous period's rounded state, so it
is a fold, not a window sum. Each loan's fold runs inside one row as Spark's
``aggregate`` over ``sequence(1, n)``, carrying balances as BIGINT
ten-thousandths: it runs in the JVM, in the scan's stage, with no shuffle and
no Python. Loans are independent, so the work spreads evenly over partitions
whatever the portfolio size; a row holds at most one loan's periods.
"""

from __future__ import annotations

import html
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.money import cents, decimal_to_units, round_half_away, to_units, units_to_decimal
from tallyframe.functions.text import SPACE_CLASS, strip_space
from tallyframe.operators.lines import key_violations

LOAN_COLUMNS = [
    "loan_id", "customer_id", "amount", "annual_rate_pct", "term_months",
    "start_date", "email", "applied_at",
]


def loan_rejection(loans: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a loan request breaks, NULL when it can be scheduled."""
    rate = F.col("annual_rate_pct")
    reason = (
        F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("bad_amount"))
        .when(rate.isNull() | F.isnan(rate) | (rate < 0) | (rate == float("inf")), F.lit("bad_rate"))
        .when(F.col("term_months").isNull() | (F.col("term_months") < 1), F.lit("bad_term"))
    )
    return loans.withColumn("reason", reason)


def _spread(loans: DataFrame) -> DataFrame:
    """Hash-partition by loan id over the session's shuffle partitions.

    Each loan's fold and statement are CPU work on a small row, so a
    partition count chosen from bytes (adaptive coalescing) would put a
    whole portfolio on a few cores. Copies of a request share its loan id,
    so this partitioning also serves the de-duplication without a second
    exchange.
    """
    spark = loans.sparkSession
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    count = int(setting) if str(setting).isdigit() else spark.sparkContext.defaultParallelism
    return loans.repartition(count, "loan_id")


def distinct_loans(loans: DataFrame) -> DataFrame:
    """Loan requests with identical repeats removed."""
    return _spread(loans.select(*LOAN_COLUMNS)).distinct()


def valid_loans(loans: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Loan requests that can be scheduled; ``deduplicate=False`` when repeats are already gone."""
    rows = distinct_loans(loans) if deduplicate else loans.select(*LOAN_COLUMNS)
    return loan_rejection(rows).where(F.col("reason").isNull()).drop("reason")


def loan_quarantine(loans: DataFrame) -> DataFrame:
    """Distinct loan requests that cannot produce a schedule, with the first rule broken."""
    return (
        loan_rejection(distinct_loans(loans))
        .where(F.col("reason").isNotNull())
        .select("loan_id", "amount", "annual_rate_pct", "term_months", "reason")
    )


def _monthly_rate() -> Column:
    return (F.col("annual_rate_pct") / F.lit(12.0)) / F.lit(100.0)


def _payment_units(rate: Column) -> Column:
    n = F.col("term_months").cast("double")
    amount = F.col("amount").cast("double")
    grown = F.lit(1.0) - F.pow(F.lit(1.0) + rate, -n)
    # So small a rate that 1 + rate is 1: the same divisor without that sum.
    divisor = F.when(grown == 0, -F.expm1(-n * F.log1p(rate))).otherwise(grown)
    return to_units(F.when(rate == 0, amount / n).otherwise(amount * rate / divisor))


def with_payment(loans: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Valid loans with ``monthly_rate`` (double) and ``payment_units`` (BIGINT ten-thousandths)."""
    return valid_loans(loans, deduplicate).withColumn("monthly_rate", _monthly_rate()).withColumn(
        "payment_units", _payment_units(F.col("monthly_rate"))
    )


def loan_payments(loans: DataFrame) -> DataFrame:
    """Monthly rate and four-place fixed payment of every valid loan."""
    return with_payment(loans).select(
        "loan_id", "monthly_rate", units_to_decimal(F.col("payment_units")).alias("payment")
    )


def with_balances(loans: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Valid loans with ``balances``: B(0)..B(n) as BIGINT ten-thousandths, one array per loan.

    B(k) = B(k−1) − (P − m(B(k−1)·i)), folded in the JVM. Appending copies the
    array, so a loan costs O(n²) long copies; n is at most a few hundred.
    """
    rate = F.col("monthly_rate")
    pay = F.col("payment_units")

    def step(acc: Column, _k: Column) -> Column:
        opening = F.element_at(acc, -1)
        interest = round_half_away(opening.cast("double") * rate)
        return F.array_append(acc, opening - (pay - interest))

    start = F.array(decimal_to_units(F.col("amount")))
    folded = F.aggregate(F.sequence(F.lit(1), F.col("term_months")), start, step)
    return with_payment(loans, deduplicate).withColumn("balances", folded)


def _periods(df: DataFrame) -> Column:
    """Array of (opening, closing) unit pairs, one per period."""
    n = F.col("term_months")
    return F.arrays_zip(
        F.slice("balances", 1, n).alias("opening"),
        F.slice("balances", 2, n).alias("closing"),
    )


def _cent_columns(opening: Column, closing: Column, pay: Column) -> dict[str, Column]:
    interest = closing - opening + pay
    return {
        "opening_balance": cents(units_to_decimal(opening)),
        "payment": cents(units_to_decimal(pay)),
        "interest": cents(units_to_decimal(interest)),
        "principal_paid": cents(units_to_decimal(pay - interest)),
        "closing_balance": cents(units_to_decimal(closing)),
    }


def schedule_from_balances(balanced: DataFrame) -> DataFrame:
    """One row per loan and period from ``with_balances`` output (no shuffle)."""
    exploded = balanced.select(
        "loan_id", "start_date", "payment_units", F.posexplode(_periods(balanced)).alias("_pos", "_p")
    )
    amounts = _cent_columns(F.col("_p.opening"), F.col("_p.closing"), F.col("payment_units"))
    return exploded.select(
        "loan_id",
        (F.col("_pos") + 1).cast("int").alias("period"),
        F.date_add("start_date", F.col("_pos") * 30).alias("payment_date"),
        *[c.alias(name) for name, c in amounts.items()],
    )


def amortization_schedule(loans: DataFrame) -> DataFrame:
    """The amortization table of a whole portfolio: one row per valid loan and period."""
    return schedule_from_balances(with_balances(loans))


# Default wording of the statement: title and the seven column headings.
STATEMENT_TITLE = "Amortization schedule"
STATEMENT_HEADINGS = (
    "Period", "Payment date", "Opening balance", "Payment",
    "Interest", "Principal paid", "Closing balance",
)


def statement_frame(title: str = STATEMENT_TITLE, headings: tuple[str, ...] = STATEMENT_HEADINGS) -> tuple[str, str]:
    """The HTML before and after the period rows; text escaped once, on the driver."""
    if len(headings) != 7:
        raise ValueError("a statement has exactly seven column headings")
    t = html.escape(title)
    head = "".join(f"<th>{html.escape(h)}</th>" for h in headings)
    before = (
        f'<!DOCTYPE html><html><head><meta charset="utf-8"/><title>{t}</title>'
        f"</head><body><h1>{t}</h1><table><tr>{head}</tr>"
    )
    return before, "</table></body></html>"


def _cell(c: Column) -> Column:
    return F.concat(F.lit("<td>"), c, F.lit("</td>"))


def statement_html(
    balanced: DataFrame, title: str = STATEMENT_TITLE, headings: tuple[str, ...] = STATEMENT_HEADINGS
) -> Column:
    """The HTML statement of a ``with_balances`` row, as a column expression.

    Rendered from the row's own balance array: no shuffle and no sort, and
    periods come out in order because the array is in order.
    """
    before, after = statement_frame(title, headings)
    pay = F.col("payment_units")

    def row(p: Column, pos: Column) -> Column:
        amounts = _cent_columns(p["opening"], p["closing"], pay)
        cells = [
            _cell((pos + 1).cast("string")),
            _cell(F.date_format(F.date_add(F.col("start_date"), pos * 30), "yyyy-MM-dd")),
        ] + [_cell(a.cast("string")) for a in amounts.values()]
        return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))

    rows = F.array_join(F.transform(_periods(balanced), row), "")
    return F.concat(F.lit(before), rows, F.lit(after))


def statements_from_balances(
    balanced: DataFrame, title: str = STATEMENT_TITLE, headings: tuple[str, ...] = STATEMENT_HEADINGS
) -> DataFrame:
    """One HTML statement per loan from ``with_balances`` output."""
    return balanced.select("loan_id", statement_html(balanced, title, headings).alias("html"))


def loan_statements(
    loans: DataFrame, title: str = STATEMENT_TITLE, headings: tuple[str, ...] = STATEMENT_HEADINGS
) -> DataFrame:
    return statements_from_balances(with_balances(loans), title, headings)


def statements_from_schedule(
    schedule: DataFrame, title: str = STATEMENT_TITLE, headings: tuple[str, ...] = STATEMENT_HEADINGS
) -> DataFrame:
    """Statements from a stored schedule table: group by loan, order by period.

    Each group holds one loan's periods (at most the longest term), so the
    ordered collect is bounded.
    """
    before, after = statement_frame(title, headings)
    cells = [
        _cell(F.col("period").cast("string")),
        _cell(F.date_format("payment_date", "yyyy-MM-dd")),
    ] + [_cell(F.col(c).cast("string")) for c in ("opening_balance", "payment", "interest", "principal_paid", "closing_balance")]
    tagged = schedule.select("loan_id", F.struct("period", F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("tr")).alias("_r"))
    grouped = tagged.groupBy("loan_id").agg(F.sort_array(F.collect_list("_r")).alias("_rows"))
    return grouped.select(
        "loan_id",
        F.concat(F.lit(before), F.array_join(F.transform("_rows", lambda r: r["tr"]), ""), F.lit(after)).alias("html"),
    )


def outbox_from_balances(
    balanced: DataFrame,
    subject: str,
    title: str = STATEMENT_TITLE,
    headings: tuple[str, ...] = STATEMENT_HEADINGS,
) -> DataFrame:
    """Outbox rows straight from ``with_balances`` output: a projection, no join."""
    return balanced.where(F.col("email").isNotNull()).select(
        "loan_id",
        F.col("email").alias("recipient"),
        F.lit(subject).alias("subject"),
        statement_html(balanced, title, headings).alias("body"),
        F.lit("HTML").alias("body_format"),
    )


def loan_interest_totals(loans: DataFrame) -> DataFrame:
    """Per loan: periods, totals of the cent columns, and the four-place final state."""
    balanced = with_balances(loans)
    pay = F.col("payment_units")

    def total(extract) -> Column:
        return F.aggregate(
            _periods(balanced),
            F.lit(0).cast("decimal(38,2)"),
            lambda acc, p: (acc + extract(p)).cast("decimal(38,2)"),
        )

    return balanced.select(
        "loan_id",
        F.col("term_months").alias("periods"),
        total(lambda p: cents(units_to_decimal(pay))).alias("total_paid"),
        total(lambda p: cents(units_to_decimal(p["closing"] - p["opening"] + pay))).alias("total_interest"),
        total(lambda p: cents(units_to_decimal(p["opening"] - p["closing"]))).alias("total_principal"),
        units_to_decimal(F.element_at("balances", -1)).alias("final_balance"),
    )


def loan_schedule_changes(loans: DataFrame, resubmissions: DataFrame) -> DataFrame:
    """Each re-submitted request whose amount, rate or term differs from the valid request before it, both schedules side by side.

    A loan's requests are its first one, then the re-submissions by ``applied_at`` and
    ``resubmission_id``. Repeats count once, requests that can't be scheduled are
    skipped, and re-submissions of unknown loans are left out.
    """
    first = loans.select(*LOAN_COLUMNS, F.lit(None).cast("bigint").alias("resubmission_id"))
    again = resubmissions.distinct().join(loans.select("loan_id").distinct(), "loan_id", "left_semi")
    requests = first.unionByName(again, allowMissingColumns=True)
    # The request is what gets a schedule here, so it stands in for the loan's id.
    request = F.struct("loan_id", F.col("resubmission_id").isNotNull().alias("again"), "applied_at", "resubmission_id")
    balanced = with_balances(requests.withColumn("loan_id", request))
    pay = F.col("payment_units")
    interest = F.aggregate(
        _periods(balanced), F.lit(0).cast("decimal(38,2)"),
        lambda total, p: (total + cents(units_to_decimal(p["closing"] - p["opening"] + pay))).cast("decimal(38,2)"),
    )
    terms = ["amount", "annual_rate_pct", "term_months"]
    shown = balanced.select(
        "loan_id.*", F.struct(*terms).alias("terms"), cents(units_to_decimal(pay)).alias("payment"), interest.alias("interest"),
        F.date_add("start_date", (F.col("term_months") - 1) * 30).alias("last_date"),
    )
    # A loan has a handful of requests, never a large share of all.
    order = Window.partitionBy("loan_id").orderBy("again", "applied_at", "resubmission_id")
    before = F.lag(F.struct("terms", "payment", "interest", "last_date")).over(order)
    rows = shown.withColumn("old", before).where(F.col("old").isNotNull() & (F.col("old.terms") != F.col("terms")))
    return rows.select(
        "loan_id", "resubmission_id", "applied_at",
        F.col("old.payment").alias("old_payment"), F.col("payment").alias("new_payment"),
        (F.col("payment") - F.col("old.payment")).cast("decimal(19,2)").alias("payment_change"),
        F.col("old.interest").alias("old_interest"), F.col("interest").alias("new_interest"),
        (F.col("interest") - F.col("old.interest")).cast("decimal(38,2)").alias("interest_change"),
        F.col("old.last_date").alias("old_last_date"), F.col("last_date").alias("new_last_date"),
    )


def loan_residuals(loans: DataFrame) -> DataFrame:
    """Loans whose four-place final state is not zero, with the shown last closing balance."""
    last = F.element_at("balances", -1)
    return (
        with_balances(loans)
        .where(last != 0)
        .select(
            "loan_id",
            units_to_decimal(last).alias("final_balance"),
            cents(units_to_decimal(last)).alias("shown_closing"),
        )
    )


def loan_cashflow_by_month(schedule: DataFrame) -> DataFrame:
    """Payments due per calendar month over all schedules, split into interest and principal."""
    per_loan = schedule.groupBy(
        F.year("payment_date").alias("year"), F.month("payment_date").alias("month"), "loan_id"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("payment").alias("_pay"),
        F.sum("interest").alias("_int"),
        F.sum("principal_paid").alias("_prin"),
    )
    return per_loan.groupBy("year", "month").agg(
        F.sum("_n").alias("payment_count"),
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("_pay").cast("decimal(38,2)").alias("payments"),
        F.sum("_int").cast("decimal(38,2)").alias("interest"),
        F.sum("_prin").cast("decimal(38,2)").alias("principal"),
    )


def loan_balance_as_of(loans: DataFrame, as_of: date) -> DataFrame:
    """Periods paid and outstanding balance of every valid loan on ``as_of``.

    Payment dates are start + 30·(k − 1), so the periods paid follow from the
    date difference; the balance is read from the loan's own array.
    """
    return _balance_as_of(with_balances(loans), as_of).select("loan_id", "periods_paid", "outstanding")


def _balance_as_of(balanced: DataFrame, as_of: date) -> DataFrame:
    days = F.datediff(F.lit(as_of.isoformat()).cast("date"), F.col("start_date"))
    paid = F.when(days < 0, F.lit(0)).otherwise(F.least(F.floor(days / 30) + 1, F.col("term_months")))
    return balanced.withColumn("periods_paid", paid.cast("int")).withColumn(
        "outstanding", cents(units_to_decimal(F.element_at("balances", F.col("periods_paid") + 1)))
    )


def customer_loan_exposure(loans: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Valid loans, amount lent and outstanding balance per customer on ``as_of``."""
    balances = _balance_as_of(with_balances(loans), as_of)
    per_customer = balances.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("amount").cast("decimal(38,4)").alias("total_amount"),
        F.sum("outstanding").cast("decimal(38,2)").alias("outstanding"),
        F.count_if(F.col("outstanding") != 0).alias("open_loans"),
    )
    names = customers.select("customer_id", "company_name")
    return per_customer.join(names, "customer_id", "left").select(
        "customer_id", "company_name", "loan_count", "total_amount", "outstanding", "open_loans"
    )


def loan_portfolio_bands(loans: DataFrame) -> DataFrame:
    """Valid loans, amount lent and scheduled interest per 5-point rate band and term."""
    totals = loan_interest_totals(loans).select("loan_id", "total_interest")
    banded = valid_loans(loans).select(
        "loan_id",
        (F.floor(F.col("annual_rate_pct") / 5) * 5).cast("int").alias("rate_band"),
        "term_months",
        "amount",
    )
    return banded.join(totals, "loan_id").groupBy("rate_band", "term_months").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("amount").cast("decimal(38,4)").alias("total_amount"),
        F.sum("total_interest").cast("decimal(38,2)").alias("total_interest"),
    )


def implied_annual_rate(loans: DataFrame, iterations: int = 80) -> DataFrame:
    """The annual rate that the payment rounded to cents implies, found by bisection.

    The annuity payment rises strictly with the rate, from A / n at zero; the
    root for the monthly rate j lies below shown / A, where the payment
    already exceeds shown. Eighty halvings of that bracket reach the double's
    resolution. The search runs per row in the JVM.
    """
    priced = with_payment(loans).where(F.col("annual_rate_pct") > 0)
    shown = cents(units_to_decimal(F.col("payment_units")))
    priced = priced.withColumn("shown_payment", shown)
    a = F.col("amount").cast("double")
    n = F.col("term_months").cast("double")
    target = F.col("shown_payment").cast("double")

    def payment_at(j: Column) -> Column:
        return a * j / -F.expm1(-n * F.log1p(j))  # also exact for rates near zero

    def halve(b: Column, _k: Column) -> Column:
        mid = (b["lo"] + b["hi"]) / 2
        high = payment_at(mid) >= target
        return F.struct(
            F.when(high, b["lo"]).otherwise(mid).alias("lo"),
            F.when(high, mid).otherwise(b["hi"]).alias("hi"),
        )

    bracket = F.struct(F.lit(0.0).alias("lo"), (target / a).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), bracket, halve)
    root = (found["lo"] + found["hi"]) / 2
    # Exact decimals: a payment of exactly amount / n implies no interest.
    pays_interest = F.col("shown_payment") * F.col("term_months") > F.col("amount")
    return priced.select(
        "loan_id",
        "annual_rate_pct",
        "shown_payment",
        F.when(pays_interest, root * F.lit(1200.0)).alias("implied_rate_pct"),
    )


def with_recipient(rows: DataFrame) -> DataFrame:
    """Adds ``normalized``, the ``email`` in small letters without outer space, and ``is_valid``.

    Valid: exactly one '@' with something before it, no white space, and a
    domain with a '.' somewhere other than its first or last character.
    """
    domain = F.substring_index(F.col("normalized"), "@", -1)
    valid = (
        (F.size(F.split(F.col("normalized"), "@", -1)) == 2)
        & (F.locate("@", F.col("normalized")) > 1)
        & ~F.col("normalized").rlike(SPACE_CLASS)
        & domain.rlike(r"^.+[.].+$")
    )
    return rows.withColumn("normalized", F.lower(strip_space(F.col("email")))).withColumn("is_valid", valid)


def recipient_check(loans: DataFrame) -> DataFrame:
    """Normalised statement recipients and whether each can be delivered."""
    rows = distinct_loans(loans).where(F.col("email").isNotNull())
    return with_recipient(rows).select("loan_id", "email", "normalized", "is_valid")


def loan_key_violations(loans: DataFrame) -> DataFrame:
    """Loan ids on two or more rows, or NULL, with row and distinct-row counts."""
    return key_violations(loans, "loan_id", LOAN_COLUMNS).select("loan_id", "row_count", "distinct_rows")


def loan_portfolio_value(schedule: DataFrame, as_of: date, market_rates: Sequence[float]) -> DataFrame:
    """What the payments after ``as_of`` are worth then, at each annual market rate, and their mean distance in days.

    A payment's value depends on its date alone, so payments are summed exactly
    per date first; the rates then meet one row per date. A month has 30 days, as in the schedule.
    """
    dates = schedule.where(F.col("payment_date") > F.lit(as_of)).groupBy(F.date_diff("payment_date", F.lit(as_of)).alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment").alias("due")
    )
    columns = [F.sum("n").alias("n"), F.sum("due").alias("due")]
    for k, rate in enumerate(market_rates):
        value = F.col("due").cast("double") / F.pow(F.lit(1 + rate / 1200), F.col("days") / 30)
        columns += [F.sum(value).alias(f"value_{k}"), F.sum(value * F.col("days")).alias(f"days_{k}")]
    rates = F.array(*[F.struct(F.lit(float(r)).alias("rate"), F.col(f"value_{k}").alias("value"), F.col(f"days_{k}").alias("days"))
                      for k, r in enumerate(market_rates)])
    return dates.agg(*columns).select("n", "due", F.explode(rates).alias("at")).select(
        F.col("at.rate").alias("market_rate"), F.coalesce("n", F.lit(0)).cast("bigint").alias("payment_count"),
        F.col("due").cast("decimal(38,2)").alias("payments_due"), F.col("at.value").alias("present_value"),
        (F.col("at.days") / F.col("at.value")).alias("mean_days"),
    )
