"""Messages that remind borrowers of loan payments falling due, each payment once.

A run looks a few days ahead, so the weeks of two runs overlap. What earlier
runs covered is read from the outbox itself: a message lists its payments, and
a run's messages are committed together. A run that stops half way has
therefore covered nothing and is simply done again, and one that is complete
is never repeated.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.money import cents, units_to_decimal
from tallyframe.operators.loans import with_payment, with_recipient
from tallyframe.sources.storage import VersionedTable, list_children

#: Days between two payments of a loan, as in its schedule.
PERIOD_DAYS = 30
#: Days that a run looks ahead, its own included.
DAYS_AHEAD = 7

BODY_START = "<p>These loan payments fall due soon:</p><table><tr><th>Loan</th><th>Payment date</th><th>Payment</th></tr>"
BODY_END = "</table>"

MESSAGES = (
    "reminded_on date, recipient string, payment_count bigint, amount_due decimal(38,2), first_due date, last_due date, "
    "body string, payments array<struct<loan_id: bigint, payment_date: date>>"
)


def due_payments(loans: DataFrame, day: date, days: int = DAYS_AHEAD) -> DataFrame:
    """Payments that fall due from ``day`` on within ``days`` days, of valid loans whose recipient can be reached.

    They follow from each loan's start and fixed payment, so no schedule is worked out.
    """
    since = F.datediff(F.lit(day), "start_date")
    first = F.greatest(F.lit(0), F.ceil(since / PERIOD_DAYS).cast("int"))
    last = F.least(F.col("term_months") - 1, F.floor((since + days - 1) / PERIOD_DAYS).cast("int"))
    numbers = F.when(first <= last, F.sequence(first, last))
    rows = with_recipient(with_payment(loans)).where("is_valid").withColumn("number", F.explode(numbers))
    return rows.select(
        F.col("normalized").alias("recipient"), "loan_id",
        F.date_add("start_date", F.col("number") * PERIOD_DAYS).alias("payment_date"),
        cents(units_to_decimal(F.col("payment_units"))).alias("payment"),
    )


def reminder_messages(due: DataFrame, day: date) -> DataFrame:
    """One message per recipient that lists their payments by date, then loan.

    Each date's rows are put together first, so a recipient with very many loans isn't sorted in one piece.
    """
    cells = [F.concat(F.lit("<td>"), F.col(c).cast("string"), F.lit("</td>")) for c in ("loan_id", "payment_date", "payment")]
    row = F.struct("loan_id", "payment", F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("row"))
    dated = due.groupBy("recipient", "payment_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment").alias("amount"), F.sort_array(F.collect_list(row)).alias("rows")
    )
    part = F.struct(
        "payment_date", F.array_join(F.col("rows.row"), "").alias("body"),
        F.transform("rows", lambda r: F.struct(r["loan_id"].alias("loan_id"), F.col("payment_date"))).alias("payments"),
    )
    messages = dated.groupBy("recipient").agg(
        F.sum("n").alias("payment_count"), F.sum("amount").alias("amount_due"), F.min("payment_date").alias("first_due"),
        F.max("payment_date").alias("last_due"), F.sort_array(F.collect_list(part)).alias("parts"),
    )
    return messages.select(
        F.lit(day).alias("reminded_on"), "recipient", "payment_count", "amount_due", "first_due", "last_due",
        F.concat(F.lit(BODY_START), F.array_join(F.col("parts.body"), ""), F.lit(BODY_END)).alias("body"),
        F.flatten("parts.payments").alias("payments"),
    )


def _messages(spark: SparkSession, outbox: str, day: str) -> VersionedTable:
    return VersionedTable(spark, f"{outbox}/{day}", spark.createDataFrame([], MESSAGES).schema)


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """All messages of complete runs, with the ``payments`` that each one covers."""
    tables = [_messages(spark, outbox, day) for day in list_children(spark, outbox)]
    paths = [path for path in (t.current_path() for t in tables) if path]
    empty = spark.createDataFrame([], MESSAGES)
    return spark.read.schema(empty.schema).parquet(*paths) if paths else empty


def remind(loans: DataFrame, day: date, outbox: str, days: int = DAYS_AHEAD) -> None:
    """Add the messages of ``day`` to the outbox, unless they are there: payments soon due that no run covered yet."""
    spark = loans.sparkSession
    own = _messages(spark, outbox, day.isoformat())
    if own.exists():
        return
    until = day + timedelta(days=days - 1)
    earlier = read_outbox(spark, outbox).where((F.col("first_due") <= F.lit(until)) & (F.col("last_due") >= F.lit(day)))
    covered = earlier.select(F.explode("payments").alias("p")).select("p.loan_id", "p.payment_date")
    due = due_payments(loans, day, days).join(covered, ["loan_id", "payment_date"], "left_anti")
    own.commit(reminder_messages(due, day))
