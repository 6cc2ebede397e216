"""Payment reminders on a few loans and addresses made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from compare import sorted_rows
from tallyframe.operators import loans as loan_ops
from tallyframe.operators import reminders
from tallyframe.sources.tables import SCHEMAS

MONDAY, WEDNESDAY, NEXT_MONDAY = date(2024, 6, 3), date(2024, 6, 5), date(2024, 6, 10)


def loan(loan_id: int, start: date, email: str | None = "ann@mail.example", months: int = 12, amount: int = 1200) -> tuple:
    return loan_id, 1, Decimal(amount), 0.0, months, start, email, datetime(2024, 1, 1)


@pytest.fixture()
def loans(spark):
    rows = [
        loan(1, MONDAY), loan(1, MONDAY),
        loan(2, date(2024, 6, 9), " ANN@Mail.example "),
        loan(3, date(2024, 6, 10)),
        loan(4, date(2024, 4, 6), "bob@mail.example"),  # third payment on Wednesday
        loan(5, date(2024, 4, 6), "bob@mail.example", months=2),  # paid off before
        loan(6, MONDAY, "nobody"), loan(7, MONDAY, None), loan(8, MONDAY, amount=-1),
    ]
    return spark.createDataFrame(rows, SCHEMAS["loans"])


def outbox(spark, folder: str) -> list[tuple]:
    rows = reminders.read_outbox(spark, folder).collect()
    return sorted((r["reminded_on"], r["recipient"], [p["loan_id"] for p in r["payments"]], r["amount_due"]) for r in rows)


def test_each_payment_is_reminded_of_once(spark, loans, scratch):
    for day in (MONDAY, WEDNESDAY, NEXT_MONDAY):
        reminders.remind(loans, day, scratch)
    wanted = [
        (MONDAY, "ann@mail.example", [1, 2], Decimal("200.00")),
        (MONDAY, "bob@mail.example", [4], Decimal("100.00")),
        (WEDNESDAY, "ann@mail.example", [3], Decimal("100.00")),
    ]
    assert outbox(spark, scratch) == wanted
    body = reminders.read_outbox(spark, scratch).where("payment_count = 2").first()["body"]
    assert body.index("<td>1</td><td>2024-06-03</td><td>100.00</td>") < body.index("<td>2</td><td>2024-06-09</td>")
    reminders.remind(loans, WEDNESDAY, scratch)
    assert outbox(spark, scratch) == wanted


def test_a_stopped_run_is_done_again(spark, loans, scratch):
    """Files of a run that never finished count for nothing."""
    reminders.remind(loans, MONDAY, scratch)
    stray = reminders.read_outbox(spark, scratch)
    stopped = f"{scratch}/{WEDNESDAY}/version-0000000001"
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        stray.write.parquet(stopped)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert len(outbox(spark, scratch)) == 2
    reminders.remind(loans, WEDNESDAY, scratch)
    assert [r[:3] for r in outbox(spark, scratch)][2:] == [(WEDNESDAY, "ann@mail.example", [3])]


def test_payments_are_those_of_the_schedule(spark, tiny):
    """Any stretch of days gives the schedule's rows, several of one loan included."""
    loans = spark.read.schema(SCHEMAS["loans"]).parquet(f"{tiny}/loans.parquet")
    reached = loan_ops.recipient_check(loans).where("is_valid").select("loan_id", "normalized")
    schedule = loan_ops.amortization_schedule(loans).join(reached, "loan_id")
    wanted = schedule.where("payment_date BETWEEN '2023-12-30' AND '2024-03-28'")
    found = reminders.due_payments(loans, date(2023, 12, 30), 90)
    assert sorted_rows(found) == sorted_rows(wanted.selectExpr("normalized AS recipient", "loan_id", "payment_date", "payment"))
    assert found.count() > 100


def test_no_loans(spark, loans, scratch):
    assert outbox(spark, scratch) == []
    reminders.remind(loans.limit(0), MONDAY, scratch)
    assert outbox(spark, scratch) == []
