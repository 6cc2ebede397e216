"""The revenue ledger: ids, clearing, resumable backfill and merging by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tallyframe.operators import revenue as rev
from tallyframe.sources.ledger import LEDGER_SCHEMA, Ledger
from tallyframe.sources.tables import Tables


def snapshot(t, as_of):
    return rev.monthly_revenue(t.order_lines, t.order_headers, t.customers, as_of, "orders")


def test_append_append_clear_append_keeps_ids_going(spark, tiny, scratch):
    t = Tables(spark, tiny)
    ledger = Ledger(spark, scratch).create()
    ledger.append(snapshot(t, datetime(2023, 1, 5)))
    ledger.append(snapshot(t, datetime(2023, 1, 6)))
    assert sorted(r.id for r in ledger.read().collect()) == [1, 2]
    ledger.clear()
    cleared = ledger.read()
    assert cleared.count() == 0 and cleared.schema == LEDGER_SCHEMA
    ledger.append(snapshot(t, datetime(2023, 3, 6)))
    final = ledger.read().collect()
    assert [(r.id, r.year, r.month) for r in final] == [(3, 2023, 3)]
    assert spark.table(ledger.table).count() == 1


def test_reopened_ledger_continues_ids(spark, tiny, scratch):
    t = Tables(spark, tiny)
    Ledger(spark, scratch).create().append(snapshot(t, datetime(2023, 1, 5)))
    reopened = Ledger(spark, scratch).create()
    reopened.clear()
    reopened.append(snapshot(t, datetime(2031, 1, 5)))
    r = reopened.read().first()
    assert (r.id, r.year, r.line_count) == (2, None, 0)


def test_backfill_resumes_without_repeating_months(spark, tiny, scratch):
    t = Tables(spark, tiny)
    history = rev.revenue_history(t.order_lines, t.order_headers, t.customers, datetime(2030, 1, 1), "orders")
    whole = Ledger(spark, f"{scratch}/whole").create()
    whole.backfill(history)
    expected = sorted(tuple(r) for r in whole.read().collect())
    assert [r[0] for r in expected] == list(range(1, len(expected) + 1))

    stopped = Ledger(spark, f"{scratch}/stopped").create()
    first_year = history.agg(F.min("year")).first()[0]
    stopped.append(history.where(F.col("year") == first_year))  # the part written before a stop
    stopped.backfill(history, months_per_commit=7)
    assert sorted(tuple(r) for r in stopped.read().collect()) == expected
    assert stopped.backfill(history) == 0


def test_merge_replaces_month_and_keeps_id(spark, tiny, scratch):
    t = Tables(spark, tiny)
    ledger = Ledger(spark, scratch).create()
    for as_of in [datetime(2031, 1, 1), datetime(2023, 5, 1), datetime(2023, 6, 1), datetime(2023, 5, 20)]:
        ledger.merge(snapshot(t, as_of))
    got = {(r.year, r.month): (r.id, r.snapshot_at) for r in ledger.read().collect()}
    assert got == {(2023, 5): (1, datetime(2023, 5, 20)), (2023, 6): (2, datetime(2023, 6, 1))}
