"""Streaming jobs end with the batch answer, across several batches and a restart."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import sorted_rows

from tallyframe.operators import lines as line_ops
from tallyframe.operators import loans as loan_ops
from tallyframe.operators import revenue as rev
from tallyframe.operators import warehouse as wh
from tallyframe.plans import streams
from tallyframe.sources.tables import Tables
from tallyframe.streaming import jobs


def rows(df):
    return sorted_rows(df)


def split_feed(spark, source: str, name: str, target: str, parts: int) -> list[str]:
    """Write ``name`` of ``source`` into ``parts`` files, oldest rows first, one folder each."""
    df = Tables(spark, source).__getattr__(name)
    order = "modified_at" if name == "order_lines" else "applied_at"
    staged = f"{target}/_staged_{name}"
    df.repartitionByRange(parts, order).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return [os.path.join(staged, f) for f in files]


def arrive(files: list[str], folder: str, name: str) -> None:
    """Make ``files`` appear in the table folder ``folder/name.parquet``."""
    table = os.path.join(folder, f"{name}.parquet")
    os.makedirs(table, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(table, os.path.basename(f)))


@pytest.fixture()
def feed(spark, tiny, scratch):
    files = split_feed(spark, tiny, "order_lines", scratch, 4)
    folder = os.path.join(scratch, "incoming")
    return files, folder


def test_revenue_stream_restarts_without_loss_or_double_count(spark, tiny, scratch, feed):
    files, folder = feed
    t = Tables(spark, tiny)
    run = jobs.StreamRun(os.path.join(scratch, "revenue"))
    arrive(files[:2], folder, "order_lines")
    jobs.revenue_stream_monthly(jobs.read_stream(spark, folder, "order_lines", 1), t.order_headers, t.customers, run)
    arrive(files[2:], folder, "order_lines")
    _, sink = jobs.revenue_stream_monthly(jobs.read_stream(spark, folder, "order_lines", 1), t.order_headers, t.customers, run)
    batch = rev.revenue_history(t.order_lines, t.order_headers, t.customers, datetime(2030, 1, 1), "s").drop("snapshot_at", "source")
    assert rows(spark.read.parquet(sink.current_path())) == rows(batch)


def test_fact_stream_matches_batch_fact(spark, tiny, scratch, feed):
    files, folder = feed
    t = Tables(spark, tiny)
    run = jobs.StreamRun(f"{scratch}/fact")
    for part in (files[:1], files[1:]):  # the second start goes on from the checkpoint
        arrive(part, folder, "order_lines")
        _, sink = jobs.fact_orders_stream(jobs.read_stream(spark, folder, "order_lines", 1), t.order_headers, run)
    assert rows(spark.read.parquet(sink.current_path())) == rows(wh.fact_orders(t.order_headers, t.order_lines))


def test_dedup_and_current_lines_streams(spark, tiny, scratch, feed):
    files, folder = feed
    lines = Tables(spark, tiny).order_lines
    arrive(files[:1], folder, "order_lines")
    dedup_run, current_run = jobs.StreamRun(f"{scratch}/d"), jobs.StreamRun(f"{scratch}/c")
    jobs.dedup_lines_stream(jobs.read_stream(spark, folder, "order_lines", 1), dedup_run)
    jobs.current_lines_stream(jobs.read_stream(spark, folder, "order_lines", 1), current_run)
    arrive(files[1:], folder, "order_lines")
    jobs.dedup_lines_stream(jobs.read_stream(spark, folder, "order_lines", 1), dedup_run)
    _, target = jobs.current_lines_stream(jobs.read_stream(spark, folder, "order_lines", 1), current_run)
    assert rows(spark.read.parquet(dedup_run.sink)) == rows(line_ops.distinct_lines(lines))
    assert rows(target.read()) == rows(line_ops.current_lines(lines))


def test_daily_windows_count_every_row(spark, tiny, scratch, feed):
    files, folder = feed
    arrive(list(reversed(files)), folder, "order_lines")
    result = streams.revenue_daily_windows(spark, folder, f"{scratch}/w", max_files_per_trigger=1)
    assert result.groupBy().sum("line_count").first()[0] == Tables(spark, tiny).order_lines.count()
    assert result.count() == Tables(spark, tiny).order_lines.select(F.to_date("modified_at")).distinct().count()


def test_loan_statement_stream_sends_each_loan_once(spark, tiny, scratch):
    files = split_feed(spark, tiny, "loans", scratch, 3)
    folder = os.path.join(scratch, "incoming")
    run = jobs.StreamRun(f"{scratch}/outbox")
    arrive(files[:2], folder, "loans")
    jobs.loan_statement_stream(jobs.read_stream(spark, folder, "loans", 1), run, "s")
    arrive(files[2:], folder, "loans")
    jobs.loan_statement_stream(jobs.read_stream(spark, folder, "loans", 1), run, "s")
    loans = Tables(spark, tiny).loans
    expected = loan_ops.outbox_from_balances(loan_ops.with_balances(loans), "s")
    got = spark.read.parquet(run.sink)
    assert rows(got) == rows(expected)
    assert got.count() == got.select("loan_id").distinct().count()


def test_late_rows_are_set_aside_and_days_finalised_once(spark, tiny, scratch, feed):
    files, folder = feed
    run = jobs.StreamRun(f"{scratch}/late")
    # newest rows first, so older files arrive after the watermark has moved past them
    arrive(list(reversed(files)), folder, "order_lines")
    jobs.late_lines_watermark(jobs.read_stream(spark, folder, "order_lines", 1), run, lateness_hours=24 * 30)
    days = jobs.daily_totals_with_late_rows(spark, run)
    total = Tables(spark, tiny).order_lines.count()
    counted = days.agg(F.sum("line_count"), F.sum("late_rows")).first()
    assert counted[0] + counted[1] == total
    assert counted[1] > 0
    assert days.count() == days.select("window_start").distinct().count()
    assert {r.status for r in days.select("status").distinct().collect()} <= {"final", "open"}


def test_a_row_of_a_day_still_open_is_not_late(spark, scratch):
    # made-up lines: the second file's first row is older than the watermark, but its day has not ended by then
    folder, run = f"{scratch}/open", jobs.StreamRun(f"{scratch}/open-days")
    columns = "line_id bigint, modified_at timestamp_ntz, line_total decimal(38,6)"
    for rows_in in ([(1, datetime(2024, 1, 13, 12))], [(2, datetime(2024, 1, 11, 9)), (3, datetime(2024, 1, 10, 9))]):
        lines = spark.createDataFrame([(k, t, Decimal(1)) for k, t in rows_in], columns)
        lines.coalesce(1).write.mode("append").parquet(folder)
        jobs.late_lines_watermark(spark.readStream.schema(columns).parquet(folder), run, lateness_hours=48)
    days = {r["window_start"].day: r for r in jobs.daily_totals_with_late_rows(spark, run).collect()}
    assert (days[11]["line_count"], days[11]["late_rows"], days[11]["status"]) == (1, 0, "open")
    assert (days[10]["line_count"], days[10]["late_rows"], days[10]["status"]) == (0, 1, "final")
