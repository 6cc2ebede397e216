"""Monthly revenue snapshots over order lines chosen by modification time.

A snapshot measures one calendar month of line activity. Lines are chosen by
their own ``modified_at``; amounts, line and customer counts cover the lines
whose order header names an existing customer ("joined" lines), while the
discounted-line count covers every line of the month.

Plan shape: lines are first summed per (month, order) — a map-side partial
aggregate, so the blanket order that carries a tenth of all lines shuffles a
handful of rows — then joined to the order headers, summed per (month,
customer), checked against the customers and reduced per month, where the
distinct customer count is a plain count. A single month is selected with a half-open range on
``modified_at``, compared as it is stored instead of through ``year()`` and ``month()``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.calendar import date_literal, month_bounds, month_index, shift_years, ts_literal
from tallyframe.functions.money import line_discount, line_gross
from tallyframe.operators.lines import current_lines

SNAPSHOT_COLUMNS = [
    "snapshot_at", "source", "year", "month", "gross_amount", "discount_amount",
    "net_amount", "line_count", "discounted_line_count", "customer_count",
]


def _per_order(lines: DataFrame, keys: list[Column]) -> DataFrame:
    price, qty, disc = F.col("unit_price"), F.col("quantity"), F.col("discount")
    return lines.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(disc != 0).alias("_discounted"),
        F.sum(line_gross(price, qty)).alias("_gross"),
        F.sum(line_discount(price, qty, disc)).alias("_discount"),
        F.sum("line_total").alias("_net"),
    )


def _per_customer(per_order: DataFrame, headers: DataFrame, customers: DataFrame, keys: list[str]) -> DataFrame:
    """Per-order sums resolved to their customer and summed per (keys, customer).

    Lines whose order or customer is unknown form the NULL customer's row.
    Summing per customer first gives the distinct customer count as a plain
    count in the next step, instead of a distinct aggregate beside the sums.
    Customers are looked up after summing, so one with very many orders brings
    a single row per key.
    """
    resolved = per_order.join(headers.select("order_id", "customer_id"), "order_id", "left")
    summed = resolved.groupBy(*keys, "customer_id").agg(
        F.sum("_lines").alias("_lines"),
        F.sum("_discounted").alias("_discounted"),
        F.sum("_gross").alias("_gross"),
        F.sum("_discount").alias("_discount"),
        F.sum("_net").alias("_net"),
    )
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    return summed.join(known, "customer_id", "left").withColumn(
        "customer_id", F.when(F.col("_known"), F.col("customer_id"))
    )


def _measures() -> list[Column]:
    joined = F.col("customer_id").isNotNull()
    return [
        F.sum(F.when(joined, F.col("_gross"))).cast("decimal(38,4)").alias("gross_amount"),
        F.sum(F.when(joined, F.col("_discount"))).cast("decimal(38,4)").alias("discount_amount"),
        F.round(F.sum(F.when(joined, F.col("_net"))), 4).cast("decimal(38,4)").alias("net_amount"),
        F.coalesce(F.sum(F.when(joined, F.col("_lines"))), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.sum("_discounted"), F.lit(0)).cast("bigint").alias("discounted_line_count"),
        F.count("customer_id").alias("customer_count"),
    ]


def month_lines(lines: DataFrame, as_of: datetime, years_back: int = 0, day_column: str | None = None) -> DataFrame:
    """Line rows modified in the month of ``as_of`` shifted back ``years_back`` years.

    A half-open range on ``modified_at``. Parquet scans do not skip row groups by
    a timestamp without time zone, so that range alone reads the whole table.
    ``day_column`` names a DATE column holding the day of ``modified_at``; a scan
    skips the files and row groups, or the partitions, whose days lie outside the month.
    """
    start, nxt = month_bounds(shift_years(as_of, -years_back))
    rows = lines.where((F.col("modified_at") >= ts_literal(start)) & (F.col("modified_at") < ts_literal(nxt)))
    if day_column is None:
        return rows
    day = F.col(day_column)
    return rows.where((day >= date_literal(start)) & (day < date_literal(nxt)))


def discounted_lines(lines: DataFrame) -> DataFrame:
    """Rows with a discount that is neither zero nor NULL."""
    return lines.where(F.col("discount") != 0)


def line_totals(lines: DataFrame) -> DataFrame:
    """One row of totals over all line rows, also for an empty input."""
    price, qty, disc = F.col("unit_price"), F.col("quantity"), F.col("discount")
    return lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(disc != 0).alias("discounted_line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(line_gross(price, qty)).cast("decimal(38,4)").alias("gross_amount"),
        F.sum(line_discount(price, qty, disc)).cast("decimal(38,4)").alias("discount_amount"),
        F.round(F.sum("line_total"), 4).cast("decimal(38,4)").alias("net_amount"),
    )


def monthly_revenue(
    lines: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    as_of: datetime,
    source: str,
    years_back: int = 0,
    day_column: str | None = None,
) -> DataFrame:
    """One row of revenue measures for the month of ``as_of`` shifted back ``years_back`` years.

    ``day_column`` lets the scan skip other months, as in ``month_lines``.

    Always exactly one row: a month without lines has NULL year, month and
    amounts and zero counts.
    """
    snapshot_at = shift_years(as_of, -years_back)
    start, _ = month_bounds(snapshot_at)
    per_order = _per_order(month_lines(lines, as_of, years_back, day_column), [])
    any_line = F.count(F.lit(1)) > 0
    row = _per_customer(per_order, headers, customers, []).agg(
        F.when(any_line, F.lit(start.year)).alias("year"),
        F.when(any_line, F.lit(start.month)).alias("month"),
        *_measures(),
    )
    return row.select(
        ts_literal(snapshot_at).alias("snapshot_at"),
        F.lit(source).alias("source"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        *SNAPSHOT_COLUMNS[4:],
    )


def revenue_history(
    lines: DataFrame, headers: DataFrame, customers: DataFrame, as_of: datetime, source: str
) -> DataFrame:
    """``monthly_revenue``'s measures for every month that has lines, in one job.

    Every row is stamped with the same ``as_of``.
    """
    keys = [F.year("modified_at").alias("year"), F.month("modified_at").alias("month")]
    per_order = _per_order(lines, keys)
    grouped = _per_customer(per_order, headers, customers, ["year", "month"]).groupBy("year", "month").agg(
        *_measures()
    )
    return grouped.select(
        ts_literal(as_of).alias("snapshot_at"),
        F.lit(source).alias("source"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        *SNAPSHOT_COLUMNS[4:],
    )


def revenue_history_current(
    lines: DataFrame, headers: DataFrame, customers: DataFrame, as_of: datetime, source: str
) -> DataFrame:
    """``revenue_history`` over the latest version of each line only."""
    return revenue_history(current_lines(lines), headers, customers, as_of, source)


def ledger_month_drift(
    lines: DataFrame, headers: DataFrame, customers: DataFrame, snapshots: Sequence[datetime] | None = None
) -> DataFrame:
    """Months whose ledger snapshot differs from what their lines say now.

    A snapshot saw the lines of its month that had been written by its time. All
    snapshots are worked out in one pass: every line is marked as seen or not, the
    sums per order keep the two apart, and the seen part then counts once for the
    ledger and once for the present. ``snapshots`` are the ledger's run times, of
    which the latest counts in each month; by default noon of every month's 15th.
    """
    month = F.date_trunc("month", "modified_at").cast("timestamp_ntz")
    taken = month + F.expr("INTERVAL '14 12' DAY TO HOUR")
    if snapshots is not None:
        latest = {(s.year, s.month): s for s in sorted(snapshots)}
        if not latest:
            lines = lines.limit(0)
        else:
            pairs = [v for (y, m), s in latest.items() for v in (F.lit(12 * y + m - 1), ts_literal(s))]
            taken = F.create_map(*pairs)[month_index(F.col("modified_at"))]
    rows = lines.withColumn("snapshot_at", taken).where(F.col("snapshot_at").isNotNull())
    keys = [F.year("modified_at").alias("year"), F.month("modified_at").alias("month"), "snapshot_at"]
    per_order = _per_order(rows, [*keys, (F.col("modified_at") <= F.col("snapshot_at")).alias("seen")])
    now, then = F.lit("current"), F.lit("ledger")
    per_order = per_order.withColumn("side", F.explode(F.when(F.col("seen"), F.array(now, then)).otherwise(F.array(now)))).drop("seen")
    sides = _per_customer(per_order, headers, customers, ["year", "month", "snapshot_at", "side"]).groupBy(
        "year", "month", "snapshot_at", "side"
    ).agg(*_measures())
    measures = SNAPSHOT_COLUMNS[4:]
    both = sides.groupBy("year", "month", "snapshot_at").agg(
        *[F.max(F.when(F.col("side") == side, F.struct(*measures))).alias(side) for side in ("ledger", "current")]
    )

    def then_value(measure: str) -> Column:
        # A snapshot before the month's first line holds no amounts and zero counts.
        value = F.col(f"ledger.{measure}")
        return F.coalesce(value, F.lit(0)) if measure.endswith("_count") else value

    same = [then_value(m).eqNullSafe(F.col(f"current.{m}")) for m in measures]
    net_then, net_now = F.col("ledger.net_amount"), F.col("current.net_amount")
    return both.where(~reduce(Column.__and__, same)).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "snapshot_at",
        net_then.alias("ledger_net_amount"), net_now.alias("current_net_amount"),
        (F.coalesce(net_now, F.lit(0)) - F.coalesce(net_then, F.lit(0))).cast("decimal(38,4)").alias("net_change"),
        then_value("line_count").alias("ledger_line_count"), F.col("current.line_count").alias("current_line_count"),
    )
