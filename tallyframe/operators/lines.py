"""Order line operators: per-line amounts, versions, customer resolution and checks.

The order line feed is a change feed: rows can repeat exactly, and a line can
arrive again later as a new version (same ``line_id``, later ``modified_at``).
Rows equal in ``(line_id, modified_at)`` are copies, so that pair identifies a
distinct row.

One order (a blanket order) can carry a large share of all lines. Operators
that only need per-order facts aggregate lines by order first, which Spark does
map-side before the shuffle, so the hot order never lands whole in one task.
Operators that must return individual lines join them to headers with
``join_lookup``, which spreads the rows of such hot orders over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import whole_days
from tallyframe.functions.money import line_discount, line_gross, line_net
from tallyframe.operators.joins import join_lookup

LINE_COLUMNS = [
    "line_id", "order_id", "product_id", "unit_price",
    "quantity", "discount", "line_total", "modified_at",
]


def line_amounts(lines: DataFrame) -> DataFrame:
    """Gross, discount (four places) and net amount of every line row.

    Narrow projection: no shuffle. A NULL input makes the amounts that use it
    NULL; net is gross minus the rounded discount.
    """
    gross = line_gross(F.col("unit_price"), F.col("quantity"))
    disc = line_discount(F.col("unit_price"), F.col("quantity"), F.col("discount"))
    return lines.select(
        "line_id",
        "order_id",
        "modified_at",
        gross.cast("decimal(38,4)").alias("gross_amount"),
        disc.cast("decimal(38,4)").alias("discount_amount"),
        (gross - disc).cast("decimal(38,4)").alias("net_amount"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct row of the feed once; all versions of a line kept."""
    return lines.select(*LINE_COLUMNS).distinct()


def current_lines(lines: DataFrame) -> DataFrame:
    """The latest version of every line: one row per ``line_id``.

    A ``row_number() = 1`` filter; Spark plans it with a partial group limit
    before the shuffle, so repeated rows are dropped map-side.
    """
    newest = Window.partitionBy("line_id").orderBy(F.col("modified_at").desc())
    return (
        lines.select(*LINE_COLUMNS)
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def order_customers(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, customer_id) of headers whose customer exists; a customer with very many orders is spread."""
    known = customers.select("customer_id").distinct()
    return join_lookup(headers.select("order_id", "customer_id"), known, "customer_id").select("order_id", "customer_id")


def line_customers(lines: DataFrame, headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines that reach a customer through their order header, with that customer."""
    rows = lines.select("line_id", "order_id", "modified_at", "line_total")
    return join_lookup(rows, order_customers(headers, customers), "order_id").select(
        "line_id", "order_id", "customer_id", "modified_at", "line_total"
    )


def orphan_lines(lines: DataFrame, headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines that drop out of the revenue joins, with the reason.

    The reason is settled per order first: the distinct order ids of the
    lines (aggregated map-side) are checked against headers and customers,
    and only the failing orders are joined back to the lines.
    """
    headed = headers.select("order_id").distinct().withColumn("_header", F.lit(True))
    failing = (
        lines.select("order_id").distinct()
        .join(order_customers(headers, customers), "order_id", "left_anti")
        .join(headed, "order_id", "left")
        .select("order_id", F.when(F.col("_header"), "no_customer").otherwise("no_order").alias("reason"))
    )
    rows = lines.select("line_id", "order_id", "modified_at")
    return join_lookup(rows, failing, "order_id").select("line_id", "order_id", "modified_at", "reason")


def key_violations(rows: DataFrame, key: str, columns: list[str], versions: str | None = None) -> DataFrame:
    """Key values on two or more rows, plus the NULL key when present.

    ``row_count`` counts rows, ``distinct_rows`` distinct full rows (NULL equal
    to NULL) and, when ``versions`` names a column, ``version_count`` its
    distinct values. Rows are first grouped whole (map-side), so a key with
    millions of exact repeats shuffles one row per map task.
    """
    per_row = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ]
    if versions:
        aggs.append(F.count_distinct(versions).alias("version_count"))
    grouped = per_row.groupBy(key).agg(*aggs)
    return grouped.where((F.col("row_count") >= 2) | F.col(key).isNull())


def line_key_violations(lines: DataFrame) -> DataFrame:
    """Line ids repeated or NULL, with row, distinct-row and version counts."""
    return key_violations(lines, "line_id", LINE_COLUMNS, versions="modified_at").select(
        "line_id", "row_count", "distinct_rows", "version_count"
    )


def line_rejection(lines: DataFrame) -> DataFrame:
    """Adds ``reason``: the first ingestion rule a row breaks, NULL when valid."""
    reason = (
        F.when(F.col("unit_price").isNull(), F.lit("null_price"))
        .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
        .when((F.col("discount") < 0) | (F.col("discount") > 1), F.lit("bad_discount"))
    )
    return lines.withColumn("reason", reason)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Distinct valid rows of the feed."""
    return (
        line_rejection(distinct_lines(lines)).where(F.col("reason").isNull()).select(*LINE_COLUMNS)
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Distinct invalid rows of the feed with the first rule each breaks."""
    return (
        line_rejection(distinct_lines(lines))
        .where(F.col("reason").isNotNull())
        .select("line_id", "order_id", "unit_price", "quantity", "discount", "modified_at", "reason")
    )


def line_total_mismatches(lines: DataFrame) -> DataFrame:
    """Distinct rows whose stored total disagrees with price, quantity and discount."""
    expected = F.round(line_net(F.col("unit_price"), F.col("quantity"), F.col("discount")), 6)
    rows = distinct_lines(lines).where(F.col("unit_price").isNotNull())
    return (
        rows.withColumn("expected_total", expected.cast("decimal(38,6)"))
        .where(F.col("line_total").isNull() | (F.col("line_total") != F.col("expected_total")))
        .select(
            "line_id",
            "modified_at",
            "line_total",
            "expected_total",
            (F.col("line_total") - F.col("expected_total")).cast("decimal(38,6)").alias("difference"),
        )
    )


def late_line_changes(lines: DataFrame, headers: DataFrame, min_days: int = 30) -> DataFrame:
    """Distinct line rows written at least ``min_days`` whole days after their order date."""
    dated = headers.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    rows = distinct_lines(lines).select("line_id", "order_id", "modified_at")
    joined = join_lookup(rows, dated, "order_id", counted=lines).withColumn(
        "days_late", whole_days(F.col("order_date"), F.col("modified_at"))
    )
    months_apart = (F.year("modified_at") * 12 + F.month("modified_at")) - (
        F.year("order_date") * 12 + F.month("order_date")
    )
    return joined.where(F.col("days_late") >= min_days).select(
        "line_id",
        "order_id",
        "order_date",
        "modified_at",
        "days_late",
        months_apart.cast("int").alias("months_apart"),
    )


def line_change_history(lines: DataFrame) -> DataFrame:
    """First against latest version of every line that has two or more versions.

    Repeats are folded into one row per (line, modified_at) first; rows equal
    in both are copies, so any of them carries the version's values.
    """
    values = F.struct("quantity", "discount", "line_total")
    versions = lines.groupBy("line_id", "modified_at").agg(F.first(values).alias("_values"))
    per_line = versions.groupBy("line_id").agg(
        F.min("modified_at").alias("first_at"),
        F.max("modified_at").alias("last_at"),
        F.count(F.lit(1)).alias("version_count"),
        F.min_by("_values", F.col("modified_at")).alias("_first"),
        F.max_by("_values", F.col("modified_at")).alias("_last"),
    )
    return per_line.where(F.col("version_count") >= 2).select(
        "line_id",
        "first_at",
        "last_at",
        "version_count",
        F.col("_first.quantity").alias("first_quantity"),
        F.col("_last.quantity").alias("last_quantity"),
        F.col("_first.discount").alias("first_discount"),
        F.col("_last.discount").alias("last_discount"),
        F.col("_first.line_total").alias("first_line_total"),
        F.col("_last.line_total").alias("last_line_total"),
        (F.col("_last.line_total") - F.col("_first.line_total"))
        .cast("decimal(38,6)")
        .alias("total_change"),
    )


def discount_usage_by_month(lines: DataFrame) -> DataFrame:
    """Discount frequency and mean size per month of line modification."""
    discounted = F.count_if(F.col("discount").isNotNull() & (F.col("discount") != 0))
    grouped = lines.groupBy(
        F.year("modified_at").alias("year"), F.month("modified_at").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        discounted.alias("discounted_lines"),
        F.count_if(F.col("discount").isNull()).alias("missing_discount"),
        F.sum("discount").alias("_discount_sum"),
        F.count("discount").alias("_discount_n"),
    )
    return grouped.select(
        "year",
        "month",
        "line_count",
        "discounted_lines",
        "missing_discount",
        F.when(
            F.col("_discount_n") > 0,
            F.col("_discount_sum").cast("double") / F.col("_discount_n").cast("double"),
        ).alias("avg_discount"),
        (F.col("discounted_lines").cast("double") / F.col("line_count").cast("double")).alias(
            "share_discounted"
        ),
    )


def orders_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers whose order id appears on no line row at all."""
    line_orders = lines.select("order_id").distinct()
    return headers.join(line_orders, "order_id", "left_anti").select(
        "order_id", "customer_id", "employee_id", "order_date", "freight"
    )


def order_size_distribution(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Number of orders per count of distinct line ids, over orders with a header."""
    per_order = (
        lines.select("order_id", "line_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines_per_order"))
        .join(headers.select("order_id"), "order_id", "left_semi")
    )
    return per_order.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("order_count"))
