"""Streaming versions of the jobs: kept up to date as rows arrive, restartable from a checkpoint.

Sources are Parquet folders read with Structured Streaming; static tables
(headers, customers) are joined to each micro-batch. Exactly-once results
come from three patterns:

- Spark's file sink, whose commit log makes each batch's files visible once
  (streaming deduplication, the loan outbox).
- Stateful aggregations in ``update`` mode, kept per order so that no order,
  however large, meets a join line by line. ``foreachBatch`` upserts the changed
  orders into a table of their own, works out the result rows they belong
  to anew from it, and upserts those into the sink. Each update carries an order's full current
  value, so replaying a batch after a failure rewrites the same values
  (revenue, order fact, daily windows).
- Merges that are idempotent by construction: keeping the newest row per
  line id gives the same table however often a batch is merged (current lines).

The sink thus always holds finished rows: whole months, fact rows or days,
with exact distinct counts and sums that were rounded once.

Checkpoints and sinks live under a folder the caller passes, on storage every
executor reaches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.calendar import ts_literal
from tallyframe.functions.money import line_discount, line_gross
from tallyframe.operators import loans as loan_ops
from tallyframe.operators.lines import LINE_COLUMNS, current_lines, order_customers
from tallyframe.operators.warehouse import FACT_KEYS, fact_from_order_state, order_line_totals
from tallyframe.sources.storage import VersionedTable, is_directory, path_exists
from tallyframe.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``folder`` as a stream of arriving files, with its declared schema.

    A table stored as a directory of files streams that directory; a table
    stored as one file streams its folder, filtered to that file's name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(table: VersionedTable, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``table`` whose keys appear in ``updates`` (NULL keys match NULL)."""
    current = table.read()
    kept = current.join(updates, _null_safe_on(current, updates, keys), "left_anti")
    table.commit(kept.unionByName(updates.select(*table.schema.fieldNames())))


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its sink."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def orders(self) -> str:
        return f"{self.root}/orders"

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"


def _run(writer, available_now: bool):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _keep_results(
    per_order: DataFrame,
    run: StreamRun,
    order_keys: list[str],
    result_keys: list[str],
    results: Callable[[DataFrame], DataFrame],
    resolve: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    available_now: bool = True,
):
    """Keep the sink at ``results`` of all orders seen so far, rewriting only rows whose orders changed.

    ``per_order`` is an aggregation of the stream with one row per ``order_keys``;
    ``resolve`` joins a batch of its rows to static tables. ``result_keys`` are
    columns of both the resolved and the result rows. Returns the query and the sink table.
    """
    spark = per_order.sparkSession
    shape = resolve(spark.createDataFrame([], per_order.schema))
    orders = VersionedTable(spark, run.orders, shape.schema)
    sink = VersionedTable(spark, run.sink, results(shape).schema)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        # The batch is read by both merges; keep one computation of it.
        batch = resolve(batch).persist()
        try:
            upsert(orders, batch, order_keys)
            changed = batch.select(*result_keys).distinct()
            stored = orders.read()
            upsert(sink, results(stored.join(changed, _null_safe_on(stored, changed, result_keys), "left_semi")), result_keys)
        finally:
            batch.unpersist()

    writer = per_order.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint).foreachBatch(write_batch)
    return _run(writer, available_now), sink


def month_order_sums(lines: DataFrame) -> DataFrame:
    """Revenue measures of a line stream per month of modification and order."""
    price, qty, disc = F.col("unit_price"), F.col("quantity"), F.col("discount")
    return lines.groupBy(F.year("modified_at").alias("year"), F.month("modified_at").alias("month"), "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(disc != 0).alias("discounted"),
        F.sum(line_gross(price, qty)).cast("decimal(38,4)").alias("gross"),
        F.sum(line_discount(price, qty, disc)).cast("decimal(38,4)").alias("discount"),
        F.sum("line_total").cast("decimal(38,6)").alias("net"),
    )


def monthly_measures(orders: DataFrame) -> DataFrame:
    """Monthly revenue measures from per-order sums with their ``customer_id``, NULL where it is unknown."""
    sums = ["lines", "discounted", "gross", "discount", "net"]
    customers = orders.groupBy("year", "month", "customer_id").agg(*[F.sum(c).alias(c) for c in sums])
    joined = F.col("customer_id").isNotNull()
    return customers.groupBy("year", "month").agg(
        F.sum(F.when(joined, F.col("gross"))).cast("decimal(38,4)").alias("gross_amount"),
        F.sum(F.when(joined, F.col("discount"))).cast("decimal(38,4)").alias("discount_amount"),
        F.round(F.sum(F.when(joined, F.col("net"))), 4).cast("decimal(38,4)").alias("net_amount"),
        F.coalesce(F.sum(F.when(joined, F.col("lines"))), F.lit(0)).cast("bigint").alias("line_count"),
        F.sum("discounted").cast("bigint").alias("discounted_line_count"),
        F.count("customer_id").alias("customer_count"),
    ).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "gross_amount", "discount_amount",
        "net_amount", "line_count", "discounted_line_count", "customer_count",
    )


def revenue_stream_monthly(
    lines: DataFrame, headers: DataFrame, customers: DataFrame, run: StreamRun, available_now: bool = True
):
    """Keep the monthly revenue measures in the sink up to date from a line stream."""
    known = order_customers(headers, customers)
    return _keep_results(
        month_order_sums(lines), run, ["year", "month", "order_id"], ["year", "month"], monthly_measures,
        lambda batch: batch.join(known, "order_id", "left"), available_now,
    )


def fact_orders_stream(lines: DataFrame, headers: DataFrame, run: StreamRun, available_now: bool = True):
    """Keep the order fact in the sink up to date from a line stream."""
    header_cols = headers.select("order_id", "customer_id", "employee_id", "shipper_id", F.col("order_date").alias("date_id"), "freight")
    totals = order_line_totals(lines).select(
        "order_id", "line_count", F.col("_gross").cast("decimal(38,4)").alias("gross"),
        F.col("_discount").cast("decimal(38,8)").alias("discount"), F.col("_subtotal").cast("decimal(38,8)").alias("subtotal"),
    )
    return _keep_results(
        totals, run, ["order_id"], FACT_KEYS, fact_from_order_state, lambda batch: batch.join(header_cols, "order_id"), available_now
    )


def dedup_lines_stream(lines: DataFrame, run: StreamRun, available_now: bool = True):
    """Pass new distinct line rows to a Parquet sink, dropping rows delivered before.

    Rows equal in (line_id, modified_at) are copies of each other, so the
    deduplication state keeps just that pair per row seen.
    """
    deduped = lines.dropDuplicates(["line_id", "modified_at"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", run.sink)
        .option("checkpointLocation", run.checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def current_lines_stream(lines: DataFrame, run: StreamRun, available_now: bool = True):
    """Merge each batch into a current-lines table by line id, the newest modification winning."""
    target = VersionedTable(lines.sparkSession, run.sink, SCHEMAS["order_lines"])

    def merge(batch: DataFrame, _batch_id: int) -> None:
        target.commit(current_lines(target.read().unionByName(batch.select(*LINE_COLUMNS))))

    writer = lines.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(merge)
    return _run(writer, available_now), target


def daily_window_state(lines: DataFrame) -> DataFrame:
    """Per (one-day window, order) line counts and totals; no watermark, so late rows count."""
    return lines.groupBy(F.window("modified_at", "1 day"), "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").cast("decimal(38,6)").alias("total"),
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "order_id",
        "lines",
        "total",
    )


def daily_windows_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("window_start", "window_end").agg(
        F.sum("lines").cast("bigint").alias("line_count"),
        F.sum("total").cast("decimal(38,6)").alias("line_total_sum"),
        F.count(F.lit(1)).alias("distinct_orders"),
    )


def revenue_daily_windows(lines: DataFrame, run: StreamRun, available_now: bool = True):
    """Keep daily line totals in the sink up to date from a line stream."""
    day = ["window_start", "window_end"]
    return _keep_results(daily_window_state(lines), run, [*day, "order_id"], day, daily_windows_from_state, available_now=available_now)


def loan_statement_stream(loans: DataFrame, run: StreamRun, subject: str, available_now: bool = True):
    """Append one outbox message per new valid loan with an e-mail, each loan once.

    Loan requests equal in ``loan_id`` are copies, so the deduplication state
    keeps one key per loan seen; the fold and rendering are per row.
    """
    fresh = loans.dropDuplicates(["loan_id"])
    outbox = loan_ops.outbox_from_balances(loan_ops.with_balances(fresh, deduplicate=False), subject)
    writer = (
        outbox.writeStream.format("parquet")
        .option("path", run.sink)
        .option("checkpointLocation", run.checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("body_format", T.StringType()),
    ]
)


PARTIALS_SCHEMA = "line_count bigint, line_total_sum decimal(38,6), batch_id int, day date"
PROGRESS_SCHEMA = "watermark timestamp_ntz, batch_id int"


def _day_end(day: Column) -> Column:
    return F.date_add(day, 1).cast("timestamp_ntz")


def late_lines_watermark(lines: DataFrame, run: StreamRun, lateness_hours: int = 48, available_now: bool = True):
    """Daily line totals with a lateness limit; a day is final once the watermark passes its end.

    Each micro-batch sums its rows per day into ``partials`` and notes its own
    watermark, the newest ``modified_at`` minus the limit, in ``progress``. Rows
    of a day that earlier batches' watermarks had already passed are set aside
    in ``late`` instead; rows of a day still open always count.

    Every write goes to a directory of its own batch id and is overwritten
    on replay, and only earlier batches' records are read, so a batch that
    is retried after a failure produces the same files.
    """
    root, lateness = run.sink, timedelta(hours=lateness_hours)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, passed = batch.sparkSession, None
        if path_exists(spark, f"{root}/progress"):
            progress = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{root}/progress")
            passed = progress.where(F.col("batch_id") < batch_id).agg(F.max("watermark")).first()[0]
        day = F.to_date("modified_at")
        late = _day_end(day) <= ts_literal(passed) if passed is not None else F.lit(False)
        batch = batch.persist()
        try:
            batch.where(late).write.mode("overwrite").parquet(f"{root}/late/batch_id={batch_id}")
            batch.where(~late).groupBy(day.alias("day")).agg(
                F.count(F.lit(1)).alias("line_count"),
                F.sum("line_total").cast("decimal(38,6)").alias("line_total_sum"),
            ).write.mode("overwrite").parquet(f"{root}/partials/batch_id={batch_id}")
            batch.agg((F.max("modified_at") - F.lit(lateness)).alias("watermark")).write.mode("overwrite").parquet(
                f"{root}/progress/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(handle)
    return _run(writer, available_now)


def daily_totals_with_late_rows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Final and still-open days with their totals, and the rows set aside per day.

    ``status`` is ``final`` for days the watermark has passed and ``open`` for
    the rest; ``late_rows`` counts rows that arrived after their day closed.
    """
    root = run.sink

    def read(path: str, schema: str | T.StructType) -> DataFrame:
        if path_exists(spark, path):
            return spark.read.schema(schema).parquet(path)
        return spark.createDataFrame([], schema)

    passed = read(f"{root}/progress", PROGRESS_SCHEMA).agg(F.max("watermark")).first()[0]
    is_final = _day_end(F.col("day")) <= ts_literal(passed) if passed is not None else F.lit(False)
    days = read(f"{root}/partials", PARTIALS_SCHEMA).groupBy("day").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("line_total_sum").cast("decimal(38,6)").alias("line_total_sum"),
    )
    days = days.withColumn("status", F.when(is_final, "final").otherwise("open"))
    late = (
        read(f"{root}/late", SCHEMAS["order_lines"])
        .groupBy(F.to_date("modified_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    return days.join(late, "day", "full").select(
        F.col("day").cast("timestamp_ntz").alias("window_start"),
        _day_end(F.col("day")).alias("window_end"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "line_total_sum",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce("status", F.lit("final")).alias("status"),
    )
