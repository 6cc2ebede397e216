"""Order lines stored by calendar month, so that a monthly job reads its month alone.

The table is partitioned by ``month_start`` and has one more column than the
feed, ``modified_on``, the DATE of ``modified_at``: Parquet scans skip files and
row groups by a date, which they don't do by a timestamp without time zone.

``store_by_month`` may run as often as it likes. A mark per month (its row count and
a sum of row hashes, whatever the order of rows) tells which months differ from
the last run; only those are written, each replaced as a whole. A run that stops
half way leaves its months unmarked, and the next one writes them again. Months
that the feed doesn't hold at all stay as they are.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.calendar import date_literal
from tallyframe.sources.storage import VersionedTable
from tallyframe.sources.tables import ORDER_LINES

#: Rows of one file, so that a month of any size is written by many tasks.
FILE_ROWS = 4_000_000

STORED_LINES = T.StructType([*ORDER_LINES.fields, T.StructField("modified_on", T.DateType()), T.StructField("month_start", T.DateType())])
MARKS = T.StructType([
    T.StructField("month_start", T.DateType()), T.StructField("row_count", T.LongType()), T.StructField("row_hashes", T.DecimalType(38, 0)),
])


def _month() -> F.Column:
    return F.trunc(F.to_date("modified_at"), "month")


def store_by_month(lines: DataFrame, root: str, file_rows: int = FILE_ROWS) -> list[date]:
    """Bring the table in ``root`` level with ``lines`` and return the months that were written."""
    marks = VersionedTable(lines.sparkSession, f"{root}/marks", MARKS)
    known = {r["month_start"]: r for r in marks.read().collect()}
    columns = ORDER_LINES.fieldNames()
    # One row per calendar month.
    found = lines.groupBy(_month().alias("month_start")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("decimal(38,0)").alias("row_hashes")
    ).collect()
    changed = [r for r in found if r != known.get(r["month_start"])]
    if not changed:
        return []
    parts = F.create_map(*[F.lit(v) for r in changed for v in (r["month_start"], -(-r["row_count"] // file_rows))])
    rows = lines.select(*columns, F.to_date("modified_at").alias("modified_on"), _month().alias("month_start"))
    rows = rows.where(F.col("month_start").isin([r["month_start"] for r in changed]))
    part = F.pmod(F.xxhash64("line_id", "modified_at"), parts[F.col("month_start")])
    (
        rows.repartition("month_start", part).sortWithinPartitions("month_start", "modified_on")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_start").parquet(f"{root}/lines")
    )
    marks.commit(lines.sparkSession.createDataFrame([*(known | {r["month_start"]: r for r in changed}).values()], MARKS))
    return sorted(r["month_start"] for r in changed)


def read_by_month(spark: SparkSession, root: str, month: datetime | date | None = None) -> DataFrame:
    """The stored lines, or those of one month; no file of another month is read then."""
    lines = spark.read.schema(STORED_LINES).parquet(f"{root}/lines")
    return lines if month is None else lines.where(F.col("month_start") == date_literal(date(month.year, month.month, 1)))


def stored_months(lines: DataFrame) -> DataFrame:
    """What each month of a table stored by month holds."""
    return lines.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("line_id").alias("line_count"),
        F.sum("line_total").cast("decimal(38,6)").alias("line_total_sum"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
    )
