"""The revenue ledger: a persistent table of monthly snapshots with increasing ids.

Layout under the ledger location:

- ``rows/``: the ledger's contents as a ``VersionedTable``; every change
  writes a new version and the catalog table is switched to it.
- ``ids/``: an append-only record of the highest id handed out. Parquet
  tables have no identity columns, and clearing the rows must not restart
  the ids, so the high-water mark lives beside the rows.

Ids: the next snapshot gets ``max(high-water mark, largest stored id) + 1``.
Rows are written before the mark, so a stop between the two loses nothing:
the stored ids still count. The ledger assumes one writer at a time, as a
scheduled monthly job is.

The ledger holds one row per (source, month) and run, so it stays small
whatever the size of the order tables; numbering new rows in one window
touches only the new snapshot rows.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources.storage import VersionedTable, path_exists

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("gross_amount", T.DecimalType(38, 4)),
        T.StructField("discount_amount", T.DecimalType(38, 4)),
        T.StructField("net_amount", T.DecimalType(38, 4)),
        T.StructField("line_count", T.LongType()),
        T.StructField("discounted_line_count", T.LongType()),
        T.StructField("customer_count", T.LongType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
MONTH_KEY = ["source", "year", "month"]

_IDS_SCHEMA = T.StructType(
    [T.StructField("high_water", T.LongType()), T.StructField("written_at", T.TimestampNTZType())]
)


class Ledger:
    """A revenue ledger at ``location``, published as catalog table ``database.table``."""

    def __init__(self, spark: SparkSession, location: str, database: str = "revenue", table: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        # One catalog entry per ledger location unless the caller names it.
        name = table or "ledger_" + hashlib.sha1(self.location.encode()).hexdigest()[:12]
        self.table = f"`{database}`.`{name}`"
        self.rows = VersionedTable(spark, f"{self.location}/rows", LEDGER_SCHEMA)
        self._ids_path = f"{self.location}/ids"

    def create(self) -> "Ledger":
        """Create the namespace and an empty ledger table when missing."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}/_database'"
        )
        if not self.rows.exists():
            self.rows.commit(self.spark.createDataFrame([], LEDGER_SCHEMA))
        self.rows.register(self.table)
        return self

    def read(self) -> DataFrame:
        return self.rows.read()

    def high_water(self) -> int:
        """The largest id ever handed out (0 for a new ledger)."""
        stored = self.read().agg(F.max("id")).first()[0] or 0
        marked = None
        if path_exists(self.spark, self._ids_path):
            marked = self.spark.read.schema(_IDS_SCHEMA).parquet(self._ids_path).agg(F.max("high_water")).first()[0]
        return max(stored, marked or 0)

    def _mark(self, high_water: int) -> None:
        now = datetime.now().replace(microsecond=0).isoformat(sep=" ")
        self.spark.createDataFrame([(high_water, None)], _IDS_SCHEMA).withColumn(
            "written_at", F.lit(now).cast("timestamp_ntz")
        ).write.mode("append").parquet(self._ids_path)

    def _with_ids(self, snapshots: DataFrame, order_by: list[str], first_id: int) -> DataFrame:
        numbering = Window.orderBy(*order_by)
        return snapshots.withColumn("id", (F.row_number().over(numbering) + F.lit(first_id - 1)).cast("bigint"))

    def _stage(self, snapshots: DataFrame) -> DataFrame:
        """Write incoming snapshot rows once under the ledger and read them back.

        The rows are computed from the order tables a single time; counting,
        numbering and merging then read the small staged copy.
        """
        path = f"{self.location}/incoming/{uuid.uuid4().hex}"
        snapshots.select(*LEDGER_COLUMNS[1:]).write.mode("error").parquet(path)
        return self.spark.read.parquet(path)

    def append(self, snapshots: DataFrame, order_by: list[str] | None = None) -> int:
        """Append snapshot rows with the next ids, in ``order_by`` order; returns rows added."""
        new = self._stage(snapshots)
        count = new.count()
        if count == 0:
            return 0
        high = self.high_water()
        numbered = self._with_ids(new, order_by or ["year", "month"], high + 1)
        self.rows.commit(self.read().unionByName(numbered.select(*LEDGER_COLUMNS)))
        self._mark(high + count)
        self.rows.register(self.table)
        return count

    def merge(self, snapshot: DataFrame) -> None:
        """Upsert rows by (source, year, month): an existing key keeps its id, a new key gets the next one.

        Rows whose year is NULL (a month without lines) are not written.
        """
        new = self._stage(snapshot.where(F.col("year").isNotNull()))
        if new.count() == 0:
            return
        current = self.read()
        keyed = new.join(current.select("id", *MONTH_KEY), MONTH_KEY, "left")
        fresh = keyed.where(F.col("id").isNull()).drop("id")
        high = self.high_water()
        added = fresh.count()
        numbered = self._with_ids(fresh, MONTH_KEY, high + 1) if added else None
        replaced = keyed.where(F.col("id").isNotNull())
        kept = current.join(new.select(*MONTH_KEY), MONTH_KEY, "left_anti")
        merged = kept.unionByName(replaced.select(*LEDGER_COLUMNS))
        if numbered is not None:
            merged = merged.unionByName(numbered.select(*LEDGER_COLUMNS))
        self.rows.commit(merged)
        if added:
            self._mark(high + added)
        self.rows.register(self.table)

    def clear(self) -> None:
        """Remove every row; the table, its schema and its id sequence stay."""
        high = self.high_water()
        if high:
            self._mark(high)
        self.rows.commit(self.spark.createDataFrame([], LEDGER_SCHEMA))
        self.rows.register(self.table)

    def backfill(self, history: DataFrame, months_per_commit: int = 0) -> int:
        """Add the months of ``history`` the ledger lacks, ids gapless in (year, month) order.

        Months already stored for the source are skipped, so a stopped run
        resumes where it stopped and a finished run adds nothing. With
        ``months_per_commit`` above zero the months are committed in chunks of
        that size, oldest first; each commit is atomic.
        """
        stored = self.read().select(*MONTH_KEY)
        missing = self._stage(history).join(stored, MONTH_KEY, "left_anti")
        if months_per_commit <= 0:
            return self.append(missing, ["year", "month"])
        months = [
            (r["year"], r["month"]) for r in missing.select("year", "month").orderBy("year", "month").collect()
        ]
        added = 0
        for i in range(0, len(months), months_per_commit):
            chunk = months[i : i + months_per_commit]
            lo, hi = chunk[0][0] * 12 + chunk[0][1], chunk[-1][0] * 12 + chunk[-1][1]
            index = F.col("year") * 12 + F.col("month")
            added += self.append(missing.where((index >= lo) & (index <= hi)), ["year", "month"])
        return added
