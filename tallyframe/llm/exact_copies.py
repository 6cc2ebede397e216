"""Exact copies: sorted runs of text digests, merged up a tree.

Every part of the corpus sorts the digests of its texts into runs of at most
``RUN_ROWS`` entries. In each round ``FAN`` neighbouring runs meet: all of them
are cut at the same digest bounds, and one task merges the same slice of each.
A merge leaves one entry per text, with the number of its rows and the one
row that stays, so however many copies a text has, a merge sees at most ``FAN``
entries of it. Slices get narrower as more runs come together, which keeps
every merge at about the size of one run, whatever the corpus's size.

Two texts are equal if both their 64-bit hash, by which runs are sorted, and
their SHA-256 agree. The text itself is read once and never shuffled.

A null text counts as an empty one. Of equal texts the row with the largest id
stays (or the smallest, as ``keep`` says); a null id only stays if there is no
other, and among rows with equal ids the first one read stays, so that each
group keeps exactly one row. Ids are integers. Very long texts are one digest
like any other. The input's other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.storage import run_folder

RUN_ROWS = 1 << 17
FAN_BITS = 3
FAN = 1 << FAN_BITS

#: The row that stays is the one with the smallest (unnamed, rank, row).
ENTRY = np.dtype([("short", "u8"), ("digest", "S32"), ("unnamed", "u1"), ("rank", "i8"), ("row", "i8"), ("rows", "i8")])


def merge(entries: np.ndarray) -> np.ndarray:
    """One entry per text, in order of the short hash; sorted runs in a row are merged, not sorted anew."""
    entries = entries[np.argsort(entries["short"], kind="stable")]
    short = entries["short"][1:] != entries["short"][:-1]
    other = entries["digest"][1:] != entries["digest"][:-1]
    if (other & ~short).any():  # different texts share a short hash
        entries = entries[np.lexsort((entries["digest"], entries["short"]))]
        other = entries["digest"][1:] != entries["digest"][:-1]
        short = entries["short"][1:] != entries["short"][:-1]
    new = np.concatenate([[True], short | other])[: len(entries)]
    if new.all():
        return entries
    first = np.flatnonzero(new)
    best = np.lexsort((entries["row"], entries["rank"], entries["unnamed"], np.cumsum(new)))
    out = entries[best[first]]
    out["rows"] = np.add.reduceat(entries["rows"], first)
    return out


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's rows as packed runs, numbered within the task."""
    task, number, waiting, held = TaskContext.get().partitionId(), 0, [], 0

    def run() -> pa.RecordBatch:
        packed = merge(np.concatenate(waiting)).tobytes()
        return pa.RecordBatch.from_pydict({"task": pa.array([task], pa.int32()), "number": pa.array([number], pa.int32()), "entries": [packed]})

    for batch in batches:
        for start in range(0, len(batch), RUN_ROWS):
            part = batch.slice(start, RUN_ROWS)
            entries = np.zeros(len(part), ENTRY)
            entries["short"] = part["short"].to_numpy().view("u8")
            entries["digest"] = np.array(part["digest"].to_pylist(), "S32")
            entries["unnamed"] = part["rank"].is_null().to_numpy(zero_copy_only=False)
            entries["rank"] = part["rank"].fill_null(0).to_numpy()
            entries["row"] = part["row"].to_numpy()
            entries["rows"] = 1
            if held + len(entries) > RUN_ROWS:
                yield run()
                number, waiting, held = number + 1, [], 0
            waiting.append(entries)
            held += len(entries)
    if held:
        yield run()


def _slices(level: int):
    """Cut every run at the next ``FAN_BITS`` bits of its hashes and address the slices to the next tree node."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, part, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                entries = np.frombuffer(packed, ENTRY)
                digit = (entries["short"] >> np.uint64(64 - FAN_BITS * level)) & np.uint64(FAN - 1)
                bounds = np.searchsorted(digit, np.arange(FAN + 1))
                own = [(node // FAN, part * FAN + k, entries[a:b].tobytes()) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*own), (pa.int64(), pa.int64(), pa.binary()))], names=["node", "part", "entries"]
                )

    return cut


def _merge_slices(table: pa.Table) -> pa.Table:
    entries = np.concatenate([np.frombuffer(e, ENTRY) for e in table["entries"].to_pylist()])
    return table.slice(0, 1).set_column(2, "entries", pa.array([merge(entries).tobytes()], pa.binary()))


def _copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that occur more than once, one row each."""
    for batch in batches:
        for packed in batch["entries"].to_pylist():
            entries = np.frombuffer(packed, ENTRY)
            entries = entries[entries["rows"] > 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([d.ljust(32, b"\0") for d in entries["digest"].tolist()], pa.binary()),
                 pa.array(entries["rank"], mask=entries["unnamed"] > 0), pa.array(entries["row"]), pa.array(entries["rows"])],
                names=["digest", "keep_rank", "keep_row", "group_size"],
            )


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "largest") -> DataFrame:
    """Every row's ``doc_id``, the ``keep_id`` of its group, ``group_size``, whether it is ``kept``, and its text's ``digest``."""
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "copies")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Inverting the bits of an integer turns its order round, also at the ends of the range.
    ranked = F.bitwise_not if keep == "largest" else (lambda c: c)
    docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
        F.xxhash64(text).alias("short"), F.unhex(F.sha2(text, 256)).alias("digest"),
    ).write.parquet(f"{folder}/digests")
    rows = spark.read.parquet(f"{folder}/digests").withColumn("rank", ranked(F.col("doc_id")))

    rows.select("short", "digest", "rank", "row").mapInArrow(_sorted_runs, "task int, number int, entries binary").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    tasks, numbers = runs.agg(F.coalesce(F.max("task") + 1, F.lit(0)), F.coalesce(F.max("number") + 1, F.lit(0))).first()
    merged = runs.select((F.col("number").cast("long") * tasks + F.col("task")).alias("node"), F.lit(0).cast("long").alias("part"), "entries")
    nodes, level = tasks * numbers, 0
    while nodes > 1:
        nodes, level = -(-nodes // FAN), level + 1
        slices = merged.mapInArrow(_slices(level), merged.schema)
        merged = slices.groupBy("node", "part").applyInArrow(_merge_slices, merged.schema)
    merged.mapInArrow(_copied, "digest binary, keep_rank bigint, keep_row bigint, group_size bigint").write.parquet(f"{folder}/copied")
    copied = spark.read.parquet(f"{folder}/copied")

    # A text with more rows than half a shuffle partition is spread over several tasks. There are
    # at most two such texts per partition, so their list can go to every task.
    half = max(1.0, rows.count() / int(spark.conf.get("spark.sql.shuffle.partitions")) / 2)
    splits = F.ceil(F.col("group_size") / half).cast("int")
    crowded = F.broadcast(copied.where(F.col("group_size") > half).select("digest", splits.alias("splits")))
    rows = rows.join(crowded, "digest", "left").withColumn("split", F.pmod("row", F.coalesce("splits", F.lit(1))).cast("int"))
    copied = copied.withColumn("split", F.explode(F.sequence(F.lit(0), splits - 1)))
    single = F.col("group_size").isNull()
    return rows.join(copied, ["digest", "split"], "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(ranked(F.col("keep_rank"))).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"), "digest",
    )
