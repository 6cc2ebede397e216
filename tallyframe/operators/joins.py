"""Joining many rows per key to a lookup table when a few keys carry a large share of rows.

A sort-merge join sends all rows of one key to one task. When a single key
holds a large share of the rows (one blanket order holds a tenth of all order
lines), that task does a large share of the whole join. ``join_lookup``
splits such keys explicitly instead of relying only on adaptive execution
noticing the oversized partition:

1. One count per key, combined map-side, finds the keys holding more rows than
   half an average shuffle partition. At most twice as many keys as there are
   partitions can qualify, so the list on the driver is bounded.
2. Each such key gets as many splits as half partitions it fills. Its rows get a
   split number from a hash of their own columns (deterministic, so a retried
   task puts every row in the same split); all other rows get split 0.
3. The lookup row of each hot key is copied once per split, so every split
   finds its match; other lookup rows stay single.

The join then runs on (key, split), and every task gets a similar number of
rows however large a key grows. The lookup must hold at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(rows: DataFrame, key: str, partitions: int) -> dict:
    """Keys that fill more than half of one of ``partitions`` even parts, with the half parts each one fills."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # The total comes from the same counts: an unpartitioned sum beside the largest keys.
    largest = counts.orderBy(F.desc("_n")).limit(2 * partitions).collect()
    if not largest or largest[0]["_n"] < 2:
        return {}
    total = counts.agg(F.sum("_n")).first()[0]
    half = max(1.0, total / partitions / 2)
    return {r[key]: int(-(-r["_n"] // half)) for r in largest if r["_n"] > half}


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: list[str] | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``rows.join(lookup, key, how)`` with hot keys spread over several tasks.

    ``how`` is ``inner`` or ``left``; ``spread_by`` names the row columns
    hashed to pick a split (all row columns by default). ``counted`` is a
    cheaper table with the same keys in about the same shares, such as the
    source that ``rows`` was made from; the keys are counted there.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_lookup supports inner and left joins")
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys((rows if counted is None else counted).select(key), key, partitions)
    if not hot:
        return rows.join(lookup, key, how)
    # Literals take the column's own type; otherwise small hot ids would make Spark cast every id to int.
    kind = rows.schema[key].dataType
    splits = F.create_map(*[x for k, n in hot.items() for x in (F.lit(k).cast(kind), F.lit(n))])[F.col(key)]
    splits = F.coalesce(splits, F.lit(1))
    spread = [F.col(c) for c in (spread_by or rows.columns)]
    tagged = rows.withColumn("_split", F.pmod(F.xxhash64(*spread), splits).cast("int"))
    spread_lookup = lookup.withColumn("_split", F.explode(F.sequence(F.lit(0), splits - 1)))
    return tagged.join(spread_lookup, [key, "_split"], how).drop("_split")
