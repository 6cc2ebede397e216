"""Splitting hot keys in a lookup join gives exactly the plain join's rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import sorted_rows
from tallyframe.operators.joins import hot_keys, join_lookup


def test_hot_key_split_matches_plain_join(spark):
    # made-up rows: key 1 holds most rows, key 3 has no lookup row, key NULL never matches
    rows = spark.range(5000).select(
        F.when(F.col("id") < 4000, F.lit(1)).when(F.col("id") < 4990, F.col("id") % 7 + 2)
        .when(F.col("id") < 4995, F.lit(3)).otherwise(F.lit(None)).cast("bigint").alias("k"),
        F.col("id").alias("v"),
    )
    lookup = spark.createDataFrame([(k, f"name{k}") for k in (1, 2, 4, 5, 6, 7, 8)], "k bigint, name string")
    # Key 1 holds 4000 of 4995 rows with a key: over six of eight even parts, so thirteen half parts.
    assert hot_keys(rows, "k", 8) == {1: 13}
    for how in ("inner", "left"):
        split = join_lookup(rows, lookup, "k", how)
        assert split.columns == rows.join(lookup, "k", how).columns
        assert sorted_rows(split) == sorted_rows(rows.join(lookup, "k", how))


def test_no_hot_keys_is_a_plain_join(spark):
    rows = spark.range(100).select((F.col("id") % 50).alias("k"), "id")
    lookup = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    assert hot_keys(rows, "k", 8) == {}
    assert sorted_rows(join_lookup(rows, lookup, "k")) == sorted_rows(rows.join(lookup, "k"))


def test_splits_follow_a_keys_share(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") < 6000, 1).when(F.col("id") < 7500, 2).otherwise(F.col("id")).alias("k"))
    found = hot_keys(rows, "k", 20)
    assert found == {1: 24, 2: 6}  # an even part is 500 rows, half of it 250
    tagged = join_lookup(rows, spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, name string"), "k")
    assert tagged.count() == 7500


def test_small_hot_keys_beside_ids_beyond_32_bits(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id") + 10**12).alias("k"), "id")
    lookup = spark.createDataFrame([(1, "a"), (10**12 + 950, "b")], "k bigint, name string")
    assert hot_keys(rows, "k", 8) == {1: 15}
    for how in ("inner", "left"):
        assert sorted_rows(join_lookup(rows, lookup, "k", how)) == sorted_rows(rows.join(lookup, "k", how))
