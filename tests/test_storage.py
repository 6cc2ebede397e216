"""Atomic table replacement and write-once outputs."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from tallyframe.sources.storage import VersionedTable, is_complete, write_once

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_readers_skip_an_interrupted_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    assert table.read().count() == 0 and not table.exists()
    table.commit(spark.createDataFrame([(1, "a")], SCHEMA))
    # a writer that died half way: files but no _SUCCESS
    broken = f"{scratch}/t/version-0000000002"
    spark.createDataFrame([(2, "b")], SCHEMA).write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    table.commit(table.read().unionByName(spark.createDataFrame([(3, "c")], SCHEMA)))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (3, "c")]
    assert table.versions() == [1, 3]


def test_commit_may_read_the_current_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    table.commit(spark.createDataFrame([(1, "a")], SCHEMA))
    for _ in range(3):
        table.commit(table.read().selectExpr("k + 1 AS k", "v"))
    assert [tuple(r) for r in table.read().collect()] == [(4, "a")]


def test_register_switches_the_catalog_table(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS storage_test LOCATION '{scratch}/db'")
    table.commit(spark.createDataFrame([(1, "a")], SCHEMA))
    table.register("storage_test.t")
    table.commit(spark.createDataFrame([(2, "b"), (3, "c")], SCHEMA))
    table.register("storage_test.t")
    assert spark.table("storage_test.t").count() == 2


def test_write_once_skips_a_committed_output(spark, scratch):
    path = f"{scratch}/out"
    assert write_once(spark.createDataFrame([(1, "a")], SCHEMA), path)
    assert not write_once(spark.createDataFrame([(2, "b")], SCHEMA), path)
    assert is_complete(spark, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")]
