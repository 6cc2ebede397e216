"""Helpers that compare a Spark DataFrame with the rows of a DuckDB query."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def duckdb_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view of its own name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_type(t: T.DataType) -> str:
    """DuckDB's name for the type Spark calls ``t``."""
    if isinstance(t, T.DecimalType):
        return f"DECIMAL({t.precision},{t.scale})"
    if isinstance(t, T.ArrayType):
        return duck_type(t.elementType) + "[]"
    names = {
        T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.ShortType: "SMALLINT",
        T.DoubleType: "DOUBLE", T.StringType: "VARCHAR", T.BooleanType: "BOOLEAN",
        T.DateType: "DATE", T.TimestampNTZType: "TIMESTAMP",
    }
    return names[type(t)]


def _norm(v):
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return ("dec", str(v))
    return v


def differences(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, show: int = 3) -> list[str]:
    """Human-readable differences between ``df`` and the SQL result; empty when equal."""
    problems = []
    rel = con.sql(sql)
    spark_cols = [(f.name, duck_type(f.dataType)) for f in df.schema.fields]
    duck_cols = [(n, str(t)) for n, t in zip(rel.columns, rel.types)]
    if spark_cols != duck_cols:
        problems.append(f"schema: spark {spark_cols} != sql {duck_cols}")
    left = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    right = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    if left != right:
        only_left = list((left - right).elements())
        only_right = list((right - left).elements())
        problems.append(
            f"rows: {sum(left.values())} vs {sum(right.values())}; "
            f"{len(only_left)} only in spark e.g. {only_left[:show]}; "
            f"{len(only_right)} only in sql e.g. {only_right[:show]}"
        )
    return problems


def sorted_rows(df: DataFrame) -> list[tuple]:
    """All rows of ``df`` as tuples in a fixed order (NULLs sort first)."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, repr(v)) for v in t))
