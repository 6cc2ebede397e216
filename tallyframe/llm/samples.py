"""Bounded samples of rows to fit models on, and small shared helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def hashed_part(key: str | Column, share: float | Column) -> Column:
    """True for about ``share`` of all keys, always the same ones."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(_STEPS)) < share * F.lit(_STEPS)


def sample_per_class(rows: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each label (all rows of a rarer one), chosen by a hash of the key.

    Only the counts per label reach the driver. The choice depends on the
    keys alone, so a retried task picks the same rows.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & hashed_part(key, min(1.0, size / n)))
    return rows.where(chosen)
