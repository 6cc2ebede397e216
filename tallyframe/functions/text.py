"""Text normalisation used for matching names, countries and addresses."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The white space characters stripped at the ends of keys: space, tab, line
# feed, carriage return, form feed and vertical tab.
SPACE_CLASS = r"[ \t\n\r\f\x0B]"
EDGE_SPACE = rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def folded_key(c: Column) -> Column:
    """Lower-cased value without surrounding white space, for grouping spellings."""
    return F.lower(strip_space(c))


def name_key(names: Column) -> Column:
    """NFKC form, trimmed, inner white space collapsed, Unicode case-folded.

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF; grouping on the key stays in the JVM. The UDF
    is built here, inside a function, so it ships to executors by value and
    needs only the standard library there.
    """

    def key(value: str) -> str:
        text = unicodedata.normalize("NFKC", value)
        return re.sub(r"\s+", " ", text.strip()).casefold()

    def keys(batch: pd.Series) -> pd.Series:
        return batch.map(key, na_action="ignore")

    return F.pandas_udf(keys, T.StringType())(names)
