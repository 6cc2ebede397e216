"""Calendar helpers: month bounds, month keys and full English names."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_years(ts: datetime, years: int) -> datetime:
    """``ts`` moved by whole years, time of day kept; 29 February becomes 28."""
    target = ts.year + years
    try:
        return ts.replace(year=target)
    except ValueError:
        return ts.replace(year=target, day=28)


def month_bounds(ts: datetime) -> tuple[datetime, datetime]:
    """Half-open [first instant, first instant of next month) around ``ts``."""
    start = datetime(ts.year, ts.month, 1)
    nxt = datetime(ts.year + (ts.month == 12), ts.month % 12 + 1, 1)
    return start, nxt


def ts_literal(ts: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(d: date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def month_index(ts: Column) -> Column:
    """Months since year 0: year × 12 + month − 1, to step between calendar months."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_name(ts: Column) -> Column:
    """Full English month name (``MMMM``); Spark's ``monthname`` abbreviates."""
    return F.date_format(ts, "MMMM")


def day_name(ts: Column) -> Column:
    """Full English weekday name (``EEEE``); Spark's ``dayname`` abbreviates."""
    return F.date_format(ts, "EEEE")


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (timestamps), rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")

