"""Date and time expressions.  Sessions are pinned to UTC, so parts are UTC parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date_text(ts: Column | str) -> Column:
    """The calendar date of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")


def month_in(ts: Column | str, first: int, last: int) -> Column:
    """True when the month of ``ts`` lies in ``first..last``; NULL times give NULL (dropped)."""
    return F.month(ts).between(first, last)


def year_range(ts: Column | str, year: int) -> Column:
    """``year(ts) = year`` written as a half-open timestamp range, so Parquet can prune it."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= utc_instant(dt.datetime(year, 1, 1))) & (col < utc_instant(dt.datetime(year + 1, 1, 1)))


def utc_instant(when: dt.datetime):
    """A timestamp literal for ``when``; a naive value is read as UTC, whatever the host's zone."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return F.lit(when).cast("timestamp")
