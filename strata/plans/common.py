"""Helpers shared by the plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.dates import utc_instant


def load_stamp(load_ts: dt.datetime | None = None) -> Column:
    """The ``load_date`` of a run: the given time, or the time the query runs (one value per query)."""
    if load_ts is None:
        return F.current_timestamp()
    return utc_instant(load_ts)


def run_time() -> dt.datetime:
    """Now, in UTC, for ``load_stamp``."""
    return dt.datetime.now(dt.timezone.utc)
