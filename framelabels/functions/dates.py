"""UTC day arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def utc_midnight(day) -> Column:
    """The instant 00:00 UTC that opens ``day``, as a timestamp literal."""
    epoch = (as_date(day) - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
    return F.timestamp_seconds(F.lit(epoch))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def date_stamp(day) -> str:
    """``YYYYMMDD`` text of a run date, as used in published file names."""
    return as_date(day).strftime("%Y%m%d")
