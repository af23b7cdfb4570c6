"""Literal timestamps and dates without zone.

Python datetimes become zone-aware Spark timestamps when passed to `lit`, and
comparing those with `timestamp_ntz` columns would shift them by the session
time zone. These helpers build zone-free literals from text instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A `timestamp_ntz` literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    """A `date` literal."""
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.lit(text).cast("date")


def day_start(c: Column) -> Column:
    """Midnight of the calendar day of a timestamp or date column."""
    return F.to_date(c).cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from `start` to `end`, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000))
