"""Clinic-local time from zoneless UTC timestamps.

Stored timestamps are zoneless and hold UTC; the clinics keep UTC+8 with no daylight saving,
so local time is a fixed shift. Everything stays timestamp_ntz, which makes results independent
of the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 8


def local_time(ts: Column | str, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), F.col(ts) if isinstance(ts, str) else ts)


def local_date(ts: Column | str, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.to_date(local_time(ts, hours))


def month_start(day: Column) -> Column:
    """First day of the month of a date (or timestamp), as a date."""
    return F.trunc(F.to_date(day), "month")


def ntz(value: str | _dt.date | _dt.datetime) -> Column:
    """A timestamp_ntz literal (session time zone plays no part)."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def utc_bound(local: str | _dt.date | _dt.datetime, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """The UTC instant of a local wall-clock bound, so a filter can reach the raw column."""
    return F.timestamp_add("HOUR", F.lit(-hours), ntz(local))


def months_before(day: str | _dt.date, months: int) -> Column:
    return F.add_months(date_lit(day), -months)
