"""Date and time column expressions used by the college reports.

All of them are native Spark expressions over ``timestamp_ntz`` (wall-clock
time, no zone), so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting moment the college's reports were designed around; jobs take
# ``as_of`` as a parameter and use this value when none is given.
DEFAULT_AS_OF = "2025-11-12 12:00:00"

# Day serials count days from this date, as the timetable's keys do.
DAY_SERIAL_EPOCH = "1900-01-01"


def as_of_value(as_of: str | dt.datetime | None) -> dt.datetime:
    """The run's reporting moment as a naive datetime."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(as_of))


def as_of_literal(as_of: str | dt.datetime | None) -> Column:
    """The reporting moment as a ``timestamp_ntz`` literal (never zoned)."""
    return F.lit(as_of_value(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def ts_literal(value: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal for a value taken from a context row."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date | None) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    return F.lit(value.isoformat()).cast("date")


def _yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_at(dob: Column, at: Column) -> Column:
    """Completed years from ``dob`` to the date of ``at``.

    Comparing dates as yyyymmdd numbers makes a 29 February birthday count
    on 1 March in common years.  A NULL birth date gives NULL.
    """
    return F.floor((_yyyymmdd(at.cast("date")) - _yyyymmdd(dob)) / 10000).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Calendar midnights crossed from ``start`` to ``end`` (signed)."""
    return F.datediff(end.cast("date"), start.cast("date"))


def day_serial(day: Column) -> Column:
    """Days since 1900-01-01 (2024-01-01 is 45290)."""
    return F.datediff(day.cast("date"), F.lit(DAY_SERIAL_EPOCH).cast("date"))


def time_of_day(ts: Column) -> Column:
    """``HH:mm:ss`` of a wall-clock timestamp, read from its text form."""
    return F.substring(ts.cast("string"), 12, 8)


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    d = ts.cast("date")
    return F.date_sub(d, F.weekday(d))


def at_time_of(day: Column, clock: Column) -> Column:
    """``day`` (a date) at the full time of day of ``clock``."""
    return day.cast("timestamp_ntz") + (clock - clock.cast("date").cast("timestamp_ntz"))


def at_hour_minute_of(day: Column, clock: Column) -> Column:
    """``day`` (a date) at the hour and minute of ``clock``, seconds dropped."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.hour(clock), F.minute(clock), F.lit(0)
    )


def hours_between(start: Column, end: Column) -> Column:
    """Length of ``[start, end]`` in hours as a double; non-positive counts 0."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.greatest(micros / F.lit(3_600_000_000.0), F.lit(0.0))


def minutes_between(start: Column, end: Column) -> Column:
    """Signed minutes from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)
