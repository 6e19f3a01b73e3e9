"""Column expressions shared by the college jobs (all native Spark)."""

from campuslake.functions.dates import (
    DEFAULT_AS_OF,
    age_at,
    as_of_literal,
    as_of_value,
    at_hour_minute_of,
    at_time_of,
    date_literal,
    day_serial,
    days_between,
    hours_between,
    minutes_between,
    time_of_day,
    ts_literal,
    week_start,
)
from campuslake.functions.hours import preferred_hours, whole_hours, zero_if_null

__all__ = [
    "DEFAULT_AS_OF",
    "age_at",
    "as_of_literal",
    "as_of_value",
    "at_hour_minute_of",
    "at_time_of",
    "date_literal",
    "day_serial",
    "days_between",
    "hours_between",
    "minutes_between",
    "preferred_hours",
    "time_of_day",
    "ts_literal",
    "week_start",
    "whole_hours",
    "zero_if_null",
]
