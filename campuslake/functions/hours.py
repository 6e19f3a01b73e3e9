"""Planned-hours arithmetic: NULL reads as zero, results are whole hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(hours: Column) -> Column:
    return F.coalesce(hours, F.lit(0))


def whole_hours(hours: Column) -> Column:
    """Truncate toward zero to an int (7.9 gives 7, -7.9 gives -7)."""
    return zero_if_null(hours).cast("int")


def preferred_hours(preferred: Column, fallback: Column) -> Column:
    """``preferred`` when above zero, else ``fallback``, NULLs reading as 0."""
    return F.when(zero_if_null(preferred) > 0, preferred).otherwise(zero_if_null(fallback))
