"""Placing timestamps into calendar periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_period(
    df: DataFrame,
    ts: Column | str,
    periods: DataFrame,
    start: str = "ay_start",
    end: str = "ay_end",
    how: str = "inner",
) -> DataFrame:
    """Join each row to every period whose ``[start, end]`` holds ``ts``.

    Both ends are inclusive.  Rows in a gap get no period (or NULLs with
    ``how='left'``) and rows in overlapping periods repeat, as a range join
    does.  ``periods`` is a calendar of tens of rows that does not grow; it is
    broadcast, and the join runs as a nested loop inside each task of ``df`` without
    shuffling ``df``.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return df.join(F.broadcast(periods), t.between(periods[start], periods[end]), how)
