"""Expanding recurring lessons into dated occurrences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.functions.dates import at_hour_minute_of, at_time_of


def academic_year_of(ts: Column) -> Column:
    """Academic start year holding ``ts``: dates before 1 August belong to the year before."""
    return F.when(F.month(ts) >= 8, F.year(ts)).otherwise(F.year(ts) - 1)


def pattern_anchor(year: Column) -> Column:
    """Monday of the week holding 1 August of ``year``: week 0 of a week pattern."""
    aug1 = F.make_date(year, F.lit(8), F.lit(1))
    return F.date_sub(aug1, F.weekday(aug1))


def expand_week_pattern(
    df: DataFrame,
    start: str = "a_start",
    end: str = "a_end",
    pattern: str = "a_weekpattern",
) -> DataFrame:
    """One row per input row and dated lesson, with ``mapped_date`` and ``mapped_end``.

    ``pattern`` is a string of week flags; position ``i`` (0-based) holding
    ``'1'`` is a lesson in week ``i`` counted from the Monday of the week
    holding 1 August of the academic year of ``start``, on ``start``'s
    weekday.  A lesson is kept when its date lies between the dates of
    ``start`` and ``end``.  ``mapped_date`` is that date at ``start``'s time
    of day; ``mapped_end`` is that date at ``end``'s hour and minute, seconds
    dropped, even when that is earlier than ``mapped_date``.  Rows with a
    NULL start, end or pattern give nothing.

    The flags are scanned inside one higher-order expression and only the
    set weeks are exploded, so the expansion is a narrow, codegen-friendly
    step with no shuffle.
    """
    p = F.col(pattern)
    weeks = F.filter(
        F.sequence(F.lit(0), F.greatest(F.length(p) - 1, F.lit(0))),
        lambda i: F.substring(p, i + 1, 1) == F.lit("1"),
    )
    anchor = pattern_anchor(academic_year_of(F.col(start)))
    lesson_day = F.date_add(anchor, F.col("_week") * 7 + F.weekday(F.col(start)))
    return (
        df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & p.isNotNull() & (F.length(p) > 0))
        .withColumn("_week", F.explode(weeks))
        .withColumn("_day", lesson_day)
        .where(F.col("_day").between(F.col(start).cast("date"), F.col(end).cast("date")))
        .withColumn("mapped_date", at_time_of(F.col("_day"), F.col(start)))
        .withColumn("mapped_end", at_hour_minute_of(F.col("_day"), F.col(end)))
        .drop("_week", "_day")
    )
