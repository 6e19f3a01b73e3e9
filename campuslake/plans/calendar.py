"""The academic calendar context every job runs in."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF, as_of_value, ts_literal
from campuslake.sources.tables import Tables


class CalendarError(ValueError):
    """The calendar does not identify exactly one current academic year."""


def current_year_rows(tables: Tables) -> DataFrame:
    """The calendar rows marking the current year: ``cy_offset = 0`` at half-term ``AU1``.

    The stored offset decides, not the clock.  Normally one row; jobs that
    join to it repeat their output if the calendar holds several.
    """
    ys = tables.year_sessions
    return ys.where((F.col("cy_offset") == 0) & (F.col("ht_half_term") == F.lit("AU1")))


def autumn_rows(tables: Tables) -> DataFrame:
    """One row per academic year (its ``AU1`` row), the periods enrolments fall into."""
    return tables.year_sessions.where(F.col("ht_half_term") == F.lit("AU1"))


@dataclass(frozen=True)
class YearContext:
    ay_startyear: int | None
    yr_session_id: int | None
    ay_start: dt.datetime | None
    ay_end: dt.datetime | None


def current_year(tables: Tables, require: bool = False) -> YearContext:
    """The current year's values, for jobs that use them as parameters.

    Several current rows raise ``CalendarError``.  With none, all values are
    NULL (so year filters match nothing) unless ``require`` is set, in which
    case that raises too.  At most two calendar rows reach the driver.
    """
    rows = current_year_rows(tables).select("ay_startyear", "yr_session_id", "ay_start", "ay_end").limit(2).collect()
    if len(rows) > 1:
        raise CalendarError("several calendar rows have cy_offset 0 and half-term AU1")
    if not rows:
        if require:
            raise CalendarError("no calendar row has cy_offset 0 and half-term AU1")
        return YearContext(None, None, None, None)
    r = rows[0]
    return YearContext(r["ay_startyear"], r["yr_session_id"], r["ay_start"], r["ay_end"])


def current_academic_year(spark: SparkSession, root: str) -> DataFrame:
    """The current academic year and its session; fails unless exactly one exists."""
    tables = Tables(spark, root)
    current_year(tables, require=True)
    return current_year_rows(tables).select("ay_startyear", "yr_session_id", "ay_start", "ay_end")


@dataclass(frozen=True)
class Horizon:
    start_of_week: dt.date | None
    from_date: dt.datetime | None
    to_date: dt.datetime | None
    academic_year: int | None
    year_start: dt.datetime | None


def planning_horizon_frame(tables: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: this week's Monday and the first and last slot dates of later weeks.

    ``start_of_week`` comes from the slot calendar row of the date of
    ``as_of`` (NULL when there is none, e.g. at weekends); ``from_date`` and
    ``to_date`` are midnights of the first and last slot dates of strictly
    later weeks.  The year columns come from the current calendar row,
    read once as parameters.
    """
    slots = tables.lesson_slots
    today = F.lit(as_of_value(as_of).date().isoformat()).cast("date")
    year = current_year(tables)
    week = slots.where(F.col("calendar_date") == today).agg(F.max("start_of_week").alias("start_of_week"))
    later = slots.select(F.col("calendar_date").alias("_day"), F.col("start_of_week").alias("_week"))
    return (
        week.join(later, F.col("_week") > F.col("start_of_week"), "left")
        .groupBy("start_of_week")
        .agg(
            F.min("_day").cast("timestamp_ntz").alias("from_date"),
            F.max("_day").cast("timestamp_ntz").alias("to_date"),
        )
        .withColumn("academic_year", F.lit(year.ay_startyear).cast("int"))
        .withColumn("year_start", ts_literal(year.ay_start))
    )


def horizon(tables: Tables, as_of=DEFAULT_AS_OF) -> Horizon:
    """The planning horizon as parameters (one row reaches the driver)."""
    r = planning_horizon_frame(tables, as_of).first()
    return Horizon(r["start_of_week"], r["from_date"], r["to_date"], r["academic_year"], r["year_start"])


def planning_horizon(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """This week's start and the bounds of later weeks that limit the timetable refresh."""
    return planning_horizon_frame(Tables(spark, root), as_of)
