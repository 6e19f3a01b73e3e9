"""Small college extracts built row by row for edge-case tests.

Every value here is made up for the tests.  ``write_extract`` fills each
table from the given rows (missing columns are NULL) and writes it with the
declared schema, so jobs read it exactly as they read a real extract.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from campuslake.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime


def calendar_rows(current: int = 2025, years: range = range(2023, 2027)) -> list[dict]:
    """Year rows for ``years``, each with an AU1 and an SP1 half-term."""
    rows = []
    for y in years:
        for half in ("AU1", "SP1"):
            rows.append(
                dict(
                    ay_startyear=y,
                    ht_half_term=half,
                    yr_session_id=900000 + y,
                    cy_offset=y - current,
                    ay_start=T(y, 8, 1),
                    ay_end=T(y + 1, 7, 31, 23, 59, 59),
                )
            )
    return rows


def week_slots(monday: dt.date, weeks: int = 2, week_number: int = 15) -> list[dict]:
    """Two slots a weekday (09:00-10:00 and 10:00-11:00) for ``weeks`` weeks from ``monday``."""
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]
    rows = []
    for w in range(weeks):
        start = monday + dt.timedelta(days=7 * w)
        for d in range(5):
            day = start + dt.timedelta(days=d)
            for n, hour in ((1, 9), (2, 10)):
                rows.append(
                    dict(
                        calendar_date=day,
                        lesson_num=n,
                        start_of_week=start,
                        week_number=week_number + w,
                        day_of_week=names[d],
                        start_time=T(day.year, day.month, day.day, hour),
                        end_time=T(day.year, day.month, day.day, hour + 1),
                    )
                )
    return rows


def hours(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def write_extract(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write one Parquet file per table into ``folder``; tables not given are empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
