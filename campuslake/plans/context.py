"""Per-run context: the extract, the reporting moment and derived inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF, as_of_literal, as_of_value, ts_literal
from campuslake.operators.versions import latest_version
from campuslake.plans.calendar import YearContext, current_year
from campuslake.sources.sinks import read_published, stored
from campuslake.sources.tables import Tables


ENROLMENT_STATE_SETTING = "campuslake.enrolment_state"


class RunContext:
    """Everything one job run reads: tables, ``as_of`` and the current year.

    Derived inputs (current enrolment state, calendar values) are built once
    per run and shared by every part of a job.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, enrolment_state: str | None = None,
                 week_map: DataFrame | None = None, recorded_by=None, history: str | None = None):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.as_of_value = as_of_value(as_of)
        # A published current-state table, from the argument or the session
        # setting ``campuslake.enrolment_state`` (which applies to every job).
        self.enrolment_state = enrolment_state or spark.conf.get(ENROLMENT_STATE_SETTING, None) or None
        # The college's own map from week patterns to lesson dates, if it keeps one.
        self.week_map = week_map
        # A past moment: enrolments are then read as they had been recorded by it,
        # from the published ``history`` (see ``enrolment_history``) or else from the extract's versions.
        self.recorded_by = None if recorded_by is None else as_of_literal(recorded_by)
        self.history = history
        self._stored = False

    @property
    def as_of(self) -> Column:
        return as_of_literal(self.as_of_value)

    @cached_property
    def year(self) -> YearContext:
        """The current academic year, read once as parameters."""
        return current_year(self.tables)

    @property
    def year_start(self) -> Column:
        return ts_literal(self.year.ay_start)

    @property
    def year_end(self) -> Column:
        return ts_literal(self.year.ay_end)

    def in_current_year(self, ts: Column) -> Column:
        """``ts`` lies within the current year's ``[ay_start, ay_end]``."""
        return ts.between(self.year_start, self.year_end)

    @cached_property
    def enrolments(self) -> DataFrame:
        """Enrolments in their current state: per ``e_id`` the latest version.

        Read from a published state table when the run names one (see
        ``enrolment_current_state``), otherwise collapsed from the extract.
        """
        if self.recorded_by is not None:
            recorded = F.col("e_modified") <= self.recorded_by
            if self.history is None:
                return latest_version(self.tables.enrolments.where(recorded), "e_id", "e_modified")
            held = F.col("valid_to").isNull() | (F.col("valid_to") > self.recorded_by)
            return read_published(self.spark, self.history).where(recorded & held).drop("valid_to")
        if self.enrolment_state is not None:
            return read_published(self.spark, self.enrolment_state)
        return latest_version(self.tables.enrolments, "e_id", "e_modified")

    def store_enrolments(self) -> None:
        """Collapse the extract's versions once, for a job that reads the enrolments several times."""
        published = self.history if self.recorded_by is not None else self.enrolment_state
        if published is None and not self._stored:
            self._stored = True
            self.enrolments = stored(self.enrolments, "enrolments")
