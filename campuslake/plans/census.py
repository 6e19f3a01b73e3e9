"""The enrolment form as it stood at a funding census, held against today's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF
from campuslake.plans.context import RunContext
from campuslake.plans.enrolments import course_rows_with_hours
from campuslake.plans.report import learner_enrolment_report_frame
from campuslake.sources.sinks import new_run_id, publish, read_published, stored, table_location

DEFAULT_CENSUS = "2025-10-31 12:00:00"


def differing_learners(then: DataFrame, now: DataFrame) -> DataFrame:
    """``StudentID`` and whether the learner is in either report (``_then``, ``_now``), where their distinct rows differ.

    Rows are compared by digest, each counted within its task first, so a learner with many equal rows weighs little.
    """
    def rows(report: DataFrame, is_now: bool) -> DataFrame:
        return report.select("StudentID", F.sha2(F.to_json(F.struct("*")), 256).alias("row"), F.lit(is_now).alias("is_now"))

    sides = rows(then, False).unionByName(rows(now, True)).groupBy("StudentID", "row").agg(
        F.bool_or(~F.col("is_now")).alias("_then"), F.bool_or("is_now").alias("_now")
    )
    learners = sides.groupBy("StudentID").agg(
        F.bool_or("_then").alias("_then"), F.bool_or("_now").alias("_now"), F.bool_or(F.col("_then") != F.col("_now")).alias("differs")
    )
    return learners.where("differs").drop("differs")


def course_totals(ctx: RunContext, suffix: str) -> DataFrame:
    """Course rows of each learner and their planned learning hours, each course enrolment once."""
    courses = course_rows_with_hours(ctx).groupBy("StudentID", "course_enrolment_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("ILRPlannedLearningHours").alias("hours")
    )
    return courses.groupBy("StudentID").agg(
        F.sum("rows").alias(f"courses_{suffix}"), F.sum("hours").cast("long").alias(f"hours_{suffix}")
    )


def census_report_changes(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, census=DEFAULT_CENSUS, history: str | None = None, target: str | None = None
) -> DataFrame:
    """Learners whose rows on the enrolment form have changed since ``census``, with courses and hours then and now.

    The form as it stood at the census is published at ``target``, by default a
    new table in the session's warehouse folder.  It is made from the versions of
    enrolments recorded by then: those of the extract, or of the published
    ``history`` (see ``enrolment_history``) if one is named.  Figures are
    NULL for a form that lacks the learner.
    """
    target = target or table_location(spark, f"census_report/{new_run_id()}")
    today, past = RunContext(spark, root, as_of), RunContext(spark, root, as_of, recorded_by=census, history=history)
    publish(learner_enrolment_report_frame(past), target)
    changed = stored(differing_learners(read_published(spark, target), learner_enrolment_report_frame(today)), "changed-learners")
    change = F.when(~F.col("_then"), "added").when(~F.col("_now"), "removed").otherwise("changed")
    totals = changed.join(course_totals(past, "then"), "StudentID", "left").join(course_totals(today, "now"), "StudentID", "left")
    figures = [
        F.when(F.col(f"_{side}"), F.coalesce(F.col(f"{figure}_{side}"), F.lit(0))).alias(f"{figure}_{side}")
        for figure in ("courses", "hours")
        for side in ("then", "now")
    ]
    return totals.select("StudentID", change.alias("change"), *figures)
