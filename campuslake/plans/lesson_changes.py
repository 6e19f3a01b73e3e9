"""Which coming lessons differ between two timetable extracts, and a table of lessons kept up to date by these changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.operators.recurrence import expand_week_pattern
from campuslake.plans.context import RunContext
from campuslake.sources.sinks import merge_published, publish, stored

KEY = ["staff_id", "activity_id", "lesson_start"]
PLAN = ["a_id", "a_start", "a_end", "a_weekpattern", "staff_id"]


def teaching_plan(ctx: RunContext, activities: DataFrame) -> DataFrame:
    """The recurring lessons of each known teacher, once for each activity."""
    staff = ctx.tables.staff.select(F.col("staff_id").alias("sa_activitystaff"))
    links = ctx.tables.staff_activity.join(staff, "sa_activitystaff", "left_semi")
    links = links.select(F.col("sa_activity").alias("a_id"), F.col("sa_activitystaff").alias("staff_id")).distinct()
    return activities.join(links, "a_id").select(*PLAN)


def coming_lessons(ctx: RunContext, plan: DataFrame) -> DataFrame:
    """The dated lessons of a teaching plan from the reporting moment on."""
    return expand_week_pattern(plan).where(F.col("mapped_date") >= ctx.as_of).select(
        "staff_id", F.col("a_id").alias("activity_id"), F.col("mapped_date").alias("lesson_start"), F.col("mapped_end").alias("lesson_end")
    )


def changed_lessons(ctx: RunContext, before: DataFrame, after: DataFrame) -> DataFrame:
    """Lessons that differ between two teaching plans, ``added``, ``removed`` or with a ``new_end``.

    Plans are compared first, and only the lines that differ are expanded into lessons.
    """
    sides = before.select(*PLAN, F.lit(1).alias("side")).unionByName(after.select(*PLAN, F.lit(2).alias("side")))
    lines = sides.groupBy(*PLAN).agg(F.sum("side").alias("side")).where("side < 3")
    old = coming_lessons(ctx, lines.where("side = 1")).withColumnRenamed("lesson_end", "old_end").withColumn("old", F.lit(True))
    new = coming_lessons(ctx, lines.where("side = 2")).withColumn("new", F.lit(True))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old_end") != F.col("lesson_end"), "new_end")
    both = old.join(new, KEY, "full").withColumn("change", change).where("change is not null")
    return both.select(*KEY, "change", F.when(F.col("new"), F.col("lesson_end")).otherwise(F.col("old_end")).alias("lesson_end"))


def apply_changes(changes: DataFrame, target: str) -> None:
    """Bring the published lessons at ``target`` up to date, writing only the parts that the changes touch."""

    def merge(lessons: DataFrame | None, changes: DataFrame) -> DataFrame:
        now = changes.where("change != 'removed'").drop("change")
        return now if lessons is None else lessons.join(changes, KEY, "left_anti").unionByName(now)

    merge_published(changes, target, "activity_id", merge)


def refresh_lessons(ctx: RunContext, before: DataFrame, target: str) -> DataFrame:
    """Publish the coming lessons of the activities ``before`` at ``target``, then apply what has changed; returns the changes."""
    old = teaching_plan(ctx, before)
    publish(coming_lessons(ctx, old), target)
    changes = stored(changed_lessons(ctx, old, teaching_plan(ctx, ctx.tables.activities)), "lesson-changes")
    apply_changes(changes, target)
    return changes
