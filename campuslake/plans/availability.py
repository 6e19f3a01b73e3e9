"""Who is free when: cover for lessons, meeting times of teams, and modules that cannot be attended together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF
from campuslake.operators.intervals import free_times, on_each_day
from campuslake.plans.context import RunContext
from campuslake.plans.teaching import current_teachers_frame
from campuslake.plans.timetable import dated_lessons

LESSON = ["activity_id", "lesson_start", "lesson_end"]


def lessons_frame(ctx: RunContext) -> DataFrame:
    """Every dated lesson of every activity, once."""
    lessons = dated_lessons(ctx, ctx.tables.activities.select("a_id", "a_start", "a_end", "a_weekpattern"))
    return lessons.select(
        F.col("a_id").alias("activity_id"), F.col("mapped_date").alias("lesson_start"), F.col("mapped_end").alias("lesson_end")
    ).distinct()


def teaching_links(ctx: RunContext) -> DataFrame:
    """Distinct ``(activity_id, staff_id)`` of the staff linked to activities."""
    links = ctx.tables.staff_activity
    return links.select(F.col("sa_activity").alias("activity_id"), F.col("sa_activitystaff").alias("staff_id")).distinct()


def taught_modules(ctx: RunContext) -> DataFrame:
    """Distinct ``(activity_id, module_id)`` of the modules that activities teach."""
    return ctx.tables.activities.select(F.col("a_id").alias("activity_id"), F.explode("module_ids").alias("module_id")).distinct()


def lesson_cover_options_frame(ctx: RunContext) -> DataFrame:
    """Candidates are found by module, then those with a lesson at the same time are struck out.

    A candidate's own lessons are looked up by teacher and day, so no teacher
    meets lessons of other days.
    """
    links, modules, lessons = teaching_links(ctx), taught_modules(ctx), lessons_frame(ctx)
    taught = links.join(current_teachers_frame(ctx), "staff_id", "left_semi")
    uncovered = lessons.where(F.col("lesson_start") >= ctx.as_of).join(taught, "activity_id", "left_anti")
    teachers = taught.join(modules, "activity_id").select("module_id", "staff_id").distinct()
    suited = uncovered.select("activity_id").distinct().join(modules, "activity_id").join(teachers, "module_id")
    options = uncovered.join(suited.select("activity_id", "staff_id").distinct(), "activity_id")
    busy = links.join(lessons, "activity_id").select("staff_id", F.col("lesson_start").alias("start"), F.col("lesson_end").alias("end"))
    taken = (
        on_each_day(options, "lesson_start", "lesson_end")
        .join(on_each_day(busy.distinct(), "start", "end"), ["staff_id", "day"])
        .where("start < lesson_end and lesson_start < end")
        .select(*LESSON, "staff_id")
        .distinct()
    )
    free = options.join(taken, [*LESSON, "staff_id"], "left_anti")
    return uncovered.join(free, LESSON, "left").select(*LESSON, "staff_id")


def lesson_cover_options(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, week_map: DataFrame | None = None) -> DataFrame:
    """Coming lessons without a current teacher, each with the free teachers of the same module.

    A lesson that nobody can cover has one row with a NULL ``staff_id``.
    """
    return lesson_cover_options_frame(RunContext(spark, root, as_of, week_map=week_map))


def _clashing(pairs: DataFrame, lessons: DataFrame) -> DataFrame:
    """Those distinct ``(group_1, group_2)`` of ``pairs`` of which a lesson of one overlaps one of the other."""
    days = on_each_day(lessons, "lesson_start", "lesson_end")
    first, second = (
        days.select(F.col("activity_id").alias(f"group_{n}"), "day", F.col("lesson_start").alias(f"start_{n}"), F.col("lesson_end").alias(f"end_{n}"))
        for n in (1, 2)
    )
    pairs = pairs.select("group_1", "group_2").where("group_1 != group_2").distinct()
    met = pairs.join(first, "group_1").join(second, ["group_2", "day"]).where("start_1 < end_2 and start_2 < end_1")
    return met.select("group_1", "group_2").distinct()


def unavoidable_module_clashes_frame(ctx: RunContext) -> DataFrame:
    """Modules that no learner can attend together, by their learners in common.

    Only modules that share learners are compared.  One group of each, that
    with the fewest lessons, is tried first; only where these two clash are
    all groups of one held against all of the other.
    """
    lessons = lessons_frame(ctx).where((F.col("lesson_start") >= ctx.as_of) & (F.col("lesson_end") > F.col("lesson_start")))
    sizes = lessons.groupBy("activity_id").agg(F.count(F.lit(1)).alias("lessons"))
    groups = taught_modules(ctx).join(sizes, "activity_id")
    modules = groups.groupBy("module_id").agg(
        F.count(F.lit(1)).alias("groups"), F.min_by("activity_id", F.struct("lessons", "activity_id")).alias("rarest")
    )
    taken = ctx.enrolments.where("e_status = '1' and e_student is not null").select("e_student", F.col("e_module").alias("module_id"))
    taken = taken.distinct().join(modules, "module_id", "left_semi")
    first, second = (taken.select("e_student", F.col("module_id").alias(f"module_id_{n}")) for n in (1, 2))
    shared = (
        first.join(second, "e_student")
        .where("module_id_1 < module_id_2")
        .groupBy("module_id_1", "module_id_2")
        .agg(F.count(F.lit(1)).alias("learners"))
    )
    for n in (1, 2):
        own = modules.select(F.col("module_id").alias(f"module_id_{n}"), F.col("groups").alias(f"groups_{n}"), F.col("rarest").alias(f"group_{n}"))
        shared = shared.join(own, f"module_id_{n}")
    likely = shared.join(_clashing(shared, lessons), ["group_1", "group_2"], "left_semi").drop("group_1", "group_2")
    pairs = likely
    for n in (1, 2):
        pairs = pairs.join(groups.select(F.col("module_id").alias(f"module_id_{n}"), F.col("activity_id").alias(f"group_{n}")), f"module_id_{n}")
    met = pairs.join(_clashing(pairs, lessons), ["group_1", "group_2"], "left_semi")
    counted = met.groupBy("module_id_1", "module_id_2", "learners", "groups_1", "groups_2").agg(F.count(F.lit(1)).alias("clashes"))
    return counted.where("clashes = groups_1 * groups_2").select("module_id_1", "module_id_2", "learners")


def unavoidable_module_clashes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, week_map: DataFrame | None = None) -> DataFrame:
    """Pairs of modules with current learners in common of which every group clashes with every group of the other."""
    ctx = RunContext(spark, root, as_of, week_map=week_map)
    return unavoidable_module_clashes_frame(ctx)


def team_meeting_times_frame(ctx: RunContext) -> DataFrame:
    links = teaching_links(ctx)
    members = links.join(current_teachers_frame(ctx), "staff_id", "left_semi").join(taught_modules(ctx), "activity_id")
    members = members.select("module_id", "staff_id").distinct()
    teams = members.groupBy("module_id").agg(F.count(F.lit(1)).alias("teachers")).where("teachers > 1")
    busy = links.join(lessons_frame(ctx), "activity_id").select("staff_id", "lesson_start", "lesson_end").distinct()
    busy = members.join(teams, "module_id", "left_semi").join(busy, "staff_id")
    free = free_times(teams, busy, "module_id", "lesson_start", "lesson_end", ctx.as_of, ctx.year_end)
    slots = ctx.tables.lesson_slots.select(F.col("calendar_date").alias("day"), "start_time", "end_time")
    held = on_each_day(free, "free_from", "free_to").join(slots, "day").where("start_time >= free_from and end_time <= free_to")
    return held.groupBy("module_id", "free_from", "free_to", "teachers").agg(F.count(F.lit(1)).alias("slots")).select(
        "module_id", "free_from", "free_to", "slots", "teachers"
    )


def team_meeting_times(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, week_map: DataFrame | None = None) -> DataFrame:
    """Times until the year's end at which all current teachers of a module are free, with the whole lesson slots in them."""
    return team_meeting_times_frame(RunContext(spark, root, as_of, week_map=week_map))
