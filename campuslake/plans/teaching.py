"""Teaching jobs: current teachers, their classes and their activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF
from campuslake.operators.codes import code_domain
from campuslake.plans.calendar import current_year_rows
from campuslake.plans.context import RunContext
from campuslake.sources.sinks import publish, read_published, table_location

TEACHER_GRADE = "TE"


def appointments(staff: DataFrame) -> DataFrame:
    """The zipped appointment lists of each staff row (one struct per position)."""
    return staff.withColumn(
        "_appointments",
        F.arrays_zip(F.col("a_grades").alias("grade"), F.col("a_starts").alias("start"), F.col("a_ends").alias("end")),
    )


def current_teachers_frame(ctx: RunContext) -> DataFrame:
    """Staff holding an appointment of grade ``TE`` (exact) that is unended at ``as_of``.

    The start is not tested, so future appointments count.  Evaluated per
    staff row with a higher-order ``exists``: no explode and no shuffle.
    """
    as_of = ctx.as_of
    open_teaching = F.exists(
        F.col("_appointments"),
        lambda a: (a["grade"] == F.lit(TEACHER_GRADE)) & (a["end"].isNull() | (a["end"] >= as_of)),
    )
    return appointments(ctx.tables.staff).where(open_teaching).select("staff_id").distinct()


def current_teachers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staff who currently hold an open teaching appointment."""
    return current_teachers_frame(RunContext(spark, root, as_of))


def _equal_lengths():
    return (F.size("a_grades") == F.size("a_starts")) & (F.size("a_starts") == F.size("a_ends"))


def staff_appointments_frame(ctx: RunContext) -> DataFrame:
    as_of = ctx.as_of
    df = ctx.tables.staff.where(_equal_lengths())
    df = appointments(df).select("staff_id", F.posexplode("_appointments").alias("position", "a"))
    return df.select(
        "staff_id",
        F.col("position").cast("int").alias("position"),
        F.col("a.grade").alias("grade"),
        F.col("a.start").alias("a_start"),
        F.col("a.end").alias("a_end"),
        (F.col("a.end").isNull() | (F.col("a.end") >= as_of)).alias("is_open"),
    )


def staff_appointments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staff appointments flattened to one row per list position, with an open flag."""
    return staff_appointments_frame(RunContext(spark, root, as_of))


def staff_appointment_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows whose grade, start and end lists differ in length (left out of the flat listing)."""
    staff = RunContext(spark, root).tables.staff
    return staff.where(~_equal_lengths()).select(
        "staff_id",
        F.size("a_grades").alias("grades"),
        F.size("a_starts").alias("starts"),
        F.size("a_ends").alias("ends"),
    )


def current_teacher_classes_frame(ctx: RunContext) -> DataFrame:
    """Class assignments of the current year in progress at ``as_of`` (a NULL end excludes)."""
    as_of = ctx.as_of
    return ctx.tables.class_teachers.where(
        (F.col("class_year") == F.lit(ctx.year.ay_startyear))
        & (F.col("from_date") < as_of)
        & (F.col("to_date") >= as_of)
    ).select("class_id", "staff_id", "from_date", "to_date")


def current_teacher_classes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Class assignments of the current academic year that are in progress now."""
    return current_teacher_classes_frame(RunContext(spark, root, as_of))


def current_activities_rows(ctx: RunContext) -> DataFrame:
    """Activities in progress at ``as_of`` that start or end within the current year.

    A NULL end excludes; an activity spanning the whole year (starting
    before and ending after it) is not included.
    """
    as_of = ctx.as_of
    a = ctx.tables.activities
    return a.where(
        (F.col("a_start") < as_of)
        & (F.col("a_end") >= as_of)
        & (ctx.in_current_year(F.col("a_start")) | ctx.in_current_year(F.col("a_end")))
    )


def current_activities_frame(ctx: RunContext) -> DataFrame:
    return current_activities_rows(ctx).select(
        F.col("a_id").alias("activity_id"),
        F.col("a_reference").alias("activity_ref"),
        F.col("a_name").alias("activity_name"),
        F.col("a_start").alias("activity_start"),
        F.col("a_end").alias("activity_end"),
        F.col("a_weekpattern").alias("activity_weekpattern"),
    )


def current_activities(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Activities running now that start or end within the current academic year."""
    return current_activities_frame(RunContext(spark, root, as_of))


def teacher_activity_levels_frame(ctx: RunContext) -> DataFrame:
    """Current teachers' unfinished activities starting this year, with class and level.

    Activities are joined to the current-year calendar rows, so a calendar
    with several current rows repeats the listing.  Each module of an
    activity gives a row (none gives one row with NULL module columns).
    """
    as_of = ctx.as_of
    year = current_year_rows(ctx.tables).select("ay_start", "ay_end")
    acts = ctx.tables.activities.where(F.col("a_end").isNull() | (F.col("a_end") >= as_of))
    acts = acts.join(year, F.col("a_start").between(F.col("ay_start"), F.col("ay_end"))).drop("ay_start", "ay_end")
    links = ctx.tables.staff_activity.join(
        current_teachers_frame(ctx).withColumnRenamed("staff_id", "sa_activitystaff"), "sa_activitystaff"
    )
    df = acts.join(links, F.col("a_id") == F.col("sa_activity")).withColumn("_module", F.explode_outer("module_ids"))
    modules = ctx.tables.modules.select(
        F.col("m_id").alias("_m_id"), "m_reference", "year_of_program", F.col("m_level").alias("class_level")
    )
    levels = code_domain(ctx.tables.code_values, "level").select(
        F.col("vc_code").alias("_level"), F.col("vc_name").alias("level_group")
    )
    df = df.join(modules, F.col("_module") == F.col("_m_id"), "left").join(
        levels, F.col("class_level") == F.col("_level"), "left"
    )
    return df.select(
        F.col("sa_activitystaff").alias("staff_id"),
        "m_reference",
        "year_of_program",
        "class_level",
        "level_group",
        F.col("a_id").alias("activity_id"),
        "a_start",
        "a_end",
        "a_name",
        "a_weekpattern",
    )


def teacher_activity_levels(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Current teachers' unfinished activities starting this year, with class, level group and programme year.

    The listing is published at ``target`` (default ``teacher_activity_levels``
    under the session's warehouse folder) and returned as written.
    """
    target = target or table_location(spark, "teacher_activity_levels")
    publish(teacher_activity_levels_frame(RunContext(spark, root, as_of)), target)
    return read_published(spark, target)


def level_group_activity_counts_frame(ctx: RunContext) -> DataFrame:
    return teacher_activity_levels_frame(ctx).groupBy("level_group").agg(
        F.count_distinct("activity_id").alias("activities"), F.count_distinct("staff_id").alias("teachers")
    )


def level_group_activity_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct current activities and teachers per level group."""
    return level_group_activity_counts_frame(RunContext(spark, root, as_of))


def class_activity_pairs(ctx: RunContext, class_only: bool = False) -> DataFrame:
    """In-progress class assignments paired with the teacher's in-progress activities.

    Each assignment meets every activity its teacher is linked to; the
    pairing repeats once per occurrence of the class in the activity's
    modules, and appears once when the class is not among them (or, with
    ``class_only``, not at all).  Activities are first joined to their
    links, then the (smaller) result meets the assignments on the staff id.
    """
    acts = current_activities_rows(ctx).select(
        F.col("a_id").alias("activity_id"),
        F.col("a_name").alias("activity_name"),
        F.col("a_start").alias("activity_start"),
        F.col("a_end").alias("activity_end"),
        F.col("a_weekpattern").alias("activity_weekpattern"),
        "module_ids",
    )
    links = ctx.tables.staff_activity.select(F.col("sa_activity").alias("activity_id"), F.col("sa_activitystaff").alias("staff_id"))
    taught = links.join(acts, "activity_id")
    df = current_teacher_classes_frame(ctx).join(taught, "staff_id")
    times = F.size(F.filter(F.coalesce(F.col("module_ids"), F.array()), lambda m: m == F.col("class_id")))
    repeat = times if class_only else F.greatest(times, F.lit(1))
    df = df.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), repeat)))
    return df.select(
        "class_id",
        "staff_id",
        "from_date",
        "to_date",
        "activity_id",
        "activity_name",
        "activity_start",
        "activity_end",
        "activity_weekpattern",
    )


def teacher_class_activities(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Each in-progress class assignment paired with every in-progress activity of its teacher.

    The listing is published at ``target`` (default ``teacher_class_activities``
    under the session's warehouse folder) and returned as written.
    """
    target = target or table_location(spark, "teacher_class_activities")
    publish(class_activity_pairs(RunContext(spark, root, as_of)), target)
    return read_published(spark, target)


def teacher_class_activities_class_only(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """In-progress class assignments paired only with the teacher's activities teaching that class."""
    return class_activity_pairs(RunContext(spark, root, as_of), class_only=True)


def teacher_class_load_frame(ctx: RunContext) -> DataFrame:
    """Classes and distinct current learners per teacher with in-progress assignments.

    Learners are reduced to distinct ``(module, learner)`` pairs before
    meeting the assignments, and the final count is over ``(staff,
    learner)`` pairs, so a popular module is never gathered in one task.
    """
    classes = current_teacher_classes_frame(ctx).select("staff_id", "class_id").distinct()
    learners = (
        ctx.enrolments.where(F.col("e_status") == F.lit("1"))
        .select(F.col("e_module").alias("class_id"), "e_student")
        .distinct()
    )
    per_staff = classes.groupBy("staff_id").agg(F.count(F.lit(1)).alias("classes"))
    taught = classes.join(learners, "class_id").groupBy("staff_id").agg(F.count_distinct("e_student").alias("learners"))
    return per_staff.join(taught, "staff_id", "left").select(
        "staff_id", "classes", F.coalesce(F.col("learners"), F.lit(0)).alias("learners")
    )


def teacher_class_load(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Classes and distinct current learners per teacher with in-progress class assignments."""
    return teacher_class_load_frame(RunContext(spark, root, as_of))
