"""Timetable jobs: lesson occurrences, class sizes and the teacher-by-timeslot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import (
    DEFAULT_AS_OF,
    date_literal,
    day_serial,
    hours_between,
    minutes_between,
    time_of_day,
    ts_literal,
    week_start,
)
from campuslake.functions.text import concat_strict
from campuslake.operators.intervals import overlapping_slots, slot_matches
from campuslake.operators.keys import require_key
from campuslake.operators.recurrence import academic_year_of, expand_week_pattern
from campuslake.operators.updates import update_from
from campuslake.plans.calendar import Horizon, horizon
from campuslake.plans.context import RunContext
from campuslake.sources.sinks import checkpoint_root, latest_run, publish, read_published, stored, table_location

OCCURRENCE_KEY = ("activity_id", "staff_id", "activity_time")
SLOT_COLUMNS = ["calendar_date", "lesson_num"]
TIMETABLE_COLUMNS = [
    "date_key",
    "week_number",
    "calendar_date",
    "lesson_num",
    "day_of_week",
    "activity_id",
    "staff_id",
    "no_of_students",
    "preferred_name",
    "surname",
    "staff_reference",
    "from_time",
    "to_time",
    "activity_name",
    "activity_ref",
    "module_id",
    "detls",
]


class RefreshRefused(RuntimeError):
    """The timetable cannot be rebuilt for this reporting moment."""


def week_pattern_expansion_frame(ctx: RunContext) -> DataFrame:
    return expand_week_pattern(ctx.tables.activities).select("a_id", "mapped_date", "mapped_end")


def week_pattern_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Each recurring activity's week pattern expanded into dated lessons."""
    return week_pattern_expansion_frame(RunContext(spark, root))


def week_pattern_reference_map(spark: SparkSession, root: str) -> DataFrame:
    """The week-pattern date map: one row per distinct (start, end, pattern) and lesson date.

    This is the map the timetable refresh joins activities to on their
    start, end and pattern.  Expanding distinct triples keeps the map
    independent of how many activities share a pattern.
    """
    acts = RunContext(spark, root).tables.activities
    triples = acts.select("a_start", "a_end", "a_weekpattern").distinct()
    return expand_week_pattern(triples).select(
        academic_year_of(F.col("a_start")).alias("academic_year"),
        F.col("a_start").alias("actual_date"),
        F.col("a_end").alias("actual_end"),
        F.col("a_weekpattern").alias("week_pattern"),
        "mapped_date",
        "mapped_end",
    )


def dated_lessons(ctx: RunContext, activities: DataFrame) -> DataFrame:
    """``a_id``, ``mapped_date`` and ``mapped_end`` of each lesson, by the run's own week map if it has one.

    A week map has the columns of ``week_pattern_reference_map`` and is
    looked up by an activity's start, end and pattern.
    """
    if ctx.week_map is None:
        return expand_week_pattern(activities).select("a_id", "mapped_date", "mapped_end")
    dates = ctx.week_map.select(
        F.col("actual_date").alias("a_start"), F.col("actual_end").alias("a_end"), F.col("week_pattern").alias("a_weekpattern"),
        "mapped_date", "mapped_end",
    )
    return activities.join(dates, ["a_start", "a_end", "a_weekpattern"]).select("a_id", "mapped_date", "mapped_end")


def occurrences_frame(ctx: RunContext, h: Horizon) -> DataFrame:
    """Dated occurrences of activities in the horizon, one per known teacher.

    An activity qualifies when it starts after the year start, ends after
    the horizon's first date and starts by its last date (NULLs exclude);
    all its occurrences are kept, even those outside the horizon.
    """
    acts = ctx.tables.activities.where(
        (F.col("a_start") > ts_literal(h.year_start))
        & (F.col("a_end") > ts_literal(h.from_date))
        & (F.col("a_start") <= ts_literal(h.to_date))
    )
    dated = dated_lessons(ctx, acts)
    staff = ctx.tables.staff.select(F.col("staff_id").alias("sa_activitystaff"))
    links = ctx.tables.staff_activity.join(staff, "sa_activitystaff", "left_semi")
    return dated.join(links, F.col("a_id") == F.col("sa_activity")).select(
        F.col("a_id").alias("activity_id"),
        F.col("sa_activitystaff").alias("staff_id"),
        F.col("mapped_date").alias("activity_time"),
        F.col("mapped_end").alias("activity_end"),
    )


def horizon_occurrences(ctx: RunContext) -> DataFrame:
    """Occurrences in the run's planning horizon, repeats kept (no key check)."""
    return occurrences_frame(ctx, horizon(ctx.tables, ctx.as_of_value))


def activity_occurrences_frame(ctx: RunContext) -> DataFrame:
    """Occurrences in the planning horizon, failing on a repeated (activity, staff, time)."""
    occ = horizon_occurrences(ctx)
    require_key(occ, OCCURRENCE_KEY, "activity occurrences")
    return occ


def activity_occurrences(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dated activity occurrences in the planning horizon; fails if (activity, staff, time) repeats."""
    return activity_occurrences_frame(RunContext(spark, root, as_of))


def module_learners(ctx: RunContext) -> DataFrame:
    """Distinct ``(module, learner)`` pairs of current (status ``'1'``) enrolments in known modules."""
    known = ctx.tables.modules.select(F.col("m_id").alias("module_id"))
    return (
        ctx.enrolments.where(F.col("e_status") == F.lit("1"))
        .select(F.col("e_module").alias("module_id"), "e_student")
        .join(known, "module_id", "left_semi")
        .distinct()
    )


def activity_modules(ctx: RunContext, occurrences: DataFrame) -> DataFrame:
    """Distinct ``(activity, module)`` pairs of the timetabled activities."""
    ids = occurrences.select("activity_id").distinct()
    mods = ctx.tables.activities.select(
        F.col("a_id").alias("activity_id"), F.explode("module_ids").alias("module_id")
    )
    return mods.join(ids, "activity_id", "left_semi").distinct()


def headcount_frame(ctx: RunContext, occurrences: DataFrame) -> DataFrame:
    """Distinct current learners per timetabled activity and taught module.

    Learners are counted per module once (a grouped count over distinct
    pairs) and only then attached to activities, so a module taught by many
    activities is counted once, not once per activity.
    """
    per_module = module_learners(ctx).groupBy("module_id").agg(F.count(F.lit(1)).cast("int").alias("no_of_students"))
    return activity_modules(ctx, occurrences).join(per_module, "module_id").select(
        "activity_id", "module_id", "no_of_students"
    )


def activity_headcount_frame(ctx: RunContext, occurrences: DataFrame | None = None, check: bool = True) -> DataFrame:
    occurrences = occurrences if occurrences is not None else horizon_occurrences(ctx)
    counts = headcount_frame(ctx, occurrences)
    if check:
        require_key(counts, ("activity_id",), "activity headcount (an activity has two counted modules)")
    return counts


def activity_headcount(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current learners per timetabled activity and module; fails if an activity has two counted modules."""
    return activity_headcount_frame(RunContext(spark, root, as_of))


def activity_headcount_all_modules_frame(ctx: RunContext) -> DataFrame:
    """Distinct current learners per activity over all its counted modules.

    Activities that teach the same modules have the same learners, so these
    are counted once for each distinct set of modules.  A module taken by a
    large share of learners thus meets the sets it is in, not its activities.
    """
    occ = horizon_occurrences(ctx)
    taught = activity_modules(ctx, occ).groupBy("activity_id").agg(F.sort_array(F.collect_set("module_id")).alias("modules"))
    sizes = (
        taught.select("modules").distinct()
        .withColumn("module_id", F.explode("modules"))
        .join(module_learners(ctx), "module_id")
        .groupBy("modules")
        .agg(F.count_distinct("e_student").cast("int").alias("no_of_students"))
    )
    return taught.join(sizes, "modules").select("activity_id", "no_of_students")


def activity_headcount_all_modules(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct current learners per timetabled activity across all the modules it teaches."""
    return activity_headcount_all_modules_frame(RunContext(spark, root, as_of))


def slot_match_frame(ctx: RunContext, occurrences: DataFrame, rule: str = "three_branch") -> DataFrame:
    slots = ctx.tables.lesson_slots
    return slot_matches(
        slots, occurrences, "start_time", "end_time", "activity_time", "activity_end", SLOT_COLUMNS, rule
    ).select(*SLOT_COLUMNS, "activity_id", "staff_id", "activity_time", "activity_end")


def slot_occurrence_match(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every lesson slot with the occurrences overlapping it under the timetable's rule; empty slots kept."""
    ctx = RunContext(spark, root, as_of)
    return slot_match_frame(ctx, horizon_occurrences(ctx), "three_branch")


def slot_occurrence_match_half_open(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every lesson slot with the occurrences overlapping it as half-open intervals; empty slots kept."""
    ctx = RunContext(spark, root, as_of)
    return slot_match_frame(ctx, horizon_occurrences(ctx), "half_open")


def timetable_rows(ctx: RunContext, h: Horizon, occurrences: DataFrame) -> DataFrame:
    """The teacher-by-timeslot rows from this week on.

    ``occurrences`` carry their class size (``no_of_students``).  Matched
    slots gain the teaching link, activity, each taught module and the
    staff names; unmatched slots keep only their four slot columns.
    """
    slots = ctx.tables.lesson_slots.where(F.col("start_of_week") >= date_literal(h.start_of_week))
    slot_cols = [*SLOT_COLUMNS, "week_number", "day_of_week"]
    matched = slot_matches(
        slots, occurrences, "start_time", "end_time", "activity_time", "activity_end", slot_cols, "three_branch"
    )
    links = ctx.tables.staff_activity.select(
        "sa_id", F.col("sa_activity").alias("activity_id"), F.col("sa_activitystaff").alias("staff_id")
    )
    acts = ctx.tables.activities.select(
        F.col("a_id").alias("activity_id"), F.col("a_name").alias("activity_name"),
        F.col("a_reference").alias("activity_ref"), "module_ids",
    )
    staff = ctx.tables.staff.select("staff_id", "preferred_name", "surname", "staff_reference")
    df = (
        matched.join(links, ["activity_id", "staff_id"], "left")
        .join(acts, "activity_id", "left")
        .withColumn("module_id", F.explode_outer("module_ids"))
        .join(staff, "staff_id", "left")
    )
    return df.select(
        concat_strict(
            F.col("sa_id").cast("string"), "_", day_serial(F.col("calendar_date")).cast("string"), "_",
            F.col("lesson_num").cast("string"),
        ).alias("date_key"),
        "week_number",
        "calendar_date",
        "lesson_num",
        "day_of_week",
        "activity_id",
        "staff_id",
        "no_of_students",
        "preferred_name",
        "surname",
        "staff_reference",
        time_of_day(F.col("activity_time")).alias("from_time"),
        time_of_day(F.col("activity_end")).alias("to_time"),
        "activity_name",
        "activity_ref",
        "module_id",
        concat_strict(
            F.col("activity_ref"), ",", F.col("staff_reference"), ",", F.col("no_of_students").cast("string")
        ).alias("detls"),
    )


def build_timetable(ctx: RunContext) -> DataFrame:
    """Validate the inputs and build the refreshed timetable (not yet published).

    Refuses when the date of ``as_of`` has no slot, and fails on repeated
    occurrence keys or activities with two counted modules.  The checked
    occurrences are checkpointed (to the session's checkpoint folder), so
    the key check, the class sizes and the slot match all read one
    materialised copy.
    """
    h = horizon(ctx.tables, ctx.as_of_value)
    if h.start_of_week is None:
        raise RefreshRefused(f"no lesson slot on {ctx.as_of_value.date()}; the timetable is left unchanged")
    checkpoint_root(ctx.spark)
    occ = occurrences_frame(ctx, h).checkpoint()
    require_key(occ, OCCURRENCE_KEY, "activity occurrences")
    counts = headcount_frame(ctx, occ).checkpoint()
    require_key(counts, ("activity_id",), "activity headcount (an activity has two counted modules)")
    sized = update_from(
        occ.withColumn("no_of_students", F.lit(None).cast("int")), counts, ["activity_id"], {"no_of_students": "no_of_students"}
    )
    return timetable_rows(ctx, h, sized)


def refresh_teacher_timetable(
    spark: SparkSession, root: str, target: str, as_of=DEFAULT_AS_OF, week_map: DataFrame | None = None
) -> str:
    """Rebuild the teacher timetable and publish it at ``target``; returns the run id.

    The previous version stays current until the new one is completely
    written, so a failed or stopped run changes nothing.
    """
    return publish(build_timetable(RunContext(spark, root, as_of, week_map=week_map)), target)


def teacher_timetable_refresh(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None, week_map: DataFrame | None = None
) -> DataFrame:
    """Rebuild the teacher-by-timeslot table from this week on and return the published table.

    ``target`` defaults to ``teacher_timetable`` under the session's warehouse folder.
    ``week_map`` is the college's own map of week patterns to lesson dates
    (see ``dated_lessons``); without one the patterns are expanded.
    """
    target = target or table_location(spark, "teacher_timetable")
    refresh_teacher_timetable(spark, root, target, as_of, week_map)
    return read_published(spark, target).select(*TIMETABLE_COLUMNS)


def staff_week_timetable(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    staff_reference: str | None = None,
    week_number: int | None = None,
    target: str | None = None,
    refresh: bool = True,
    week_map: DataFrame | None = None,
) -> DataFrame:
    """One teacher's week as read from the refreshed timetable table.

    The table at ``target`` (default: ``teacher_timetable`` under the
    session's warehouse folder) is first refreshed from ``root``; with
    ``refresh=False`` the table already published there is read as it is
    (and refreshed only if nothing is published yet).  Without a
    ``week_number`` the week of ``as_of`` is shown; without a
    ``staff_reference`` the teacher with most lessons in that week
    (smallest reference on ties).  ``week_map`` is the college's own map of
    week patterns to lesson dates, if it keeps one.
    """
    target = target or table_location(spark, "teacher_timetable")
    if refresh or latest_run(spark, target) is None:
        refresh_teacher_timetable(spark, root, target, as_of, week_map)
    table = read_published(spark, target).select(*TIMETABLE_COLUMNS)
    if week_number is None:
        ctx = RunContext(spark, root, as_of)
        today = date_literal(ctx.as_of_value.date())
        row = ctx.tables.lesson_slots.where(F.col("calendar_date") == today).agg(F.max("week_number")).first()
        week_number = row[0]
    week = table.where(F.col("week_number") == F.lit(week_number))
    if staff_reference is None:
        busiest = (
            week.where(F.col("staff_reference").isNotNull())
            .groupBy("staff_reference")
            .count()
            .orderBy(F.col("count").desc(), F.col("staff_reference"))
            .first()
        )
        staff_reference = busiest["staff_reference"] if busiest else None
    return week.where(F.col("staff_reference") == F.lit(staff_reference))


def activities_missing_from_timetable_frame(ctx: RunContext) -> DataFrame:
    h = horizon(ctx.tables, ctx.as_of_value)
    if h.start_of_week is None:
        raise RefreshRefused(f"no lesson slot on {ctx.as_of_value.date()}; there is no timetable to compare with")
    start, end = F.col("a_start"), F.col("a_end")
    acts = ctx.tables.activities.where(
        (start > ts_literal(h.year_start)) & (start <= ctx.year_end) & (end.isNull() | (end >= ctx.as_of))
    )
    lessons = stored(dated_lessons(ctx, acts.select("a_id", "a_start", "a_end", "a_weekpattern")), "lessons")
    slots = ctx.tables.lesson_slots.where(F.col("start_of_week") >= date_literal(h.start_of_week))
    listed = overlapping_slots(slots, lessons, "start_time", "end_time", "mapped_date", "mapped_end", [])
    links = ctx.tables.staff_activity.join(ctx.tables.staff.select(F.col("staff_id").alias("sa_activitystaff")), "sa_activitystaff", "left_semi")
    marks = {"_lessons": lessons.select("a_id"), "_staff": links.select(F.col("sa_activity").alias("a_id")), "_slots": listed.select("a_id")}
    for name, ids in marks.items():
        acts = acts.join(ids.distinct().withColumn(name, F.lit(True)), "a_id", "left")
    in_time = F.coalesce(end > ts_literal(h.from_date), F.lit(False))
    reason = (
        F.when(end.isNull(), "no_end")
        .when(~in_time, "ends_too_soon")
        .when(start > ts_literal(h.to_date), "starts_too_late")
        .when(F.col("a_weekpattern").isNull(), "no_pattern")
        .when(F.col("_lessons").isNull(), "no_lessons")
        .when(F.col("_staff").isNull(), "no_known_staff")
        .when(F.col("_slots").isNull(), "no_slot")
    )
    missing = acts.select(F.col("a_id").alias("activity_id"), "a_reference", reason.alias("reason"))
    return missing.where("reason is not null")


def activities_missing_from_timetable(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, week_map: DataFrame | None = None) -> DataFrame:
    """Unfinished activities of this year that the teacher timetable does not show, each with the first reason that applies."""
    return activities_missing_from_timetable_frame(RunContext(spark, root, as_of, week_map=week_map))


def teacher_weekly_hours_frame(ctx: RunContext) -> DataFrame:
    occ = horizon_occurrences(ctx)
    return occ.groupBy("staff_id", week_start(F.col("activity_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("lessons"), F.sum(hours_between(F.col("activity_time"), F.col("activity_end"))).alias("hours")
    )


def teacher_weekly_hours(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scheduled lessons and hours per teacher and week over the planning horizon."""
    return teacher_weekly_hours_frame(RunContext(spark, root, as_of))


def overlapping_pairs(df: DataFrame, group: str, start: str, end: str, ident: list[str], bin_minutes: int = 60) -> DataFrame:
    """Pairs of rows of one group whose half-open intervals ``[start, end)`` overlap.

    Rows are cut into fixed time bins (one hour by default) and pairs are
    formed only within a group and bin, then kept on the later of their two
    first bins, so each overlapping pair appears once.  Candidates are thus
    limited to lessons of one teacher in the same hour, never all pairs of
    a teacher's lessons.  Rows whose end is not after their start are left
    out.  Each pair is ordered so the ``ident`` tuple of side 1 is smaller.
    """
    micros = F.lit(bin_minutes * 60_000_000)
    epoch = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
    first_bin = F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col(start)) / micros)
    last_bin = F.floor((F.timestamp_diff("MICROSECOND", epoch, F.col(end)) - 1) / micros)
    cut = (
        df.where(F.col(end) > F.col(start))
        .withColumn("_first", first_bin.cast("long"))
        .withColumn("_bin", F.explode(F.sequence(first_bin.cast("long"), last_bin.cast("long"))))
    )
    a, b = cut.alias("a"), cut.alias("b")
    smaller = F.lit(False)
    equal = F.lit(True)
    for c in ident:
        smaller = smaller | (equal & (F.col(f"a.{c}") < F.col(f"b.{c}")))
        equal = equal & (F.col(f"a.{c}") == F.col(f"b.{c}"))
    cond = (
        (F.col(f"a.{group}") == F.col(f"b.{group}"))
        & (F.col("a._bin") == F.col("b._bin"))
        & smaller
        & (F.col(f"a.{start}") < F.col(f"b.{end}"))
        & (F.col(f"b.{start}") < F.col(f"a.{end}"))
    )
    return a.join(b, cond).where(F.col("a._bin") == F.greatest(F.col("a._first"), F.col("b._first")))


def teacher_clashes_frame(ctx: RunContext) -> DataFrame:
    """Each clash once, also where a teacher is linked to an activity twice."""
    occ = horizon_occurrences(ctx).select("staff_id", "activity_id", "activity_time", "activity_end").distinct()
    pairs = overlapping_pairs(occ, "staff_id", "activity_time", "activity_end", ["activity_id", "activity_time"])
    return pairs.select(
        F.col("a.staff_id").alias("staff_id"),
        F.col("a.activity_id").alias("activity_id_1"),
        F.col("a.activity_time").alias("activity_time_1"),
        F.col("b.activity_id").alias("activity_id_2"),
        F.col("b.activity_time").alias("activity_time_2"),
        minutes_between(
            F.greatest(F.col("a.activity_time"), F.col("b.activity_time")),
            F.least(F.col("a.activity_end"), F.col("b.activity_end")),
        ).alias("overlap_minutes"),
    )


def teacher_clashes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pairs of a teacher's occurrences in the horizon that overlap in time."""
    return teacher_clashes_frame(RunContext(spark, root, as_of))


def slot_utilisation_frame(ctx: RunContext) -> DataFrame:
    slots = ctx.tables.lesson_slots
    matched = overlapping_slots(
        slots, horizon_occurrences(ctx), "start_time", "end_time", "activity_time", "activity_end", SLOT_COLUMNS
    )
    counts = {"occurrences": F.count("activity_time"), "staff": F.count_distinct("staff_id"), "activities": F.count_distinct("activity_id")}
    used = matched.groupBy(*SLOT_COLUMNS).agg(*[count.alias(name) for name, count in counts.items()])
    return slots.join(used, SLOT_COLUMNS, "left").select(*SLOT_COLUMNS, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def slot_utilisation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Occurrences, teachers and activities matched to each lesson slot."""
    return slot_utilisation_frame(RunContext(spark, root, as_of))


def learner_weekly_timetable_frame(ctx: RunContext) -> DataFrame:
    """Scheduled lessons and hours per learner and week.

    Lessons are summed per distinct set of modules that activities teach.  A
    learner's week is the sum over the sets with any of their current
    modules, so an activity that teaches several of these counts once.  No
    step pairs the learners of a module with its lessons or activities.
    """
    days = ctx.tables.lesson_slots.select(F.col("calendar_date").alias("_day")).distinct()
    lessons = (
        dated_lessons(ctx, ctx.tables.activities.select("a_id", "a_start", "a_end", "a_weekpattern"))
        .distinct()
        .withColumn("_day", F.col("mapped_date").cast("date"))
        .join(days, "_day", "left_semi")
    )
    taught = ctx.tables.activities.select("a_id", F.explode("module_ids").alias("module"))
    taught = taught.groupBy("a_id").agg(F.sort_array(F.collect_set("module")).alias("modules"))
    weeks = (
        lessons.join(taught, "a_id")
        .groupBy("modules", week_start(F.col("mapped_date")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("lessons"), F.sum(hours_between(F.col("mapped_date"), F.col("mapped_end"))).alias("hours"))
    )
    sets = taught.select("modules").distinct().withColumn("e_module", F.explode("modules"))
    attended = ctx.enrolments.where(F.col("e_status") == F.lit("1")).join(sets, "e_module").select("e_student", "modules").distinct()
    return attended.join(weeks, "modules").groupBy("e_student", "week_start").agg(
        F.sum("lessons").alias("lessons"), F.sum("hours").alias("hours")
    )


def learner_weekly_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled lessons and hours per learner and week from their current modules' activities."""
    return learner_weekly_timetable_frame(RunContext(spark, root))
