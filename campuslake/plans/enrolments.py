"""Enrolment jobs: current state, course enrolments, learning aims and planned hours."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF, days_between
from campuslake.functions.hours import preferred_hours, whole_hours, zero_if_null
from campuslake.operators.codes import code_domain
from campuslake.operators.periods import assign_period
from campuslake.plans.calendar import autumn_rows
from campuslake.plans.context import RunContext
from campuslake.plans.learners import cohort_learners, first_programme_year_frame
from campuslake.operators.versions import latest_version, merge_versions
from campuslake.sources.schemas import SCHEMAS
from campuslake.sources.sinks import merge_published, new_run_id, prune, publish, read_published, table_location, versions
from campuslake.sources.tables import read_table

ENROLMENT_COLUMNS = SCHEMAS["enrolments"].names
T_LEVEL = "TL"

HOUR_COLUMNS = [
    "mi_ilrplanlearnhours",
    "mi_planlearnhoursyear1",
    "mi_planlearnhoursyear2",
    "mi_ilrplaneephours",
    "mi_planothhoursyear1",
    "mi_planothhoursyear2",
]


def current_state_frame(ctx: RunContext) -> DataFrame:
    """The extract's own enrolments collapsed, also where a published state is set for other jobs."""
    return latest_version(ctx.tables.enrolments, "e_id", "e_modified").select(*ENROLMENT_COLUMNS)


def write_enrolment_state(spark: SparkSession, root: str, target: str) -> str:
    """Collapse the extract in ``root`` and publish it as the state table at ``target``."""
    return publish(current_state_frame(RunContext(spark, root)), target)


def merge_enrolment_extract(spark: SparkSession, extract: str, target: str) -> None:
    """Merge a later extract (a Parquet file or folder) into the state table at ``target``.

    Per ``e_id`` the newer ``e_modified`` wins, unseen enrolments are
    inserted and nothing is deleted.  The previous state stays readable
    until the merge is complete.
    Merging is idempotent and order-free.
    """
    merge_enrolment_versions(read_table(spark, extract, "enrolments", strict=True), target)


def merge_enrolment_versions(later: DataFrame, target: str) -> None:
    """Merge enrolment versions into the state table at ``target``, rewriting only the parts they touch."""

    def merge(state: DataFrame | None, later: DataFrame) -> DataFrame:
        return latest_version(later, "e_id", "e_modified") if state is None else merge_versions(state, later, "e_id", "e_modified")

    merge_published(later.select(*ENROLMENT_COLUMNS), target, "e_id", merge)


def enrolment_current_state(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One current row per enrolment (its latest version), written as a table and read back.

    ``target`` defaults to ``enrolment_current_state`` under the session's
    warehouse folder; each run publishes a new version there.
    """
    target = target or table_location(spark, "enrolment_current_state")
    write_enrolment_state(spark, root, target)
    return read_published(spark, target).select(*ENROLMENT_COLUMNS)


def dated_versions(versions: DataFrame) -> DataFrame:
    """Each version of an enrolment once, with ``valid_to``, the time of the next one (NULL for the newest).

    Repeats are found and dropped in the order that the second window needs,
    so both share one shuffle and one sort.
    """
    w = Window.partitionBy("e_id").orderBy("e_modified")
    marked = versions.select(
        *ENROLMENT_COLUMNS, F.row_number().over(w).alias("_n"), F.lag("e_modified").over(w).alias("_before")
    )
    once = marked.where((F.col("_n") == 1) | ~F.col("_before").eqNullSafe(F.col("e_modified")))
    return once.select(*ENROLMENT_COLUMNS, F.lead("e_modified").over(w).alias("valid_to"))


def merge_enrolment_history(versions: DataFrame, target: str) -> None:
    """Merge enrolment versions, older or newer than the stored ones, into the history table at ``target``."""

    def merge(history: DataFrame | None, later: DataFrame) -> DataFrame:
        return dated_versions(later if history is None else history.drop("valid_to").unionByName(later))

    merge_published(versions.select(*ENROLMENT_COLUMNS), target, "e_id", merge)


def enrolment_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The dated history of every enrolment, so that a report can be rerun as of a past date.

    A version holds from ``e_modified`` up to ``valid_to``.  Without a
    ``target``, which keeps one history over several extracts, each call
    writes a new table in the session's warehouse folder.
    """
    target = target or table_location(spark, f"enrolment_history/{new_run_id()}")
    merge_enrolment_history(RunContext(spark, root).tables.enrolments, target)
    return read_published(spark, target).select(*ENROLMENT_COLUMNS, "valid_to")


#: Starts of the academic years before which the first versions of the state table end.
VERSION_CUTS = [dt.datetime(2024, 8, 1), dt.datetime(2025, 8, 1)]


def published_version_prune(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Publish the enrolment state year by year, keep the newest ``keep`` versions and list their rows by age."""
    target = table_location(spark, f"enrolment_versions/{new_run_id()}")
    extract = RunContext(spark, root).tables.enrolments
    for known in [*(extract.where(F.col("e_modified") < F.lit(cut)) for cut in VERSION_CUTS), extract]:
        publish(latest_version(known, "e_id", "e_modified"), target)
    prune(spark, target, keep)
    left = [
        spark.read.parquet(folder).agg(F.lit(age).alias("age"), F.count(F.lit(1)).alias("rows"))
        for age, folder in enumerate(versions(spark, target))
    ]
    return reduce(DataFrame.unionByName, left)


def enrolment_academic_year_frame(ctx: RunContext) -> DataFrame:
    years = autumn_rows(ctx.tables).select("ay_startyear", "ay_start", "ay_end")
    e = ctx.enrolments.select("e_id", "e_type", "e_student", "e_start")
    return assign_period(e, "e_start", years).select("e_id", "e_type", "e_student", "ay_startyear")


def enrolment_academic_year(spark: SparkSession, root: str) -> DataFrame:
    """Every enrolment with the academic year in which it started."""
    return enrolment_academic_year_frame(RunContext(spark, root))


def _qualifies(ctx: RunContext, status: Column, start: Column) -> Column:
    """Current (``'1'``), or completed (``'2'``) having started in the current year."""
    return (status == F.lit("1")) | ((status == F.lit("2")) & ctx.in_current_year(start))


def _module(ctx: RunContext, prefix: str) -> DataFrame:
    cols = ["m_id", "m_name", "m_reference", "m_start", "m_end", "m_level", "m_modulesession", *HOUR_COLUMNS]
    return ctx.tables.modules.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def course_enrolment_detail(ctx: RunContext) -> DataFrame:
    """Qualifying course enrolments with their programme enrolment and both modules.

    One row per course enrolment ``c`` (type ``'CS'``) and academic year
    holding its programme enrolment's start.  The programme enrolment ``p``
    is ``c``'s parent, of type ``'PR'``; both must be current, or completed
    having started this year, and both modules must exist.  Courses under a
    T-Level programme count only with aim type ``'5'`` (NULL reads ``'0'``);
    a NULL programme level drops the course.  Columns carry ``c_``, ``p_``,
    ``C_`` (course module) and ``P_`` (programme module) prefixes.

    The course side is shuffled once to meet its parent; the two module
    lookups and the calendar are small and broadcast by Spark.
    """
    e = ctx.enrolments
    c = e.where((F.col("e_type") == F.lit("CS")) & _qualifies(ctx, F.col("e_status"), F.col("e_start")))
    c = c.select(*[F.col(x).alias(f"c_{x}") for x in ENROLMENT_COLUMNS])
    p = e.where((F.col("e_type") == F.lit("PR")) & _qualifies(ctx, F.col("e_status"), F.col("e_start")))
    p = p.select(*[F.col(x).alias(f"p_{x}") for x in ENROLMENT_COLUMNS])
    years = autumn_rows(ctx.tables).select(
        F.col("ay_startyear").alias("prog_start_year"), F.col("ay_start").alias("_py_start"), F.col("ay_end").alias("_py_end")
    )
    p = assign_period(p, "p_e_start", years, "_py_start", "_py_end").drop("_py_start", "_py_end")
    t_level_ok = (F.col("p_e_level") != F.lit(T_LEVEL)) | (
        (F.col("p_e_level") == F.lit(T_LEVEL)) & (F.coalesce(F.col("c_ei_ilraimtype"), F.lit("0")) == F.lit("5"))
    )
    session_years = (
        ctx.tables.year_sessions.groupBy("yr_session_id")
        .agg(F.min("ay_startyear").alias("course_year"))
        .withColumnRenamed("yr_session_id", "_session")
    )
    df = (
        c.join(p, F.col("c_e_parent") == F.col("p_e_id"))
        .where(t_level_ok)
        .join(_module(ctx, "C_"), F.col("c_e_module") == F.col("C_m_id"))
        .join(_module(ctx, "P_"), F.col("p_e_module") == F.col("P_m_id"))
    )
    df = df.join(session_years, F.col("C_m_modulesession") == F.col("_session"), "left").drop("_session")
    return df.select(
        "*",
        (F.col("prog_start_year") - F.col("course_year")).cast("int").alias("prog_offset"),
        days_between(F.col("c_e_start"), F.col("c_e_end")).alias("enrolment_days"),
    )


def course_enrolment_columns() -> list[Column]:
    """The published columns of a course enrolment row."""
    return [
        F.col("c_e_student").alias("StudentID"),
        F.col("c_e_id").alias("course_enrolment_id"),
        F.col("p_e_id").alias("programme_enrolment_id"),
        F.col("P_m_id").alias("ProgrammeId"),
        F.col("P_m_name").alias("ProgrammeModuleName"),
        F.col("P_m_reference").alias("ProgrammeModuleReference"),
        F.col("P_m_start").alias("ProgrammeStart"),
        F.col("P_m_end").alias("ProgrammeEnd"),
        F.col("p_ei_q18m06").alias("ProgActualEnd"),
        F.col("C_m_id").alias("CourseId"),
        F.col("C_m_name").alias("CourseModuleName"),
        F.col("C_m_reference").alias("CourseModuleReference"),
        F.col("C_m_start").alias("CourseStart"),
        F.col("C_m_end").alias("CourseEnd"),
        F.col("prog_start_year").cast("int").alias("prog_start_year"),
        F.col("course_year").cast("int").alias("course_year"),
        F.col("prog_offset"),
        F.col("enrolment_days"),
    ]


def course_enrolments_frame(ctx: RunContext) -> DataFrame:
    return course_enrolment_detail(ctx).select(*course_enrolment_columns())


def course_enrolments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current and this year's completed course enrolments with programme, modules and offsets."""
    return course_enrolments_frame(RunContext(spark, root, as_of))


def with_learning_aims(ctx: RunContext, df: DataFrame) -> DataFrame:
    """Resolve aim reference, awarding body, title and module name, preferring the programme's aim.

    An aim counts as catalogued when it is a code of the ``learnaim`` list
    (exact match).  The awarding body comes from the programme's aim only.
    """
    catalogue = ctx.tables.code_values.where(F.col("vc_domain") == F.lit("learnaim")).select(
        "vc_code", "vc_name", "vc_extra"
    )
    pa = catalogue.select(
        F.col("vc_code").alias("_pa"), F.col("vc_name").alias("_pa_title"), F.col("vc_extra").alias("_pa_body")
    )
    ca = catalogue.select(F.col("vc_code").alias("_ca"), F.col("vc_name").alias("_ca_title"))
    df = df.join(pa, F.col("p_ei_q02m02") == F.col("_pa"), "left").join(ca, F.col("c_ei_q02m02") == F.col("_ca"), "left")
    resolved = df.select(
        "*",
        F.coalesce(F.col("_pa"), F.col("_ca")).alias("A09Q02M02LearningAimReference"),
        F.col("_pa_body").alias("LearningAimAwardingOrganisationCode"),
        F.when(F.col("_pa").isNotNull(), F.col("C_m_name"))
        .otherwise(F.coalesce(F.col("_ca_title"), F.col("C_m_name")))
        .alias("LearningAimTitle"),
        F.coalesce(F.col("P_m_name"), F.col("C_m_name")).alias("ModuleName"),
    )
    return resolved.drop("_pa", "_pa_title", "_pa_body", "_ca", "_ca_title")


LEARNING_AIM_COLUMNS = [
    "A09Q02M02LearningAimReference",
    "LearningAimAwardingOrganisationCode",
    "LearningAimTitle",
    "ModuleName",
]


def learning_aim_resolution_frame(ctx: RunContext) -> DataFrame:
    df = with_learning_aims(ctx, course_enrolment_detail(ctx))
    return df.select(F.col("c_e_id").alias("course_enrolment_id"), *LEARNING_AIM_COLUMNS)


def learning_aim_resolution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each course enrolment's learning aim, title, awarding body and module name."""
    return learning_aim_resolution_frame(RunContext(spark, root, as_of))


def with_planned_hours(ctx: RunContext, df: DataFrame) -> DataFrame:
    """Add the six planned-hours measures (whole hours, NULL reading as 0).

    T-Level programmes take their off-the-job hours ``T`` from the programme
    enrolment's planned-hours return when it falls in the current year:
    all of it counts in year 1 for a programme begun this year, in year 2
    for one begun earlier.  Other programmes take year hours from the
    programme module when above zero, else from the course module.
    """
    t_hours = F.when(ctx.in_current_year(F.col("p_ph_start")), zero_if_null(F.col("p_ph_hours"))).otherwise(F.lit(0))
    is_tl = F.col("p_e_level") == F.lit(T_LEVEL)
    this_year = F.lit(ctx.year.ay_startyear)

    def pick(col: str) -> Column:
        return preferred_hours(F.col(f"P_{col}"), F.col(f"C_{col}"))

    return df.select(
        "*",
        whole_hours(F.when(is_tl, t_hours).otherwise(zero_if_null(F.col("C_mi_ilrplanlearnhours")))).alias(
            "ILRPlannedLearningHours"
        ),
        whole_hours(
            F.when(is_tl, F.when(F.col("prog_start_year") == this_year, t_hours).otherwise(F.lit(0))).otherwise(
                pick("mi_planlearnhoursyear1")
            )
        ).alias("PLHYear1"),
        whole_hours(
            F.when(is_tl, F.when(F.col("prog_start_year") < this_year, t_hours).otherwise(F.lit(0))).otherwise(
                pick("mi_planlearnhoursyear2")
            )
        ).alias("PLHYear2"),
        whole_hours(F.col("P_mi_ilrplaneephours")).alias("ILRPlannedEmployabilityEnrichmentAndPastoralHours"),
        whole_hours(pick("mi_planothhoursyear1")).alias("EEPHoursYear1"),
        whole_hours(pick("mi_planothhoursyear2")).alias("EEPHoursYear2"),
    )


PLANNED_HOURS_COLUMNS = [
    "ILRPlannedLearningHours",
    "PLHYear1",
    "PLHYear2",
    "ILRPlannedEmployabilityEnrichmentAndPastoralHours",
    "EEPHoursYear1",
    "EEPHoursYear2",
]


def planned_hours_frame(ctx: RunContext) -> DataFrame:
    df = with_planned_hours(ctx, course_enrolment_detail(ctx))
    return df.select(F.col("c_e_id").alias("course_enrolment_id"), *PLANNED_HOURS_COLUMNS)


def planned_hours(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Six planned-hours measures per course enrolment."""
    return planned_hours_frame(RunContext(spark, root, as_of))


def study_year_hours(df: DataFrame) -> DataFrame:
    """Spread hours over the first, second and third study year.

    Needs ``student_offset`` (years since the learner's first programme
    year, zero or negative) and ``prog_offset`` of each course row.  A
    comparison with NULL is false, so a learner without a course row gets
    0 in year 1 and NULL in later years that apply.
    """
    s, o = F.col("student_offset"), F.col("prog_offset")

    def spread(y1: str, y2: str, name: str) -> list[Column]:
        pick = F.when(o == 0, F.col(y1)).otherwise(F.col(y2))
        return [
            F.when(o == s, F.col(y1)).otherwise(F.lit(0)).cast("int").alias(f"{name}1"),
            F.when(s < 0, pick).otherwise(F.lit(0)).cast("int").alias(f"{name}2"),
            F.when(s < -1, pick).otherwise(F.lit(0)).cast("int").alias(f"{name}3"),
        ]

    return df.select(
        "*", *spread("PLHYear1", "PLHYear2", "adj_PLH"), *spread("EEPHoursYear1", "EEPHoursYear2", "adj_EEP")
    )


ADJUSTED_COLUMNS = ["adj_PLH1", "adj_PLH2", "adj_PLH3", "adj_EEP1", "adj_EEP2", "adj_EEP3"]


def course_rows_with_hours(ctx: RunContext) -> DataFrame:
    """Course enrolment rows with aims and planned hours, keyed by ``StudentID``."""
    df = with_planned_hours(ctx, with_learning_aims(ctx, course_enrolment_detail(ctx)))
    return df.select(*course_enrolment_columns(), *LEARNING_AIM_COLUMNS, *PLANNED_HOURS_COLUMNS)


def hours_by_study_year_frame(ctx: RunContext) -> DataFrame:
    ctx.store_enrolments()
    first = first_programme_year_frame(ctx)
    courses = with_planned_hours(ctx, course_enrolment_detail(ctx)).select(
        F.col("c_e_student").alias("StudentID"),
        F.col("c_e_id").alias("course_enrolment_id"),
        "prog_offset",
        *PLANNED_HOURS_COLUMNS,
    )
    df = study_year_hours(first.join(courses, "StudentID", "left"))
    return df.select("StudentID", "course_enrolment_id", *ADJUSTED_COLUMNS)


def hours_by_study_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each learner's planned learning and other hours spread over three study years."""
    return hours_by_study_year_frame(RunContext(spark, root, as_of))


def learners_without_courses_frame(ctx: RunContext) -> DataFrame:
    ctx.store_enrolments()
    learners = cohort_learners(ctx).select(F.col("student_id").alias("StudentID"), F.col("student_reference").alias("StudentReference"))
    courses = course_enrolment_detail(ctx).select(F.col("c_e_student").alias("StudentID"))
    # Joined from cohort learners, so the programme years need no cohort restriction of their own.
    first = first_programme_year_frame(ctx, cohort_only=False).select("StudentID", F.lit(True).alias("has_programme"))
    return (
        learners.join(courses, "StudentID", "left_anti")
        .join(first, "StudentID", "left")
        .select("StudentID", "StudentReference", F.coalesce(F.col("has_programme"), F.lit(False)).alias("has_programme"))
    )


def learners_without_courses(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort learners with no qualifying course enrolment, and whether they have a programme."""
    return learners_without_courses_frame(RunContext(spark, root, as_of))


def orphan_course_enrolments_frame(ctx: RunContext) -> DataFrame:
    e = ctx.enrolments
    parents = e.select(F.col("e_id").alias("_pid"), F.col("e_type").alias("_ptype"))
    cs = e.where(F.col("e_type") == F.lit("CS")).select("e_id", "e_student", "e_module", "e_parent")
    df = cs.join(parents, F.col("e_parent") == F.col("_pid"), "left")
    problem = (
        F.when(F.col("e_parent").isNull(), "no_parent")
        .when(F.col("_pid").isNull(), "missing_parent")
        .when(F.col("_ptype") != F.lit("PR"), "parent_not_programme")
    )
    return df.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "e_id", "e_student", "e_module", "e_parent", "problem"
    )


def orphan_course_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Course enrolments that cannot be tied to a programme enrolment."""
    return orphan_course_enrolments_frame(RunContext(spark, root))


def aim_catalogue_gaps_frame(ctx: RunContext) -> DataFrame:
    known = code_domain(ctx.tables.code_values, "learnaim").select(F.col("vc_code").alias("ei_q02m02"))
    used = ctx.enrolments.where(F.col("ei_q02m02").isNotNull()).select("ei_q02m02", "e_student")
    return (
        used.join(known, "ei_q02m02", "left_anti")
        .groupBy("ei_q02m02")
        .agg(F.count(F.lit(1)).alias("enrolments"), F.count_distinct("e_student").alias("learners"))
        .withColumnRenamed("ei_q02m02", "aim_reference")
    )


def aim_catalogue_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Aim references used on enrolments but missing from the aim catalogue, with usage."""
    return aim_catalogue_gaps_frame(RunContext(spark, root))


def tlevel_missing_hours_frame(ctx: RunContext) -> DataFrame:
    e = ctx.enrolments.where(
        (F.col("e_type") == F.lit("PR")) & (F.col("e_level") == F.lit(T_LEVEL)) & (F.col("e_status") == F.lit("1"))
    )
    in_year = F.coalesce(ctx.in_current_year(F.col("ph_start")), F.lit(False))
    problem = F.when(~in_year, "no_current_return").when(F.col("ph_hours").isNull(), "no_hours")
    return e.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "e_id", "e_student", "ph_start", "ph_hours", "problem"
    )


def tlevel_missing_hours(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current T-Level programme enrolments lacking this year's planned-hours return."""
    return tlevel_missing_hours_frame(RunContext(spark, root, as_of))
