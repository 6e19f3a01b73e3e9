"""Planning and reporting aggregates over the current enrolment state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF
from campuslake.operators.graph import bipartite_components
from campuslake.operators.periods import assign_period
from campuslake.plans.calendar import autumn_rows
from campuslake.plans.context import RunContext
from campuslake.plans.enrolments import course_enrolment_detail, with_planned_hours
from campuslake.sources.tables import Tables

# Log2 of the buckets of the distinct-count sketch.  Small modules are held as
# lists in it and so counted almost exactly; large ones are within 5% in
# nearly all cases.
SKETCH_SIZE = 12
# Rank accuracy of the percentile sketch: ranks within 1/accuracy of exact.
PERCENTILE_ACCURACY = 10_000


def current_learners(ctx: RunContext) -> DataFrame:
    """Current-state enrolments with status ``'1'``."""
    return ctx.enrolments.where(F.col("e_status") == F.lit("1"))


def module_headcount_frame(ctx: RunContext) -> DataFrame:
    """Current learners and enrolments for every module, zero when it has none.

    Counting distinct learners per module is planned by Spark as a
    distinct pass over ``(module, learner)`` pairs followed by a count, so
    the shuffle is hashed on both columns and a module holding a large
    share of enrolments is spread across tasks.
    """
    counts = (
        current_learners(ctx)
        .groupBy(F.col("e_module").alias("m_id"))
        .agg(F.count_distinct("e_student").alias("learners"), F.count(F.lit(1)).alias("enrolments"))
    )
    return (
        ctx.tables.modules.select("m_id")
        .join(counts, "m_id", "left")
        .select(
            "m_id",
            F.coalesce(F.col("learners"), F.lit(0)).alias("learners"),
            F.coalesce(F.col("enrolments"), F.lit(0)).alias("enrolments"),
        )
    )


def module_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Current learners and enrolments per module, the class sizes behind timetabling."""
    return module_headcount_frame(RunContext(spark, root))


def approx_module_headcount_frame(ctx: RunContext) -> DataFrame:
    """Estimated current learners per module from a HyperLogLog sketch.

    Each task builds a small sketch per module and only sketches cross the
    network, so the cost does not grow with a popular module's size.  The
    set of modules is exact.
    """
    modules = ctx.tables.modules.select(F.col("m_id").alias("e_module"))
    return (
        current_learners(ctx)
        .join(modules, "e_module", "left_semi")
        .groupBy(F.col("e_module").alias("m_id"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("e_student", F.lit(SKETCH_SIZE))).cast("double").alias("approx_learners"))
    )


def approx_module_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Approximate current learners per module, for dashboards."""
    return approx_module_headcount_frame(RunContext(spark, root))


def programme_enrolment_summary_frame(ctx: RunContext) -> DataFrame:
    programmes = ctx.tables.modules.where(F.col("m_type") == F.lit("PR")).select(F.col("m_id").alias("e_module"))
    pr = ctx.enrolments.where(F.col("e_type") == F.lit("PR")).join(programmes, "e_module", "left_semi")
    return pr.groupBy(F.col("e_module").alias("m_id"), "e_status").agg(
        F.count(F.lit(1)).alias("enrolments"), F.count_distinct("e_student").alias("learners")
    )


def programme_enrolment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Programme enrolments and learners by programme and status."""
    return programme_enrolment_summary_frame(RunContext(spark, root))


def withdrawal_rate_by_level_frame(ctx: RunContext) -> DataFrame:
    years = autumn_rows(ctx.tables).select("ay_startyear", "ay_start", "ay_end")
    cs = ctx.enrolments.where(
        (F.col("e_type") == F.lit("CS")) & F.col("e_status").isin("2", "3")
    ).select("e_level", "e_status", "e_start")
    placed = assign_period(cs, "e_start", years)
    return (
        placed.groupBy("ay_startyear", "e_level")
        .agg(
            F.count(F.lit(1)).alias("finished"),
            F.count(F.when(F.col("e_status") == F.lit("3"), 1)).alias("withdrawn"),
        )
        .withColumn("withdrawal_rate", F.col("withdrawn") / F.col("finished"))
    )


def withdrawal_rate_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Share of finished course enrolments that ended in withdrawal, by year and level."""
    return withdrawal_rate_by_level_frame(RunContext(spark, root))


def course_rows_with_hours(ctx: RunContext) -> DataFrame:
    return with_planned_hours(ctx, course_enrolment_detail(ctx))


def planned_hours_by_programme_frame(ctx: RunContext) -> DataFrame:
    df = course_rows_with_hours(ctx)
    return df.groupBy(F.col("P_m_id").alias("ProgrammeId")).agg(
        F.count_distinct("c_e_student").alias("learners"),
        F.count(F.lit(1)).alias("courses"),
        F.sum(F.col("ILRPlannedLearningHours").cast("long")).alias("plh"),
        F.sum(F.col("PLHYear1").cast("long")).alias("plh_y1"),
        F.sum(F.col("PLHYear2").cast("long")).alias("plh_y2"),
        F.sum(F.col("ILRPlannedEmployabilityEnrichmentAndPastoralHours").cast("long")).alias("eep"),
    )


def planned_hours_by_programme(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total planned hours and course counts per programme, for funding planning."""
    return planned_hours_by_programme_frame(RunContext(spark, root, as_of))


def planned_hours_quantiles_frame(ctx: RunContext) -> DataFrame:
    """10th, 50th and 90th percentiles of planned learning hours per programme level.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    task, so a level holding most rows costs no more memory than a small
    one; each returned value is a value of the group.
    """
    df = course_rows_with_hours(ctx)
    q = F.percentile_approx("ILRPlannedLearningHours", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        df.groupBy(F.col("P_m_level").alias("level"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "level",
            "rows",
            F.col("_q")[0].cast("int").alias("p10"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p90"),
        )
    )


def planned_hours_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate percentiles of planned learning hours per programme level."""
    return planned_hours_quantiles_frame(RunContext(spark, root, as_of))


def programme_course_map_frame(ctx: RunContext) -> DataFrame:
    df = course_enrolment_detail(ctx)
    return df.groupBy(F.col("P_m_id").alias("ProgrammeId"), F.col("C_m_id").alias("CourseId")).agg(
        F.count_distinct("c_e_student").alias("learners"), F.count(F.lit(1)).alias("enrolments")
    )


def programme_course_map(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which courses are taken under which programmes this year, with learner counts."""
    return programme_course_map_frame(RunContext(spark, root, as_of))


def application_conversion_frame(ctx: RunContext) -> DataFrame:
    """Applicants per application year and how many started a programme that year.

    Programme starts are reduced to distinct ``(learner, year)`` pairs
    before meeting the applications, so the join is on both columns and
    never multiplies applications.
    """
    apps = ctx.tables.learner_custom.where(
        (F.col("sc_type") == F.lit("App")) & F.col("sc_reference1").rlike("^[0-9]{4}/")
    ).select(
        F.substring("sc_reference1", 1, 4).cast("int").alias("application_year"),
        F.col("sc_customstudent").alias("student"),
    )
    years = autumn_rows(ctx.tables).select("ay_startyear", "ay_start", "ay_end")
    starts = assign_period(
        ctx.enrolments.where(F.col("e_type") == F.lit("PR")).select("e_student", "e_start"), "e_start", years
    ).select(F.col("e_student").alias("student"), F.col("ay_startyear").alias("application_year"), F.lit(True).alias("_started")).distinct()
    joined = apps.join(starts, ["student", "application_year"], "left")
    return joined.groupBy("application_year").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct("student").alias("applicants"),
        F.count_distinct(F.when(F.col("_started"), F.col("student"))).alias("enrolled"),
    )


def application_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Applicants per application year who went on to start a programme that year."""
    return application_conversion_frame(RunContext(spark, root))


def modules_without_activities_frame(ctx: RunContext) -> DataFrame:
    taught = ctx.tables.activities.select(F.explode("module_ids").alias("m_id")).distinct()
    learners = current_learners(ctx).groupBy(F.col("e_module").alias("m_id")).agg(
        F.count_distinct("e_student").alias("learners")
    )
    return (
        ctx.tables.modules.select("m_id", "m_reference", "m_name")
        .join(learners, "m_id")
        .join(taught, "m_id", "left_anti")
    )


def modules_without_activities(spark: SparkSession, root: str) -> DataFrame:
    """Modules with current learners but no timetabled activity."""
    return modules_without_activities_frame(RunContext(spark, root))


def co_teaching_groups_frame(tables: Tables) -> DataFrame:
    """Teachers connected through shared activities, directly or via colleagues.

    Components are found on the bipartite staff-activity graph (see
    ``bipartite_components``), so an activity with many teachers never
    expands into all teacher pairs.  Links naming unknown staff are ignored.
    """
    staff = tables.staff.select(F.col("staff_id").alias("sa_activitystaff"))
    links = tables.staff_activity.join(staff, "sa_activitystaff", "left_semi").select(
        F.col("sa_activitystaff").alias("staff_id"), F.col("sa_activity").alias("activity")
    )
    groups = bipartite_components(links, "staff_id", "activity").withColumnRenamed("component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("staff_id", "group_id", "group_size")


def co_teaching_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of teachers connected through shared activities, for timetable change planning."""
    return co_teaching_groups_frame(Tables(spark, root))

