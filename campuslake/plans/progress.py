"""How learners fare over the years: retention on courses and the paths that they take through them."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF, days_between
from campuslake.operators.periods import assign_period
from campuslake.plans.calendar import autumn_rows
from campuslake.plans.context import RunContext
from campuslake.sources.sinks import stored


def retention_curve_frame(ctx: RunContext) -> DataFrame:
    """The product-limit estimate of Kaplan and Meier for each programme level.

    An enrolment that still runs counts among those at risk for as long as it
    has been watched, and then drops out without counting as retained or
    withdrawn.  Rows are first counted by level and day, so the running
    figures go over the days, not over the enrolments.
    """
    started, ended, now = F.col("e_start").cast("date"), F.col("ei_q18m06").cast("date"), ctx.as_of.cast("date")
    over = F.col("e_status").isin("2", "3")
    courses = ctx.enrolments.where(
        (F.col("e_type") == "CS") & F.col("e_status").isin("1", "2", "3") & (F.col("e_start") <= ctx.as_of) & (~over | (ended >= started))
    )
    days = courses.select(
        "e_level",
        days_between(started, F.when(over, F.least(ended, now)).otherwise(now)).alias("days"),
        ((F.col("e_status") == "3") & (ended <= now)).alias("left"),
    )
    counts = days.groupBy("e_level", "days").agg(F.count(F.lit(1)).alias("watched"), F.count_if("left").alias("withdrawn"))
    level = Window.partitionBy("e_level").orderBy("days")
    at_risk = F.sum("watched").over(level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = counts.withColumn("at_risk", at_risk).where("withdrawn > 0")
    retained = F.product(1 - F.col("withdrawn") / F.col("at_risk")).over(level.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return left.select("e_level", "days", "at_risk", "withdrawn", retained.alias("retained"))


def retention_curve(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of course enrolments retained after so many days, for each programme level and day of a withdrawal."""
    return retention_curve_frame(RunContext(spark, root, as_of))


def course_years(ctx: RunContext) -> DataFrame:
    """``courses`` of each learner: for each academic year with any, in order, the distinct names of their courses."""
    taken = ctx.enrolments.where((F.col("e_type") == "CS") & F.col("e_status").isin("1", "2"))
    years = autumn_rows(ctx.tables).select("ay_startyear", "ay_start", "ay_end")
    names = ctx.tables.modules.select(F.col("m_id").alias("e_module"), "m_name")
    named = assign_period(taken.select("e_student", "e_module", "e_start"), "e_start", years).join(names, "e_module")
    by_year = named.groupBy("e_student", "ay_startyear").agg(F.collect_set("m_name").alias("names"))
    ordered = F.array_sort(F.collect_list(F.struct("ay_startyear", "names")))
    return by_year.groupBy("e_student").agg(ordered.alias("years")).select("e_student", F.col("years.names").alias("courses"))


def course_paths_frame(ctx: RunContext, least_learners: int = 2, one_in: int = 1000) -> DataFrame:
    """Paths that enough learners follow, found by prefix-projected pattern growth."""
    learners = stored(course_years(ctx), "course-years")
    total, longest = learners.select(F.count(F.lit(1)), F.max(F.size(F.flatten("courses")))).first()
    if total < least_learners:
        return learners.select(F.col("courses").alias("path"), F.lit(0).cast("long").alias("learners")).limit(0)
    least = max(least_learners, -(-total // one_in))
    # The share is rounded up to whole learners; half a learner less keeps it clear of rounding errors.
    search = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest, sequenceCol="courses")
    found = search.findFrequentSequentialPatterns(learners)
    return found.select(F.transform("sequence", lambda names: F.array_sort(names)).alias("path"), F.col("freq").alias("learners"))


def course_paths(spark: SparkSession, root: str) -> DataFrame:
    """Courses that learners take in the same and in later years, with the number of learners who do so.

    A path is listed when at least two learners and one in a thousand follow it.
    """
    return course_paths_frame(RunContext(spark, root))
