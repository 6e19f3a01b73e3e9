"""How many different learners have lessons, from stored summaries of each module's learners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF
from campuslake.plans.availability import lessons_frame, taught_modules
from campuslake.plans.context import RunContext
from campuslake.sources.sinks import new_run_id, publish, read_published, table_location

#: A summary keeps 2 to this power hashes at most: exact below that, then with a standard error of 0.8 %.
SUMMARY_SIZE = 14


def publish_module_summaries(ctx: RunContext, target: str) -> str:
    """Publish one summary (a theta sketch) of the current learners of each module at ``target``."""
    learners = ctx.enrolments.where("e_status = '1' and e_student is not null").select(F.col("e_module").alias("module_id"), "e_student")
    return publish(learners.groupBy("module_id").agg(F.theta_sketch_agg("e_student", SUMMARY_SIZE).alias("learners")), target)


def learners_of_modules(summaries: DataFrame, modules: Sequence[int], in_all: bool = False) -> float:
    """About how many different learners take any of ``modules``, or all of them with ``in_all``."""
    known = summaries.where(F.col("module_id").isin(list(modules)))
    merged = F.theta_intersection_agg("learners") if in_all else F.theta_union_agg("learners", SUMMARY_SIZE)
    found, estimate = known.agg(F.count(F.lit(1)), F.theta_sketch_estimate(merged)).first()
    return 0.0 if not found or (in_all and found < len(set(modules))) else float(estimate)


def learners_on_site_frame(ctx: RunContext, summaries: DataFrame) -> DataFrame:
    """Modules taught on the same days are united first, so that few summaries meet each day."""
    coming = lessons_frame(ctx).select("activity_id", F.col("lesson_start").cast("date").alias("calendar_date"))
    coming = coming.where(F.col("calendar_date") >= ctx.as_of.cast("date"))
    days = coming.join(taught_modules(ctx), "activity_id").groupBy("module_id").agg(F.sort_array(F.collect_set("calendar_date")).alias("days"))
    by_days = summaries.join(days, "module_id").groupBy("days").agg(F.theta_union_agg("learners", SUMMARY_SIZE).alias("learners"))
    each_day = by_days.select(F.explode("days").alias("calendar_date"), "learners")
    return each_day.groupBy("calendar_date").agg(
        F.theta_sketch_estimate(F.theta_union_agg("learners", SUMMARY_SIZE)).cast("double").alias("learners")
    )


def learners_on_site(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """About how many different learners have a lesson on each coming day.

    The summaries are published at ``target``, by default a new table in the session's
    warehouse folder; ``learners_of_modules`` answers from them for any group of modules.
    """
    ctx = RunContext(spark, root, as_of)
    target = target or table_location(spark, f"module_learners/{new_run_id()}")
    publish_module_summaries(ctx, target)
    return learners_on_site_frame(ctx, read_published(spark, target))
