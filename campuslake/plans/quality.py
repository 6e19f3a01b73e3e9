"""Data-quality jobs: key checks, quarantine and unknown references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.functions.dates import DEFAULT_AS_OF
from campuslake.plans.context import RunContext
from campuslake.plans.learners import COHORT_STATUSES, EXCLUDED_CATEGORIES, first_programme_year_frame
from campuslake.sources.schemas import KEYS, SCHEMAS
from campuslake.sources.sinks import checkpoint_root, publish, read_published, table_location
from campuslake.sources.tables import Tables


def _key_text(df: DataFrame, column: str) -> Column:
    """A key column as text: integers in decimal, dates as YYYY-MM-DD, text unchanged."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return F.col(column)
    return F.col(column).cast("string")


def key_problems(name: str, df: DataFrame) -> DataFrame:
    """Repeated and missing keys of one table.

    Rows are counted by key alone, and only those whose key occurs more than
    once are compared in full.  A key held by two or more distinct rows is
    reported with their number; rows with a NULL key column are summed into
    one row per table with ``key_value`` NULL.
    """
    key = list(KEYS[name])
    text = F.concat_ws("|", *[_key_text(df, k) for k in key])
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    repeated = per_key.where(~has_null & (F.col("rows") >= 2)).select(*key)
    distinct = df.join(repeated, key, "left_semi").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    repeats = distinct.where(F.col("rows") >= 2).select(F.lit(name).alias("table_name"), text.alias("key_value"), "rows")
    nulls = per_key.where(has_null).select(F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("key_value"), "rows")
    return repeats.unionByName(nulls)


def input_key_check_frame(tables: Tables) -> DataFrame:
    """Key violations of every keyed input, as one union of per-table checks.

    Reading each table through strict ``Tables`` rejects any file whose
    columns or types differ from the declaration before a row is counted.
    The NULL-key counts of a table are summed in a final aggregate over at
    most one row per NULL-key group.
    """
    for name in SCHEMAS:
        tables[name]  # a strict read compares the schema, also of tables without a key
    checks = reduce(DataFrame.unionByName, [key_problems(name, tables[name]) for name in KEYS])
    return checks.groupBy("table_name", "key_value").agg(F.sum("rows").cast("long").alias("rows"))


def input_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Every input checked against its declared schema; duplicate or missing keys reported."""
    return input_key_check_frame(Tables(spark, root, strict=True))


QUARANTINE_REASONS = [
    "missing_status",
    "bad_type",
    "unknown_learner",
    "unknown_module",
    "bad_parent",
    "unexpected_parent",
    "end_before_start",
]


def quarantine_reason(ctx: RunContext) -> DataFrame:
    """Current enrolments with the first failing check as ``reason`` (NULL when valid).

    Known learners, modules and programme enrolments are attached with
    left joins on their keys (each a distinct key set, so rows never
    multiply), then the reasons are tested in order.
    """
    e = ctx.enrolments
    learners = ctx.tables.learners.select(F.col("student_id").alias("e_student"), F.lit(True).alias("_learner")).distinct()
    modules = ctx.tables.modules.select(F.col("m_id").alias("e_module"), F.lit(True).alias("_module")).distinct()
    programmes = e.where(F.col("e_type") == F.lit("PR")).select(
        F.col("e_id").alias("_programme_id"), F.lit(True).alias("_programme")
    )
    df = (
        e.join(learners, "e_student", "left")
        .join(modules, "e_module", "left")
        # Rows without a parent match nothing; their own ids spread them over the tasks.
        .join(
            programmes,
            (F.coalesce("e_parent", "e_id") == F.col("_programme_id")) & (F.col("e_parent").isNotNull() == F.col("_programme")),
            "left",
        )
    )
    reason = (
        F.when(F.col("e_status").isNull(), "missing_status")
        .when(~F.coalesce(F.col("e_type").isin("PR", "CS"), F.lit(False)), "bad_type")
        .when(F.col("_learner").isNull(), "unknown_learner")
        .when(F.col("_module").isNull(), "unknown_module")
        .when((F.col("e_type") == F.lit("CS")) & F.col("_programme").isNull(), "bad_parent")
        .when((F.col("e_type") == F.lit("PR")) & F.col("e_parent").isNotNull(), "unexpected_parent")
        .when(F.col("e_end") < F.col("e_start"), "end_before_start")
    )
    return df.withColumn("reason", reason).drop("_learner", "_module", "_programme", "_programme_id")


def enrolment_quarantine_frame(ctx: RunContext) -> DataFrame:
    return quarantine_reason(ctx).where(F.col("reason").isNotNull()).select("e_id", "reason")


def publish_enrolment_quarantine(spark: SparkSession, root: str, accepted_target: str, quarantine_target: str) -> None:
    """Write accepted current enrolments and quarantined ones (with reason) as two tables.

    The checked state is checkpointed once, so both writes read the same
    materialised rows instead of recomputing the joins.
    """
    ctx = RunContext(spark, root)
    checkpoint_root(spark)
    checked = quarantine_reason(ctx).checkpoint()
    publish(checked.where(F.col("reason").isNull()).drop("reason"), accepted_target)
    publish(checked.where(F.col("reason").isNotNull()), quarantine_target)


def enrolment_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split current enrolments into accepted and quarantined tables; return the quarantined ids and reasons.

    ``target`` is a folder holding ``accepted`` and ``quarantined`` tables;
    it defaults to ``enrolment_quarantine`` under the session's warehouse folder.
    """
    target = target or table_location(spark, "enrolment_quarantine")
    publish_enrolment_quarantine(spark, root, f"{target}/accepted", f"{target}/quarantined")
    return read_published(spark, f"{target}/quarantined").select("e_id", "reason")


def status_transitions_frame(tables: Tables) -> DataFrame:
    """Status changes between consecutive versions of each enrolment.

    Versions are ordered per ``e_id`` in one window (one shuffle).  Exact
    repeats of a version carry the same status, so they never create a
    transition and need no separate de-duplication.  NULL is a status of
    its own.
    """
    w = Window.partitionBy("e_id").orderBy("e_modified")
    df = tables.enrolments.select(
        "e_id", F.lag("e_status").over(w).alias("from_status"), F.col("e_status").alias("to_status"),
        F.row_number().over(w).alias("_n"),
    )
    changes = df.where((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changes.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("e_id").alias("enrolments")
    )


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of enrolment status changes recorded across versions of the extract."""
    return status_transitions_frame(Tables(spark, root))


# Coded columns and the code list each must come from.
CODE_SOURCES = [
    ("learners", "gender", "gender", None),
    ("learners", "gender_expression", "genderexpression", None),
    ("learner_custom", "sc_code1", "studentcode1", "AddApp"),
    ("learner_custom", "sc_code5", "studentcode5", "AddApp"),
    ("learner_custom", "sc_code6", "studentcode6", "AddApp"),
    ("learner_custom", "sc_code7", "studentcode7", "AddApp"),
    ("learner_custom", "sc_code8", "studentcode8", "AddApp"),
    ("modules", "m_level", "level", None),
]


def unknown_codes_report_frame(tables: Tables) -> DataFrame:
    """Codes used on learner, custom and module records that their code list lacks.

    Each source is counted per code first (a partial aggregate), and only
    the distinct used codes meet the code lists in an anti-join.
    """
    used = []
    for table, column, domain, sc_type in CODE_SOURCES:
        df = tables[table]
        if sc_type is not None:
            df = df.where(F.col("sc_type") == F.lit(sc_type))
        used.append(
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("code"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("domain", F.lit(domain))
        )
    counts = reduce(DataFrame.unionByName, used).groupBy("domain", "code").agg(F.sum("rows").alias("rows"))
    known = tables.code_values.select(F.col("vc_domain").alias("domain"), F.col("vc_code").alias("code")).distinct()
    return counts.join(known, ["domain", "code"], "left_anti").select("domain", "code", "rows")


def unknown_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Codes the code lists do not define, by domain, with how many records use them."""
    return unknown_codes_report_frame(Tables(spark, root))


def unknown_activity_staff_frame(tables: Tables) -> DataFrame:
    """Links whose staff or activity is unknown, found with two anti-joins (no row can multiply)."""
    links = tables.staff_activity
    staff = tables.staff.select(F.col("staff_id").alias("sa_activitystaff"))
    acts = tables.activities.select(F.col("a_id").alias("sa_activity"))
    unknown_staff = links.join(staff, "sa_activitystaff", "left_anti").withColumn("problem", F.lit("unknown_staff"))
    unknown_activity = (
        links.join(staff, "sa_activitystaff", "left_semi")
        .join(acts, "sa_activity", "left_anti")
        .withColumn("problem", F.lit("unknown_activity"))
    )
    return unknown_staff.unionByName(unknown_activity).select("sa_id", "sa_activity", "sa_activitystaff", "problem")


def unknown_activity_staff(spark: SparkSession, root: str) -> DataFrame:
    """Teaching links naming unknown staff or activities (they drop out of the timetable)."""
    return unknown_activity_staff_frame(Tables(spark, root))


def learners_missing_from_report_frame(ctx: RunContext) -> DataFrame:
    ctx.store_enrolments()
    current = ctx.enrolments.where((F.col("e_status") == F.lit("1")) & F.col("e_student").isNotNull())
    enrolled = current.groupBy("e_student").agg(F.count(F.lit(1)).alias("enrolments"))
    status = F.coalesce(F.col("student_status").isin(COHORT_STATUSES), F.lit(False))
    category = F.coalesce(~F.col("category").isin(EXCLUDED_CATEGORIES), F.lit(False))
    learners = ctx.tables.learners.groupBy(F.col("student_id").alias("e_student")).agg(
        F.min("student_reference").alias("student_reference"), F.max(status).alias("_status"), F.max(status & category).alias("_eligible")
    )
    year = ctx.tables.learner_periodic.where(F.col("spi_academicyear") == F.lit(ctx.year.ay_startyear))
    in_session = F.coalesce(F.col("spi_session") == F.lit(ctx.year.yr_session_id), F.lit(False))
    records = year.groupBy(F.col("spi_student").alias("e_student")).agg(F.max(in_session).alias("_session"))
    programmes = first_programme_year_frame(ctx, cohort_only=False).select(F.col("StudentID").alias("e_student"), F.lit(True).alias("_programme"))
    reason = (
        F.when(F.col("_status").isNull(), "unknown_learner")
        .when(~F.col("_status"), "status")
        .when(~F.col("_eligible"), "category")
        .when(F.col("_session").isNull(), "no_funding_record")
        .when(~F.col("_session"), "wrong_session")
        .when(F.col("_programme").isNull(), "no_current_programme")
    )
    joined = enrolled.join(learners, "e_student", "left").join(records, "e_student", "left").join(programmes, "e_student", "left")
    return joined.withColumn("reason", reason).where("reason is not null").select("e_student", "student_reference", "reason", "enrolments")


def learners_missing_from_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Currently enrolled learners absent from the enrolment report, each with the first reason that applies."""
    return learners_missing_from_report_frame(RunContext(spark, root, as_of))
