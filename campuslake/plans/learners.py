"""Learner jobs: the current cohort and the per-learner parts of the enrolment form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF, age_at, days_between
from campuslake.functions.text import concat_strict, strip_code_prefix, yes_no
from campuslake.operators.codes import decode
from campuslake.operators.periods import assign_period
from campuslake.plans.calendar import autumn_rows
from campuslake.plans.context import RunContext

# Learner categories that never appear on the enrolment form.
EXCLUDED_CATEGORIES = ["IAP", "TEST", "APR", "BDU", "PRO"]
# Learner statuses of current learners and applicants.
COHORT_STATUSES = ["0", "1"]

COHORT_COLUMNS = [
    "StudentID",
    "AcademicYear",
    "SessionId",
    "StudentReference",
    "StudentCategory",
    "Title",
    "StudentSurname",
    "StudentForenames",
    "StudentPreferredName",
    "StudentNationality",
    "ULN",
    "EthnicOrigin",
    "StudentGender",
    "StudentPreferredGender",
    "PreviousSchoolName",
    "DateOfBirth",
    "Age",
]


def eligible_learners(ctx: RunContext) -> DataFrame:
    """Learners who are current or applicants and not in an excluded category.

    Category and status compare exactly; a NULL in either excludes.
    """
    return ctx.tables.learners.where(
        ~F.col("category").isin(EXCLUDED_CATEGORIES) & F.col("student_status").isin(COHORT_STATUSES)
    )


def current_periodic(ctx: RunContext) -> DataFrame:
    """Funding records of the current year filed under its session."""
    y = ctx.year
    return ctx.tables.learner_periodic.where(
        (F.col("spi_academicyear") == F.lit(y.ay_startyear)) & (F.col("spi_session") == F.lit(y.yr_session_id))
    )


def cohort_rows(ctx: RunContext) -> DataFrame:
    """One row per current funding record of an eligible learner, with all learner columns.

    A learner with two such records appears twice, as on the enrolment form.
    """
    y = ctx.year
    per = current_periodic(ctx).select("spi_student")
    return (
        per.join(eligible_learners(ctx), per["spi_student"] == F.col("student_id"))
        .drop("spi_student")
        .withColumn("AcademicYear", F.lit(y.ay_startyear).cast("int"))
        .withColumn("SessionId", F.lit(y.yr_session_id).cast("bigint"))
    )


def cohort_learners(ctx: RunContext) -> DataFrame:
    """Each cohort learner once: eligible learners with a current funding record.

    A semi-join, so repeated funding records never multiply a learner.
    """
    per = current_periodic(ctx).select(F.col("spi_student").alias("student_id"))
    return eligible_learners(ctx).join(per, "student_id", "left_semi")


def with_demographics(ctx: RunContext, df: DataFrame) -> DataFrame:
    """Decode genders, strip the ethnicity code and compute age at ``as_of``."""
    codes = ctx.tables.code_values
    df = decode(df, codes, "gender", "gender", "StudentGender")
    df = decode(df, codes, "genderexpression", "gender_expression", "StudentPreferredGender")
    return df.withColumn("EthnicOrigin", strip_code_prefix(F.col("ethnicity_description"))).withColumn(
        "Age", age_at(F.col("dob"), ctx.as_of)
    )


def cohort_projection(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("student_id").alias("StudentID"),
        "AcademicYear",
        "SessionId",
        F.col("student_reference").alias("StudentReference"),
        F.col("category").alias("StudentCategory"),
        F.col("title").alias("Title"),
        F.col("surname").alias("StudentSurname"),
        F.col("first_name").alias("StudentForenames"),
        F.col("preferred_name").alias("StudentPreferredName"),
        F.col("nationality_description").alias("StudentNationality"),
        F.col("pd_uniquelearnerno").alias("ULN"),
        "EthnicOrigin",
        "StudentGender",
        "StudentPreferredGender",
        F.col("previous_school").alias("PreviousSchoolName"),
        F.col("dob").alias("DateOfBirth"),
        "Age",
    )


def cohort_frame(ctx: RunContext) -> DataFrame:
    return cohort_projection(with_demographics(ctx, cohort_rows(ctx)))


def learner_cohort(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current-year learners who are current or applicants, with decoded demographics and age."""
    return cohort_frame(RunContext(spark, root, as_of))


def has_current_address(ctx: RunContext) -> Column:
    """The learner's recorded address is current (not ended before ``as_of``)."""
    return F.col("p_personaddress").isNotNull() & (F.col("a_end").isNull() | (F.col("a_end") >= ctx.as_of))


def current_address(ctx: RunContext, learners: DataFrame) -> DataFrame:
    """Learners whose recorded address is current."""
    return learners.where(has_current_address(ctx))


def days_at_address(ctx: RunContext) -> Column:
    """Days at the address: from its start, else from its earliest insert time.

    The largest day count over the insert times is the count from the
    earliest one; ``array_min`` skips NULL elements, and a learner with no
    start and no insert time gets NULL.
    """
    since = F.coalesce(F.col("a_start"), F.array_min(F.col("a_audit_inserts")))
    return days_between(since, ctx.as_of)


def time_at_address_frame(ctx: RunContext) -> DataFrame:
    df = current_address(ctx, cohort_learners(ctx))
    return df.select(
        F.col("student_id").alias("StudentID"), "a_name", "a_reference", days_at_address(ctx).alias("TimeAtAddress")
    )


def time_at_address(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days each cohort learner has lived at their current address."""
    return time_at_address_frame(RunContext(spark, root, as_of))


def missing_address_dates_frame(ctx: RunContext) -> DataFrame:
    inserts = F.col("a_audit_inserts")
    no_insert = inserts.isNull() | (F.size(F.filter(inserts, lambda x: x.isNotNull())) == 0)
    df = current_address(ctx, cohort_learners(ctx)).where(F.col("a_start").isNull() & no_insert)
    return df.select(
        F.col("student_id").alias("StudentID"),
        F.col("student_reference").alias("StudentReference"),
        "a_name",
        "a_reference",
    )


def missing_address_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort learners whose current address has neither a start date nor an insert time."""
    return missing_address_dates_frame(RunContext(spark, root, as_of))


def contacts_columns() -> list:
    """Columns for the label, conviction defaults, address, phones and next of kin."""
    def nok(prefix: str, label: str) -> list:
        return [
            F.col(f"{prefix}_relationship").alias(f"{label}_Relation"),
            concat_strict(F.col(f"{prefix}_first_name"), " ", F.col(f"{prefix}_surname")).alias(f"{label}_Name"),
            F.col(f"{prefix}_email").alias(f"{label}_EmailAddress"),
            F.col(f"{prefix}_phone").alias(f"{label}_Number"),
            F.col(f"{prefix}_address").alias(f"{label}_PostalAddress"),
            F.col(f"{prefix}_postcode").alias(f"{label}_Postcode"),
        ]

    return [
        concat_strict(
            F.col("preferred_name"), " ", F.col("surname"), " (", F.col("student_reference"), ")"
        ).alias("StudentLabel"),
        F.coalesce(F.col("s_criminalconvflag"), F.lit(0)).alias("ConvictionFlag"),
        F.coalesce(F.col("s_criminalconv"), F.lit("")).alias("ConvictionDate"),
        F.col("student_address").alias("StudentAddress"),
        F.col("student_postcode").alias("StudentPostcode"),
        F.col("email_address").alias("StudentCollegeEmail"),
        F.col("home_email_address").alias("StudentEmailAddress"),
        F.col("mobile_number").alias("StudentMobileNumber"),
        F.col("student_home_phone").alias("StudentHomeNumber"),
        *nok("nok", "NOK1"),
        *nok("nok2", "NOK2"),
    ]


def learner_contacts_frame(ctx: RunContext) -> DataFrame:
    df = cohort_learners(ctx)
    return df.select(F.col("student_id").alias("StudentID"), *contacts_columns())


def learner_contacts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Display label, conviction defaults, address, phones and next of kin per cohort learner."""
    return learner_contacts_frame(RunContext(spark, root, as_of))


def year_applications(ctx: RunContext, reference_pattern: str | None = None) -> DataFrame:
    """Application records for the current year.

    An application belongs to the year its reference starts with, written
    as four digits (``'2025/…'`` for 2025); the match is exact.  A caller
    may give its own ``LIKE`` pattern for the references instead.
    """
    custom = ctx.tables.learner_custom
    if reference_pattern is not None:
        matches = F.col("sc_reference1").like(reference_pattern)
    else:
        year = ctx.year.ay_startyear
        prefix = f"{year:04d}" if year is not None else None
        matches = F.col("sc_reference1").startswith(F.lit(prefix))
    return custom.where((F.col("sc_type") == F.lit("App")) & matches).select(
        F.col("sc_customstudent").alias("StudentID"),
        F.col("sc_id").alias("ApplicationId"),
        F.col("sc_reference1").alias("ApplicationReference"),
    )


def applications_frame(ctx: RunContext, reference_pattern: str | None = None) -> DataFrame:
    learners = cohort_learners(ctx).select(F.col("student_id").alias("StudentID"))
    return year_applications(ctx, reference_pattern).join(learners, "StudentID", "left_semi")


def current_applications(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, reference_pattern: str | None = None
) -> DataFrame:
    """Each cohort learner's applications for the current academic year."""
    return applications_frame(RunContext(spark, root, as_of), reference_pattern)


def application_answers_frame(ctx: RunContext) -> DataFrame:
    """Additional application answers (``AddApp`` records) of cohort learners.

    Residency, outside-UK and visa answers read ``'Y'`` as Yes, anything else
    as No; the EHCP flag reads -1 as ``'Y'``; custom codes 1 and 5-8 are
    decoded against their code lists (NULL when unknown).  Each record gives
    one row, however many funding records its learner has.
    """
    aa = ctx.tables.learner_custom.where(F.col("sc_type") == F.lit("AddApp"))
    aa = aa.join(cohort_learners(ctx).select(F.col("student_id").alias("sc_customstudent")), "sc_customstudent")
    return decode_answers(ctx, aa)


def decode_answers(ctx: RunContext, aa: DataFrame) -> DataFrame:
    """Decode ``AddApp`` custom records into the form's answer columns."""
    codes = ctx.tables.code_values
    for n in (1, 5, 6, 7, 8):
        aa = decode(aa, codes, f"studentcode{n}", f"sc_code{n}", f"Custom Code {n}")
    return aa.select(
        F.col("sc_id").alias("aa_custom_id"),
        F.col("sc_customstudent").alias("StudentID"),
        yes_no(F.col("sc_reference1") == F.lit("Y")).alias("UKResidency"),
        yes_no(F.col("sc_reference2") == F.lit("Y")).alias("OutsideUK"),
        yes_no(F.col("sc_reference3") == F.lit("Y")).alias("VisaRestrict"),
        yes_no(F.col("sc_number1") == F.lit(-1), "Y", "N").alias("EHCP"),
        *[F.col(f"Custom Code {n}") for n in (1, 5, 6, 7, 8)],
    )


def application_answers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Decoded additional-application answers of each cohort learner."""
    return application_answers_frame(RunContext(spark, root, as_of))


def first_programme_year_frame(ctx: RunContext, cohort_only: bool = True) -> DataFrame:
    """Earliest academic year of each cohort learner's current programme enrolments.

    Only current (status ``'1'``) programme enrolments count; each is placed
    in every academic year whose dates hold its start.  Learners without
    such an enrolment get no row.  ``cohort_only=False`` skips the cohort
    restriction for callers that join the result to cohort rows anyway.
    """
    pr = ctx.enrolments.where((F.col("e_type") == F.lit("PR")) & (F.col("e_status") == F.lit("1")))
    if cohort_only:
        pr = pr.join(cohort_learners(ctx).select(F.col("student_id").alias("e_student")), "e_student", "left_semi")
    years = autumn_rows(ctx.tables).select("ay_startyear", "ay_start", "ay_end")
    placed = assign_period(pr.select("e_student", "e_start"), "e_start", years)
    return (
        placed.groupBy("e_student")
        .agg(F.min("ay_startyear").alias("startYear"))
        .select(
            F.col("e_student").alias("StudentID"),
            "startYear",
            (F.col("startYear") - F.lit(ctx.year.ay_startyear)).cast("int").alias("student_offset"),
        )
    )


def first_programme_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The academic year each cohort learner's current programmes began, and its offset."""
    return first_programme_year_frame(RunContext(spark, root, as_of))


def cohort_demographics_frame(ctx: RunContext) -> DataFrame:
    age = F.col("Age")
    band = (
        F.when(age.isNull(), "unknown")
        .when(age < 16, "<16")
        .when(age <= 18, "16-18")
        .when(age <= 23, "19-23")
        .otherwise("24+")
    )
    df = with_demographics(ctx, cohort_learners(ctx)).withColumn("age_band", band)
    return df.groupBy("StudentGender", "age_band", "EthnicOrigin").agg(
        F.count_distinct("student_id").alias("learners")
    )


def cohort_demographics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort learners by gender label, age band and ethnic origin, for equality reporting."""
    return cohort_demographics_frame(RunContext(spark, root, as_of))


def duplicate_periodic_records_frame(ctx: RunContext) -> DataFrame:
    y = ctx.year
    per = ctx.tables.learner_periodic.where(F.col("spi_academicyear") == F.lit(y.ay_startyear))
    return (
        per.groupBy("spi_student")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("spi_session").alias("sessions"),
            F.count(F.when(F.col("spi_session") != F.lit(y.yr_session_id), 1)).alias("wrong_session"),
        )
        .where(F.col("records") >= 2)
    )


def duplicate_periodic_records(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Learners whose current-year funding records repeat (they multiply report rows)."""
    return duplicate_periodic_records_frame(RunContext(spark, root, as_of))
