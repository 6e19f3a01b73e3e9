"""The learner enrolment form: one row per cohort learner and course, 83 columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.dates import DEFAULT_AS_OF
from campuslake.plans.context import RunContext
from campuslake.plans.enrolments import course_rows_with_hours, study_year_hours
from campuslake.plans.learners import (
    cohort_rows,
    contacts_columns,
    current_periodic,
    days_at_address,
    decode_answers,
    first_programme_year_frame,
    has_current_address,
    with_demographics,
    year_applications,
)

REPORT_COLUMNS = [
    "StudentID", "AcademicYear", "startYear", "prog_start_year", "SessionId", "StudentReference",
    "StudentCategory", "Title", "StudentSurname", "StudentForenames", "StudentPreferredName",
    "StudentNationality", "ULN", "EthnicOrigin", "StudentGender", "StudentPreferredGender", "PreviousSchoolName",
    "DateOfBirth", "Age", "UKResidency", "OutsideUK", "VisaRestrict", "EHCP", "Custom Code 1", "Custom Code 5",
    "Custom Code 6", "Custom Code 7", "Custom Code 8", "TimeAtAddress", "StudentLabel", "ConvictionFlag",
    "ConvictionDate", "StudentAddress", "StudentPostcode", "StudentCollegeEmail", "StudentEmailAddress",
    "StudentMobileNumber", "StudentHomeNumber", "NOK1_Relation", "NOK1_Name", "NOK1_EmailAddress", "NOK1_Number",
    "NOK1_PostalAddress", "NOK1_Postcode", "NOK2_Relation", "NOK2_Name", "NOK2_EmailAddress", "NOK2_Number",
    "NOK2_PostalAddress", "NOK2_Postcode", "LearningAimAwardingOrganisationCode", "LearningAimTitle",
    "A09Q02M02LearningAimReference", "ModuleName", "ProgrammeId", "ProgrammeModuleName",
    "ProgrammeModuleReference", "ProgrammeStart", "ProgrammeEnd", "ProgActualEnd", "CourseId", "CourseModuleName",
    "CourseModuleReference", "CourseStart", "CourseEnd", "ILRPlannedLearningHours", "PLHYear1", "PLHYear2",
    "ILRPlannedEmployabilityEnrichmentAndPastoralHours", "EEPHoursYear1", "EEPHoursYear2", "ApplicationId",
    "ApplicationReference", "EnrolmentStaffId", "EnrolmentStaffReference", "ay_startyear", "from_year",
    "adj_PLH1", "adj_PLH2", "adj_PLH3", "adj_EEP1", "adj_EEP2", "adj_EEP3",
]


def learner_enrolment_report_frame(
    ctx: RunContext, student_reference: str | None = None, application_pattern: str | None = None
) -> DataFrame:
    """Assemble the enrolment form.

    Cohort rows (one per current funding record, so a learner with two
    records appears twice) must have a current programme year; additional
    application answers, time at address, course rows with aims and hours,
    and this year's applications are attached with left joins.  None of
    these one-to-many joins is de-duplicated: several answers, courses or
    applications multiply a learner's rows, exactly as the form does.

    Every join is on the learner id, so Spark shuffles each input once by
    that key and the chain of joins reuses the partitioning.  Columns held
    on the learner's own row (contacts, time at address) are computed on
    the cohort rows rather than joined back.
    """
    ctx.store_enrolments()
    rows = cohort_rows(ctx)
    if student_reference is not None:
        rows = rows.where(F.col("student_reference") == F.lit(student_reference))
    learners = with_demographics(ctx, rows)
    projected = learners.select(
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
        F.when(has_current_address(ctx), days_at_address(ctx)).alias("TimeAtAddress"),
        *contacts_columns(),
    )
    first = first_programme_year_frame(ctx, cohort_only=False).select("StudentID", "startYear", "student_offset")
    # Each answer record repeats once per cohort row of its learner before it
    # meets those rows, as on the form; the repeat count comes from the
    # funding records, so the learner table is read only once.
    records = current_periodic(ctx).groupBy(F.col("spi_student").alias("sc_customstudent")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    addapp = ctx.tables.learner_custom.where(F.col("sc_type") == F.lit("AddApp")).join(records, "sc_customstudent")
    addapp = addapp.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int"))))
    answers = decode_answers(ctx, addapp).drop("aa_custom_id")
    courses = course_rows_with_hours(ctx).drop("course_enrolment_id", "programme_enrolment_id", "course_year", "enrolment_days")
    df = (
        projected.join(first, "StudentID")
        .join(answers, "StudentID", "left")
        .join(courses, "StudentID", "left")
        .join(year_applications(ctx, application_pattern), "StudentID", "left")
    )
    df = study_year_hours(df)
    # Columns the form carries under a second name, or leaves empty.
    derived = {
        "EnrolmentStaffId": F.lit(None).cast("bigint"),
        "EnrolmentStaffReference": F.lit(None).cast("string"),
        "ay_startyear": F.col("AcademicYear"),
        "from_year": F.col("startYear"),
    }
    return df.select(*[derived.get(c, F.col(c)).alias(c) for c in REPORT_COLUMNS])


def learner_enrolment_report(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    student_reference: str | None = None,
    enrolment_state: str | None = None,
    application_pattern: str | None = None,
    recorded_by=None,
    history: str | None = None,
) -> DataFrame:
    """The learner enrolment form for every cohort learner (or one, by reference).

    ``enrolment_state`` names a published current-state table to read
    enrolments from instead of collapsing the extract's versions.
    ``application_pattern`` is the college's own ``LIKE`` pattern for this
    year's application references.  With ``recorded_by``, a past moment,
    enrolments are read as they had been recorded by then: from the published
    ``history`` (see ``enrolment_history``), or from the extract's own versions.
    """
    ctx = RunContext(spark, root, as_of, enrolment_state, recorded_by=recorded_by, history=history)
    return learner_enrolment_report_frame(ctx, student_reference, application_pattern)

