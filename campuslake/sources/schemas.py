"""Declared schemas and keys of the college's input tables.

Every job reads its inputs through these declarations, so a file whose
columns or types drift is rejected before any report is built from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
HOURS = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "year_sessions": _schema(
        ("ay_startyear", INT),
        ("ht_half_term", STR),
        ("yr_session_id", ID),
        ("cy_offset", INT),
        ("ay_start", TS),
        ("ay_end", TS),
    ),
    "lesson_slots": _schema(
        ("calendar_date", DATE),
        ("lesson_num", INT),
        ("start_of_week", DATE),
        ("week_number", INT),
        ("day_of_week", STR),
        ("start_time", TS),
        ("end_time", TS),
    ),
    "code_values": _schema(
        ("vc_domain", STR),
        ("vc_code", STR),
        ("vc_name", STR),
        ("vc_extra", STR),
    ),
    "learners": _schema(
        ("student_id", ID),
        ("student_reference", STR),
        ("category", STR),
        ("student_status", STR),
        ("title", STR),
        ("surname", STR),
        ("first_name", STR),
        ("preferred_name", STR),
        ("nationality_description", STR),
        ("pd_uniquelearnerno", STR),
        ("ethnicity_description", STR),
        ("gender", STR),
        ("gender_expression", STR),
        ("previous_school", STR),
        ("dob", DATE),
        ("s_criminalconvflag", INT),
        ("s_criminalconv", STR),
        ("p_personaddress", ID),
        ("a_name", STR),
        ("a_reference", STR),
        ("a_start", TS),
        ("a_end", TS),
        ("a_audit_inserts", T.ArrayType(TS, True)),
        ("student_address", STR),
        ("student_postcode", STR),
        ("email_address", STR),
        ("home_email_address", STR),
        ("mobile_number", STR),
        ("student_home_phone", STR),
        ("nok_relationship", STR),
        ("nok_first_name", STR),
        ("nok_surname", STR),
        ("nok_email", STR),
        ("nok_phone", STR),
        ("nok_address", STR),
        ("nok_postcode", STR),
        ("nok2_relationship", STR),
        ("nok2_first_name", STR),
        ("nok2_surname", STR),
        ("nok2_email", STR),
        ("nok2_phone", STR),
        ("nok2_address", STR),
        ("nok2_postcode", STR),
    ),
    "learner_periodic": _schema(
        ("spi_id", ID),
        ("spi_student", ID),
        ("spi_academicyear", INT),
        ("spi_session", ID),
    ),
    "learner_custom": _schema(
        ("sc_id", ID),
        ("sc_customstudent", ID),
        ("sc_type", STR),
        ("sc_reference1", STR),
        ("sc_reference2", STR),
        ("sc_reference3", STR),
        ("sc_number1", INT),
        ("sc_code1", STR),
        ("sc_code5", STR),
        ("sc_code6", STR),
        ("sc_code7", STR),
        ("sc_code8", STR),
    ),
    "modules": _schema(
        ("m_id", ID),
        ("m_reference", STR),
        ("m_name", STR),
        ("m_type", STR),
        ("m_level", STR),
        ("m_start", TS),
        ("m_end", TS),
        ("m_modulesession", ID),
        ("mi_ilrplanlearnhours", HOURS),
        ("mi_planlearnhoursyear1", HOURS),
        ("mi_planlearnhoursyear2", HOURS),
        ("mi_ilrplaneephours", HOURS),
        ("mi_planothhoursyear1", HOURS),
        ("mi_planothhoursyear2", HOURS),
        ("year_of_program", INT),
    ),
    "enrolments": _schema(
        ("e_id", ID),
        ("e_student", ID),
        ("e_module", ID),
        ("e_parent", ID),
        ("e_type", STR),
        ("e_status", STR),
        ("e_level", STR),
        ("e_reason", STR),
        ("e_start", TS),
        ("e_end", TS),
        ("ei_q02m02", STR),
        ("ei_q17", TS),
        ("ei_q18m06", TS),
        ("ei_ilraimtype", STR),
        ("ph_start", TS),
        ("ph_hours", HOURS),
        ("e_modified", TS),
    ),
    "staff": _schema(
        ("staff_id", ID),
        ("staff_reference", STR),
        ("preferred_name", STR),
        ("surname", STR),
        ("a_grades", T.ArrayType(STR, True)),
        ("a_starts", T.ArrayType(TS, True)),
        ("a_ends", T.ArrayType(TS, True)),
    ),
    "activities": _schema(
        ("a_id", ID),
        ("a_reference", STR),
        ("a_name", STR),
        ("a_start", TS),
        ("a_end", TS),
        ("a_weekpattern", STR),
        ("module_ids", T.ArrayType(ID, True)),
    ),
    "staff_activity": _schema(
        ("sa_id", ID),
        ("sa_activity", ID),
        ("sa_activitystaff", ID),
    ),
    "class_teachers": _schema(
        ("class_id", ID),
        ("staff_id", ID),
        ("class_year", INT),
        ("from_date", TS),
        ("to_date", TS),
    ),
}

# Primary keys as the college's systems define them.  Enrolments are an
# extract of versions, so their key includes the version timestamp.
KEYS: dict[str, tuple[str, ...]] = {
    "year_sessions": ("ay_startyear", "ht_half_term"),
    "lesson_slots": ("calendar_date", "lesson_num"),
    "code_values": ("vc_domain", "vc_code"),
    "learners": ("student_id",),
    "learner_periodic": ("spi_id",),
    "learner_custom": ("sc_id",),
    "modules": ("m_id",),
    "staff": ("staff_id",),
    "activities": ("a_id",),
    "staff_activity": ("sa_id",),
    "enrolments": ("e_id", "e_modified"),
}

# Tables whose size is fixed by the calendar or the code lists rather than
# by the number of learners; these are the only ones safe to broadcast.
FIXED_TABLES = frozenset({"year_sessions", "lesson_slots", "code_values"})
