"""Jobs on small made-up extracts that hold the awkward cases."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from campuslake.plans import calendar, enrolments, learners, quality, report, teaching, timetable
from campuslake.plans.calendar import CalendarError
from campuslake.plans.enrolments import study_year_hours
from campuslake.sources.tables import SchemaMismatch, Tables
from tests.builders import T, calendar_rows, hours, week_slots, write_extract

AS_OF = "2025-11-12 12:00:00"


def folder() -> str:
    return tempfile.mkdtemp(prefix="extract-")


def learner(sid, **kw):
    row = dict(
        student_id=sid, student_reference=None if sid is None else f"{sid:07d}", category="16-18", student_status="1", surname="Doe",
        first_name="Sam", preferred_name="Sam", gender="F", dob=dt.date(2008, 5, 1), p_personaddress=sid,
        a_start=T(2020, 1, 1),
    )
    row.update(kw)
    return row


def enrolment(eid, student, module, etype, **kw):
    row = dict(
        e_id=eid, e_student=student, e_module=module, e_type=etype, e_status="1", e_level="L3",
        e_start=T(2025, 9, 1), e_end=T(2026, 6, 30), e_modified=T(2025, 9, 1),
    )
    row.update(kw)
    return row


def module(mid, mtype, **kw):
    row = dict(m_id=mid, m_reference=f"M{mid}", m_name=f"Module {mid}", m_type=mtype, m_level="L3",
               m_start=T(2025, 9, 1), m_end=T(2026, 6, 30), m_modulesession=902025)
    row.update(kw)
    return row


def periodic(spi, student, year=2025):
    return dict(spi_id=spi, spi_student=student, spi_academicyear=year, spi_session=900000 + year)


def test_current_year_must_be_unique(spark):
    empty = write_extract(spark, folder(), year_sessions=[r for r in calendar_rows() if r["cy_offset"] != 0])
    with pytest.raises(CalendarError):
        calendar.current_academic_year(spark, empty)
    two = calendar_rows() + [dict(calendar_rows(current=2030, years=range(2030, 2031))[0])]
    with pytest.raises(CalendarError):
        calendar.current_academic_year(spark, write_extract(spark, folder(), year_sessions=two))


def enrolment_extract(spark):
    """Learners 1-6 with programme (PR) and course (CS) enrolments; see each test."""
    mods = [module(10, "PR"), module(11, "CS", mi_ilrplanlearnhours=hours(120.9)), module(20, "PR", m_level="TL"),
            module(21, "CS"), module(30, "PR")]
    enrols = [
        # learner 1: two funding records, one AddApp, one course -> four form rows
        enrolment(100, 1, 10, "PR"), enrolment(101, 1, 11, "CS", e_parent=100),
        # learner 2: only a completed programme from an earlier year -> not on the form
        enrolment(200, 2, 10, "PR", e_status="2", e_start=T(2023, 9, 1)),
        # learner 3: current programme with NULL level -> no course row, learner kept
        enrolment(300, 3, 30, "PR", e_level=None), enrolment(301, 3, 11, "CS", e_parent=300, e_level=None),
        # learner 4: T-Level begun last year, this year's return 300.9 hours
        enrolment(400, 4, 20, "PR", e_level="TL", e_start=T(2024, 9, 1), ph_start=T(2025, 9, 5), ph_hours=hours(300.9)),
        enrolment(401, 4, 21, "CS", e_parent=400, e_level="TL", ei_ilraimtype="5"),
        enrolment(402, 4, 21, "CS", e_parent=400, e_level="TL", ei_ilraimtype=None),
        # learner 5: a later version withdraws the course; an older version arrives after it
        enrolment(500, 5, 10, "PR"),
        enrolment(501, 5, 11, "CS", e_parent=500, e_status="3", e_modified=T(2025, 10, 1)),
        enrolment(501, 5, 11, "CS", e_parent=500, e_status="1", e_modified=T(2025, 9, 1)),
        enrolment(501, 5, 11, "CS", e_parent=500, e_status="3", e_modified=T(2025, 10, 1)),
    ]
    people = [learner(1), learner(2), learner(3, preferred_name=None), learner(4), learner(5),
              learner(6, a_start=None, a_audit_inserts=[T(2025, 10, 13, 8), T(2025, 11, 2, 9), None])]
    custom = [dict(sc_id=9001, sc_customstudent=1, sc_type="AddApp", sc_reference1="Y", sc_number1=-1)]
    per = [periodic(1, 1), periodic(2, 1), periodic(3, 2), periodic(4, 3), periodic(5, 4), periodic(6, 5), periodic(7, 6)]
    return write_extract(spark, folder(), year_sessions=calendar_rows(), learners=people, learner_periodic=per,
                         learner_custom=custom, modules=mods, enrolments=enrols)


@pytest.fixture(scope="module")
def college(spark):
    return enrolment_extract(spark)


def test_report_row_multiplication_and_exclusions(spark, college):
    rows = report.learner_enrolment_report(spark, college, AS_OF).collect()
    assert len(rows[0]) == 83
    by = {}
    for r in rows:
        by.setdefault(r.StudentID, []).append(r)
    assert len(by[1]) == 4  # two funding records x (one AddApp joined to both) x one course
    assert 2 not in by  # only a completed programme
    assert len(by[3]) == 1 and by[3][0].CourseId is None and by[3][0].StudentLabel is None
    assert {r.UKResidency for r in by[1]} == {"Yes"} and {r.EHCP for r in by[1]} == {"Y"}


def test_t_level_hours_follow_programme_start(spark, college):
    ph = {r.course_enrolment_id: r for r in enrolments.planned_hours(spark, college, AS_OF).collect()}
    assert 402 not in ph  # T-Level course without aim type 5
    r = ph[401]
    assert (r.ILRPlannedLearningHours, r.PLHYear1, r.PLHYear2) == (300, 0, 300)
    assert ph[101].ILRPlannedLearningHours == 120


def test_current_state_uses_latest_version(spark, college):
    state = {r.e_id: r.e_status for r in enrolments.enrolment_current_state(spark, college).collect()}
    assert state[501] == "3"
    assert 501 not in {r.course_enrolment_id for r in enrolments.course_enrolments(spark, college, AS_OF).collect()}


def test_time_at_address_from_earliest_insert(spark, college):
    got = {r.StudentID: r.TimeAtAddress for r in learners.time_at_address(spark, college, AS_OF).collect()}
    assert got[6] == 30  # no start: the earlier of the inserts, 30 days before the reporting date


def test_study_year_spread(spark):
    df = spark.createDataFrame(
        [(0, 0), (-1, -1), (-1, 0), (-2, -1), (-1, None)], "student_offset int, prog_offset int"
    ).select("*", F.lit(100).alias("PLHYear1"), F.lit(200).alias("PLHYear2"), F.lit(1).alias("EEPHoursYear1"),
             F.lit(2).alias("EEPHoursYear2"))
    got = [(r.adj_PLH1, r.adj_PLH2, r.adj_PLH3) for r in study_year_hours(df).collect()]
    assert got == [(100, 0, 0), (100, 200, 0), (0, 100, 0), (0, 200, 200), (0, 200, 0)]


def teaching_extract(spark, links=None, slots=True, module_ids=None):
    """Two teachers, two classes and activities from 13 Oct 2025 on Mondays and Wednesdays."""
    staff = [
        dict(staff_id=1, staff_reference="T1", preferred_name="Ann", surname="Ray", a_grades=["TE"],
             a_starts=[T(2020, 1, 1)], a_ends=[None]),
        dict(staff_id=2, staff_reference="T2", preferred_name="Bo", surname="Lee", a_grades=["te", "TE"],
             a_starts=[T(2020, 1, 1), T(2021, 1, 1)], a_ends=[None, T(2025, 1, 1)]),
    ]
    acts = [
        dict(a_id=50, a_reference="A50", a_name="Maths", a_start=T(2025, 10, 13, 9), a_end=T(2026, 5, 25, 10),
             a_weekpattern="1" * 52, module_ids=module_ids if module_ids is not None else [11]),
        dict(a_id=60, a_reference="A60", a_name="English", a_start=T(2025, 10, 15, 9, 0), a_end=T(2026, 5, 27, 11),
             a_weekpattern="1" * 52, module_ids=[12]),
    ]
    links = links if links is not None else [dict(sa_id=1, sa_activity=50, sa_activitystaff=1),
                                             dict(sa_id=2, sa_activity=60, sa_activitystaff=1)]
    classes = [dict(class_id=11, staff_id=1, class_year=2025, from_date=T(2025, 9, 1), to_date=T(2026, 7, 1)),
               dict(class_id=12, staff_id=1, class_year=2025, from_date=T(2025, 9, 1), to_date=T(2026, 7, 1))]
    mods = [module(11, "CS"), module(12, "CS")]
    enrols = [enrolment(1000 + i, i, 11 if i < 3 else 12, "CS") for i in range(5)]
    lesson = week_slots(dt.date(2025, 11, 10), weeks=2, week_number=16) if slots else week_slots(dt.date(2025, 11, 17))
    return write_extract(spark, folder(), year_sessions=calendar_rows(), lesson_slots=lesson, staff=staff,
                         activities=acts, staff_activity=links, class_teachers=classes, modules=mods,
                         enrolments=enrols)


def test_class_pairing_repeats_unrelated_activities(spark):
    root = teaching_extract(spark)
    assert teaching.current_teachers(spark, root, AS_OF).count() == 1  # grades compare exactly; T2's TE has ended
    pairs = teaching.teacher_class_activities(spark, root, AS_OF).collect()
    assert len(pairs) == 4
    only = teaching.teacher_class_activities_class_only(spark, root, AS_OF).collect()
    assert sorted((r.class_id, r.activity_id) for r in only) == [(11, 50), (12, 60)]


def test_refresh_rows(spark):
    root = teaching_extract(spark)
    rows = timetable.teacher_timetable_refresh(spark, root, AS_OF, target=os.path.join(folder(), "t")).collect()
    assert len(rows[0]) == 17
    empty = [r for r in rows if r.activity_id is None]
    full = [r for r in rows if r.activity_id is not None]
    assert all(r.date_key is None and r.week_number is not None and r.day_of_week for r in empty)
    monday = [r for r in full if r.calendar_date == dt.date(2025, 11, 10)]
    assert [(r.lesson_num, r.from_time, r.to_time, r.no_of_students) for r in monday] == [(1, "09:00:00", "10:00:00", 3)]
    assert monday[0].date_key == "1_45969_1" and monday[0].detls == "A50,T1,3"
    # An 09:00-11:00 lesson ends exactly at the end of the 10:00-11:00 slot: no match under the timetable's rule.
    wednesday = {r.lesson_num for r in full if r.calendar_date == dt.date(2025, 11, 12)}
    assert wednesday == {1}


def test_input_key_check_reports_repeats_and_nulls(spark):
    people = [learner(1), learner(1), learner(2), learner(2, surname="Other"), learner(None)]
    root = write_extract(spark, folder(), year_sessions=calendar_rows(), learners=people)
    got = Counter(
        (r.table_name, r.key_value, r.rows) for r in quality.input_key_check(spark, root).collect()
        if r.table_name == "learners"
    )
    assert got == Counter([("learners", None, 1), ("learners", "2", 2)])


def test_quarantine_reasons_in_order(spark):
    enrols = [
        enrolment(1, 1, 10, "PR"),
        enrolment(2, 1, 11, "CS", e_parent=1),
        enrolment(3, 1, 11, "CS", e_status=None, e_parent=1),
        enrolment(4, 1, 11, "XX"),
        enrolment(5, 9, 11, "CS", e_parent=1),
        enrolment(6, 1, 99, "CS", e_parent=1),
        enrolment(7, 1, 11, "CS", e_parent=2),
        enrolment(8, 1, 10, "PR", e_parent=1),
        enrolment(9, 1, 11, "CS", e_parent=1, e_end=T(2025, 1, 1)),
    ]
    root = write_extract(spark, folder(), year_sessions=calendar_rows(), learners=[learner(1)],
                         modules=[module(10, "PR"), module(11, "CS")], enrolments=enrols)
    got = dict(quality.enrolment_quarantine(spark, root, target=os.path.join(folder(), "q")).collect())
    assert got == {3: "missing_status", 4: "bad_type", 5: "unknown_learner", 6: "unknown_module",
                   7: "bad_parent", 8: "unexpected_parent", 9: "end_before_start"}


def test_tables_reject_drifted_schema(spark):
    root = folder()
    spark.createDataFrame([(1, "x")], "m_id long, m_reference string").write.parquet(os.path.join(root, "modules.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column m_name"):
        Tables(spark, root, strict=True).modules


def test_report_reads_a_published_state_alike(spark, college):
    target = os.path.join(folder(), "state")
    enrolments.write_enrolment_state(spark, college, target)
    from_state = report.learner_enrolment_report(spark, college, AS_OF, enrolment_state=target)
    from_extract = report.learner_enrolment_report(spark, college, AS_OF)
    assert Counter(from_state.collect()) == Counter(from_extract.collect())


def test_staff_week_reads_the_refreshed_table(spark):
    root = teaching_extract(spark)
    target = os.path.join(folder(), "t")
    week = timetable.staff_week_timetable(spark, root, AS_OF, target=target).collect()
    assert week and {r.staff_reference for r in week} == {"T1"} and {r.week_number for r in week} == {16}
    again = timetable.staff_week_timetable(spark, root, AS_OF, staff_reference="T1", week_number=17, target=target,
                                           refresh=False).collect()
    assert again and {r.week_number for r in again} == {17}


def test_unknown_teaching_links(spark):
    links = [
        dict(sa_id=1, sa_activity=50, sa_activitystaff=1),
        dict(sa_id=2, sa_activity=60, sa_activitystaff=99),  # unknown teacher
        dict(sa_id=3, sa_activity=77, sa_activitystaff=1),  # unknown activity
        dict(sa_id=4, sa_activity=77, sa_activitystaff=98),  # both unknown: reported as unknown staff
    ]
    root = teaching_extract(spark, links=links)
    got = {r.sa_id: r.problem for r in quality.unknown_activity_staff(spark, root).collect()}
    assert got == {2: "unknown_staff", 3: "unknown_activity", 4: "unknown_staff"}


def test_session_setting_points_jobs_at_a_published_state(spark, college):
    target = os.path.join(folder(), "state")
    enrolments.write_enrolment_state(spark, college, target)
    expected = Counter(enrolments.course_enrolments(spark, college, AS_OF).collect())
    spark.conf.set("campuslake.enrolment_state", target)
    try:
        plan = io.StringIO()
        df = enrolments.course_enrolments(spark, college, AS_OF)
        with contextlib.redirect_stdout(plan):
            df.explain()
        assert "Window" not in plan.getvalue()
        assert Counter(df.collect()) == expected
    finally:
        spark.conf.unset("campuslake.enrolment_state")
