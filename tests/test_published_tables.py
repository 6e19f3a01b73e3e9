"""Published tables: history, pruning, and reports that are rebuilt only from sound inputs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from campuslake.operators.graph import bipartite_components
from campuslake.plans import enrolments, quality, report, timetable
from campuslake.sources.sinks import prune, publish, read_published, versions
from tests.builders import T, calendar_rows, week_slots, write_extract
from tests.conftest import data_path
from tests.test_job_edges import enrolment, learner, module, periodic


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_history_gives_any_past_state_and_merges_in_any_order(spark):
    root, work = data_path("sf0.001"), tempfile.mkdtemp(prefix="history-")
    history = enrolments.enrolment_history(spark, root)
    assert same(history.where("valid_to is null").drop("valid_to"), enrolments.enrolment_current_state(spark, root))
    rows = spark.read.parquet(f"{root}/enrolments.parquet")
    assert history.count() == rows.select("e_id", "e_modified").distinct().count()
    newer = F.col("e_modified") >= F.lit("2025-09-15").cast("timestamp_ntz")
    for later in (rows.where(newer), rows.where(~newer), rows.where(newer)):
        enrolments.merge_enrolment_history(later, f"{work}/history")
    assert same(read_published(spark, f"{work}/history").select(*history.columns), history)


def test_pruning_keeps_the_current_version(spark):
    target = tempfile.mkdtemp(prefix="prune-") + "/table"
    for n in range(4):
        publish(spark.range(n), target)
    with pytest.raises(ValueError):
        prune(spark, target, 0)
    prune(spark, target, 2)
    prune(spark, target, 2)
    assert len(versions(spark, target)) == 2 and read_published(spark, target).count() == 3
    left = enrolments.published_version_prune(spark, data_path("sf0.001")).orderBy("age").collect()
    assert [row.age for row in left] == [0, 1] and left[0].rows > left[1].rows


def college(spark, **more) -> str:
    """Made-up learners: 1 is on the report, each of the others is missing from it for another reason."""
    tables = dict(
        year_sessions=calendar_rows(),
        lesson_slots=week_slots(T(2025, 11, 10).date()),
        learners=[learner(1), learner(2, student_status="3"), learner(3, category="TEST"), learner(4), learner(5), learner(6)],
        learner_periodic=[periodic(1, 1), dict(periodic(5, 5), spi_session=902024), periodic(6, 6)],
        modules=[module(10, "PR"), module(20, "CS"), module(21, "CS")],
        enrolments=[
            *(enrolment(100 + s, s, 10, "PR") for s in (1, 2, 3, 4, 5, 7)),
            enrolment(201, 1, 20, "CS", e_parent=101), enrolment(206, 6, 20, "CS", e_parent=101), enrolment(207, 1, 21, "CS", e_parent=101),
        ],
        learner_custom=[
            dict(sc_id=1, sc_customstudent=1, sc_type="App", sc_reference1="2025/0000001"),
            dict(sc_id=2, sc_customstudent=1, sc_type="App", sc_reference1="X25/0000001"),
            dict(sc_id=3, sc_customstudent=1, sc_type="AddApp", sc_reference1="Y", sc_number1=-1),
        ],
        staff=[dict(staff_id=1, staff_reference="S1", a_grades=["TE"], a_starts=[T(2020, 1, 1)], a_ends=[None])],
        activities=[
            dict(a_id=1, a_reference="A1", a_start=T(2025, 9, 1, 9), a_end=T(2026, 6, 29, 10), a_weekpattern="0" * 15 + "11" + "0" * 35, module_ids=[20, 21]),
            dict(a_id=2, a_reference="A2", a_start=T(2025, 9, 1, 9), a_end=T(2026, 6, 29, 10), a_weekpattern="0" * 15 + "10" + "0" * 35, module_ids=[20]),
        ],
        staff_activity=[dict(sa_id=1, sa_activity=1, sa_activitystaff=1)],
    )
    return write_extract(spark, tempfile.mkdtemp(prefix="college-"), **{**tables, **more})


def test_missing_learners_and_the_report_are_exclusive(spark):
    root = college(spark)
    missing = {r.e_student: r.reason for r in quality.learners_missing_from_report(spark, root).collect()}
    assert missing == {
        2: "status", 3: "category", 4: "no_funding_record", 5: "wrong_session", 6: "no_current_programme", 7: "unknown_learner",
    }
    rows = report.learner_enrolment_report(spark, root).collect()
    assert sorted((r.StudentID, r.CourseId, r.ApplicationReference, r.UKResidency, r.EHCP, r.startYear) for r in rows) == [
        (1, 20, "2025/0000001", "Yes", "Y", 2025), (1, 21, "2025/0000001", "Yes", "Y", 2025),
    ]
    own = report.learner_enrolment_report(spark, root, application_pattern="X25/%")
    assert {r.ApplicationReference for r in own.collect()} == {"X25/0000001"}


def test_shared_activities_count_once_for_a_learner(spark):
    root = college(spark)
    weeks = {(r.e_student, r.week_start.day): r.lessons for r in timetable.learner_weekly_timetable(spark, root).collect()}
    assert weeks == {(1, 10): 2, (1, 17): 1, (6, 10): 2, (6, 17): 1}
    assert [tuple(r) for r in timetable.activity_headcount_all_modules(spark, root).collect()] == [(1, 2)]


def test_timetable_uses_the_colleges_own_week_map(spark):
    root = college(spark, activities=[
        dict(a_id=1, a_reference="A1", a_start=T(2025, 9, 1, 9), a_end=T(2026, 6, 29, 10), a_weekpattern="even weeks", module_ids=[20])])
    week_map = spark.createDataFrame(
        [(T(2025, 9, 1, 9), T(2026, 6, 29, 10), "even weeks", T(2025, 11, 18, 9), T(2025, 11, 18, 10))],
        "actual_date timestamp_ntz, actual_end timestamp_ntz, week_pattern string, mapped_date timestamp_ntz, mapped_end timestamp_ntz",
    )
    rows = timetable.teacher_timetable_refresh(spark, root, week_map=week_map).where("activity_id is not null").collect()
    assert [(r.calendar_date.day, r.lesson_num, r.no_of_students) for r in rows] == [(18, 1, 2)]


def test_components_with_a_hot_group_and_a_chain(spark):
    links = [(m, 0) for m in range(2000)] + [(5000 + i + d, 10 + i) for i in range(30) for d in (0, 1)]
    found = bipartite_components(spark.createDataFrame(links, "m long, g long"), "m", "g")
    assert {r.component: r.n for r in found.groupBy("component").agg(F.count("*").alias("n")).collect()} == {0: 2000, 5000: 31}
