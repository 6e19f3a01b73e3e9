"""People recorded twice, paths through courses, learners on site, changed lessons and named tables."""

from __future__ import annotations

import itertools
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from campuslake.plans import attendance, catalogue, census, enrolments, people, progress, report
from campuslake.plans.context import RunContext
from campuslake.plans.lesson_changes import coming_lessons, refresh_lessons, teaching_plan
from campuslake.sources.sinks import read_published
from campuslake.sources.tables import SchemaMismatch
from tests.builders import D, T, calendar_rows, write_extract
from tests.conftest import data_path, rows_of_spark
from tests.test_job_edges import enrolment, learner, module
from tests.test_published_tables import college, same


def _near(a: str, b: str) -> bool:
    """Whether one name becomes the other by at most one insertion, deletion or replacement."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def test_repeated_people_equal_brute_force(spark):
    draw = random.Random(3)
    # Made-up names of few letters, so that chains, transpositions and near misses are common.
    names = [("".join(draw.choices("abÉ", k=draw.randint(1, 4))), "".join(draw.choices("xy", k=draw.randint(0, 3)))) for _ in range(150)]
    rows = [(i, f" {first.upper()}\t", last, draw.choice([D(2005, 1, 1), D(2006, 2, 2), None])) for i, (first, last) in enumerate(names)]
    person = {r[0]: r[0] for r in rows}
    pairs = [
        (a[0], b[0]) for a, b in itertools.combinations(rows, 2)
        if a[3] and a[3] == b[3] and _near(*(f"{r[1].strip()} {r[2]}".lower() for r in (a, b)))
    ]
    for _ in rows:
        for a, b in pairs:
            person[a] = person[b] = max(person[a], person[b])
    sizes = [list(person.values()).count(person[i]) for i in range(len(rows))]
    found = people.repeated_people(spark.createDataFrame(rows, "student_id long, first_name string, surname string, dob date"))
    assert sorted(map(tuple, found.collect())) == [(i, person[i], n) for i, n in enumerate(sizes) if n > 1]


def test_course_paths_equal_brute_force(spark):
    draw = random.Random(1)
    taken = {(s, y, m) for s in range(1, 13) for y in (2023, 2024, 2025) for m in (20, 21, 22) if draw.random() < 0.45}
    rows = [enrolment(i, s, m, "CS", e_start=T(y, 9, 2), e_status="2") for i, (s, y, m) in enumerate(sorted(taken), 1)]
    root = write_extract(spark, tempfile.mkdtemp(prefix="paths-"), year_sessions=calendar_rows(),
                         modules=[module(m, "CS", m_name=f"course {m}") for m in (20, 21, 22)], enrolments=rows)
    followed: dict[tuple, set[int]] = {}
    for s in range(1, 13):
        years = [sorted(f"course {m}" for t, y, m in taken if t == s and y == year) for year in (2023, 2024, 2025)]
        choices = [[(), *(c for n in range(1, 4) for c in itertools.combinations(names, n))] for names in years]
        for path in itertools.product(*choices):
            if path := tuple(names for names in path if names):
                followed.setdefault(path, set()).add(s)
    found = {tuple(map(tuple, r.path)): r.learners for r in progress.course_paths(spark, root).collect()}
    assert found == {path: len(who) for path, who in followed.items() if len(who) > 1}


def test_learners_on_site_are_close_to_exact_and_summaries_answer_for_groups(spark):
    root, target = data_path("sf0.1"), tempfile.mkdtemp(prefix="site-") + "/summaries"
    estimates = {r.calendar_date: r.learners for r in attendance.learners_on_site(spark, root, target=target).collect()}
    ctx = RunContext(spark, root)
    current = ctx.enrolments.where("e_status = '1'").select("e_student", F.col("e_module").alias("module_id")).distinct().cache()
    lessons = attendance.lessons_frame(ctx).where("date(lesson_start) >= '2025-11-12'").withColumn("day", F.to_date("lesson_start"))
    exact = current.join(attendance.taught_modules(ctx), "module_id").join(lessons.select("activity_id", "day").distinct(), "activity_id")
    exact = {r.day: r.n for r in exact.groupBy("day").agg(F.count_distinct("e_student").alias("n")).collect()}
    assert estimates.keys() == exact.keys() and all(abs(estimates[d] - n) <= 0.05 * n for d, n in exact.items())
    some = [r.module_id for r in current.groupBy("module_id").count().orderBy(F.desc("count")).limit(3).collect()]
    summaries = read_published(spark, target)
    sets = [{r.e_student for r in current.where(F.col("module_id") == m).collect()} for m in some]
    assert attendance.learners_of_modules(summaries, some) == pytest.approx(len(set.union(*sets)), rel=0.05)
    assert attendance.learners_of_modules(summaries, some[:2], in_all=True) == pytest.approx(len(sets[0] & sets[1]), rel=0.1, abs=30)
    assert attendance.learners_of_modules(summaries, [some[0], -1], in_all=True) == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_bring_published_lessons_up_to_date(spark, folder):
    ctx, target = RunContext(spark, data_path(folder)), tempfile.mkdtemp(prefix="lessons-") + "/table"
    now = ctx.tables.activities
    before = now.where("a_id % 5 != 0").withColumn("a_end", F.expr("if(a_id % 5 = 1, a_end - interval 1 hour, a_end)"))
    changes = refresh_lessons(ctx, before, target)
    assert {r.change for r in changes.select("change").distinct().collect()} == {"added", "new_end"}
    rebuilt = coming_lessons(ctx, teaching_plan(ctx, now))
    assert same(read_published(spark, target).select(*rebuilt.columns), rebuilt)
    gone = refresh_lessons(RunContext(spark, college(spark, activities=[])), now, target)
    assert {r.change for r in gone.select("change").distinct().collect()} <= {"removed"}
    assert read_published(spark, target).isEmpty()


def test_past_reports_equal_those_of_an_extract_cut_off_then(spark):
    root = college(spark)
    rows = spark.read.parquet(f"{root}/enrolments.parquet").collect()
    later = [{**r.asDict(), "e_status": "3", "e_modified": T(2025, 11, 5)} for r in rows if r.e_student == 1 and r.e_module == 21]
    now = college(spark, enrolments=[r.asDict() for r in rows] + later)
    history = tempfile.mkdtemp(prefix="history-") + "/table"
    enrolments.enrolment_history(spark, now, history)
    then = rows_of_spark(report.learner_enrolment_report(spark, root))
    for source in (None, history):
        assert rows_of_spark(report.learner_enrolment_report(spark, now, recorded_by="2025-10-31 12:00:00", history=source)) == then
    found = census.census_report_changes(spark, now, history=history).collect()
    assert [(r.StudentID, r.change, r.courses_then, r.courses_now) for r in found] == [(1, "changed", 2, 1)]
    assert census.census_report_changes(spark, now, census="2025-11-05 00:00:00").isEmpty()
    assert {r.change for r in census.census_report_changes(spark, now, census="2000-01-01 00:00:00").collect()} == {"added"}


def test_jobs_read_named_tables_and_bad_extracts_leave_them(spark):
    root = college(spark)
    listed = sorted(map(tuple, catalogue.college_catalogue(spark, root, "test_college").collect()))
    assert len(listed) == 13 and sorted(map(tuple, catalogue.college_catalogue(spark, root, "test_college").collect())) == listed
    assert rows_of_spark(report.learner_enrolment_report(spark, "test_college")) == rows_of_spark(report.learner_enrolment_report(spark, root))
    bad = college(spark, learners=[learner(1)])
    spark.range(3).write.mode("overwrite").parquet(f"{bad}/modules.parquet")
    with pytest.raises(SchemaMismatch):
        catalogue.college_catalogue(spark, bad, "test_college")
    assert spark.table("test_college.learners").count() == dict((name, rows) for name, _, rows in listed)["learners"]
