"""Jobs publish on a cluster whose session names a shared checkpoint folder but no warehouse folder."""

from __future__ import annotations

import os

import pytest

from campuslake.jobs import JOBS
from campuslake.plans.catalogue import college_catalogue
from campuslake.sources.sinks import checkpoint_root, table_location
from tests.builders import T
from tests.test_published_tables import college


@pytest.fixture(scope="module")
def root(spark):
    activity = dict(a_id=1, a_reference="A1", a_start=T(2025, 9, 1, 9), a_end=T(2026, 6, 29, 10), a_weekpattern="0" * 15 + "11" + "0" * 35)
    return college(spark, activities=[dict(activity, module_ids=[20])])


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as it looks on a cluster, with Spark's own default for the warehouse folder."""
    settings, default = type(spark.conf), f"file:{os.getcwd()}/spark-warehouse"
    get = settings.get
    monkeypatch.setattr(settings, "get", lambda self, key, *rest: default if key == "spark.sql.warehouse.dir" else get(self, key, *rest))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up:7077")
    return spark


def test_tables_lie_in_the_shared_folder(cluster):
    assert table_location(cluster, "some/table") == f"{checkpoint_root(cluster)}/tables/some/table"


def test_database_lies_in_the_shared_folder(cluster, root):
    college_catalogue(cluster, root, "shared_college")
    folder = cluster.catalog.getDatabase("shared_college").locationUri
    assert folder.removeprefix("file:") == f"{checkpoint_root(cluster)}/tables/shared_college.db".removeprefix("file:")


@pytest.mark.parametrize(("job", "rows"), [
    ("census_report_changes", 0),
    ("college_catalogue", 13),
    ("enrolment_change_stream", 9),
    ("enrolment_current_state", 9),
    ("enrolment_history", 9),
    ("enrolment_quarantine", 1),
    ("learners_on_site", 1),
    ("live_module_headcount_stream", 3),
    ("published_version_prune", 2),
    ("staff_week_timetable", 1),
    ("teacher_activity_levels", 1),
    ("teacher_timetable_refresh", 20),
    ("teacher_class_activities", 0),
])
def test_job_publishes_there(cluster, root, job, rows):
    assert JOBS[job](cluster, root).count() == rows
