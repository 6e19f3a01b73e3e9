"""Key checks report every offending key, and a new extract is never replaced by a published state."""

from __future__ import annotations

import pytest
from campuslake.plans import enrolments, timetable
from tests.conftest import data_path


def test_current_state_comes_from_the_extract(spark, scratch_dir):
    target = f"{scratch_dir}/older-state"
    enrolments.write_enrolment_state(spark, data_path("sf0.001"), target)
    spark.conf.set("campuslake.enrolment_state", target)
    try:
        newer = enrolments.enrolment_current_state(spark, data_path("sf0.01"), f"{scratch_dir}/newer-state").count()
    finally:
        spark.conf.unset("campuslake.enrolment_state")
    extract = spark.read.parquet(f"{data_path('sf0.01')}/enrolments.parquet")
    assert newer == extract.select("e_id").distinct().count()


def test_each_clash_is_listed_once(spark):
    clashes = timetable.teacher_clashes(spark, data_path("sf0.01"))
    assert clashes.count() == clashes.select("staff_id", "activity_id_1", "activity_time_1", "activity_id_2", "activity_time_2").distinct().count()
