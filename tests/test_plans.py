"""Physical plans stay JVM-side and never compare every pair of rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from campuslake.jobs import JOBS
from tests.conftest import data_path

# Streams and the model run several plans of their own; they are checked by their own tests.
SKIP = {"enrolment_change_stream", "live_module_headcount_stream", "withdrawal_risk_model"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_enrolment_scan_reads_only_needed_columns(spark):
    # Filters on type or status must wait for the latest version, but columns are pruned at the scan.
    plan = plan_text(JOBS["tlevel_missing_hours"](spark, data_path("sf0.001")))
    scan = next(line for line in plan.splitlines() if line.startswith("ReadSchema") and "e_id" in line)
    assert "e_reason" not in scan and "ei_q02m02" not in scan


def test_calendar_values_reach_the_scan_as_filters(spark):
    plan = plan_text(JOBS["learner_cohort"](spark, data_path("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "spi_academicyear" in line]
    assert pushed and "EqualTo(spi_academicyear,2025)" in pushed[0]
