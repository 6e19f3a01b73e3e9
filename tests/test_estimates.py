"""Jobs whose results are estimates or learned: checked against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from campuslake.plans import analytics, enrolments, risk
from campuslake.plans.context import RunContext
from tests.conftest import data_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_headcount_within_error(spark, folder):
    root = data_path(folder)
    exact = {
        r.m_id: r.learners
        for r in analytics.module_headcount(spark, root).where(F.col("learners") > 0).collect()
    }
    approx = {r.m_id: r.approx_learners for r in analytics.approx_module_headcount(spark, root).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[m] - n) / n for m, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hour_percentiles_within_rank_error(spark, folder):
    root = data_path(folder)
    ctx = RunContext(spark, root)
    values = {}
    for r in analytics.course_rows_with_hours(ctx).select("P_m_level", "ILRPlannedLearningHours").collect():
        values.setdefault(r[0], []).append(r[1])
    got = analytics.planned_hours_quantiles(spark, root).collect()
    assert {r.level for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.level])
        assert r.rows == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_withdrawal_model_beats_chance_on_held_out_rows(spark):
    assert risk.holdout_auc(spark, data_path("sf0.01")) >= 0.60
    scores = risk.withdrawal_risk_model(spark, data_path("sf0.01"))
    current = (
        enrolments.enrolment_current_state(spark, data_path("sf0.01"))
        .where((F.col("e_type") == "CS") & (F.col("e_status") == "1"))
        .select("e_id")
    )
    assert scores.count() == current.count() == scores.select("e_id").distinct().count()
    assert scores.where((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0


def test_co_teaching_groups_match_union_find(spark):
    root = data_path("sf0.01")
    ctx = RunContext(spark, root)
    known = {r.staff_id for r in ctx.tables.staff.select("staff_id").collect()}
    links = [(r.sa_activitystaff, r.sa_activity) for r in ctx.tables.staff_activity.collect() if r.sa_activitystaff in known]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    for s, a in links:
        parent[find(("s", s))] = find(("a", a))
    members = {}
    for s, _ in links:
        members.setdefault(find(("s", s)), set()).add(s)
    expected = {s: (min(g), len(g)) for g in members.values() for s in g}
    got = {r.staff_id: (r.group_id, r.group_size) for r in analytics.co_teaching_groups(spark, root).collect()}
    assert got == expected
