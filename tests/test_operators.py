"""Operators and column functions on small rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from campuslake.functions import (
    preferred_hours,
    whole_hours,
)
from campuslake.operators import (
    bipartite_components,
    expand_week_pattern,
    latest_version,
)

def test_latest_version_keeps_newest_and_collapses_repeats(spark):
    rows = [
        (1, dt.datetime(2025, 1, 3), "3"),
        (1, dt.datetime(2025, 1, 1), "1"),
        (1, dt.datetime(2025, 1, 3), "3"),
        (2, dt.datetime(2025, 1, 1), "1"),
        (2, None, "9"),
        (3, None, "0"),
    ]
    df = spark.createDataFrame(rows, "e_id long, e_modified timestamp_ntz, e_status string")
    got = sorted(tuple(r) for r in latest_version(df, "e_id", "e_modified").collect())
    assert got == [(1, dt.datetime(2025, 1, 3), "3"), (2, dt.datetime(2025, 1, 1), "1"), (3, None, "0")]


def test_latest_version_is_order_free_and_idempotent(spark):
    random.seed(5)
    rows = [(random.randint(1, 30), dt.datetime(2025, 1, random.randint(1, 9)), str(random.randint(0, 3))) for _ in range(200)]
    # Copies of one (id, time) must be identical, as in the extract.
    first = {}
    rows = [(k, t, first.setdefault((k, t), s)) for k, t, s in rows]
    schema = "e_id long, e_modified timestamp_ntz, e_status string"
    a = latest_version(spark.createDataFrame(rows, schema), "e_id", "e_modified")
    b = latest_version(spark.createDataFrame(list(reversed(rows)), schema), "e_id", "e_modified")
    again = latest_version(a.unionByName(spark.createDataFrame(rows[:50], schema)), "e_id", "e_modified")
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(again.collect())


def _slot_frame(spark):
    day = dt.date(2024, 1, 8)
    rows = [(day, 1, dt.datetime(2024, 1, 8, 10), dt.datetime(2024, 1, 8, 11))]
    return spark.createDataFrame(rows, "calendar_date date, lesson_num int, start_time timestamp_ntz, end_time timestamp_ntz")


def test_week_pattern_expansion_matches_brute_force(spark):
    rows = [
        (1, dt.datetime(2025, 9, 3, 9, 30, 15), dt.datetime(2025, 12, 17, 11, 45, 50), "1" * 52),
        (2, dt.datetime(2026, 2, 2, 14, 0), dt.datetime(2026, 3, 30, 13, 0), "0101" * 13),
        (3, dt.datetime(2025, 8, 1, 9, 0), dt.datetime(2025, 8, 20, 10, 0), "1x10"),
        (4, dt.datetime(2025, 9, 3, 9, 0), None, "1" * 52),
        (5, dt.datetime(2025, 9, 3, 9, 0), dt.datetime(2025, 10, 3, 9, 0), None),
    ]
    df = spark.createDataFrame(rows, "a_id long, a_start timestamp_ntz, a_end timestamp_ntz, a_weekpattern string")
    got = sorted((r.a_id, r.mapped_date, r.mapped_end) for r in expand_week_pattern(df).collect())
    expected = []
    for a_id, start, end, pattern in rows:
        if end is None or pattern is None:
            continue
        year = start.year if start.month >= 8 else start.year - 1
        aug1 = dt.date(year, 8, 1)
        w0 = aug1 - dt.timedelta(days=aug1.weekday())
        for i, ch in enumerate(pattern):
            if ch != "1":
                continue
            day = w0 + dt.timedelta(days=7 * i + start.weekday())
            if start.date() <= day <= end.date():
                expected.append((a_id, dt.datetime.combine(day, start.time()),
                                 dt.datetime(day.year, day.month, day.day, end.hour, end.minute)))
    assert got == sorted(expected)
    assert all(d.weekday() == dict((r[0], r[1]) for r in rows)[i].weekday() for i, d, _ in got)


def test_hours_rules(spark):
    df = spark.createDataFrame(
        [(D("0"), D("40")), (None, None), (D("0.5"), D("40")), (D("7.9"), None)], "p decimal(10,2), c decimal(10,2)"
    )
    got = [r[0] for r in df.select(whole_hours(preferred_hours(F.col("p"), F.col("c")))).collect()]
    assert got == [40, 0, 0, 7]


def test_bipartite_components_match_union_find(spark):
    random.seed(2)
    links = [(random.randint(1, 40), random.randint(100, 130)) for _ in range(60)]
    links += [(41 + i, 200 + i) for i in range(5)] + [(46 + i, 200 + i) for i in range(5)]  # chains
    df = spark.createDataFrame(links, "staff long, act long")
    got = {r.staff: r.component for r in bipartite_components(df, "staff", "act").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, a in links:
        parent[find(("s", s))] = find(("a", a))
    groups = {}
    for s, _ in links:
        groups.setdefault(find(("s", s)), set()).add(s)
    expected = {s: min(members) for members in groups.values() for s in members}
    assert got == expected
