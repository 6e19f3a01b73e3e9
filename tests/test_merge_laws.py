"""The current-state merge is order-free, idempotent and equal to one pass over all versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from campuslake.operators import latest_version, merge_versions

SCHEMA = "e_id long, e_modified timestamp_ntz, e_status string"

versions = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 5), st.sampled_from(["0", "1", "2", "3", None])),
    min_size=0,
    max_size=25,
)


def _rows(raw):
    # Rows equal in (id, time) are copies of one version, as in the extract.
    first = {}
    return [(k, dt.datetime(2025, 1, 1) + dt.timedelta(days=t), first.setdefault((k, t), s)) for k, t, s in raw]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions, versions)
def test_merge_laws(spark, raw_a, raw_b):
    rows = _rows(raw_a + raw_b)
    a, b = rows[: len(raw_a)], rows[len(raw_a):]
    def frame(r):
        return spark.createDataFrame(r, SCHEMA)

    one_pass = sorted(map(tuple, latest_version(frame(rows), "e_id", "e_modified").collect()), key=repr)
    state_a = latest_version(frame(a), "e_id", "e_modified")
    merged = merge_versions(state_a, frame(b), "e_id", "e_modified")
    other_order = merge_versions(latest_version(frame(b), "e_id", "e_modified"), frame(a), "e_id", "e_modified")
    again = merge_versions(merged, frame(b), "e_id", "e_modified")
    for df in (merged, other_order, again):
        assert sorted(map(tuple, df.collect()), key=repr) == one_pass
