"""Reusable DataFrame -> DataFrame operators behind the college jobs."""

from campuslake.operators.codes import code_domain, decode, unknown_codes
from campuslake.operators.graph import bipartite_components
from campuslake.operators.periods import assign_period
from campuslake.operators.recurrence import academic_year_of, expand_week_pattern, pattern_anchor
from campuslake.operators.versions import latest_version, merge_versions

__all__ = [
    "academic_year_of",
    "assign_period",
    "bipartite_components",
    "code_domain",
    "decode",
    "expand_week_pattern",
    "latest_version",
    "merge_versions",
    "pattern_anchor",
    "unknown_codes",
]
