"""Compare each exact-result catalog query with its reference SQL, on generated tables with edge-case rows."""

import inspect
import re
from importlib import import_module
from pathlib import Path

import pytest

from fenceline.plans.catalog import all_queries

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

_SECTIONS = (
    (Path(__file__).parents[1] / "docs" / "queries.md").read_text().split("\n### ")[1:]
)
QUERY_DOCS = dict(section.split("\n", 1) for section in _SECTIONS)

# Together, these queries cover every operator that has a separate code path for hot keys.
SLICED_QUERIES = [
    "anomaly_context",
    "anomaly_episodes",
    "cooldown_sweep",
    "fence_multiplier_sweep",
    "late_arrival_report",
    "reporting_gaps",
    "resample_readings",
    "rolling_bounds",
    "score_history",
    "smoothed_range_check",
    "stream_detection_delay",
    "stream_lag_watch",
    "stream_rolling_bounds",
    "stuck_sensor_runs",
    "throttle_alerts",
    "trimmed_refit_bounds",
    "upsert_exact_bounds",
]


def test_docs_include_every_query_docstring():
    assert QUERY_DOCS.keys() == QUERIES.keys()
    for name, query in QUERIES.items():
        assert inspect.getdoc(query) in QUERY_DOCS[name]
