"""Check that every query runs on empty input and returns no rows beyond its fixed output."""

import pytest

from tests.support.running import run_per_param_concurrently
from tradetrail.cli import discover_queries

# Global aggregates, reports and manifests return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "lake_status": 1,
    "net_flow_kpis": 1,
    "warehouse_build": 19,
    "dashboard_rebuild": 18,
    "restore_all_data": 14,
}


@pytest.fixture(scope="module")
def results(spark, empty_dir, request):
    queries = discover_queries()
    yield from run_per_param_concurrently(
        request, "name", lambda name: queries[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", discover_queries())
def test_query_on_empty_tables(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
