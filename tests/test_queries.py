"""Test each catalog query against its SQL spec on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from parcelpledge.plans.catalog import QUERIES
from parcelpledge.plans.specs import has_spec, load_spec_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_spec(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_spec(name)]

# The queries whose plan depends on the size of the tables.
SIZE_DEPENDENT_QUERIES = [
    "actual_deliveries",
    "attempt_result_counts",
    "attempt_sequence",
    "billing_rerate_audit",
    "booking_intake",
    "clean_scan_events",
    "credit_ledger",
    "duplicate_policy_impact",
    "duplicate_scan_conflicts",
    "final_incremental_merge",
    "final_shipments",
    "hub_lane_times",
    "load_job",
    "outside_csv_import",
    "quality_summary",
    "quarantine_billing",
    "quarantine_scan_events",
    "quarantine_shipments",
    "scans_keep_first",
    "silver_final_shipments",
    "stream_orphan_split",
    "timestamp_anomalies",
    "transform_job",
]


class QueryCase(NamedTuple):
    """A query name and the fixture names for its data directory and Spark session."""

    query: str
    tables: str
    session: str = "spark"


def parametrize_queries(queries: list[str], *fixture_names: str):
    return pytest.mark.parametrize(
        "case", [QueryCase(name, *fixture_names) for name in queries], ids=queries
    )


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Small queries are latency-bound, so run concurrently."""

    def run_query(query, data_dir, spark) -> pa.Table:
        return QUERIES[query](spark, data_dir).toArrow()

    items = (item for item in request.session.items if item.module is request.module)
    selected_cases = [item.callspec.params["case"] for item in items]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(
            run_query, case.query, *map(request.getfixturevalue, case[1:])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@parametrize_queries(QUERIES_WITH_SQL, "sample_dir")
def test_matches_sql_on_sample_tables(case, results, sample_dir):
    assert_matches_sql(results[case].result(), sample_dir, load_spec_sql(case.query))


@parametrize_queries(QUERIES_WITH_SQL, "awkward_dir")
def test_matches_sql_on_edge_case_tables(case, results, awkward_dir):
    assert results[case].result().num_rows > 0
    assert_matches_sql(results[case].result(), awkward_dir, load_spec_sql(case.query))


@parametrize_queries(SIZE_DEPENDENT_QUERIES, "awkward_dir", "big_spark")
def test_large_table_plan_matches_sql_on_edge_case_tables(case, results, awkward_dir):
    assert_matches_sql(results[case].result(), awkward_dir, load_spec_sql(case.query))


@parametrize_queries(QUERIES_WITH_SQL, "empty_dir")
def test_matches_sql_on_empty_tables(case, results, empty_dir):
    assert_matches_sql(results[case].result(), empty_dir, load_spec_sql(case.query))


@parametrize_queries(QUERIES_WITHOUT_SQL, "empty_dir")
def test_estimates_and_models_on_empty_tables(case, results):
    expected_row_counts = {"table_profile": 23, "forecast_scorecard": 12}
    assert results[case].result().num_rows == expected_row_counts.get(case.query, 0)
