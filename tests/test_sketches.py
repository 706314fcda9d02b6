"""Test approximate aggregations against exact results."""

import math

import pytest

from parcelpledge.plans import operations, quality
from parcelpledge.plans.specs import load_spec_sql
from parcelpledge.schemas import SOURCE_TABLES, TABLES
from tests.compare import assert_matches_sql, to_sorted_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3)


def test_table_profile_has_exact_row_counts_and_approx_distinct_counts(spark, data_dir):
    profile = to_sorted_rows(quality.table_profile(spark, data_dir))
    columns = [
        (table, column) for table in SOURCE_TABLES for column in TABLES[table].names
    ]
    assert [row[:2] for row in profile] == to_sorted_rows(columns)
    for table, column, *stats in profile:
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        [(total, non_null, distinct)] = to_sorted_rows(run_sql(data_dir, sql))
        assert stats == [
            total,
            len(TABLES[table]),
            total - non_null,
            approx_count(distinct),
        ]


def test_estimates_distinct_shipments_per_hub_and_period(spark, data_dir):
    sql = f"""
        SELECT carrier_hub, period, count(*), count(DISTINCT shipment_id)
        FROM ({load_spec_sql("timed_scans")}),
            unnest([strftime(scan_time, '%Y-%m'), strftime(scan_time, '%Y'), 'all']) AS _(period)
        WHERE scan_time IS NOT NULL AND carrier_hub IS NOT NULL AND shipment_id IS NOT NULL
        GROUP BY ALL
    """
    expected = [
        (*exact, approx_count(distinct))
        for *exact, distinct in to_sorted_rows(run_sql(data_dir, sql))
    ]
    assert to_sorted_rows(operations.approx_hub_shipments(spark, data_dir)) == expected


def test_transit_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
        SELECT region, service_tier, list_sort(list(epoch(scan_time - booking_timestamp) / 3600))
        FROM ({load_spec_sql("final_shipments")})
        JOIN ({load_spec_sql("clean_timed_scans")}) USING (shipment_id)
        WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS'
            AND actual_delivery_date IS NOT NULL AND region IS NOT NULL AND service_tier IS NOT NULL
        GROUP BY ALL
    """
    estimates = to_sorted_rows(operations.approx_transit_percentiles(spark, data_dir))
    for row, (*group, hours) in zip(
        estimates, to_sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        assert row[:3] == (*group, len(hours))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(hours)), 1)
            allowed_hours = hours[
                min_rank - 1 : math.ceil((quantile + 0.005) * len(hours)) + 1
            ]
            assert allowed_hours[0] - 1e-6 <= estimate <= allowed_hours[-1] + 1e-6


def test_overscanned_labels_match_exact_counts(spark, data_dir):
    sql = """
        SELECT shipment_id, count(*) AS approx_scans, sum(count(*)) OVER ()::BIGINT AS total_scans,
            shipment_id IN (SELECT shipment_id FROM shipments) AS is_booked
        FROM scan_events WHERE shipment_id IS NOT NULL GROUP BY shipment_id
        QUALIFY approx_scans >= 0.005 * total_scans
    """
    actual = quality.approx_overscanned_labels(spark, data_dir).toArrow()
    assert actual.num_rows > 0
    assert_matches_sql(actual, data_dir, sql)
