"""Answers for Operations: first-attempt success, transit times, hub load and breach risk."""

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.models import breach_risk, fda_effects
from parcelpledge.operators import ops_reports, routes, sketches
from parcelpledge.plans import shipment_facts
from parcelpledge.plans.inputs import (
    get_as_of_timestamp,
    load_checked_scans,
    load_outcomes,
)
from parcelpledge.sources.scratch import new_folder
from parcelpledge.sources.tables import read_table


def ops_fda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-attempt and breach rates by quarter, region, tier and customer type."""
    return ops_reports.fda_report(load_outcomes(spark, data_dir))


def ops_fda_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``ops_fda_report`` with every subtotal, for drilling down from the grand total."""
    return ops_reports.fda_subtotals(load_outcomes(spark, data_dir))


def overall_fda_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of shipments delivered on the first attempt."""
    return ops_reports.overall_fda_rate(load_outcomes(spark, data_dir))


def fda_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-attempt success by attempt weekday and customer type."""
    return ops_reports.fda_by_weekday(load_outcomes(spark, data_dir))


def weakest_residential_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays from worst to best first-attempt success for residential deliveries."""
    return ops_reports.rank_weekdays_by_fda(
        load_outcomes(spark, data_dir), "RESIDENTIAL"
    )


def hub_first_attempt_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hubs ranked within each quarter by first-attempt success, with their failure reasons."""
    return ops_reports.hub_ranking(shipment_facts.first_attempts(spark, data_dir))


def hub_lane_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail transit hours per lane for late, on-time and undelivered parcels."""
    return routes.lane_transit_times(
        routes.build_route_legs(load_checked_scans(spark, data_dir))
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered and overdue parcels per day and region."""
    return ops_reports.daily_backlog(load_outcomes(spark, data_dir))


def approx_hub_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shipments per hub by month, by year and overall."""
    return sketches.estimate_hub_shipments(read_table(spark, data_dir, "scan_events"))


def approx_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from booking to delivery, per region and tier."""
    return sketches.transit_percentiles(load_outcomes(spark, data_dir))


def fda_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and fitted first-attempt rates; fitted rates are stable in small segments."""
    return fda_effects.fit_segment_rates(load_outcomes(spark, data_dir))


def breach_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest year's bookings for late-delivery probability, using a saved model."""
    return breach_risk.score_latest_year(
        load_outcomes(spark, data_dir),
        get_as_of_timestamp(spark, data_dir),
        new_folder(spark, "breach_risk_model"),
    )
