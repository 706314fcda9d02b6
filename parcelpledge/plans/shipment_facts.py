"""Delivery attempts, deliveries and the shipment fact table under each cleaning policy."""

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.jobs.silver import run_silver
from parcelpledge.operators import delivery, policies
from parcelpledge.plans.inputs import (
    load_checked_scans,
    load_shipment_fact,
    load_source_tables,
)
from parcelpledge.sources.final_table import read_final, write_final
from parcelpledge.sources.scratch import new_folder


def first_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's first delivery attempt and its result: success, failure or invalid."""
    return delivery.first_attempts(load_checked_scans(spark, data_dir))


def actual_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of every successful delivery attempt in the clean scans."""
    return delivery.actual_deliveries(load_checked_scans(spark, data_dir))


def attempt_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's delivery attempts, numbered chronologically."""
    return delivery.attempt_sequence(load_checked_scans(spark, data_dir))


def final_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: outcome, billing, breach and credit per clean shipment."""
    path = new_folder(spark, "final")
    write_final(load_shipment_fact(spark, data_dir), path)
    return read_final(spark, path)


def silver_final_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysts' silver job, which keeps every booking, and return its final table."""
    return run_silver(spark, new_folder(spark, "silver"), source=data_dir)


def success_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare breaches and credit per tier across the three policies for repeated deliveries."""
    return policies.compare_success_policies(*load_source_tables(spark, data_dir))


def duplicate_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments whose outcome depends on the scan deduplication policy."""
    return policies.duplicate_policy_impact(*load_source_tables(spark, data_dir))
