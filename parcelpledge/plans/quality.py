"""Data quality: quarantine tables, cleaned tables, anomaly reports and audits."""

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.jobs.silver import save_double_delivered
from parcelpledge.operators import audits, cleaning, scan_review, sketches
from parcelpledge.plans.inputs import (
    load_deduplicated_scans,
    load_scans_and_shipments,
    load_source_tables,
)
from parcelpledge.schemas import SOURCE_TABLES
from parcelpledge.sources.scratch import new_folder
from parcelpledge.sources.tables import read_table, read_tables


def quarantine_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with a duplicate ID or a promised date before booking, with the reason."""
    return cleaning.quarantine_shipments(read_table(spark, data_dir, "shipments"))


def quarantine_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing records with an unknown or duplicate shipment ID, with the reason."""
    return cleaning.quarantine_billing(
        *read_tables(spark, data_dir, "billing", "shipments")
    )


def quarantine_scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scans with an unknown shipment ID or a duplicate event ID, with the reason."""
    return cleaning.quarantine_scans(*load_scans_and_shipments(spark, data_dir))


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments that are not quarantined."""
    return cleaning.clean_shipments(read_table(spark, data_dir, "shipments"))


def clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing records that are not quarantined."""
    return cleaning.clean_billing(*read_tables(spark, data_dir, "billing", "shipments"))


def clean_scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scans that are not quarantined."""
    return cleaning.clean_scans(*load_scans_and_shipments(spark, data_dir))


def scans_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scans of booked shipments, deduplicated by event ID."""
    return cleaning.scans_keep_first(*load_scans_and_shipments(spark, data_dir))


def duplicate_scan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated scan's versions, distinguishing exact duplicates from conflicts."""
    return scan_review.scan_versions(load_deduplicated_scans(spark, data_dir))


def zero_scan_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked shipments that were never scanned."""
    scans, shipments = load_scans_and_shipments(spark, data_dir)
    return scan_review.zero_scan_shipments(shipments, scans)


def invalid_attempt_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery attempts whose result is missing or unknown."""
    return scan_review.invalid_attempts(load_deduplicated_scans(spark, data_dir))


def attempt_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery attempts by result."""
    return scan_review.attempt_result_counts(load_deduplicated_scans(spark, data_dir))


def timestamp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scans whose timestamp is in the future, before the booking, or unparseable."""
    return scan_review.timestamp_anomalies(load_deduplicated_scans(spark, data_dir))


def double_delivered_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments delivered more than once, and save all their scans as CSV for review."""
    return save_double_delivered(
        load_deduplicated_scans(spark, data_dir), new_folder(spark, "review")
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the warehouse tables' key and NOT NULL constraints."""
    return audits.constraint_audit(
        *read_tables(spark, data_dir, "shipments", "billing")
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log with the number of findings per data quality check."""
    return audits.quality_summary(*load_source_tables(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source tables: shape, plus null and approximate distinct counts per column."""
    return audits.profile_tables(
        dict(zip(SOURCE_TABLES, load_source_tables(spark, data_dir)))
    )


def approx_overscanned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that account for at least 0.5% of all scans, too many for a real parcel."""
    return sketches.find_overscanned_labels(*load_scans_and_shipments(spark, data_dir))
