"""Run each streaming job until it has processed all available input, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.sources.scratch import new_folder
from parcelpledge.streaming.catalog import STREAMS


def _run_stream_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run a streaming job to completion in a new directory and return its output."""
    job = STREAMS[name]
    output_dir = new_folder(spark, name)
    job.follow(spark, data_dir, output_dir).awaitTermination()
    return job.read(spark, output_dir)


def stream_land_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed lines, partitioned by arrival hour."""
    return _run_stream_job(spark, data_dir, "land")


def stream_extract_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed into typed scans, partitioned by arrival hour."""
    return _run_stream_job(spark, data_dir, "extract")


def stream_dedup_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the scan stream."""
    return _run_stream_job(spark, data_dir, "deduplicate")


def stream_orphan_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each scan by whether it matches a booked shipment."""
    return _run_stream_job(spark, data_dir, "route")


def stream_first_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each label's first attempt and first successful delivery."""
    return _run_stream_job(spark, data_dir, "first-attempts")


def stream_match_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the booking and scan streams by label, reporting which side, if any, is missing."""
    return _run_stream_job(spark, data_dir, "match")


def stream_hub_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scans, attempts and successes per hub and day."""
    return _run_stream_job(spark, data_dir, "hub-activity")


def stream_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for guaranteed shipments delivered late, with the credit owed."""
    return _run_stream_job(spark, data_dir, "alerts")


def stream_final_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipment fact table incrementally with upserts from the scan stream."""
    return _run_stream_job(spark, data_dir, "refresh")
