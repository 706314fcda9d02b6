"""Loaders for the source and derived tables shared by many queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.operators import cleaning, extraction, liability
from parcelpledge.schemas import SOURCE_TABLES
from parcelpledge.sources.tables import read_table, read_tables

_LINE_TABLES = {
    "shipments": "shipment_csv",
    "billing": "billing_csv",
    "scan_events": "scan_feed",
}


def load_parsed_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the raw lines for ``table`` and parse them as described in ``operators.extraction``."""
    lines = read_table(spark, data_dir, _LINE_TABLES[table])
    if table == "scan_events":
        numbered_lines = lines.select("line_text", F.col("line_id").alias("line_no"))
        return extraction.parse_scan_lines(numbered_lines)
    return extraction.parse_csv_lines(lines, table)


def load_source_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read shipments, billing and scan events."""
    return read_tables(spark, data_dir, *SOURCE_TABLES)


def load_scans_and_shipments(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read scan events and the shipments that they are validated against."""
    return read_tables(spark, data_dir, "scan_events", "shipments")


def load_checked_scans(spark: SparkSession, data_dir: str) -> cleaning.KeyCheckResult:
    """Read the scans and check them for duplicate event ids and orphan shipment ids."""
    return cleaning.check_scans(*load_scans_and_shipments(spark, data_dir))


def load_deduplicated_scans(
    spark: SparkSession, data_dir: str
) -> cleaning.DeduplicatedScans:
    """Return the scans of booked shipments, deduplicated by event id."""
    return cleaning.DeduplicatedScans(*load_scans_and_shipments(spark, data_dir))


def load_shipment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipment fact table from the source tables."""
    return liability.final_shipments(*load_source_tables(spark, data_dir))


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipment fact table without its monetary columns; billing isn't read."""
    return liability.build_shipment_outcomes(
        *read_tables(spark, data_dir, "shipments", "scan_events")
    )


def get_as_of_timestamp(spark: SparkSession, data_dir: str) -> Column:
    """Return the latest booking timestamp, which reports use as their as-of time."""
    return liability.latest_booking_timestamp(read_table(spark, data_dir, "shipments"))
