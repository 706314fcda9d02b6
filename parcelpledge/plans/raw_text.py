"""Parse tables of raw CSV and JSON lines into typed rows.

Each extraction writes its table along with a side output of malformed records.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.jobs.extract import read_typed, store_parsed
from parcelpledge.jobs.outside_csv import import_lines
from parcelpledge.operators import extraction
from parcelpledge.plans.inputs import load_parsed_lines
from parcelpledge.schemas import SOURCE_TABLES
from parcelpledge.session import run_concurrently
from parcelpledge.sources.scratch import new_folder
from parcelpledge.sources.tables import read_table


def _extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    root = new_folder(spark, "extract")
    store_parsed(load_parsed_lines(spark, data_dir, table), table, root)
    return read_typed(spark, root, table)


def extract_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse shipments from exported CSV lines, decoding the ``t``/``f`` guarantee flag."""
    return _extract(spark, data_dir, "shipments")


def extract_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse billing records from exported CSV lines, with exact decimal amounts."""
    return _extract(spark, data_dir, "billing")


def extract_scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scans from the raw feed, including lines that contain multiple JSON objects."""
    return _extract(spark, data_dir, "scan_events")


def unreadable_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed records of all three extractions, with their source locations."""
    malformed_dfs = (
        extraction.get_malformed_records(
            load_parsed_lines(spark, data_dir, table), table
        ).withColumn("table_name", F.lit(table))
        for table in SOURCE_TABLES
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), malformed_dfs
    )
    return combined_df.select(
        "table_name", "file_name", "line_no", extraction.UNREADABLE
    )


def outside_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import both tables of CSV lines with inferred types, and return a profile of each file."""

    def import_table(table: str) -> DataFrame:
        lines = read_table(spark, data_dir, table)
        headers = lines.where("line_no = 1").select(
            "file_name", F.col("line_text").alias("header")
        )
        profile = import_lines(lines, headers, new_folder(spark, table))
        return profile.select(F.lit(table).alias("table_name"), "*")

    imports = (
        partial(import_table, table) for table in ("shipment_csv", "billing_csv")
    )
    return DataFrame.union(*run_concurrently(spark, imports))
