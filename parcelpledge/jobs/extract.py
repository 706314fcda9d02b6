"""Extract: parse raw CSV and JSON files into three typed Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpledge.jobs.zones import Zones
from parcelpledge.operators import audits, extraction
from parcelpledge.schemas import (
    BOOKING_TABLES,
    LONG,
    SOURCE_TABLES,
    TABLES,
    TEXT,
    struct,
)
from parcelpledge.session import run_concurrently, use_utc
from parcelpledge.sources import csv_files, filesystem, json_files
from parcelpledge.sources.tables import read_tables, replace_parquet
from parcelpledge.streaming.ingest import read_landed

_LINEAGE_SCHEMA = struct(
    file_name=TEXT, line_no=LONG, split_start=LONG, read_order=LONG
)


def parse_csv_folder(
    spark: SparkSession, path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Parse a directory of booking or billing exports, as described in ``operators.extraction``."""
    raw_df = csv_files.read_csv_fields(spark, path, TABLES[table], multi_line)
    indexed_df = raw_df.withColumn("read_order", F.monotonically_increasing_id())
    return extraction.parse_fields(indexed_df, table)


def read_raw_scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all scan lines in the raw zone, from both batch files and the landing stream's output."""
    zones = Zones(root)
    raw_path = zones.raw("scan_events")
    if not filesystem.exists(spark, zones.landing):
        return json_files.read_lines(spark, raw_path)
    lineage_cols = [
        F.input_file_name().alias("file_name"),
        F.col("line_id").alias("line_no"),
    ]
    landed_df = read_landed(spark, zones.landing).select("line_text", *lineage_cols)
    if filesystem.exists(spark, raw_path):
        return landed_df.unionByName(
            json_files.read_lines(spark, raw_path), allowMissingColumns=True
        )
    return landed_df


def store_parsed(parsed_df: DataFrame, table: str, root: str) -> None:
    """Overwrite a typed table and its malformed-record side output in a single pass."""
    replace_parquet(parsed_df, Zones(root).typed(table), extraction.PARTITION_COLUMN)


def _read_parsed(spark: SparkSession, root: str, table: str) -> DataFrame:
    schema = struct(*TABLES[table], *_LINEAGE_SCHEMA, unreadable_text=TEXT, part=TEXT)
    path = filesystem.require_committed(spark, Zones(root).typed(table))
    return use_utc(spark).read.schema(schema).parquet(path)


def read_typed(
    spark: SparkSession, root: str, table: str, *extra_cols: str
) -> DataFrame:
    """Read a typed table. ``extra_cols`` can add ``file_name``, each row's source file."""
    return extraction.get_valid_records(
        _read_parsed(spark, root, table), table, *extra_cols
    )


def read_corrupt_records(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the malformed records quarantined during extraction, with their source locations.

    Numbered and landed lines have a ``line_no``. CSV records have a ``record_no``: their 1-based
    position in the file, excluding headers. Tasks read a file in splits and can't know that
    position, so it is derived here from the record count of each split.
    """
    parsed_df = _read_parsed(spark, root, table)
    split_keys = ["file_name", "split_start"]
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = parsed_df.groupBy(*split_keys).agg(
        (running_count - F.max("read_order")).alias("shift")
    )
    record_no = (F.col("read_order") + F.col("shift")).alias("record_no")
    malformed_df = extraction.get_malformed_records(parsed_df, table).join(
        offsets, split_keys, "left"
    )
    return malformed_df.select("file_name", "line_no", record_no, extraction.UNREADABLE)


def read_sources(
    spark: SparkSession, root: str, source: str | None, *tables: str
) -> list[DataFrame]:
    """Read the named tables from the ``source`` directory, defaulting to the root's typed zone."""
    if source:
        return read_tables(spark, source, *tables)
    return [read_typed(spark, root, table) for table in tables]


def run_extract(spark: SparkSession, root: str, multi_line: bool = False) -> None:
    """Parse the raw zone and overwrite the typed tables and their malformed-record side outputs.

    Set ``multi_line`` if external CSV files can have line breaks in quoted fields.
    """
    zones = Zones(root)
    parsed = {
        table: parse_csv_folder(spark, zones.raw(table), table, multi_line)
        for table in BOOKING_TABLES
    }
    parsed["scan_events"] = extraction.parse_scan_lines(
        read_raw_scan_lines(spark, root)
    )
    run_concurrently(
        spark, (partial(store_parsed, parsed[table], table, root) for table in parsed)
    )


def extract_report(spark: SparkSession, root: str) -> DataFrame:
    """Report row counts and per-column null counts for the stored typed tables."""
    typed_tables = {table: read_typed(spark, root, table) for table in SOURCE_TABLES}
    return audits.profile_tables(typed_tables, distinct=False).drop("column_count")
