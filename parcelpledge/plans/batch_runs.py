"""Queries that run each batch job under a new storage root, with ``data_dir`` as input."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.jobs import gold, load, transform, warehouse
from parcelpledge.jobs.exports import write_previews
from parcelpledge.jobs.merge import MergedFinal
from parcelpledge.jobs.operational import OperationalStore
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators import extraction
from parcelpledge.operators.deltas import Inputs
from parcelpledge.operators.liability import SuccessPolicy
from parcelpledge.plans.inputs import (
    load_shipment_fact,
    load_parsed_lines,
    load_source_tables,
)
from parcelpledge.schemas import BOOKING_TABLES, SOURCE_TABLES, TABLES
from parcelpledge.sources.csv_files import read_csv_fields
from parcelpledge.sources.scratch import new_folder
from parcelpledge.sources.tables import read_table, read_tables


def _union_booking_tables(reader: Callable[[str], DataFrame]) -> DataFrame:
    """Union shipments and billing, tagging each row with its ``table_name``."""
    shipments, billing = (
        reader(table).select(F.lit(table).alias("table_name"), *TABLES[table].names)
        for table in BOOKING_TABLES
    )
    return shipments.unionByName(billing, allowMissingColumns=True)


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine, cleaned and delivery fact tables, and return their row counts."""
    root = new_folder(spark, "transform")
    transform.run_transform(spark, root, source=data_dir)
    return transform.transform_report(spark, root)


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the final table from stored transform outputs, with a row for every delivery."""
    root = new_folder(spark, "load")
    transform.run_transform(spark, root, source=data_dir, outputs=transform.LOAD_INPUTS)
    return load.run_load(spark, root, SuccessPolicy.FANOUT)


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final table, publish all reports and forecasts from it, and count their rows."""
    root = new_folder(spark, "gold")
    load.replace_final(
        load_shipment_fact(spark, data_dir),
        read_table(spark, data_dir, "shipments"),
        root,
    )
    return gold.run_gold(spark, root)


def warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse through staged CSV files, and return both its tables."""
    root = new_folder(spark, "sync")
    warehouse.run_sync(spark, root, partial(read_table, spark, data_dir))
    return _union_booking_tables(
        partial(read_table, spark, warehouse.current_folder(spark, root))
    )


def warehouse_unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shipments and billing to the raw zone, and return the CSV fields as strings."""
    root = new_folder(spark, "unload")
    warehouse.run_unload(spark, root, source=data_dir)
    return _union_booking_tables(
        lambda table: read_csv_fields(spark, Zones(root).raw(table), TABLES[table])
    )


def booking_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the booking requests into a copy of the tables, and return each request's outcome."""
    store = OperationalStore(spark, new_folder(spark, "intake"))
    store.create_from(data_dir)
    inputs = read_tables(spark, data_dir, "booking_requests", "rate_card", "fuel_index")
    return store.take_bookings("pending_requests", *inputs)


def final_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw lines into the final table as an incremental batch, and return the changes."""
    batch = Inputs._make(
        extraction.get_valid_records(load_parsed_lines(spark, data_dir, table), table)
        for table in SOURCE_TABLES
    )
    return MergedFinal(spark, new_folder(spark, "merge"), source=data_dir).merge(
        1, batch
    )


def preview_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 2,000-row previews of the source and fact tables, and list the rows in them."""
    tables = dict(zip(SOURCE_TABLES, load_source_tables(spark, data_dir)))
    tables["final_shipments"] = load_shipment_fact(spark, data_dir)
    return write_previews(spark, new_folder(spark, "previews"), tables)
