"""Load: write the shipment fact table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from parcelpledge.jobs.transform import LATEST_BOOKING, LOAD_INPUTS
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators import liability
from parcelpledge.operators.liability import SuccessPolicy
from parcelpledge.session import run_concurrently, use_utc
from parcelpledge.sources.filesystem import require_committed
from parcelpledge.sources.final_table import read_final, write_final
from parcelpledge.sources.tables import (
    read_committed_table,
    replace_parquet,
    table_path,
)


def _read_latest_booking(spark: SparkSession, path: str) -> DataFrame:
    reader = use_utc(spark).read.schema("booking_timestamp timestamp")
    return reader.parquet(require_committed(spark, path))


def replace_final(final_df: DataFrame, bookings: DataFrame, root: str) -> DataFrame:
    """Overwrite the root's final table and read it back.

    Also writes the latest timestamp in the uncleaned ``bookings``, as that booking may be quarantined.
    """
    spark, zones = final_df.sparkSession, Zones(root)
    write_as_of = partial(
        replace_parquet, liability.latest_booking_row(bookings), zones.final_as_of
    )
    run_concurrently(spark, [partial(write_final, final_df, zones.final), write_as_of])
    return read_final(spark, zones.final)


def final_as_of(spark: SparkSession, root: str) -> Column:
    """Return the as-of timestamp for reports on the root's final table."""
    return liability.latest_booking_timestamp(
        _read_latest_booking(spark, Zones(root).final_as_of)
    )


def build_fact_from_stored(
    spark: SparkSession, root: str, policy: SuccessPolicy
) -> DataFrame:
    """Build the shipment fact table from the four stored transform outputs."""
    inputs = (
        read_committed_table(spark, Zones(root).transformed, name)
        for name in LOAD_INPUTS
    )
    return liability.assemble_final(*inputs, policy)


def run_load(
    spark: SparkSession, root: str, policy: SuccessPolicy = SuccessPolicy.QUARANTINE
) -> DataFrame:
    """Join the four stored transform outputs, overwrite the final table and read it back."""
    latest_booking = _read_latest_booking(
        spark, table_path(Zones(root).transformed, LATEST_BOOKING)
    )
    return replace_final(
        build_fact_from_stored(spark, root, policy), latest_booking, root
    )
