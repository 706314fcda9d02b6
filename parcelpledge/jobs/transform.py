"""Transform: apply the data quality checks to the typed tables and derive the delivery facts."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.functions.scans import is_attempt
from parcelpledge.jobs.extract import read_sources
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators import audits, cleaning, delivery, liability
from parcelpledge.schemas import SOURCE_TABLES
from parcelpledge.session import run_concurrently
from parcelpledge.sources.scratch import working_tables
from parcelpledge.sources.tables import (
    read_table,
    replace_parquet,
    table_path,
    write_table,
)

QUARANTINES = ("quarantine_shipments", "quarantine_billing", "quarantine_scan_events")
LOAD_INPUTS = (
    "clean_shipments",
    "clean_billing",
    "first_attempts",
    "actual_deliveries",
)
OUTPUTS = (*QUARANTINES, *LOAD_INPUTS)
LATEST_BOOKING = "latest_booking"


def run_transform(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    outputs: Sequence[str] = OUTPUTS,
) -> None:
    """Overwrite ``outputs``, reading the root's typed zone or the tables in folder ``source``."""
    transform_tables(root, *read_sources(spark, root, source, *SOURCE_TABLES), outputs)


def transform_tables(
    root: str,
    shipments: DataFrame,
    billing: DataFrame,
    scans: DataFrame,
    outputs: Sequence[str] = OUTPUTS,
) -> None:
    """Overwrite ``outputs`` and record the latest booking timestamp, the reports' as-of time.

    The scans are read for their id hashes, for their keys, and for the attempts and invalid rows.
    The checks shuffle only keys, and are shared by each table's quarantine and clean outputs.
    """
    spark = scans.sparkSession

    def write_outputs(**builders: Callable[[], DataFrame]) -> None:
        def write_output(name: str) -> None:
            write_table(builders[name](), Zones(root).transformed, name)

        run_concurrently(
            spark, (partial(write_output, name) for name in builders if name in outputs)
        )

    def write_booking_outputs() -> None:
        duplicate_ids = cleaning.find_duplicate_shipment_ids(shipments)
        write_outputs(
            quarantine_shipments=partial(
                cleaning.quarantine_shipments, shipments, duplicate_ids
            ),
            clean_shipments=partial(cleaning.clean_shipments, shipments, duplicate_ids),
        )

    def write_billing_outputs() -> None:
        checked = cleaning.check_billing(billing, shipments)
        write_outputs(
            quarantine_billing=partial(
                cleaning.quarantine_billing, billing, shipments, checked
            ),
            clean_billing=partial(cleaning.clean_billing, billing, shipments, checked),
        )

    def write_scan_outputs() -> None:
        checked = cleaning.check_scans(scans, shipments, hash_first=True)
        if "quarantine_scan_events" in outputs:
            checked.narrow(is_attempt())
        write_outputs(
            quarantine_scan_events=checked.quarantine,
            first_attempts=partial(delivery.first_attempts, checked),
            actual_deliveries=partial(delivery.actual_deliveries, checked),
        )

    def write_latest_booking() -> None:
        path = table_path(Zones(root).transformed, LATEST_BOOKING)
        replace_parquet(liability.latest_booking_row(shipments), path)

    steps = [
        write_booking_outputs,
        write_billing_outputs,
        write_scan_outputs,
        write_latest_booking,
    ]
    with working_tables(spark):
        run_concurrently(spark, steps)


def transform_report(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count and distinct shipment count of each stored output."""
    folder = Zones(root).transformed
    return audits.shipment_counts(
        {name: read_table(spark, folder, name) for name in OUTPUTS}
    )
