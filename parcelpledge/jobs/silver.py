"""Silver cleaning job for analysts: retain as many rows as possible and export anomalies as CSV."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.jobs.extract import read_sources
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators import cleaning, liability, scan_review
from parcelpledge.operators.cleaning import DeduplicatedScans
from parcelpledge.schemas import FINAL_SHIPMENTS, SOURCE_TABLES
from parcelpledge.session import run_concurrently
from parcelpledge.sources.csv_files import read_csv, write_csv
from parcelpledge.sources.scratch import materialize, working_tables

log = logging.getLogger(__name__)


def save_double_delivered(kept: DeduplicatedScans, root: str) -> DataFrame:
    """Return the shipments delivered more than once, and save all their deduplicated scans."""
    flagged = materialize(scan_review.double_delivered(kept), "double_delivered")
    write_csv(kept.of_shipments(flagged), Zones(root).silver("double_delivered_scans"))
    return flagged


def _warn_of_conflicts(kept: DeduplicatedScans) -> None:
    if (
        conflict_count := scan_review.scan_versions(kept)
        .where("is_conflicting")
        .count()
    ):
        log.warning(
            "%d scans conflict with another copy; the earliest copies are kept.",
            conflict_count,
        )


def run_silver(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Overwrite the silver CSV outputs and return the stored ``final_shipments``.

    Reads the root's typed zone, or the tables in folder ``source``.
    """
    with working_tables(spark):
        _save_outputs(spark, root, *read_sources(spark, root, source, *SOURCE_TABLES))
    return read_csv(spark, Zones(root).silver("final_shipments"), FINAL_SHIPMENTS)


def _save_outputs(
    spark: SparkSession,
    root: str,
    shipments: DataFrame,
    billing: DataFrame,
    scans: DataFrame,
) -> None:
    deduplicated = scan_review.get_review_candidates(scans, shipments)
    _warn_of_conflicts(deduplicated)
    builders = {
        "final_shipments": lambda: liability.build_silver_shipments(
            deduplicated, billing
        ),
        "quarantined_bills": lambda: (
            cleaning.quarantine_billing(billing, shipments)
            .drop("quarantine_reason")
            .distinct()
        ),
        "orphaned_scans": deduplicated.orphans,
        "duplicate_scans": lambda: scan_review.duplicate_scans(deduplicated),
        "invalid_attempts": lambda: scan_review.invalid_attempts(deduplicated),
        "zero_scan_shipments": lambda: deduplicated.unseen,
        "timestamp_anomalies": lambda: scan_review.timestamp_anomalies(deduplicated),
    }

    def write_output(name: str) -> None:
        write_csv(builders[name](), Zones(root).silver(name))

    writes = [partial(write_output, name) for name in builders]
    run_concurrently(
        spark, [partial(save_double_delivered, deduplicated, root), *writes]
    )
