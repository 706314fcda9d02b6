"""Backfill scans that predate the live feed, so that historical shipments get an outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.functions.money import total
from parcelpledge.functions.periods import QUARTER
from parcelpledge.jobs.extract import (
    read_raw_scan_lines,
    read_sources,
    read_typed,
    store_parsed,
)
from parcelpledge.jobs.load import build_fact_from_stored, run_load
from parcelpledge.jobs.transform import transform_tables
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators import extraction, liability
from parcelpledge.operators.liability import SuccessPolicy
from parcelpledge.schemas import BOOKING_TABLES, SCAN_EVENTS
from parcelpledge.sources.json_files import GZIP_OPTIONS, write_json_lines
from parcelpledge.sources.scratch import working_tables
from parcelpledge.sources.tables import replace_parquet

REPORT_NAME = "scan_backfill_gain"


def _summarize_by_quarter(final_shipments: DataFrame, suffix: str) -> DataFrame:
    return final_shipments.groupBy(
        QUARTER.start("booking_timestamp").alias("quarter")
    ).agg(
        F.count("*").alias("total_shipments"),
        F.count_if(F.isnull("is_breached")).alias(f"unresolved_{suffix}"),
        total("credit_liability").alias(f"liability_{suffix}"),
    )


def backfill_scan_history(
    spark: SparkSession,
    root: str,
    history: DataFrame,
    source: str | None = None,
    policy: SuccessPolicy = SuccessPolicy.QUARANTINE,
) -> DataFrame:
    """Write ``history`` to the raw zone, rebuild downstream, and return the impact per quarter.

    Bookings and bills come from the root's typed zone, or from folder ``source``. The history is
    gzipped and overwrites a dedicated folder, so the backfill is idempotent. The rebuild runs the
    transform and load jobs, leaving all zones consistent. The report is published in the gold
    zone. It always uses the default policy and counts each shipment once, regardless of
    ``policy``.
    """
    zones = Zones(root)
    write_json_lines(
        history.select(*SCAN_EVENTS.names), zones.scan_history, **GZIP_OPTIONS
    )
    shipments, billing = read_sources(spark, root, source, *BOOKING_TABLES)

    store_parsed(
        extraction.parse_scan_lines(read_raw_scan_lines(spark, root)),
        "scan_events",
        root,
    )
    scans = read_typed(spark, root, "scan_events", "file_name")
    is_history = F.col("file_name").contains(
        f"{zones.scan_history.removeprefix(root)}/"
    )
    transform_tables(root, shipments, billing, scans.drop("file_name"))
    after = run_load(spark, root, policy)
    if policy != SuccessPolicy.QUARANTINE:
        after = build_fact_from_stored(spark, root, SuccessPolicy.QUARANTINE)

    with working_tables(spark):
        report = _compute_backfill_gain(
            liability.final_shipments(shipments, billing, scans.where(~is_history)),
            after,
        )
        replace_parquet(report, zones.gold(REPORT_NAME))
    return spark.read.schema(report.schema).parquet(zones.gold(REPORT_NAME))


def _compute_backfill_gain(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        _summarize_by_quarter(before, "before")
        .join(_summarize_by_quarter(after, "after"), ["quarter", "total_shipments"])
        .select(
            QUARTER.label("quarter").alias("quarter"),
            "total_shipments",
            "unresolved_before",
            "unresolved_after",
            "liability_before",
            "liability_after",
        )
    )
