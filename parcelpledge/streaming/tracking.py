"""Running metrics from the live feed, each stored with one current row per key.

All three jobs are plain streaming aggregations. They partially aggregate each batch before the
shuffle, keep a small fixed-size state per key, and give the same result for any arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelpledge.functions.scans import is_attempt, scan_time, succeeded
from parcelpledge.operators import delivery
from parcelpledge.schemas import DATE, INT, LONG, TEXT, TIMESTAMP, struct
from parcelpledge.sources.keyed_table import KeyedTable
from parcelpledge.streaming.runtime import start_upsert_query


def first_attempt_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_first_attempts``."""
    schema = struct(
        shipment_id=TEXT,
        first_event_id=TEXT,
        first_attempt_time=TIMESTAMP,
        fda=INT,
        first_success_time=TIMESTAMP,
    )
    return KeyedTable(spark, folder, schema, ["shipment_id"])


def start_first_attempts(
    scans: DataFrame, folder: str, live: bool = False
) -> StreamingQuery:
    """Track each shipment's first attempt and success by event time, including late arrivals."""
    first_attempts = delivery.summarise_attempts(delivery.get_attempts(scans)).select(
        "shipment_id",
        F.col("first_attempt.event_id").alias("first_event_id"),
        F.col("first_attempt.attempt_time").alias("first_attempt_time"),
        delivery.first_attempt_metrics()["fda"].alias("fda"),
        F.col("delivered_at").alias("first_success_time"),
    )
    return start_upsert_query(
        first_attempts, first_attempt_table(scans.sparkSession, folder), live
    )


def match_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_matching``."""
    schema = struct(
        shipment_id=TEXT,
        status=TEXT,
        booking_timestamp=TIMESTAMP,
        scan_count=LONG,
        last_scan_time=TIMESTAMP,
    )
    return KeyedTable(spark, folder, schema, ["shipment_id"])


def start_matching(
    bookings: DataFrame, scans: DataFrame, folder: str, live: bool = False
) -> StreamingQuery:
    """Track whether each shipment ID has a booking, scans or both, regardless of arrival order.

    The streams are unioned and aggregated, as a stream-stream join would keep every scan in state.
    """
    booking_events = bookings.select(
        "shipment_id", "booking_timestamp", F.lit(False).alias("is_scan")
    )
    scan_events = scans.select(
        "shipment_id", scan_time().alias("time"), F.lit(True).alias("is_scan")
    )
    status = (
        F.when(F.bool_and("is_scan"), "awaiting_booking")
        .when(F.bool_or("is_scan"), "matched")
        .otherwise("awaiting_scans")
    )
    match_statuses = (
        booking_events.unionByName(scan_events, allowMissingColumns=True)
        .where(F.isnotnull("shipment_id"))
        .groupBy("shipment_id")
        .agg(
            status.alias("status"),
            F.min("booking_timestamp").alias("booking_timestamp"),
            F.count_if("is_scan").alias("scan_count"),
            F.max("time").alias("last_scan_time"),
        )
    )
    return start_upsert_query(
        match_statuses, match_table(scans.sparkSession, folder), live
    )


def hub_activity_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_hub_activity``."""
    schema = struct(
        carrier_hub=TEXT, scan_date=DATE, scans=LONG, attempts=LONG, successes=LONG
    )
    return KeyedTable(spark, folder, schema, ["carrier_hub", "scan_date"])


def start_hub_activity(
    scans: DataFrame, folder: str, live: bool = False
) -> StreamingQuery:
    """Count scans, attempts and successes per hub and scan date, including all late arrivals."""
    hub_activity = (
        scans.groupBy("carrier_hub", F.to_date(scan_time()).alias("scan_date"))
        .agg(
            F.count("*").alias("scans"),
            F.count_if(is_attempt()).alias("attempts"),
            F.count_if(is_attempt() & succeeded()).alias("successes"),
        )
        .dropna(subset=["carrier_hub", "scan_date"])
    )
    return start_upsert_query(
        hub_activity, hub_activity_table(scans.sparkSession, folder), live
    )
