"""Data quality checks that flag scans for review without removing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.scans import fda_score, is_attempt, scan_time, succeeded
from parcelpledge.operators import keys
from parcelpledge.operators.cleaning import DeduplicatedScans
from parcelpledge.operators.liability import latest_booking_timestamp
from parcelpledge.operators.skew import grid_join, lookup_join, salted_join
from parcelpledge.schemas import SCAN_EVENTS
from parcelpledge.sources.scratch import materialize

FUTURE = "future"
UNREADABLE = "unreadable"
PRE_BOOKING = "pre_booking"


def get_review_candidates(scans: DataFrame, shipments: DataFrame) -> DeduplicatedScans:
    """Return ``DeduplicatedScans`` filtered to the scans that the checks in this module can flag.

    These are scans that fail the key checks, delivery attempts, and scans with anomalous times.
    """
    deduped = DeduplicatedScans(scans, shipments)
    is_candidate = is_attempt() | _has_invalid_timestamp(deduped) | _is_before_booking()
    deduped.narrow(is_candidate, lambda df: _with_last_booking(deduped, df))
    return deduped


def duplicate_scans(deduped: DeduplicatedScans) -> DataFrame:
    """Return the scans whose event id is still duplicated after orphans are dropped."""
    return keys.find_duplicates(deduped.copies, "event_id")


def scan_versions(deduped: DeduplicatedScans) -> DataFrame:
    """Return the distinct versions of ``duplicate_scans``, flagging single copies as conflicts."""
    versions = deduped.copies.groupBy(*SCAN_EVENTS.names).agg(
        F.count("*").alias("copies")
    )
    id_counts = deduped.copies.groupBy("event_id").agg(F.count("*").alias("id_rows"))
    duplicates = lookup_join(
        versions,
        id_counts.where(F.col("id_rows") > 1),
        "event_id",
        "inner",
        deduped.copies,
    )
    return duplicates.withColumn("is_conflicting", F.col("copies") == 1)


def zero_scan_shipments(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the booked shipment ids that have no scans of any type."""
    scanned_ids = keys.distinct_keys(scans, "shipment_id")
    return keys.distinct_keys(shipments, "shipment_id").join(
        scanned_ids, "shipment_id", "left_anti"
    )


def invalid_attempts(deduped: DeduplicatedScans) -> DataFrame:
    """Return delivery attempts whose result is missing or not a known code."""
    return deduped.where(is_attempt() & fda_score(F.col("attempt_result")).isNull())


def attempt_result_counts(deduped: DeduplicatedScans) -> DataFrame:
    """Count delivery attempts by result, including null."""
    return (
        deduped.where(is_attempt())
        .groupBy("attempt_result")
        .agg(F.count("*").alias("attempts"))
    )


def double_delivered(deduped: DeduplicatedScans) -> DataFrame:
    """Return shipments with multiple successful attempts, with the first and last success times."""
    return (
        deduped.where(is_attempt() & succeeded())
        .select("shipment_id", scan_time().alias("time"))
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("successful_scan_count"),
            F.min("time").alias("first_success_time"),
            F.max("time").alias("last_success_time"),
        )
        .where(F.col("successful_scan_count") > 1)
    )


def timestamp_anomalies(deduped: DeduplicatedScans) -> DataFrame:
    """Return distinct scans whose timestamp is in the future, unparseable or before their booking.

    "Future" means after the latest booking. The first two conditions are checked on the
    deduplicated scans, the third on every copy.
    """
    invalid_scans = deduped.where(_has_invalid_timestamp(deduped)).select(
        *SCAN_EVENTS.names,
        F.lit(None).cast("timestamp").alias("booking_timestamp"),
        F.when(scan_time().isNull(), UNREADABLE)
        .otherwise(FUTURE)
        .alias("anomaly_reason"),
    )
    return invalid_scans.distinct().unionByName(_scans_before_booking(deduped))


def _has_invalid_timestamp(deduped: DeduplicatedScans) -> Column:
    is_valid = (scan_time() <= latest_booking_timestamp(deduped.shipments)).eqNullSafe(
        True
    )
    return F.isnotnull("event_timestamp") & ~is_valid


def _is_before_booking() -> Column:
    return scan_time() < F.col("booking_timestamp")


def _last_booking(bookings: DataFrame, *group_cols: str) -> DataFrame:
    return bookings.groupBy(*group_cols).agg(
        F.max("booking_timestamp").alias("booking_timestamp")
    )


def _with_last_booking(deduped: DeduplicatedScans, scans: DataFrame) -> DataFrame:
    last_bookings = _last_booking(deduped.shipments, "shipment_id")
    return salted_join(scans, last_bookings, "shipment_id", "left", deduped.busy_labels)


def _scans_before_booking(deduped: DeduplicatedScans) -> DataFrame:
    """Pair each distinct scan with every later booking timestamp for its shipment id.

    A shipment id can be booked any number of times, so scans aren't joined to all its bookings.
    They are first compared with its last booking, which filters out nearly all of them, and then
    with the last booking of each day. Individual bookings are joined only for days that are
    guaranteed to produce a match.
    """
    join_key = "shipment_id"

    def join_later_bookings(
        scans: DataFrame, bookings: DataFrame, *join_keys: str
    ) -> DataFrame:
        return grid_join(scans.drop("booking_timestamp"), bookings, join_keys).where(
            _is_before_booking()
        )

    early_scans = (
        _with_last_booking(deduped, deduped.rows).where(_is_before_booking()).distinct()
    )
    early_scans = materialize(early_scans, "early_scans")
    bookings = keys.semi_join(
        deduped.shipments.select(join_key, "booking_timestamp"), early_scans, join_key
    )
    bookings = bookings.distinct().withColumn("day", F.to_date("booking_timestamp"))
    bookings = materialize(bookings, "later_bookings")
    by_day = materialize(
        join_later_bookings(
            early_scans, _last_booking(bookings, join_key, "day"), join_key
        ),
        "by_day",
    )
    return join_later_bookings(by_day, bookings, join_key, "day").select(
        *SCAN_EVENTS.names,
        "booking_timestamp",
        F.lit(PRE_BOOKING).alias("anomaly_reason"),
    )
