"""Tests for quarantine rules, data cleaning for analytics, and data quality audits."""

from datetime import date, datetime

from pyspark.sql import functions as F

from parcelpledge.operators import audits, cleaning, scan_review
from parcelpledge.sources.tables import read_tables
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import EARLY_TIMESTAMP, LATE, bill, booking, scan, table


def test_shipment_is_quarantined_once_per_violation(spark):
    rows = [
        booking("same day", promised_delivery_date=date(2024, 3, 4)),
        booking("both", promised_delivery_date=date(2024, 3, 3)),
        booking("both"),
    ]
    shipments_df = table(spark, "shipments", rows)
    assert_same_rows(
        cleaning.quarantine_shipments(shipments_df).select(
            "shipment_id", "quarantine_reason"
        ),
        [
            ("both", "duplicate"),
            ("both", "duplicate"),
            ("both", "incorrect delivery date"),
        ],
    )
    assert_same_rows(
        cleaning.clean_shipments(shipments_df).select("shipment_id"), [("same day",)]
    )


def test_bill_for_quarantined_shipment_is_not_orphaned(spark):
    shipments_df = table(spark, "shipments", [booking("A"), booking("A")])
    billing_df = table(spark, "billing", [bill("A"), bill("a"), bill("a")])
    assert_same_rows(
        cleaning.clean_billing(billing_df, shipments_df).select("shipment_id"), [("A",)]
    )
    assert_same_rows(
        cleaning.quarantine_billing(billing_df, shipments_df).select(
            "shipment_id", "quarantine_reason"
        ),
        [("a", "orphaned"), ("a", "duplicate")] * 2,
    )


def test_every_scan_is_either_clean_or_quarantined(spark, awkward_dir):
    scans_df, shipments_df = read_tables(spark, awkward_dir, "scan_events", "shipments")
    quarantined_rows = set(
        to_sorted_rows(
            cleaning.quarantine_scans(scans_df, shipments_df).drop("quarantine_reason")
        )
    )
    expected = [row for row in to_sorted_rows(scans_df) if row not in quarantined_rows]
    assert_same_rows(cleaning.clean_scans(scans_df, shipments_df), expected)


def test_scan_deduplication_is_consistent_across_implementations_and_idempotent(
    any_spark, awkward_dir
):
    scans_df, shipments_df = read_tables(
        any_spark, awkward_dir, "scan_events", "shipments"
    )
    deduplicated_df = cleaning.scans_keep_first(scans_df, shipments_df)
    assert_same_rows(
        cleaning.DeduplicatedScans(scans_df, shipments_df).where(F.lit(True)),
        deduplicated_df,
    )
    assert_same_rows(
        cleaning.scans_keep_first(deduplicated_df, shipments_df), deduplicated_df
    )


def test_duplicate_scan_without_exact_match_is_conflicting(spark):
    rows = [
        scan("1", "A"),
        scan("1", "A"),
        scan("1", "A", LATE),
        scan("2", "A"),
        scan("2", "?"),
    ]
    shipments_df = table(spark, "shipments", [booking("A")])
    deduplicated_scans = cleaning.DeduplicatedScans(
        table(spark, "scan_events", rows), shipments_df
    )
    assert scan_review.duplicate_scans(deduplicated_scans).count() == 3
    versions_df = scan_review.scan_versions(deduplicated_scans)
    assert_same_rows(
        versions_df.select("event_timestamp", "copies", "id_rows", "is_conflicting"),
        [(EARLY_TIMESTAMP, 2, 3, False), (LATE, 1, 3, True)],
    )


def test_timestamp_anomalies_use_strict_comparison_with_booking_times(spark):
    first_booked_at = datetime(2024, 3, 1)
    last_booked_at = datetime(2024, 3, 2)
    bookings = [
        booking("A", booking_timestamp=timestamp)
        for timestamp in (first_booked_at, last_booked_at)
    ]
    shipments_df = table(spark, "shipments", bookings)
    rows = [
        scan("on the dot", "A", "2024-03-02T00:00:00"),
        scan("after", "A", "2024-03-02T00:00:00.000001"),
        *[scan("before both", "A", "2024-02-01T00:00:00")] * 2,
        scan("garbled", "A", "yesterday"),
        scan("absent", "A", None),
        scan("orphan", "B", "2031-01-01T00:00:00"),
        scan("on the dot", "A", "2031-01-01T00:00:00"),
    ]
    deduplicated_scans = cleaning.DeduplicatedScans(
        table(spark, "scan_events", rows), shipments_df
    )
    anomalies_df = scan_review.timestamp_anomalies(deduplicated_scans)
    assert_same_rows(
        anomalies_df.select("event_id", "booking_timestamp", "anomaly_reason"),
        [
            ("after", None, "future"),
            ("garbled", None, "unreadable"),
            ("before both", first_booked_at, "pre_booking"),
            ("before both", last_booked_at, "pre_booking"),
        ],
    )


def test_constraint_audit_counts_missing_required_values(spark):
    bookings = [
        booking("A"),
        booking("A", booking_timestamp=None),
        booking(None),
        booking(None),
    ]
    bills = [bill("A", invoice_date=None), bill("B"), bill(None)]
    audit_df = audits.constraint_audit(
        table(spark, "shipments", bookings), table(spark, "billing", bills)
    )
    assert_same_rows(
        audit_df,
        [
            ("shipments", "primary_key", 4, 2, False),
            ("shipments", "shipment_id_not_null", 4, 2, False),
            ("shipments", "booking_timestamp_not_null", 4, 1, False),
            ("shipments", "promised_delivery_date_not_null", 4, 0, True),
            ("billing", "primary_key", 3, 0, True),
            ("billing", "foreign_key", 3, 2, False),
            ("billing", "shipment_id_not_null", 3, 1, False),
            ("billing", "invoice_date_not_null", 3, 1, False),
        ],
    )
