"""Test the shipment fact table against manually calculated results."""

from datetime import date

import pytest

from parcelpledge.operators import cleaning, delivery, finance_reports, liability
from parcelpledge.operators.liability import SuccessPolicy
from tests.compare import assert_same_rows
from tests.rows import (
    EARLY_TIMESTAMP,
    DEADLINE_TIMESTAMP,
    LATE,
    attempt,
    bill,
    booking,
    collect_by_key,
    scan,
    table,
)

FIFTH, SEVENTH, NINTH = (date(2024, 3, day) for day in (5, 7, 9))
REFUSED = "FAILED_REFUSED"
HALF_BILL_CREDIT = 10.005

OUTCOME_COLUMNS = (
    "fda",
    "fda_data_quality_flag",
    "first_attempt_date",
    "actual_delivery_date",
)
LIABILITY_COLUMNS = ("is_breached", "credit_liability")
NO_OUTCOME = (None, None, None, None, None, 0.0)

EXPECTED = {
    "early": (1, False, FIFTH, FIFTH, False, 0.0),
    "last moment": (1, False, SEVENTH, SEVENTH, False, 0.0),
    "late": (1, False, NINTH, NINTH, True, HALF_BILL_CREDIT),
    "not guaranteed": (1, False, NINTH, NINTH, True, 0.0),
    "guarantee unknown": (1, False, NINTH, NINTH, True, 0.0),
    "unbilled": (1, False, NINTH, NINTH, True, None),
    "billed twice": (1, False, NINTH, NINTH, True, None),
    "second try": (0, False, FIFTH, NINTH, True, HALF_BILL_CREDIT),
    "misread": (None, True, FIFTH, NINTH, True, HALF_BILL_CREDIT),
    "tie": (0, False, FIFTH, FIFTH, False, 0.0),
    "timeless success": (0, False, NINTH, None, None, 0.0),
    "in transit": NO_OUTCOME,
    "delivered twice": NO_OUTCOME,
    "sent twice": NO_OUTCOME,
    "id shared with an orphan": NO_OUTCOME,
}

GUARANTEES = {"not guaranteed": False, "guarantee unknown": None}
SHIPMENTS = [
    booking(label, is_guaranteed=GUARANTEES.get(label, True)) for label in EXPECTED
] + [
    booking("booked twice"),
    booking("booked twice", promised_delivery_date=NINTH),
    booking("impossible", promised_delivery_date=date(2024, 3, 3)),
]
BILLING = [
    bill(label)
    for label in [*EXPECTED, "billed twice", "booked twice"]
    if label != "unbilled"
]
DELIVERED_LATE = [
    "late",
    *GUARANTEES,
    "unbilled",
    "billed twice",
    "second try",
    "misread",
]
SCANS = [
    *(
        attempt(f"to {label}", label, LATE)
        for label in [*DELIVERED_LATE, "booked twice"]
    ),
    attempt("1", "early"),
    attempt("2", "last moment", DEADLINE_TIMESTAMP),
    attempt("3", "second try", EARLY_TIMESTAMP, REFUSED),
    attempt("4", "misread", EARLY_TIMESTAMP, "success"),
    attempt("5", "tie", EARLY_TIMESTAMP, REFUSED),
    attempt(None, "tie"),
    attempt("6", "timeless success", "soon"),
    attempt("7", "timeless success", LATE, REFUSED),
    scan("8", "in transit", attempt_result="SUCCESS"),
    attempt("9", "delivered twice"),
    attempt("10", "delivered twice", LATE),
    *[attempt("11", "sent twice", LATE)] * 2,
    attempt("12", "id shared with an orphan"),
    scan("12", "NOREAD"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows_by_table = {"shipments": SHIPMENTS, "billing": BILLING, "scan_events": SCANS}
    return [table(spark, name, rows) for name, rows in rows_by_table.items()]


@pytest.fixture(scope="module")
def fact(tables):
    return collect_by_key(
        liability.final_shipments(*tables),
        "shipment_id",
        *OUTCOME_COLUMNS,
        *LIABILITY_COLUMNS,
    )


@pytest.mark.parametrize("label", EXPECTED)
def test_outcome_and_credit(fact, label):
    assert fact[label] == EXPECTED[label]


def test_excludes_quarantined_bookings(fact):
    assert fact.keys() == EXPECTED.keys()


@pytest.mark.parametrize(
    ("policy", "delivered_twice"),
    [
        (SuccessPolicy.QUARANTINE, [NO_OUTCOME]),
        (SuccessPolicy.FIRST, [EXPECTED["early"]]),
        (
            SuccessPolicy.FANOUT,
            [EXPECTED["early"], (1, False, FIFTH, NINTH, True, HALF_BILL_CREDIT)],
        ),
    ],
)
def test_success_policies_differ_only_for_duplicate_deliveries(
    tables, policy, delivered_twice
):
    shipments_df, billing_df, scans_df = tables
    checked_scans = cleaning.check_scans(scans_df, shipments_df)
    final_df = liability.assemble_final(
        cleaning.clean_shipments(shipments_df),
        cleaning.clean_billing(billing_df, shipments_df),
        delivery.first_attempts(checked_scans),
        delivery.actual_deliveries(checked_scans),
        policy,
    )
    expected = [
        (label, *row) for label, row in EXPECTED.items() if label != "delivered twice"
    ]
    expected += [("delivered twice", *row) for row in delivered_twice]
    assert_same_rows(
        final_df.select("shipment_id", *OUTCOME_COLUMNS, *LIABILITY_COLUMNS), expected
    )


def test_silver_keeps_all_bookings_and_deduplicates_scans(tables):
    shipments_df, billing_df, scans_df = tables
    silver_df = liability.build_silver_shipments(
        cleaning.DeduplicatedScans(scans_df, shipments_df), billing_df
    )
    overrides = {
        "sent twice": EXPECTED["late"],
        "id shared with an orphan": EXPECTED["early"],
    }
    expected = [(label, *row) for label, row in (EXPECTED | overrides).items()] + [
        ("booked twice", *EXPECTED["late"]),
        ("booked twice", 1, False, NINTH, NINTH, False, 0.0),
        ("impossible", *NO_OUTCOME),
    ]
    assert_same_rows(
        silver_df.select("shipment_id", *OUTCOME_COLUMNS, *LIABILITY_COLUMNS), expected
    )


def test_reports_cause_for_every_unpriced_breach(tables):
    shipments_df, billing_df, scans_df = tables
    outcomes_df = liability.build_shipment_outcomes(shipments_df, scans_df)
    unpriced_df = finance_reports.unpriced_breaches(outcomes_df, billing_df)
    assert collect_by_key(
        unpriced_df, "shipment_id", "days_late", "billing_rows", "cause"
    ) == {
        "unbilled": (2, 0, "no_bill"),
        "billed twice": (2, 2, "duplicate_bill"),
    }
