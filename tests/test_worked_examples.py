"""Tests for reports and backtests against hand-calculated results on small datasets."""

from datetime import date, datetime

import pytest

from parcelpledge.plans.catalog import QUERIES
from tests.compare import assert_same_rows
from tests.rows import (
    EARLY_TIMESTAMP,
    LATE,
    append_parquet_files,
    attempt,
    bill,
    booking,
    scan,
)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, shipments: list, billing: list, scans: list):
        input_dir = append_parquet_files(
            tmp_path, shipments=shipments, billing=billing, scan_events=scans
        )
        return QUERIES[query_name](spark, input_dir)

    return run_query


def build_monthly_breaches(credits: list[int]) -> tuple[list, list, list]:
    """Build one breached shipment per month with the given credit, starting in January 2022."""
    bookings, bills, scans = [], [], []
    for i, credit in enumerate(credits):
        shipment_id = f"S{i}"
        month_start = datetime(2022 + i // 12, i % 12 + 1, 1)
        bookings.append(
            booking(
                shipment_id,
                booking_timestamp=month_start,
                promised_delivery_date=month_start.date(),
            )
        )
        bills.append(bill(shipment_id, str(2 * credit)))
        scans.append(
            attempt(shipment_id, shipment_id, month_start.replace(day=9).isoformat())
        )
    return bookings, bills, scans


def test_restates_credits_for_scans_ingested_after_month_end(ask):
    ingestion_dates = {
        "PROMPT": "2024-03-31",
        "LATE": "2024-04-01",
        "UNREADABLE": "2024-4-1",
    }
    scans = [
        attempt(shipment_id, shipment_id, LATE, ingestion_date=day)
        for shipment_id, day in ingestion_dates.items()
    ]
    scans.append(attempt("1", "ON-TIME", EARLY_TIMESTAMP, ingestion_date="2025-01-01"))
    bills = [
        bill("PROMPT", "10"),
        bill("LATE", "30"),
        bill("UNREADABLE", "100"),
        bill("ON-TIME"),
    ]
    bookings = [booking(row["shipment_id"]) for row in bills]
    result = ask("late_scan_restatement", bookings, bills, scans)
    assert_same_rows(result, [("2024-03", 4, 2, 5.0 + 15.0 + 50.0, 15.0)])


def test_credit_at_risk_on_overdue_guarantees(ask):
    now = datetime(2024, 3, 17)
    due_today_fields = {"booking_timestamp": now, "promised_delivery_date": now.date()}
    bookings = [
        booking(shipment_id) for shipment_id in ("LOST", "UNBILLED", "TWICE", "ARRIVED")
    ]
    bookings += [
        booking("PLAIN", is_guaranteed=False),
        booking("DUE TODAY", **due_today_fields),
    ]
    bills = [
        bill("LOST", "30"),
        bill("TWICE", "8"),
        *map(bill, ["ARRIVED", "PLAIN", "DUE TODAY"]),
    ]
    scans = [
        attempt("1", "ARRIVED", LATE),
        attempt("2", "TWICE"),
        attempt("3", "TWICE"),
    ]
    result = ask("overdue_guarantee_exposure", bookings, bills, scans)
    assert_same_rows(result, [("2024Q1", "GROUND", 3, 1, 15.0 + 4.0, 10)])


def test_hubs_with_equal_rates_share_a_rank(ask):
    results_by_hub = {
        "Airport": ["SUCCESS", "FAILED_NO_ACCESS"],
        "Harbour": ["SUCCESS", "SUCCESS", "FAILED_REFUSED", "FAILED_NO_ONE_HOME"],
        "Station": ["SUCCESS", "misread"],
    }
    scans = [
        attempt(f"{hub}{i}", f"{hub}{i}", result=result, carrier_hub=hub)
        for hub in results_by_hub
        for i, result in enumerate(results_by_hub[hub])
    ]
    bookings = [booking(row["shipment_id"]) for row in scans]
    scans.append(attempt("second try", "Airport1", LATE, carrier_hub="Station"))
    assert_same_rows(
        ask("hub_first_attempt_ranking", bookings, [], scans),
        [
            ("2024Q1", "Airport", 2, 0, 1, 0, 0.5, 1),
            ("2024Q1", "Harbour", 4, 1, 0, 1, 0.5, 1),
            ("2024Q1", "Station", 1, 0, 0, 0, 1.0, 3),
        ],
    )


def test_reports_shipments_where_deduplication_policies_differ(ask):
    scans = [attempt("1", "SENT TWICE", LATE)] * 2 + [attempt("2", "AGREED", LATE)]
    scans += [attempt("3", "RETRIED", EARLY_TIMESTAMP, "FAILED_REFUSED")] * 2
    scans += [attempt("4", "RETRIED", LATE)]
    shipment_ids = ["SENT TWICE", "AGREED", "RETRIED"]
    delivery_date = date(2024, 3, 9)
    assert_same_rows(
        ask(
            "duplicate_policy_impact",
            map(booking, shipment_ids),
            map(bill, shipment_ids),
            scans,
        ),
        [
            ("SENT TWICE", None, 1, None, delivery_date, 0.0, 10.005),
            ("RETRIED", 1, 0, delivery_date, delivery_date, 10.005, 10.005),
        ],
    )


def test_segment_trend_is_extrapolated_over_holdout_year(ask):
    # The linear fit to 10, 40 and 40 is 15 + 15 * month index. The sixteenth month is incomplete.
    result = ask(
        "segment_trend_forecast",
        *build_monthly_breaches([10, 40, 40, *[120] * 11, 0, 999]),
    )
    periods = [f"{2022 + i // 12}-{i % 12 + 1:02}" for i in range(3, 15)]
    forecasts = [60.0 + 15 * step for step in range(12)]
    expected = [
        (period, 120.0, forecast, abs(120 - forecast) / 120)
        for period, forecast in zip(periods, forecasts)
    ]
    expected[-1] = ("2023-03", 0.0, 225.0, None)
    assert_same_rows(
        result, [("North", "GROUND", "RESIDENTIAL", *row) for row in expected]
    )


def test_backtest_refits_on_prior_periods_only(ask):
    # Fitting 10 and 40 predicts 70; adding another 40 predicts 60. One quarter is not enough for a quarterly fit.
    assert_same_rows(
        ask(
            "rolling_forecast_backtest", *build_monthly_breaches([10, 40, 40, 50, 999])
        ),
        [
            ("month", "GROUND", "2022-03", 2, 40.0, 70.0, 0.75),
            ("month", "GROUND", "2022-04", 3, 50.0, 60.0, 0.2),
        ],
    )


def test_breach_cause_is_determined_by_first_attempt(ask):
    first_attempts = {
        "SLOW": ("2024-03-08T10:00:00", "FAILED_REFUSED"),
        "ODD": (EARLY_TIMESTAMP, "?"),
    }
    first_attempts |= dict.fromkeys(
        ["AWAY", "UNBILLED"], (EARLY_TIMESTAMP, "FAILED_NO_ONE_HOME")
    )
    scans = [
        attempt(None, shipment_id, *attempt_args)
        for shipment_id, attempt_args in first_attempts.items()
    ]
    scans += [
        attempt(None, shipment_id, LATE) for shipment_id in ("SLOW", "ODD", "AWAY")
    ]
    scans += [attempt(None, "UNBILLED", "2024-03-12T08:00:00"), attempt(None, "TIMELY")]
    bills = [bill("SLOW", "10"), bill("AWAY", "30")]
    assert_same_rows(
        ask(
            "breach_causes",
            list(map(booking, [*first_attempts, "TIMELY"])),
            bills,
            scans,
        ),
        [
            ("2024Q1", "GROUND", "late_first_attempt", 1, 2.0, 5.0),
            ("2024Q1", "GROUND", "no_one_home", 2, 3.5, 15.0),
            ("2024Q1", "GROUND", "bad_reading", 1, 2.0, 0.0),
        ],
    )


def test_credits_are_issued_and_reversed_as_scans_are_ingested(ask):
    def ingested_on(day: int) -> dict:
        return {"ingestion_date": f"2024-03-{day}"}

    scans = [
        attempt("late", "A", LATE, **ingested_on(10)),
        attempt("second", "A", EARLY_TIMESTAMP, **ingested_on(11)),
        scan("second", "ELSEWHERE", **ingested_on(12)),
        scan("second", "A", **ingested_on(13)),
        scan("late", None, **ingested_on(32)),
        *[attempt("twins", "B", LATE, **ingested_on(10))] * 2,
        attempt(None, "REFUND", LATE, **ingested_on(14)),
    ]
    bills = [bill("A", "20"), bill("B", "20"), bill("REFUND", "-3")]
    assert_same_rows(
        ask("credit_ledger", list(map(booking, ["A", "B", "REFUND"])), bills, scans),
        [
            ("A", date(2024, 3, 10), "credit", 10.0, 10.0),
            ("A", date(2024, 3, 11), "reversal", -10.0, 0.0),
            ("A", date(2024, 3, 12), "credit", 10.0, 10.0),
            ("A", None, "reversal", -10.0, 0.0),
            ("REFUND", date(2024, 3, 14), "credit", -1.5, -1.5),
        ],
    )


def test_lane_percentiles_are_observed_durations(ask):
    scans = [scan(None, "A", f"2024-03-05T{hour:02}:00:00") for hour in (0, 0, 1, 3, 7)]
    scans += [scan("1", "A", "2024-03-05T07:00:00", carrier_hub="Airfield")]
    scans += [
        scan("2", "A", None),
        scan("3", "A", carrier_hub=None),
        scan("4", "UNBOOKED"),
    ]
    scans += [scan("5", "B", "2024-03-09T07:30:00"), attempt("6", "B", LATE)]
    assert_same_rows(
        ask("hub_lane_times", [booking("A"), booking("B")], [], scans),
        [
            ("Harbour", "Harbour", None, 3, 1, 1.0, 2.0),
            ("Harbour", "Airfield", None, 1, 1, 4.0, 4.0),
            ("Airfield", "Harbour", None, 1, 1, 0.0, 0.0),
            ("Harbour", "Harbour", True, 1, 1, 0.5, 0.5),
        ],
    )


def test_backlog_includes_every_date_for_each_region(ask):
    last_day_fields = {
        "booking_timestamp": datetime(2024, 3, 9),
        "promised_delivery_date": date(2024, 3, 9),
    }
    bookings = [
        *map(booking, ["LATE", "LOST", "BACKDATED"]),
        booking("NEW", region=None, **last_day_fields),
    ]
    scans = [
        attempt("1", "LATE", LATE),
        attempt("2", "BACKDATED", "1970-01-01T00:00:00"),
    ]
    north_counts = [(3, 1, 2, 0), *[(0, 0, 2, 0)] * 3, (0, 0, 2, 2), (0, 1, 1, 1)]
    counts_by_region = {
        "North": north_counts,
        None: [*[(0, 0, 0, 0)] * 5, (1, 0, 1, 0)],
    }
    expected = [
        (region, date(2024, 3, day), *row)
        for region, rows in counts_by_region.items()
        for day, row in enumerate(rows, start=4)
    ]
    assert_same_rows(ask("daily_backlog", bookings, [], scans), expected)
