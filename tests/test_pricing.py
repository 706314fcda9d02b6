"""Test promised delivery dates and list prices against hand-calculated values."""

from datetime import date, datetime
from decimal import Decimal

from parcelpledge.operators import pricing
from tests.rows import collect_by_key, rate, request, table

RATE_CARD_ROWS = [rate("GROUND", 3), rate("SAME_DAY", 0, cutoff_hour=15)]


def test_promised_date_adds_one_day_at_or_after_cutoff_hour(spark):
    cases = {
        ("GROUND", datetime(2024, 2, 27, 23, 59)): date(2024, 3, 1),
        ("SAME_DAY", datetime(2024, 12, 31, 14, 59, 59)): date(2024, 12, 31),
        ("SAME_DAY", datetime(2024, 12, 31, 15)): date(2025, 1, 1),
        ("ground", datetime(2024, 3, 4)): None,
        (None, datetime(2024, 3, 4)): None,
    }
    rows = (
        request(request_id, "A", service_tier=tier, booking_timestamp=booked_at)
        for request_id, (tier, booked_at) in enumerate(cases)
    )
    actual = pricing.with_promised_date(
        table(spark, "booking_requests", rows),
        table(spark, "rate_card", RATE_CARD_ROWS),
    )
    expected = dict(enumerate(cases.values()))
    assert collect_by_key(actual, "request_id", "promised_delivery_date") == expected


def test_list_prices(spark):
    def make_request(shipment_id, weight, day=date(2021, 1, 1), **overrides):
        booked_at = datetime(day.year, day.month, day.day, 12)
        weight_kg = weight and Decimal(weight)
        return request(
            0,
            shipment_id,
            weight_kg=weight_kg,
            booking_timestamp=booked_at,
            **overrides
        )

    requests = [
        make_request("least rate", "1"),
        make_request("half a cent", "10.10", is_guaranteed=False),
        make_request("a year on", "100", date(2022, 1, 1), is_guaranteed=None),
        make_request("no fuel index", "100", date(2023, 1, 1)),
        make_request("no weight", None),
        make_request("too large", "99999999.99"),
        make_request("no card", "1", service_tier="DRONE"),
    ]
    fuel_index_rows = [
        {"index_month": date(2021, 1, 1), "fuel_surcharge_pct": Decimal("0.1000")},
        {"index_month": date(2022, 1, 1), "fuel_surcharge_pct": Decimal("0.2000")},
    ]
    charges_df = pricing.with_charges(
        table(spark, "booking_requests", requests),
        table(spark, "rate_card", RATE_CARD_ROWS),
        table(spark, "fuel_index", fuel_index_rows),
    )
    amount_columns = (
        "base_rate",
        "fuel_surcharge_amount",
        "guarantee_fee",
        "total_billed",
    )
    bills = collect_by_key(charges_df, "shipment_id", *amount_columns)
    assert {
        shipment_id: " ".join(map(str, bill)) for shipment_id, bill in bills.items()
    } == {
        "least rate": "7.25 0.73 3.10 11.08",
        "half a cent": "11.62 1.16 0.00 12.78",
        "a year on": "118.45 23.69 0.00 142.14",
        "no fuel index": "122.00 None 3.10 None",
        "no weight": "None None 3.10 None",
        "too large": "None None 3.10 None",
        "no card": "None None None None",
    }
