"""Generate a small version of every table with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted text.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from parcelpledge.schemas import TABLES
from tests import rows

BUSY_LABEL = "TEST-LABEL"
BUSY_BOOKING = "REBOOKED"
BUSY_EVENT = "stuck-scanner"

_REGIONS = (
    ["North"] * 6 + ["South"] * 3 + ['Isle, "Outer"', " north", "", "Zoë", "Zoë", None]
)
_CUSTOMER_TYPES = ["RESIDENTIAL"] * 6 + ["COMMERCIAL"] * 3 + ["residential", "", None]
_TIERS = ["GROUND"] * 8 + ["EXPRESS"] * 4 + ["SAME_DAY", "SAME_DAY", "ground", "", None]
_ATTEMPT_RESULTS = [
    *["SUCCESS"] * 7,
    *("FAILED_NO_ONE_HOME", "FAILED_NO_ACCESS", "FAILED_REFUSED"),
    *("success", "SUCCESS ", "", "two\nlines", None),
]
_HUBS = ["Harbour", "Harbour", "Airfield", "", '{"}', "～", "\U0001f4e6", None]
_EDGE_CASE_TIMESTAMPS = [
    *(
        "2023-02-29T10:00:00",
        "2023-05-01 10:00:00",
        "2023-05-01T24:00:00",
        "2023-05-01",
    ),
    *(
        "2023-05-01T10:00:00Z",
        "2023-05-01T10:00:00.1234567",
        "2023-05-01T10:00:00\n",
        "",
        None,
    ),
    *("1970-01-01T00:00:00", "2031-07-01T12:00:00.5"),
]
_EDGE_CASE_FIELDS = [
    *("", "True", "1e2", "$5", " 1.5", "+1.005", "-2.675", "2023-13-01"),
    *("1" * 12, "x" * 60),
]
_MALFORMED_LINES = [
    "",
    "  ",
    "{}",
    "[1]",
    "not json",
    '{"event_id": "cut',
    "{'event_id': 'x'}",
    "{},{}",
]


def _generate_booking(rng: Random, shipment_id: str) -> dict:
    booked_at = datetime(2021, 1, 1) + timedelta(seconds=rng.uniform(0, 1325 * 86_400))
    if booked_at.strftime("%Y-%m") == "2022-06":
        booked_at += timedelta(days=31)
    return rows.booking(
        shipment_id,
        booking_timestamp=booked_at,
        promised_delivery_date=booked_at.date()
        + timedelta(rng.choice([-1, 0, 1, 1, 2, 2, 3, 3])),
        region=rng.choice(_REGIONS),
        customer_type=rng.choice(_CUSTOMER_TYPES),
        service_tier=rng.choice(_TIERS),
        is_guaranteed=rng.choice([True] * 5 + [False, None]),
        weight_kg=rng.choice(
            [None, *map(Decimal, ["0", "-1", "6.30", "41.70", "99999999.99"])]
        ),
    )


def _generate_bills(rng: Random, booking: dict) -> list[dict]:
    return [
        rows.bill(
            booking["shipment_id"],
            rng.choice([f"{rng.uniform(5, 90):.2f}"] * 8 + ["0", "-12.35", None]),
            invoice_date=booking["booking_timestamp"].date()
            + timedelta(rng.choice([0, 2, 40])),
            fuel_surcharge_pct=Decimal("0.1250"),
        )
        for _ in range(rng.choice([1] * 8 + [0, 2]))
    ]


def _generate_scans(rng: Random, booking: dict, count: int) -> list[dict]:
    scans = []
    for _ in range(count):
        event_time = booking["booking_timestamp"] + timedelta(
            rng.choice([-1, 0, 1, 2, 4, 4, 5, 6])
        )
        ingestion_date = (
            (event_time + timedelta(rng.choice([0, 0, 1, 35]))).date().isoformat()
        )
        scan = rows.attempt(
            rng.choice([f"{rng.getrandbits(40):x}"] * 6 + [None]),
            rng.choice([booking["shipment_id"]] * 30 + ["NOREAD", "", None]),
            rng.choice(
                [event_time.isoformat()] * 7 + [rng.choice(_EDGE_CASE_TIMESTAMPS)]
            ),
            rng.choice(_ATTEMPT_RESULTS),
            event_type=rng.choice(
                ["DELIVERY_ATTEMPT"] * 7 + ["PICKUP", "HUB_SCAN", None]
            ),
            carrier_hub=rng.choice(_HUBS),
            ingestion_date=rng.choice(
                [ingestion_date] * 6 + ["2025-02-30", "2025-1-1", None]
            ),
            attempt_number=rng.choice([1, 2, -1, None]),
        )
        scans.append(scan)
    return scans


def _add_duplicates(rng: Random, scans: list[dict]) -> list[dict]:
    """Add 10% duplicate scans, either exact or with one column taken from another scan."""
    duplicates = []
    for scan in rng.choices(scans, k=len(scans) // 10):
        column = rng.choice([None, None, *TABLES["scan_events"].names[1:]])
        duplicates.append(
            scan | {column: rng.choice(scans).get(column)} if column else scan
        )
    return scans + duplicates


def _generate_csv_lines(rng: Random, table: str, records: list[dict]) -> list[dict]:
    columns = TABLES[table].names
    lines = [",".join(columns), "", ",".join(columns), "ONLY-AN-ID"]
    for record in records:
        values = (record.get(column) for column in columns)
        fields = ["ft"[value] if isinstance(value, bool) else value for value in values]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        output_fields = rng.choice([fields] * 10 + [fields[:-2], [*fields, "surplus"]])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(output_fields)
        lines.append(buffer.getvalue())
    return [
        {"file_name": f"{table}.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_feed(rng: Random, scans: list[dict]) -> list[dict]:
    overrides = [{"attempt_number": value} for value in ("2", 2.5, 2**31)] + [
        {"gps": {"event_id": "}"}}
    ]
    json_records = [
        json.dumps(scan | rng.choice([{}] * 12 + overrides)) for scan in scans
    ]
    lines = list(_MALFORMED_LINES)
    while json_records:
        chunk = [
            json_records.pop()
            for _ in range(min(len(json_records), rng.choice([1, 1, 2, 5])))
        ]
        if rng.random() < 0.1:
            chunk.insert(rng.randint(0, len(chunk)), rng.choice(_MALFORMED_LINES))
        lines.append(rng.choice(["", " ", "\t"]).join(chunk))
    start = datetime(2024, 8, 20, 22)
    return [
        {
            "line_id": line_id,
            "arrived_at": start + timedelta(rng.random() / 8),
            "line_text": text,
        }
        for line_id, text in enumerate(lines)
    ]


def _generate_requests(rng: Random) -> list[dict]:
    shipment_ids = [None, "S1", "S2", "UNBOOKED-BILL", *(f"R{i}" for i in range(60))]
    requests = [
        _generate_booking(
            rng, "WANTED" if request_id % 3 == 0 else rng.choice(shipment_ids)
        )
        | {"request_id": request_id}
        for request_id in range(120)
    ]
    return requests + requests[:15]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return all nine tables by name. A hot key covers about a third of each of the three source tables."""
    rng = Random(seed)
    existing_bookings = [_generate_booking(rng, f"S{i}") for i in range(600)]
    existing_bookings += [
        rows.booking(BUSY_LABEL),
        rows.booking("NEWCOMER", service_tier="HELD_OUT_ONLY"),
        rows.booking(
            "TWIN-1", service_tier="SEEN_ONCE", booking_timestamp=datetime(2022, 2, 2)
        ),
        rows.booking("TWIN-2", service_tier="SEEN_ONCE"),
    ]
    new_bookings = [_generate_booking(rng, f"N{i}") for i in range(120)]
    new_bookings += [
        _generate_booking(rng, booking["shipment_id"])
        for booking in existing_bookings[40:60] + new_bookings[:5]
    ]

    rebooked = [_generate_booking(rng, BUSY_BOOKING) for _ in range(6)]
    shipments = (
        existing_bookings
        + existing_bookings[:10]
        + [_generate_booking(rng, "S11")]
        + rebooked * 50
    )
    billing = [
        bill for booking in existing_bookings for bill in _generate_bills(rng, booking)
    ]
    billing += [rows.bill("UNBOOKED-BILL"), *[rows.bill("s1")] * 300]

    scans = [
        scan
        for booking in existing_bookings
        for scan in _generate_scans(rng, booking, rng.choice([0, 1, 2, 3]))
    ]
    scans += _generate_scans(rng, rows.booking(BUSY_LABEL), 800) + _generate_scans(
        rng, rebooked[0], 5
    )
    hot_key_scans = [scan | {"event_id": BUSY_EVENT} for scan in rng.sample(scans, 4)]
    scans = _add_duplicates(rng, scans) + hot_key_scans * 200
    feed_scans = [
        scan
        for booking in new_bookings + existing_bookings[100:130]
        for scan in _generate_scans(rng, booking, 2)
    ]

    rates = [
        rows.rate("GROUND", 3),
        rows.rate("EXPRESS", 2),
        rows.rate("SAME_DAY", 0, 15),
    ]
    tables = {
        "shipments": shipments,
        "billing": billing,
        "scan_events": scans,
        "shipment_csv": _generate_csv_lines(rng, "shipments", new_bookings),
        "billing_csv": _generate_csv_lines(
            rng,
            "billing",
            [
                bill
                for booking in new_bookings
                for bill in _generate_bills(rng, booking)
            ],
        ),
        "scan_feed": _generate_feed(
            rng, _add_duplicates(rng, feed_scans) + rng.sample(scans, 40)
        ),
        "booking_requests": _generate_requests(rng),
        "rate_card": rates,
        "fuel_index": [
            {
                "index_month": date(year, month, 1),
                "fuel_surcharge_pct": Decimal(month + 90) / 1000,
            }
            for year in (2021, 2022, 2023)
            for month in range(1, 13)
        ],
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables
