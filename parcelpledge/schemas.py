"""Declared schemas and constraints of every stored table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FRACTION = DecimalType(6, 4)
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(10, 2)
TEXT = StringType()
TIMESTAMP = TimestampType()


def struct(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by ``columns`` as nullable fields."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return struct(**dict.fromkeys(schema.names, TEXT))


SHIPMENTS = struct(
    shipment_id=TEXT,
    booking_timestamp=TIMESTAMP,
    promised_delivery_date=DATE,
    region=TEXT,
    customer_type=TEXT,
    service_tier=TEXT,
    is_guaranteed=BOOLEAN,
    weight_kg=DecimalType(10, 2),
)

BILLING = struct(
    shipment_id=TEXT,
    invoice_date=DATE,
    base_rate=MONEY,
    fuel_surcharge_pct=FRACTION,
    fuel_surcharge_amount=MONEY,
    guarantee_fee=MONEY,
    total_billed=MONEY,
)

SCAN_EVENTS = struct(
    event_id=TEXT,
    shipment_id=TEXT,
    event_type=TEXT,
    event_timestamp=TEXT,
    carrier_hub=TEXT,
    ingestion_date=TEXT,
    attempt_number=INT,
    attempt_result=TEXT,
)

CSV_LINES = struct(file_name=TEXT, line_no=LONG, line_text=TEXT)

SCAN_FEED = struct(line_id=LONG, arrived_at=TIMESTAMP, line_text=TEXT)

BOOKING_REQUESTS = struct(
    StructField("request_id", LONG),
    *(field for field in SHIPMENTS if field.name != "promised_delivery_date"),
)

RATE_CARD = struct(
    service_tier=TEXT,
    transit_days=INT,
    cutoff_hour=INT,
    base_date=DATE,
    rate_per_kg=MONEY,
    min_rate=MONEY,
    guarantee_fee=MONEY,
)

FUEL_INDEX = struct(index_month=DATE, fuel_surcharge_pct=FRACTION)

FIRST_ATTEMPTS = struct(
    *SCAN_EVENTS,
    attempt_seq=INT,
    fda_data_quality_flag=BOOLEAN,
    fda=INT,
    first_attempt_date=DATE,
)

ACTUAL_DELIVERIES = struct(shipment_id=TEXT, actual_delivery_date=DATE)

FINAL_SHIPMENTS = struct(
    *SHIPMENTS,
    *struct(
        fda=INT,
        fda_data_quality_flag=BOOLEAN,
        first_attempt_date=DATE,
        actual_delivery_date=DATE,
    ),
    *BILLING[1:],
    is_breached=BOOLEAN,
    credit_liability=DOUBLE,
)

TABLES = {
    "shipments": SHIPMENTS,
    "billing": BILLING,
    "scan_events": SCAN_EVENTS,
    "shipment_csv": CSV_LINES,
    "billing_csv": CSV_LINES,
    "scan_feed": SCAN_FEED,
    "booking_requests": BOOKING_REQUESTS,
    "rate_card": RATE_CARD,
    "fuel_index": FUEL_INDEX,
    "quarantine_shipments": struct(*SHIPMENTS, quarantine_reason=TEXT),
    "quarantine_billing": struct(*BILLING, quarantine_reason=TEXT),
    "quarantine_scan_events": struct(*SCAN_EVENTS, quarantine_reason=TEXT),
    "clean_shipments": SHIPMENTS,
    "clean_billing": BILLING,
    "first_attempts": FIRST_ATTEMPTS,
    "actual_deliveries": ACTUAL_DELIVERIES,
}

# The relational tables, parent first, and the three inputs of the shipment fact table.
BOOKING_TABLES = ("shipments", "billing")
SOURCE_TABLES = (*BOOKING_TABLES, "scan_events")

# Columns that the relational tables declare NOT NULL.
REQUIRED_COLUMNS = {
    "shipments": ("shipment_id", "booking_timestamp", "promised_delivery_date"),
    "billing": ("shipment_id", "invoice_date"),
}

# Maximum string lengths, in code points, that the operational tables accept.
MAX_LENGTHS = {"shipment_id": 20, "region": 50, "customer_type": 20, "service_tier": 20}
