"""Helpers for building small test tables. Rows are dicts, and omitted columns default to null."""

import uuid
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelpledge.schemas import TABLES

# Relative to the default promised delivery date: two days early, end of that day, two days late.
EARLY_TIMESTAMP = "2024-03-05T10:00:00"
DEADLINE_TIMESTAMP = "2024-03-07T23:59:59.999999"
LATE = "2024-03-09T08:00:00"


def booking(label: str, **changes) -> dict:
    """Build a guaranteed shipment row, booked on 2024-03-04 and promised for 2024-03-07."""
    return {
        "shipment_id": label,
        "booking_timestamp": datetime(2024, 3, 4, 9, 30),
        "promised_delivery_date": date(2024, 3, 7),
        "region": "North",
        "customer_type": "RESIDENTIAL",
        "service_tier": "GROUND",
        "is_guaranteed": True,
        "weight_kg": Decimal("2.50"),
        **changes,
    }


def request(number: int, label: str | None, **changes) -> dict:
    """Build a booking request row from the default booking."""
    return {"request_id": number, **booking(label, **changes)}


def bill(label: str, total: str | None = "20.01", **changes) -> dict:
    """Build a billing row invoiced on the default booking date."""
    return {
        "shipment_id": label,
        "invoice_date": date(2024, 3, 4),
        "total_billed": total and Decimal(total),
        **changes,
    }


def scan(
    event_id: str | None,
    label: str | None,
    timestamp: str | None = EARLY_TIMESTAMP,
    **changes,
) -> dict:
    """Build a hub scan event row."""
    return {
        "event_id": event_id,
        "shipment_id": label,
        "event_type": "HUB_SCAN",
        "event_timestamp": timestamp,
        "carrier_hub": "Harbour",
        **changes,
    }


def attempt(
    event_id: str | None,
    label: str | None,
    timestamp: str | None = EARLY_TIMESTAMP,
    result: str | None = "SUCCESS",
    **changes,
) -> dict:
    """Build a delivery attempt event row."""
    event = scan(
        event_id, label, timestamp, event_type="DELIVERY_ATTEMPT", attempt_result=result
    )
    return event | changes


def rate(
    tier: str, transit_days: int, cutoff_hour: int | None = None, **changes
) -> dict:
    """Build a rate card row."""
    return {
        "service_tier": tier,
        "transit_days": transit_days,
        "cutoff_hour": cutoff_hour,
        "base_date": date(2021, 1, 1),
        "rate_per_kg": Decimal("1.15"),
        "min_rate": Decimal("7.25"),
        "guarantee_fee": Decimal("3.10"),
        **changes,
    }


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schema, timestamp_utc=False)
    )


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from rows, using an explicit schema or the schema of a named table."""
    schema = TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_parquet_files(folder: Path | str, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table under `folder` and return the folder path."""
    for name, rows in tables.items():
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(TABLES[name], rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def write_text_file(path: Path | str, *lines: str) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def collect_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict of key to column value (a tuple for multiple columns). Keys must be unique."""
    collected_rows = rows.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:])
        for row in collected_rows
    }
    assert len(values_by_key) == len(collected_rows), f"{key} repeats"
    return values_by_key
