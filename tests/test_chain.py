"""End-to-end tests of the job chain from inbox to final table. Malformed lines are synthetic."""

import gzip
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from parcelpledge.cli import main
from parcelpledge.jobs import extract, warehouse
from parcelpledge.jobs.chain import run_chain
from parcelpledge.jobs.full_run import StageFailed
from parcelpledge.jobs.operational import OperationalStore
from parcelpledge.jobs.zones import Zones
from parcelpledge.schemas import BILLING, BOOKING_TABLES, SHIPMENTS
from parcelpledge.session import configured
from parcelpledge.sources.tables import read_table, write_table
from tests.rows import (
    LATE,
    append_parquet_files,
    write_text_file,
    attempt,
    bill,
    booking,
    collect_by_key,
    rate,
    request,
)

REGION = 'Isle,\r\n"Outer"'
BOOKING_DATES_CSV = "2024-03-04 09:30:00.000000,2024-03-07"
EXPECTED_CREDITS = {"SEEDED": 10.005, "IMPORTED": 4.0, "REQUESTED": 5.54}


@pytest.fixture
def filled_root(spark, root, tmp_path):
    bookings = [booking(shipment_id, region=REGION) for shipment_id in ("SEEDED", "")]
    seed_dir = append_parquet_files(
        tmp_path / "seed", shipments=bookings, billing=[bill("SEEDED")]
    )
    OperationalStore(spark, root).create_from(seed_dir)

    history_dir = f"{Zones(root).inbox}/history"
    write_text_file(
        f"{history_dir}/shipments/a.csv",
        ",".join(SHIPMENTS.names),
        f"IMPORTED,{BOOKING_DATES_CSV},,,,t",
    )
    write_text_file(
        f"{history_dir}/billing/a.csv",
        ",".join(BILLING.names),
        "IMPORTED,2024-03-04,,,,,8",
    )
    events_json = "".join(
        json.dumps(attempt(shipment_id, shipment_id, LATE))
        for shipment_id in ("IMPORTED", "REQUESTED")
    )
    append_parquet_files(
        Zones(root).inbox,
        booking_requests=[request(1, "REQUESTED"), request(2, "IMPORTED")],
        rate_card=[rate("GROUND", 3, base_date=date(2024, 3, 4))],
        fuel_index=[
            {"index_month": date(2024, 3, 1), "fuel_surcharge_pct": Decimal("0.1")}
        ],
        scan_feed=[
            {
                "line_id": 7,
                "arrived_at": datetime(2024, 3, 9),
                "line_text": events_json + "{cut",
            }
        ],
        scan_events=[attempt("old", "SEEDED", LATE)],
    )
    return root


def test_failed_chain_exposes_no_partial_load_and_is_safe_to_rerun(spark, filled_root):
    root = filled_root

    def fail_on_billing_write(df, folder, name):
        if name == "billing":
            raise OSError("disk lost")
        write_table(df, folder, name)

    def run_with_sync_failure() -> None:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StageFailed, match="sync"
        ):
            patch.setattr(warehouse, "write_table", fail_on_billing_write)
            run_chain(spark, root, "chained")

    run_with_sync_failure()
    assert not Path(Zones(root).raw("shipments")).exists()
    final_df = run_chain(spark, root, "chained")
    assert (
        collect_by_key(final_df, "shipment_id", "credit_liability") == EXPECTED_CREDITS
    )
    assert collect_by_key(final_df, "shipment_id", "region")["SEEDED"] == REGION

    [missing_id_record] = extract.read_corrupt_records(
        spark, root, "shipments"
    ).collect()
    exported_csv = Path(missing_id_record.file_name.removeprefix("file:")).read_text(
        newline=""
    )
    assert (
        exported_csv.endswith(f"\n{missing_id_record.unreadable_text}\n")
        and missing_id_record.record_no == 2
    )
    [truncated_record] = extract.read_corrupt_records(
        spark, root, "scan_events"
    ).collect()
    assert (truncated_record.unreadable_text, truncated_record.line_no) == (
        "{cut",
        7,
    ) and "hour=0" in truncated_record.file_name

    previous_snapshot = OperationalStore(spark, root).snapshot()
    append_parquet_files(Zones(root).inbox, booking_requests=[request(3, "NEXT DAY")])
    run_with_sync_failure()
    synced_dfs = [
        read_table(spark, warehouse.current_folder(spark, root), t)
        for t in BOOKING_TABLES
    ]
    assert [
        df.count() for df in (*synced_dfs, *map(previous_snapshot, BOOKING_TABLES))
    ] == [4, 3, 4, 3]

    assert main(["chain", root, "--table", "chained"]) == 0
    credits = collect_by_key(spark.table("chained"), "shipment_id", "credit_liability")
    assert credits == EXPECTED_CREDITS | {"NEXT DAY": 0.0}
    for _ in range(2):
        assert main(["ledger", root]) == 0
    ledger_df = spark.read.parquet(Zones(root).gold("credit_ledger"))
    assert collect_by_key(ledger_df, "shipment_id", "amount") == EXPECTED_CREDITS


def test_chain_compresses_text_and_parquet_outputs(spark, filled_root):
    zones = Zones(filled_root)
    final_df = run_chain(spark, filled_root, "compressed")
    assert (
        collect_by_key(final_df, "shipment_id", "credit_liability") == EXPECTED_CREDITS
    )

    def read_gzip_lines(folder: str) -> list[str]:
        contents = (
            gzip.decompress(file.read_bytes()) for file in Path(folder).glob("part-*")
        )
        return b"".join(contents).decode().splitlines()

    assert [
        json.loads(line)["event_id"] for line in read_gzip_lines(zones.scan_history)
    ] == ["old"]
    assert read_gzip_lines(zones.staging("billing"))[0] == ",".join(BILLING.names)
    footers = map(pq.read_metadata, Path(filled_root).rglob("part-*.parquet"))
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}


def test_rejected_records_keep_record_numbers_across_file_splits(spark, root):
    records = [
        (
            f"torn {record_no}"
            if record_no % 7 == 0
            else f"S{record_no},{BOOKING_DATES_CSV}"
        )
        for record_no in range(1, 60)
    ]
    write_text_file(f"{root}/files/a.csv", ",".join(SHIPMENTS.names), *records)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        parsed = extract.parse_csv_folder(spark, f"{root}/files", "shipments")
        extract.store_parsed(parsed, "shipments", root)
    rejected_df = extract.read_corrupt_records(spark, root, "shipments")
    expected = {record_no: f"torn {record_no}" for record_no in range(7, 60, 7)}
    assert collect_by_key(rejected_df, "record_no", "unreadable_text") == expected
