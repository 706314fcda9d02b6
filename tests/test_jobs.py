"""Test batch job outputs, idempotency and crash recovery using real files.

The corrupt records are synthetic.
"""

import csv
import gzip
import json
import logging
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelpledge.jobs import (
    exports,
    extract,
    full_run,
    gold,
    load,
    operational,
    silver,
    warehouse,
)
from parcelpledge.jobs.merge import MergedFinal
from parcelpledge.jobs.operational import OperationalStore
from parcelpledge.jobs.scan_history import backfill_scan_history
from parcelpledge.jobs.transform import run_transform
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators.deltas import Inputs
from parcelpledge.plans.catalog import QUERIES
from parcelpledge.plans.specs import load_spec_sql
from parcelpledge.schemas import BILLING, BOOKING_TABLES, SHIPMENTS, SOURCE_TABLES
from parcelpledge.sources.filesystem import Unfinished
from parcelpledge.sources.final_table import read_final
from parcelpledge.sources.json_files import GZIP_OPTIONS
from parcelpledge.sources.keyed_table import KeyedTable, OutOfOrder
from parcelpledge.sources.tables import read_table, write_table
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    EARLY_TIMESTAMP,
    LATE,
    append_parquet_files,
    write_text_file,
    attempt,
    bill,
    booking,
    collect_by_key,
    rate,
    request,
    scan,
    table,
)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def write_csv_exports(
    root: str, booked_ids: list[str], billed_ids: list[str]
) -> list[str]:
    """Write default bookings and bills for these IDs as raw CSV and return both directories."""
    raw_dirs = [Zones(root).raw(name) for name in BOOKING_TABLES]
    booking_lines = [
        f"{key},2024-03-04 09:30:00,2024-03-07,North,,GROUND,t,2.5"
        for key in booked_ids
    ]
    billing_lines = [f"{key},2024-03-04,,,,,20.01" for key in billed_ids]
    write_text_file(
        f"{raw_dirs[0]}/a.csv", ",".join(SHIPMENTS.names), *booking_lines, "torn,line"
    )
    write_text_file(f"{raw_dirs[1]}/a.csv", ",".join(BILLING.names), *billing_lines)
    return raw_dirs


def write_scan_feed(root: str, hour: int, *scans: dict, tail: str = "") -> None:
    """Write scans as a single line of concatenated JSON to an hourly raw-zone partition."""
    path = f"{Zones(root).raw('scan_events')}/2024/03/09/{hour:02}/delivery"
    write_text_file(path, "".join(map(json.dumps, scans)) + tail)


def read_csv_records(directory: str) -> list[dict]:
    texts = (path.read_text() for path in Path(directory).glob("*.csv"))
    return [record for text in texts for record in csv.DictReader(text.splitlines())]


def read_json_records(directory: str) -> list[dict]:
    texts = (path.read_text() for path in Path(directory).glob("*.json"))
    return [json.loads(line) for text in texts for line in text.splitlines()]


def read_shipment_ids(store: OperationalStore, table_name: str) -> list[str]:
    return sorted(row.shipment_id for row in store.read(table_name).collect())


def inject_crash_after_write(patch: pytest.MonkeyPatch, last: str) -> None:
    original_write = operational.write_table

    def write_then_crash(df, directory, name):
        original_write(df, directory, name)
        if name == last:
            raise Stopped

    patch.setattr(operational, "write_table", write_then_crash)


@pytest.fixture
def raw_root(root):
    write_csv_exports(
        root, ["ON-TIME", "LATE", "UNSEEN", "TWICE", "TWICE"], ["ON-TIME", "LATE", "?"]
    )
    write_scan_feed(
        root, 8, scan("1", "LATE"), attempt("2", "LATE", LATE), tail='{"event_id": "cut'
    )
    write_scan_feed(root, 9, attempt("3", "ON-TIME"))
    return root


EXPECTED_RAW_OUTCOMES = {
    "ON-TIME": (False, 0.0),
    "LATE": (True, 10.005),
    "UNSEEN": (None, 0.0),
}


def test_full_run_loads_raw_files_into_sql_table_idempotently(spark, raw_root):
    for _ in range(2):
        full_run.run_all(spark, raw_root, "full_run")
        final_df = spark.table("full_run")
        assert (
            collect_by_key(final_df, "shipment_id", "is_breached", "credit_liability")
            == EXPECTED_RAW_OUTCOMES
        )

    quarantined_df = read_table(
        spark, Zones(raw_root).transformed, "quarantine_billing"
    )
    assert collect_by_key(quarantined_df, "shipment_id", "quarantine_reason") == {
        "?": "orphaned"
    }
    for name, text in {
        "shipments": "torn,line",
        "scan_events": '{"event_id": "cut',
    }.items():
        [row] = extract.read_corrupt_records(spark, raw_root, name).collect()
        assert row.unreadable_text == text
        assert Zones(raw_root).raw(name) in row.file_name


def test_full_run_reports_failed_stage_aborts_and_can_resume(spark, raw_root):
    def fail(*_):
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        full_run.StageFailed
    ) as exc_info:
        patch.setattr(full_run, "run_transform", fail)
        full_run.run_all(spark, raw_root, "resumed_run")
    assert exc_info.value.stage == "transform"
    assert not Path(Zones(raw_root).final).exists()
    assert not spark.catalog.tableExists("resumed_run")

    final_df = full_run.run_all(
        spark, raw_root, "resumed_run", start_at=exc_info.value.stage
    )
    assert (
        collect_by_key(final_df, "shipment_id", "is_breached", "credit_liability")
        == EXPECTED_RAW_OUTCOMES
    )


def test_bookings_are_preserved_through_sync_unload_and_extract(spark, root, tmp_path):
    stale_dir = append_parquet_files(
        tmp_path / "stale", shipments=[booking("GONE")], billing=[bill("GONE")]
    )
    edge_case = booking(
        "A",
        region='Isle,\n"Outer" ',
        booking_timestamp=datetime(2024, 3, 4, 1, 2, 3, 4),
    )
    fresh_dir = append_parquet_files(
        tmp_path / "fresh",
        shipments=[edge_case, edge_case],
        billing=[bill("A", "-0.50")],
    )
    for source_dir in (stale_dir, fresh_dir):
        warehouse.run_sync(spark, root, partial(read_table, spark, source_dir))
        warehouse.run_unload(spark, root)
    write_scan_feed(root, 8)
    extract.run_extract(spark, root)
    for name in BOOKING_TABLES:
        assert_same_rows(
            extract.read_typed(spark, root, name), read_table(spark, fresh_dir, name)
        )


@pytest.mark.parametrize("region", ["North\nEast", "North\rEast"])
def test_line_break_in_booking_field_preserves_credit(spark, root, tmp_path, region):
    tables = {"shipments": [booking("A", region=region)], "billing": [bill("A")]}
    warehouse.run_unload(spark, root, append_parquet_files(tmp_path / "old", **tables))
    write_scan_feed(root, 8, attempt("1", "A", LATE))
    final_df = full_run.run_all(spark, root, "broken_lines")
    assert collect_by_key(final_df, "shipment_id", "region", "credit_liability") == {
        "A": (region, 10.005)
    }


def test_partially_written_table_is_not_unloaded_as_empty(spark, raw_root):
    billing_df = table(spark, "billing", [bill("A")])
    failing_df = billing_df.distinct().withColumn(
        "shipment_id", F.raise_error("disk lost").cast("string")
    )
    tables = {
        "shipments": table(spark, "shipments", [booking("A")]),
        "billing": failing_df,
    }
    with pytest.raises(Exception, match="disk lost"):
        warehouse.run_sync(spark, raw_root, tables.get)
    with pytest.raises(Unfinished):
        warehouse.run_unload(spark, raw_root)
    assert len(read_csv_records(Zones(raw_root).raw("billing"))) == 3


def test_interrupted_seeding_resumes_without_overwriting_store(spark, root, tmp_path):
    store = OperationalStore(spark, root)
    source_dir = append_parquet_files(
        tmp_path / "old", shipments=[booking("A")], billing=[bill("A")]
    )
    write_table(
        table(spark, "shipments", [booking("KEPT")]),
        Zones(root).operational,
        "shipments",
    )
    Path(Zones(root).operational, "billing.parquet", "_temporary").mkdir(parents=True)
    with pytest.raises(Unfinished):
        warehouse.run_sync(spark, root)

    store.create_from(source_dir)
    assert (
        read_shipment_ids(store, "shipments"),
        read_shipment_ids(store, "billing"),
    ) == (["KEPT"], ["A"])
    with pytest.raises(FileExistsError):
        store.create_from(source_dir)


def test_interrupted_history_import_resumes_without_duplicates(spark, root, tmp_path):
    store = OperationalStore(spark, root)
    too_long_id = "L" * 21
    store.create_from(
        append_parquet_files(tmp_path / "old", shipments=[booking("OLD")], billing=[])
    )
    csv_dirs = write_csv_exports(
        root, ["OLD", "NEW", "TWICE", "TWICE", too_long_id], ["OLD", "NEW", "TWICE"]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        inject_crash_after_write(patch, "shipments")
        store.import_history("archive", *csv_dirs)
    assert (
        read_shipment_ids(store, "shipments"),
        read_shipment_ids(store, "billing"),
    ) == (["OLD"], [])

    for _ in range(2):
        assert_same_rows(
            store.import_history("archive", *csv_dirs),
            [
                ("shipments", "OLD", "exists"),
                ("shipments", "NEW", "inserted"),
                *[("shipments", "TWICE", "duplicate")] * 2,
                ("shipments", too_long_id, "too_long"),
                ("billing", "OLD", "inserted"),
                ("billing", "NEW", "inserted"),
                ("billing", "TWICE", "orphaned"),
            ],
        )
        assert (
            read_shipment_ids(store, "shipments")
            == read_shipment_ids(store, "billing")
            == ["NEW", "OLD"]
        )


def test_sync_never_publishes_new_booking_without_its_bill(spark, root, tmp_path):
    def read_synced_ids(name: str) -> list[str]:
        df = read_table(spark, warehouse.current_folder(spark, root), name)
        return [row.shipment_id for row in df.collect()]

    def crash_before_billing_write(df, path):
        if path.endswith("billing"):
            raise Stopped
        original_replace(df, path)

    store = OperationalStore(spark, root)
    original_replace = operational.replace_parquet
    store.create_from(append_parquet_files(tmp_path / "old", shipments=[], billing=[]))
    csv_dirs = write_csv_exports(root, ["NEW"], ["NEW"])
    crash_scenarios = [
        (
            lambda patch: patch.setattr(
                operational, "replace_parquet", crash_before_billing_write
            ),
            [],
        ),
        (lambda patch: inject_crash_after_write(patch, "shipments"), ["NEW"]),
    ]
    for inject_crash, expected_ids in crash_scenarios:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            inject_crash(patch)
            store.import_history("archive", *csv_dirs)
        warehouse.run_sync(spark, root)
        assert (
            read_synced_ids("shipments") == read_synced_ids("billing") == expected_ids
        )


def test_next_load_recovers_bill_for_interrupted_booking(spark, root):
    store = OperationalStore(spark, root)
    fuel_row = {"index_month": date(2024, 3, 1), "fuel_surcharge_pct": Decimal("0.1")}
    rate_row = rate("GROUND", 3, base_date=date(2024, 3, 4))
    pricing_dfs = table(spark, "rate_card", [rate_row]), table(
        spark, "fuel_index", [fuel_row]
    )
    rows = [request(1, "A"), request(1, "A"), request(2, "A"), request(3, None)]
    morning_df = table(spark, "booking_requests", rows)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        inject_crash_after_write(patch, "shipments")
        store.take_bookings("morning", morning_df, *pricing_dfs)
    assert (
        read_shipment_ids(store, "shipments")
        == read_shipment_ids(store, "billing")
        == []
    )

    evening_df = table(spark, "booking_requests", [request(4, "A"), request(5, "B")])
    outcomes_df = store.take_bookings("evening", evening_df, *pricing_dfs)
    assert collect_by_key(outcomes_df, "request_id", "outcome") == {
        4: "exists",
        5: "inserted",
    }
    outcomes_df = store.take_bookings("morning", morning_df, *pricing_dfs)
    assert collect_by_key(outcomes_df, "request_id", "outcome", "total_billed") == {
        1: ("inserted", Decimal("11.08")),
        2: ("duplicate", None),
        3: ("invalid", None),
    }
    assert (
        read_shipment_ids(store, "shipments")
        == read_shipment_ids(store, "billing")
        == ["A", "B"]
    )


def as_delivery(spark, *tables: list[dict]) -> Inputs:
    return Inputs._make(
        table(spark, name, rows) for name, rows in zip(SOURCE_TABLES, tables)
    )


def test_incremental_merges_match_full_rebuild(spark, root, tmp_path):
    make_batch = partial(as_delivery, spark)
    scans = [attempt("1", "A", LATE), attempt("2", "B", LATE)]
    bookings = [booking(shipment_id) for shipment_id in "ABCD"]
    bills = [bill("A"), bill("B")]
    initial_dir = append_parquet_files(
        tmp_path / "old", shipments=bookings, billing=bills, scan_events=scans
    )
    merged = MergedFinal(spark, root, initial_dir)
    duplicate_scan = scan("1", "ELSEWHERE")
    new_scan = attempt("3", "E", LATE)
    first_batch = make_batch(
        [booking("C"), booking("C"), booking("E")], [], [duplicate_scan]
    )
    second_batch = make_batch([booking("D")], [bill("B", "50")], [new_scan])

    with pytest.raises(OutOfOrder):
        merged.merge(2, second_batch)
    change_types = {"A": "update", "C": "delete", "E": "insert"}
    assert (
        collect_by_key(merged.merge(1, first_batch), "shipment_id", "change_type")
        == change_types
    )
    changes_df = merged.merge(2, second_batch)
    assert collect_by_key(changes_df, "shipment_id", "credit_liability") == {
        "B": 25.0,
        "E": None,
    }
    assert (
        collect_by_key(merged.merge(1, first_batch), "shipment_id", "change_type")
        == change_types
    )

    rebuild_dir = append_parquet_files(
        tmp_path / "rebuilt",
        shipments=[booking(shipment_id) for shipment_id in "ABCCDE"],
        billing=[bill("A"), bill("B", "50")],
        scan_events=[*scans, duplicate_scan, new_scan],
    )
    assert_matches_sql(
        merged.table.read().toArrow(), rebuild_dir, load_spec_sql("final_shipments")
    )


def test_retry_completes_merge_interrupted_between_table_writes(
    big_spark, root, tmp_path
):
    tables = generate_edge_case_tables()
    original_apply = KeyedTable.apply
    scans = tables["scan_events"]
    booking_tables = {name: tables[name] for name in BOOKING_TABLES}
    initial_dir = append_parquet_files(
        tmp_path / "old", **booking_tables, scan_events=scans[::3]
    )
    merged = MergedFinal(big_spark, root, initial_dir)
    for batch_id, last in enumerate(["events", "final"], start=1):

        def apply_then_crash(self, changes, version, last=last):
            original_apply(self, changes, version)
            if self.path.endswith(last):
                raise Stopped

        batch = as_delivery(big_spark, [], [], scans[batch_id::3])
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(KeyedTable, "apply", apply_then_crash)
            merged.merge(batch_id, batch)
        with pytest.raises(OutOfOrder):
            merged.merge(batch_id + 1, batch)
        merged.merge(batch_id, batch)

    rebuild_dir = append_parquet_files(
        tmp_path / "whole", **booking_tables, scan_events=scans
    )
    assert_matches_sql(
        merged.table.read().toArrow(), rebuild_dir, load_spec_sql("final_shipments")
    )


def test_gold_tables_match_queries_when_latest_booking_is_quarantined(
    spark, root, sample_dir, tmp_path
):
    latest_bookings = [booking("TWICE", booking_timestamp=datetime(2026, 1, 2))] * 2
    source_dir = append_parquet_files(tmp_path / "tables", shipments=latest_bookings)
    for name in SOURCE_TABLES:
        write_table(read_table(spark, sample_dir, name), source_dir, name, "append")
    run_transform(spark, root, source_dir)
    load.run_load(spark, root)
    gold.run_gold(spark, root)
    queries = {
        "credit_forecast": "finance_credit_forecast",
        "monthly_tier": "gold_monthly_tier",
    }
    queries["quarterly_tier"] = "gold_quarterly_tier"
    for name in [
        *queries,
        "next_quarter_liability",
        "liability_correlations",
        "ops_fda_report",
    ]:
        published_df = spark.read.parquet(Zones(root).gold(name))
        assert_same_rows(
            published_df, QUERIES[queries.get(name, name)](spark, source_dir)
        )


def test_scan_backfill_is_idempotent(spark, root, tmp_path):
    source_dir = append_parquet_files(
        tmp_path / "tables", shipments=map(booking, "ABC"), billing=[bill("B")]
    )
    write_scan_feed(root, 8, attempt("1", "A"))
    history_df = table(spark, "scan_events", [attempt("2", "B", LATE)])
    for _ in range(2):
        gain_df = backfill_scan_history(spark, root, history_df, source_dir)
        assert_same_rows(gain_df, [("2024Q1", 3, 2, 1, 0.0, 10.005)])
    assert_same_rows(
        spark.read.parquet(Zones(root).gold("scan_backfill_gain")), gain_df
    )

    breaches = {"A": False, "B": True, "C": None}
    assert (
        collect_by_key(
            read_final(spark, Zones(root).final), "shipment_id", "is_breached"
        )
        == breaches
    )
    assert (
        collect_by_key(load.run_load(spark, root), "shipment_id", "is_breached")
        == breaches
    )


def test_scan_history_is_gzipped_with_max_records_per_file(
    spark, root, tmp_path, monkeypatch
):
    monkeypatch.setitem(GZIP_OPTIONS, "maxRecordsPerFile", "2")
    source_dir = append_parquet_files(
        tmp_path / "tables", shipments=map(booking, "ABC"), billing=[bill("B")]
    )
    scans = [attempt("1", "A"), attempt("2", "B", LATE), scan("3", "C")]
    history_df = table(spark, "scan_events", scans).coalesce(1)
    gain_df = backfill_scan_history(spark, root, history_df, source_dir)
    assert_same_rows(gain_df, [("2024Q1", 3, 3, 1, 0.0, 10.005)])
    files = sorted(Path(Zones(root).scan_history).glob("part-*"))
    lines_per_file = [gzip.decompress(file.read_bytes()).splitlines() for file in files]
    assert [
        [json.loads(line)["event_id"] for line in lines] for lines in lines_per_file
    ] == [["1", "2"], ["3"]]


def test_silver_job_writes_quality_findings_and_logs_conflicts(
    spark, root, tmp_path, caplog
):
    source_dir = append_parquet_files(
        tmp_path / "tables",
        shipments=[
            *map(booking, "AB"),
            booking("UNSEEN", booking_timestamp=datetime(2024, 4, 1)),
        ],
        billing=[bill("A"), bill("?"), bill("?")],
        scan_events=[
            *(scan("copy", "A", timestamp) for timestamp in (EARLY_TIMESTAMP, LATE)),
            attempt("misread", "A", result="success"),
            scan("timeless", "A", "noon"),
            scan("orphan", "?"),
            *(attempt(event_id, "B") for event_id in ("once", "twice")),
        ],
    )
    with caplog.at_level(logging.WARNING, silver.__name__):
        silver.run_silver(spark, root, source_dir)
    assert "2 scans conflict" in caplog.text

    expected_ids_by_output = {
        "final_shipments": ["A", "B", "UNSEEN"],
        "quarantined_bills": ["?"],
        "orphaned_scans": ["orphan"],
        "duplicate_scans": ["copy", "copy"],
        "invalid_attempts": ["misread"],
        "zero_scan_shipments": ["UNSEEN"],
        "timestamp_anomalies": ["timeless"],
        "double_delivered_scans": ["once", "twice"],
    }
    for name, expected in expected_ids_by_output.items():
        records = read_csv_records(Zones(root).silver(name))
        assert (
            sorted(next(iter(record.values())) for record in records) == expected
        ), name


def test_previews_contain_complete_rows_in_source_format(spark, root):
    tables = {
        "billing": table(spark, "billing", map(bill, "CAB")),
        "scan_events": table(
            spark, "scan_events", [scan(key, "A") for key in (None, "2", "1")]
        ),
    }
    exports.write_previews(spark, root, tables, size=2)
    bills = read_csv_records(Zones(root).preview("billing"))
    assert [(row["shipment_id"], row["total_billed"]) for row in bills] == [
        ("A", "20.01"),
        ("B", "20.01"),
    ]
    assert read_json_records(Zones(root).preview("scan_events")) == [
        scan("1", "A"),
        scan("2", "A"),
    ]


def test_series_export_overwrites_previous_export(spark, root):
    schema = "service_tier string, start string, target array<double>, cat array<int>"
    series_df = spark.createDataFrame(
        [("GROUND", "2024-01-01", [1.0, 0.0, 2.5], [0])], schema
    )
    full_series = {"start": "2024-01-01", "target": [1.0, 0.0, 2.5]}

    exports.export_series(series_df, root, holdout=1)
    assert read_json_records(Zones(root).series("train")) == [
        full_series | {"target": [1.0, 0.0]}
    ]
    exports.export_series(series_df, root)
    for split in ("train", "test"):
        assert read_json_records(Zones(root).series(split)) == [full_series]
        assert read_json_records(Zones(root).series(f"{split}_cat")) == [
            full_series | {"cat": [0]}
        ]
