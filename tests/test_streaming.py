"""Test the streaming jobs across multiple micro-batches, restarts and batch replays."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest

from parcelpledge.jobs.extract import read_raw_scan_lines
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators import deltas
from parcelpledge.plans.specs import load_spec_sql
from parcelpledge.sources.tables import read_table, stream_table
from parcelpledge.streaming import alerts, final_refresh, ingest
from parcelpledge.streaming.catalog import STREAMS
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql
from tests.rows import (
    EARLY_TIMESTAMP,
    LATE,
    append_parquet_files,
    attempt,
    bill,
    booking,
    collect_by_key,
    scan,
)

SQL_SPEC_BY_JOB = {
    "land": "stream_land_scans",
    "extract": "stream_extract_scans",
    "route": "stream_orphan_split",
    "first-attempts": "stream_first_attempts",
    "match": "stream_match_bookings",
    "hub-activity": "stream_hub_daily_activity",
    "alerts": "stream_breach_alerts",
    "refresh": "stream_final_refresh",
}


class StreamingJobHarness:
    """Run a streaming job on its own source directory, restarting it for each input batch."""

    def __init__(self, spark, job: str, base_dir: Path, **static):
        self.spark, self.job = spark, STREAMS[job]
        self.source = append_parquet_files(base_dir / "source", **static)
        self.folder = str(base_dir / "output")

    def deliver(self, **tables) -> None:
        append_parquet_files(self.source, **tables)
        self.job.follow(self.spark, self.source, self.folder).awaitTermination()

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash just after writing that batch."""
        commits_dir = Path(self.folder, "_checkpoint", "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def stored(self):
        return self.job.read(self.spark, self.folder)


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Yield a future per job that streams the edge-case tables in three batches, replaying one."""
    tables = generate_edge_case_tables()

    def run_with_replay(name: str, base_dir: Path) -> StreamingJobHarness:
        job = STREAMS[name]
        harness = StreamingJobHarness(
            spark, name, base_dir, **{table: tables[table] for table in job.static}
        )
        for batch_index in range(3):
            harness.deliver(
                **{table: tables[table][batch_index::3] for table in job.followed}
            )
            if batch_index == 1:
                harness.forget_last_commit()
        return harness

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_with_replay, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("job", SQL_SPEC_BY_JOB)
def test_output_matches_sql_after_restarts_and_replays(interrupted, job):
    harness = interrupted[job].result()
    assert_matches_sql(
        harness.stored().toArrow(), harness.source, load_spec_sql(SQL_SPEC_BY_JOB[job])
    )


def test_deduplication_emits_one_intact_row_per_event_id(spark, interrupted):
    harness = interrupted["deduplicate"].result()
    input_rows = to_sorted_rows(read_table(spark, harness.source, "scan_events"))
    output_rows = to_sorted_rows(harness.stored())
    assert sorted(row[0] for row in output_rows) == sorted(
        {row[0] for row in input_rows} - {None}
    )
    assert set(output_rows) <= set(input_rows)
    null_id_df = ingest.read_deduplicated(spark, harness.folder, ingest.NO_ID)
    assert_same_rows(null_id_df, [row for row in input_rows if row[0] is None])


def test_extract_retains_malformed_records(spark, interrupted, awkward_dir):
    malformed_df = ingest.read_malformed_records(
        spark, interrupted["extract"].result().folder
    )
    sql = f"""
        SELECT line_no, unreadable_text FROM ({load_spec_sql("unreadable_text")})
        WHERE table_name = 'scan_events'
    """
    assert_same_rows(
        malformed_df.select("line_id", "unreadable_text"), run_sql(awkward_dir, sql)
    )


def test_deduplication_drops_duplicates_within_retention_window(spark, root, tmp_path):
    for scans in (
        [scan("1", "A", "2031-01-01T00:00:00")],
        [scan("1", "B"), scan("2", "C", None)],
    ):
        stream = stream_table(
            spark, append_parquet_files(tmp_path, scan_events=scans), "scan_events"
        )
        ingest.start_deduplicating(
            stream, root, remember_for="1 day"
        ).awaitTermination()
    deduplicated_df = ingest.read_deduplicated(spark, root)
    assert collect_by_key(deduplicated_df, "event_id", "shipment_id") == {
        "1": "A",
        "2": "C",
    }


def test_live_landing_query_stays_active_and_feeds_batch_extract(spark, root, tmp_path):
    line = {"line_id": 1, "arrived_at": datetime(2024, 3, 9, 23, 59), "line_text": "{}"}
    source_dir = append_parquet_files(tmp_path / "source", scan_feed=[line])
    landing_dir = Zones(root).landing
    query = STREAMS["land"].follow(spark, source_dir, landing_dir, live=True)
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(0.2)
        assert query.isActive
    finally:
        query.stop()
    assert Path(landing_dir, "arrival_date=2024-03-09", "arrival_hour=23").is_dir()
    assert_same_rows(read_raw_scan_lines(spark, root).select("line_text"), [("{}",)])


def test_alert_is_inserted_updated_and_deleted_without_duplicates(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, "alerts", tmp_path, shipments=[booking("A")], billing=[bill("A")]
    )
    table = alerts.alert_table(spark, harness.folder)
    steps = [
        (LATE, [("insert", 2, 10.005)]),
        (LATE, []),
        ("2024-03-08T08:00:00", [("update", 1, 10.005)]),
        (EARLY_TIMESTAMP, [("delete", 1, 10.005)]),
    ]
    for timestamp, expected in steps:
        harness.deliver(scan_events=[attempt("1", "A", timestamp)])
        changes = table.changes(table.version)
        actual = changes.select("change_type", "days_late", "credit_liability")
        assert_same_rows(actual, expected)
    assert harness.stored().isEmpty()


def test_later_scans_retract_results_for_affected_shipments_only(any_spark, tmp_path):
    shipment_ids = ["REPLAYED", "DOUBLED", "OVERTAKEN", "SETTLED"]
    harness = StreamingJobHarness(
        any_spark, "refresh", tmp_path, shipments=map(booking, shipment_ids), billing=[]
    )
    harness.deliver(
        scan_events=[
            attempt(shipment_id, shipment_id, LATE) for shipment_id in shipment_ids
        ]
    )
    assert collect_by_key(harness.stored(), "shipment_id", "fda") == dict.fromkeys(
        shipment_ids, 1
    )

    harness.deliver(
        scan_events=[
            scan("REPLAYED", "ELSEWHERE"),
            attempt(None, "DOUBLED"),
            attempt("earlier", "OVERTAKEN", EARLY_TIMESTAMP, "FAILED_REFUSED"),
        ]
    )
    assert collect_by_key(
        harness.stored(), "shipment_id", "fda", "actual_delivery_date"
    ) == {
        "REPLAYED": (None, None),
        "DOUBLED": (None, None),
        "OVERTAKEN": (0, date(2024, 3, 9)),
        "SETTLED": (1, date(2024, 3, 9)),
    }
    table = final_refresh.refreshed_table(any_spark, harness.folder)
    assert set(
        collect_by_key(table.changes(table.version), "shipment_id", "fda")
    ) == set(shipment_ids[:3])


def test_attempt_is_retracted_once_when_batch_timestamp_goes_backward(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, "refresh", tmp_path, shipments=[booking("A")], billing=[]
    )
    harness.deliver(
        scan_events=[attempt("1", "A", EARLY_TIMESTAMP), attempt("2", "A", LATE)]
    )

    # Replay the batch with a far-future timestamp so that all later batches appear older.
    harness.forget_last_commit()
    offsets_dir = Path(harness.folder, "_checkpoint", "offsets")
    patched_log = (
        (offsets_dir / "0")
        .read_text()
        .replace('"batchTimestampMs":1', '"batchTimestampMs":3')
    )
    (offsets_dir / "0").write_text(patched_log)
    (offsets_dir / ".0.crc").unlink()

    for _ in range(2):
        harness.deliver(scan_events=[scan("2", "ELSEWHERE")])
        assert collect_by_key(harness.stored(), "shipment_id", "is_breached") == {
            "A": False
        }
    harness.deliver(scan_events=[attempt("3", "A", LATE)])
    assert collect_by_key(harness.stored(), "shipment_id", "is_breached") == {"A": None}

    ledger = deltas.ledger_table(spark, f"{harness.folder}/ledger")
    active_entries = spark.read.parquet(ledger.compact()).select("entry")
    assert_same_rows(active_entries, [("event 1",), ("event 3",)])
