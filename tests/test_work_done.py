"""Check file scans and shuffle volume for end-to-end jobs using Spark's event log."""

import json
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from parcelpledge.jobs.merge import MergedFinal
from parcelpledge.jobs.transform import transform_tables
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators import keys, skew
from parcelpledge.operators.deltas import Inputs
from parcelpledge.operators.ranks import get_values_at_ranks
from parcelpledge.plans.catalog import QUERIES
from parcelpledge.schemas import SOURCE_TABLES
from parcelpledge.session import configured
from parcelpledge.sources.tables import read_table
from parcelpledge.streaming.catalog import STREAMS
from parcelpledge.streaming.ingest import deduplicate_scans
from tests.rows import LATE, append_parquet_files, attempt, bill, booking, scan, table

_STORED_TABLE_PATTERN = re.compile(r"snapshots/version|/guarantees_|/booked_labels_")


@pytest.fixture
def events_of(spark, tmp_path_factory):
    """Provide a function that runs a job with a dedicated event log and returns its events."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def capture_events(session, job: Callable[[], object]) -> list[dict]:
        log_dir = tmp_path_factory.mktemp("events")
        listener_args = (
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            with configured(session, {"spark.sql.maxMetadataStringLength": "10000"}):
                job()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return [json.loads(line) for line in (log_dir / "job").read_text().splitlines()]

    return capture_events


def get_file_scans(events: list[dict]) -> list[tuple[str, list[str]]]:
    """Return each planned file scan's location and its ancestor operators, nearest first."""

    def walk(node: dict, ancestors: list[str]) -> Iterator[tuple[str, list[str]]]:
        if location := node["metadata"].get("Location"):
            yield location, ancestors
        for child in node["children"]:
            yield from walk(child, [node["nodeName"], *ancestors])

    plans = [
        event["sparkPlanInfo"]
        for event in events
        if event["Event"].endswith("ExecutionStart")
    ]
    return [file_scan for plan in plans for file_scan in walk(plan, [])]


def assert_stored_tables_filtered_before_shuffle(events: list[dict]) -> None:
    """Assert that every scan of a stored table is filtered by a join before any shuffle."""
    scan_ancestors = [
        nodes
        for path, nodes in get_file_scans(events)
        if _STORED_TABLE_PATTERN.search(path)
    ]
    assert scan_ancestors
    for nodes in scan_ancestors:
        assert "Join" in next(
            node for node in nodes if re.search("Join|Exchange", node)
        ), nodes


def shuffled_rows(events: list[dict]) -> int:
    tasks = (
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    )
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def shuffled_bytes(events: list[dict]) -> int:
    tasks = (
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    )
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


@pytest.mark.parametrize(
    "query", ["silver_final_shipments", "quality_summary", "transform_job"]
)
def test_multi_output_jobs_read_scans_at_most_three_times(
    spark, events_of, sample_dir, query
):
    events = events_of(spark, lambda: QUERIES[query](spark, sample_dir).collect())
    paths = [path for path, _ in get_file_scans(events)]
    assert 2 <= sum(f"{sample_dir}/scan_events.parquet" in path for path in paths) <= 3


def test_transform_does_not_shuffle_unique_event_ids_or_full_bookings(
    spark, events_of, root
):
    num_rows = 2_000
    id_hash = F.sha2(F.col("id").cast("string"), 512)

    def replicate_row(name: str, row: dict, **columns):
        df = table(spark, name, [row]).withColumn(
            "id", F.explode(F.lit(list(range(num_rows))))
        )
        return df.withColumns(
            {"shipment_id": F.col("id").cast("string"), **columns}
        ).drop("id")

    bookings = replicate_row("shipments", booking("A"), region=id_hash)
    bills = replicate_row("billing", bill("A"))
    scans = replicate_row("scan_events", scan("1", "A"), event_id=id_hash)
    events = events_of(spark, partial(transform_tables, root, bookings, bills, scans))
    assert shuffled_bytes(events) < 128 * num_rows
    for name in ("clean_shipments", "clean_billing"):
        assert read_table(spark, Zones(root).transformed, name).count() == num_rows


def test_key_list_too_large_to_broadcast_shuffles_only_candidates(
    spark, events_of, monkeypatch
):
    monkeypatch.setattr(skew, "KEY_LIST_BYTES", 0)
    df = spark.range(0, 20_100, numPartitions=2).selectExpr("string(id % 20000) AS key")
    duplicate_keys = keys.find_duplicate_keys(df, "key")

    def exclude_duplicate_keys() -> None:
        assert duplicate_keys.without(df).count() == 19_900

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert shuffled_rows(events_of(spark, exclude_duplicate_keys)) < 1_000


def test_merge_avoids_history_shuffle_and_plan_growth(
    big_spark, events_of, root, tmp_path
):
    scans = [attempt(shipment_id, shipment_id, LATE) for shipment_id in "ABCD"]
    tables = {"shipments": map(booking, "ABCD"), "billing": [], "scan_events": scans}
    initial_dir = append_parquet_files(tmp_path / "old", **tables)
    merged = MergedFinal(big_spark, root, initial_dir)
    plan_sizes = []
    merged.open()
    for batch_id, shipment_id in enumerate("ABC", start=1):
        rows = [
            [booking(f"new {shipment_id}")],
            [bill(shipment_id)],
            [scan(shipment_id, "ELSEWHERE")],
        ]
        batch = Inputs._make(map(partial(table, big_spark), SOURCE_TABLES, rows))
        events = events_of(big_spark, partial(merged.merge, batch_id, batch))
        assert_stored_tables_filtered_before_shuffle(events)
        assert not any(initial_dir in path for path, _ in get_file_scans(events))
        plan_sizes.append(
            sum(len(ancestors) for _, ancestors in get_file_scans(events))
        )
    assert plan_sizes[2] <= plan_sizes[1]


@pytest.mark.parametrize("job", ["route", "alerts", "refresh"])
def test_micro_batch_filters_stored_tables_before_shuffle(
    big_spark, events_of, root, tmp_path, job
):
    source_dir = append_parquet_files(
        tmp_path / "source", shipments=map(booking, "AB"), billing=[bill("A")]
    )

    def run_micro_batch() -> None:
        append_parquet_files(source_dir, scan_events=[attempt("1", "A", LATE)])
        STREAMS[job].follow(big_spark, source_dir, root).awaitTermination()

    run_micro_batch()
    assert_stored_tables_filtered_before_shuffle(events_of(big_spark, run_micro_batch))


def test_salting_scales_with_rows_per_key_not_partition_count(
    big_spark, events_of, tmp_path
):
    timestamps = [datetime(2024, 4, 1) + timedelta(hours=hour) for hour in range(60)]
    bookings = [
        booking("TEST", booking_timestamp=timestamp) for timestamp in timestamps
    ]
    scans = [scan(str(event_id), "TEST") for event_id in range(60)]
    source_dir = append_parquet_files(tmp_path, shipments=bookings, scan_events=scans)

    def run_query(num_partitions: int) -> None:
        with configured(
            big_spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            assert (
                len(QUERIES["timestamp_anomalies"](big_spark, source_dir).collect())
                == 60 * 60
            )

    baseline_rows, scaled_rows = (
        shuffled_rows(events_of(big_spark, partial(run_query, n))) for n in (3, 24)
    )
    assert scaled_rows < 1.25 * baseline_rows


def test_grid_join_distributes_skewed_key_on_either_side(big_spark):
    single_row_df = big_spark.range(1).selectExpr("'TEST' AS key", "id AS few")
    skewed_df = big_spark.range(400).selectExpr("'TEST' AS key", "id AS many")
    for join_inputs in ((single_row_df, skewed_df), (skewed_df, single_row_df)):
        joined = skew.grid_join(*join_inputs, ["key"]).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            row["count"] for row in joined.groupBy("task").count().collect()
        ]
        assert sum(partition_sizes) == 400 and max(partition_sizes) < 250


def test_deduplication_reduces_hot_event_id_to_one_row_per_task(spark, events_of):
    scans = spark.range(0, 1_000, numPartitions=1)
    scans = scans.selectExpr("if(id % 2 = 0, 'stuck', string(id)) AS event_id")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        events = events_of(spark, deduplicate_scans(scans).collect)
    stage = next(
        event for event in events if event["Event"] == "SparkListenerStageCompleted"
    )
    metrics = stage["Stage Info"]["Accumulables"]
    row_counts = {
        metric["Value"]
        for metric in metrics
        if metric["Name"] == "number of output rows"
    }
    assert row_counts == {"1000", "501"}


def test_large_group_percentile_shuffles_counts_instead_of_rows(spark, events_of):
    df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "'A' AS key", "id << 30 AS value"
    )
    ranks_df = spark.range(1).selectExpr("'A' AS key", "45000L AS place")

    def run_query() -> None:
        assert get_values_at_ranks(df, ranks_df, "key", "value").collect() == [
            ("A", 44_999 << 30)
        ]

    assert shuffled_rows(events_of(spark, run_query)) < 2_500
