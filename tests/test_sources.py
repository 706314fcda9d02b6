"""Test file I/O, catalog registration, keyed tables and scratch storage."""

import os
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from parcelpledge.schemas import FINAL_SHIPMENTS, INT, SHIPMENTS, TEXT, struct
from parcelpledge.session import run_concurrently
from parcelpledge.sources import csv_files, final_table, jdbc, scratch
from parcelpledge.sources.keyed_table import KeyedTable, diff_snapshots
from parcelpledge.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.rows import (
    append_parquet_files,
    write_text_file,
    booking,
    collect_by_key,
    table,
)

# Synthetic values covering every CSV quoting edge case.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '",',
        "\\",
        '\\"',
        "\\N",
    ),
    *(
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "end\r",
        "\n",
        "#note",
        "null",
        "NULL",
        "\x00",
        "﻿x",
    ),
    *("Zoë", "Zoë", "\U0001f4e6", " ", "long " * 20_000, "shipment_id", 'a\x00"b'),
]


@pytest.fixture
def hard_bookings(spark):
    microsecond_timestamp = datetime(2024, 3, 4, 9, 30, 0, 1)
    rows = (
        booking(
            text,
            region=text,
            booking_timestamp=microsecond_timestamp,
            is_guaranteed=flag,
        )
        for text in EDGE_CASE_STRINGS
        for flag in (True, False, None)
    )
    return table(spark, "shipments", [*rows, {}])


def test_staged_csv_round_trip_preserves_all_values(spark, root, hard_bookings):
    csv_files.write_csv(hard_bookings, root)
    assert_same_rows(csv_files.read_csv(spark, root, SHIPMENTS), hard_bookings)


def test_csv_export_preserves_text_but_writes_empty_strings_as_null(
    spark, root, hard_bookings
):
    csv_files.export_csv(hard_bookings, root)
    fields = csv_files.read_csv_fields(spark, root, SHIPMENTS)
    expected = [
        (text or None,) * 2 + (flag,)
        for text in EDGE_CASE_STRINGS
        for flag in ("t", "f", None)
    ]
    exported = fields.select("shipment_id", "region", "is_guaranteed")
    assert_same_rows(exported, [*expected, [None] * 3])


def test_external_csv_is_parsed_line_by_line_alongside_multiline_export(spark, root):
    csv_files.export_csv(
        table(spark, "shipments", [booking("A", region="North\nEast")]), root
    )
    # Malformed input: a record split across lines, a blank line and two with far too many fields.
    split_lines = ['B,2024-03-04 09:30:00,2024-03-07,"North', 'East",,GROUND,t,2.5']
    wide_lines = [
        f"C,,,{region},,,," + ",x" * 100_000 for region in ("plain", '"one\rtwo"')
    ]
    write_text_file(
        f"{root}/outside.csv",
        ",".join(SHIPMENTS.names),
        *split_lines,
        "",
        *wide_lines,
        '"D",,,end\r',
    )
    fields = csv_files.read_csv_fields(spark, root, SHIPMENTS)
    expected = [
        ("A", "North\nEast"),
        (None, None),
        ('East"', "t"),
        (None, None),
        ("C", "plain"),
    ]
    expected += [("C", "one\rtwo"), ("D", "end")]
    assert_same_rows(fields.select("shipment_id", "region"), expected)
    assert_same_rows(
        fields.where("shipment_id IS NULL").select("line_text"),
        [[split_lines[0]], [""]],
    )


def test_csv_export_uses_database_dump_format(spark, root):
    csv_files.export_csv(
        table(spark, "shipments", [booking("A", region="")]).coalesce(1), root
    )
    (file,) = Path(root).glob("*.csv")
    assert file.read_text().splitlines() == [
        ",".join(SHIPMENTS.names),
        "A,2024-03-04 09:30:00.000000,2024-03-07,,RESIDENTIAL,GROUND,t,2.50",
    ]


def test_timestamps_are_read_as_utc_regardless_of_session_time_zone(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    shipments = read_table(
        session, append_parquet_files(tmp_path, shipments=[booking("A")]), "shipments"
    )
    assert shipments.selectExpr("hour(booking_timestamp)").first()[0] == 9


def test_register_final_refreshes_overwritten_table(spark, root):
    def publish_and_query(year, credit):
        row = booking(
            "A", booking_timestamp=datetime(year, 1, 1), credit_liability=credit
        )
        final_table.write_final(table(spark, FINAL_SHIPMENTS, [row]), f"{root}/it's")
        final_table.register_final(spark, f"{root}/it's", "replaced")
        return final_table.query_tier_liability(spark, "replaced")

    assert_same_rows(publish_and_query(2023, 1.5), [("GROUND", 1.5)])
    assert_same_rows(publish_and_query(2024, 4.0), [("GROUND", 4.0)])


def test_register_final_resolves_relative_path_to_write_location(spark, root):
    path = os.path.relpath(f"{root}/with space")
    final_table.write_final(table(spark, FINAL_SHIPMENTS, [booking("A")]), path)
    final_table.register_final(spark, path, "relative")
    assert spark.table("relative").count() == 1


def test_register_final_does_not_drop_managed_table(spark, root):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        final_table.register_final(spark, root, "managed")
    assert spark.table("managed").count() == 3


COUNTS_SCHEMA = struct(key=TEXT, count=INT)


def counts(spark, **values):
    return table(
        spark,
        COUNTS_SCHEMA,
        ({"key": key, "count": count} for key, count in values.items()),
    )


@pytest.mark.parametrize("bucket_by", [[], ["key"]])
def test_keyed_table_applies_changes_across_compaction(spark, root, bucket_by):
    keyed_table = KeyedTable(
        spark, root, COUNTS_SCHEMA, ["key"], bucket_by, compact_after=3
    )
    assert keyed_table.read().count() == 0
    keyed_table.create(counts(spark, a=1, b=1))
    states = [
        {"a": 2, "c": None},
        {"a": 2, "b": 5, "c": None},
        {"b": 6},
        {"a": 9, "b": 6},
    ]
    for version, state in enumerate(states, start=1):
        keyed_table.apply(
            diff_snapshots(keyed_table.read(), counts(spark, **state), "key"), version
        )
        assert collect_by_key(keyed_table.read(), "key", "count") == state
    first_changes = [("update", "a", 2), ("delete", "b", 1), ("insert", "c", None)]
    assert_same_rows(keyed_table.changes(1), first_changes)
    assert_same_rows(keyed_table.changes(2), [("insert", "b", 5)])
    assert_same_rows(keyed_table.read(only=counts(spark, b=0, c=0)), [("b", 6)])
    expired = [path.removeprefix(root) for path in keyed_table.superseded()]
    assert expired == [
        "/snapshots/version=0",
        "/changes/version=1",
        "/changes/version=2",
    ]
    assert_same_rows(
        spark.read.parquet(keyed_table.compact()).drop("version"), states[-1].items()
    )


def test_keyed_table_ignores_duplicate_and_uncommitted_versions(spark, root):
    keyed_table = KeyedTable(spark, root, COUNTS_SCHEMA, ["key"])
    keyed_table.upsert(counts(spark, a=1), 1)
    keyed_table.upsert(counts(spark, a=7), 1)
    keyed_table.upsert(counts(spark, a=8), 2)
    Path(root, "changes/version=2/_SUCCESS").unlink()
    assert_same_rows(keyed_table.read(), [("a", 1)])
    keyed_table.upsert(counts(spark, b=2), 2)
    assert_same_rows(keyed_table.read(), [("a", 1), ("b", 2)])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = scratch.materialize(counts(spark, a=1), "counts")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert_same_rows(df, [("a", 1)])


def test_bucketed_table_keeps_bucketing_when_shuffle_partitions_change(spark, root):
    KeyedTable(spark, root, COUNTS_SCHEMA, ["key"], ["key"]).create(
        counts(spark, a=1, b=1, c=1, d=1)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    keyed_table = KeyedTable(session, root, COUNTS_SCHEMA, ["key"], ["key"])
    keyed_table.upsert(counts(session, b=2, c=2), 1)
    assert_same_rows(
        keyed_table.read(only=counts(session, a=0, c=0, e=0)), [("a", 1), ("c", 2)]
    )


def test_job_cleans_up_only_its_own_scratch_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    existing_df = scratch.materialize(counts(spark, a=1), "earlier")
    with scratch.working_tables(spark):
        [job_df] = run_concurrently(
            spark, [lambda: scratch.materialize(existing_df, "own")]
        )
    assert get_table_dir(existing_df).exists() and not get_table_dir(job_df).exists()
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(str(get_table_dir(existing_df))))
    scratch.release(existing_df)
    assert not get_table_dir(existing_df).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)


def test_jdbc_snapshot_selects_explicit_columns_and_partitions_read():
    # Placeholder URL; no connection is opened.
    url = "jdbc:postgresql://db.example/parcels"
    options = jdbc.snapshot_options(
        url, "shipments", date(2019, 1, 1), date(2026, 1, 1), 8
    )
    assert ", ".join(SHIPMENTS.names) in options["dbtable"]
    assert (options["partitionColumn"], options["numPartitions"]) == (
        "promised_delivery_date",
        "8",
    )
