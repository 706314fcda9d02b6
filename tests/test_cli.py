"""Tests for the CLI, invoking commands as a scheduler would."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from parcelpledge.cli import main
from parcelpledge.jobs.warehouse import current_folder
from parcelpledge.jobs.zones import Zones
from parcelpledge.plans.catalog import QUERIES
from parcelpledge.plans.specs import load_spec_sql
from parcelpledge.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    EARLY_TIMESTAMP,
    LATE,
    append_parquet_files,
    write_text_file,
    attempt,
    bill,
    booking,
)


def test_daily_jobs_run_end_to_end(spark, sample_dir, root):
    zones = Zones(root)
    commands = [
        ["seed", root, sample_dir],
        ["intake", root, "monday", sample_dir],
        ["sync", root],
        ["unload", root],
        ["stream", "land", sample_dir, zones.landing],
        ["run", root, "--table", "daily_final"],
        ["backfill-scans", root, sample_dir],
        ["register", root, "--table", "daily_final"],
        ["gold", root],
        ["train", root, "first"],
        ["export", root, "--complete-months", "--holdout", "12"],
    ]
    for command in commands:
        assert main(command) == 0, command

    final_df = spark.table("daily_final")
    requests_df = read_table(spark, sample_dir, "booking_requests")
    assert not final_df.join(
        requests_df, ["shipment_id", "booking_timestamp"]
    ).isEmpty()
    assert final_df.where("is_breached IS NOT NULL").count() > final_df.count() / 2
    assert not spark.read.parquet(zones.gold("next_quarter_liability")).isEmpty()
    assert spark.read.parquet(zones.gold("category_trial")).count() == 2
    assert Path(zones.model("breach_risk", "first")).is_dir()
    train, test = (
        spark.read.json(zones.series(split)).first() for split in ("train", "test")
    )
    assert len(test.target) - len(train.target) == 12


def test_individual_stage_import_and_merge_commands(spark, root, tmp_path, capsys):
    zones = Zones(root)
    initial_dir = append_parquet_files(
        tmp_path / "old", shipments=[booking("A")], billing=[bill("A")]
    )
    incremental_dir = append_parquet_files(
        tmp_path / "new", shipments=[booking("B")], billing=[], scan_events=[]
    )
    deliveries = (
        json.dumps(attempt(timestamp, "A", timestamp))
        for timestamp in (EARLY_TIMESTAMP, LATE)
    )
    write_text_file(f"{zones.raw('scan_events')}/feed", *deliveries)
    expected_outputs = {
        ("unload", root, "--source", initial_dir): "",
        ("extract", root, "--multi-line"): "null_count",
        ("transform", root): "actual_deliveries",
        ("load", root, "--policy", "fanout"): "",
        ("silver", root): "",
        (
            "import-history",
            root,
            "old",
            zones.raw("shipments"),
            zones.raw("billing"),
        ): "inserted",
        ("merge", root, "1", incremental_dir): "insert",
    }
    for command, expected_text in expected_outputs.items():
        assert main(command) == 0, command
        assert expected_text in capsys.readouterr().out

    assert spark.read.parquet(zones.final).count() == 2
    assert (
        spark.read.csv(zones.silver("double_delivered_scans"), header=True).count() == 2
    )
    assert main(["merge", root, "3", incremental_dir]) == 1


def test_sync_reads_jdbc_source_with_given_credentials(
    spark, root, tmp_path, monkeypatch
):
    # The URL and credentials are fake. A stub reader replaces the database.
    url = "jdbc:postgresql://db.example/parcels"
    credentials_path = tmp_path / "login.json"
    credentials_path.write_text(json.dumps({"user": "reporting"}))
    source_dir = append_parquet_files(
        tmp_path / "db", shipments=[booking("A")], billing=[bill("A")]
    )
    tables = {
        name: read_table(spark, source_dir, name) for name in ("shipments", "billing")
    }
    captured_options = []

    class StubJdbcReader:
        def options(self, **options):
            captured_options.append(options)
            self.name = options["dbtable"].split()[-2].rstrip(")")
            return self

        def load(self):
            return tables[self.name]

    monkeypatch.setattr(
        DataFrameReader, "format", lambda _, name: {"jdbc": StubJdbcReader}[name]()
    )
    assert (
        main(["sync", root, "--jdbc-url", url, "--jdbc-options", str(credentials_path)])
        == 0
    )
    assert [(options["url"], options["user"]) for options in captured_options] == [
        (url, "reporting")
    ] * 2
    for name, expected_df in tables.items():
        assert_same_rows(
            read_table(spark, current_folder(spark, root), name), expected_df
        )


def test_query_prints_or_writes_full_result(spark, sample_dir, root, capsys):
    assert main(["query", "constraint_audit", sample_dir]) == 0
    assert "foreign_key" in capsys.readouterr().out
    assert main(["query", "clean_billing", sample_dir, "--output", root]) == 0
    assert_matches_sql(
        spark.read.parquet(root).toArrow(), sample_dir, load_spec_sql("clean_billing")
    )


def test_failed_run_logs_stage_and_exits_with_error(spark, root, caplog):
    assert main(["run", root]) == 1
    assert "The extract stage failed" in caplog.text


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n      {query.__doc__}" in help_text for name, query in QUERIES.items()
    )
