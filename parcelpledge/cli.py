"""Run the parcel delivery-promise jobs, streams and queries."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from parcelpledge.forecasting import series
from parcelpledge.jobs import exports, full_run, warehouse
from parcelpledge.jobs.chain import run_chain
from parcelpledge.jobs.extract import extract_report, read_sources, run_extract
from parcelpledge.jobs.gold import run_gold, run_ledger, run_training
from parcelpledge.jobs.load import run_load
from parcelpledge.jobs.merge import MergedFinal
from parcelpledge.jobs.operational import OperationalStore
from parcelpledge.jobs.outside_csv import import_folder
from parcelpledge.jobs.scan_history import backfill_scan_history
from parcelpledge.jobs.silver import run_silver
from parcelpledge.jobs.transform import run_transform, transform_report
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators.deltas import Inputs
from parcelpledge.operators.liability import SuccessPolicy
from parcelpledge.plans.catalog import QUERIES
from parcelpledge.schemas import SOURCE_TABLES
from parcelpledge.session import build_session
from parcelpledge.sources import jdbc
from parcelpledge.sources.filesystem import Unfinished
from parcelpledge.sources.final_table import (
    read_final,
    register_final,
    query_tier_liability,
)
from parcelpledge.sources.keyed_table import OutOfOrder
from parcelpledge.sources.scratch import working_tables
from parcelpledge.sources.tables import read_table, read_tables
from parcelpledge.streaming.catalog import STREAMS

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 40

# These errors have self-explanatory messages, so they are logged without a traceback.
_EXPECTED_ERRORS = (
    full_run.StageFailed,
    OutOfOrder,
    Unfinished,
    FileExistsError,
    AnalysisException,
)

_ARGUMENTS = {
    "root": {"help": "the storage root"},
    "source": {"help": "a folder of <table>.parquet inputs"},
    "--source": {
        "help": "read this folder of <table>.parquet inputs instead of the root's own"
    },
    "--multi-line": {
        "action": "store_true",
        "help": "outside CSV has line breaks within quotes",
    },
    "--jdbc-url": {"help": "read the operational tables from this database"},
    "--jdbc-options": {
        "type": Path,
        "help": "a JSON file of JDBC options, such as the login",
    },
    "--connections": {
        "type": int,
        "default": 16,
        "help": "per table (default: %(default)s)",
    },
    "--since": {
        "type": date.fromisoformat,
        "default": date(2010, 1, 1),
        "help": "about the first booking day; it only balances the connections",
    },
    "--policy": {
        "choices": [policy.value for policy in SuccessPolicy],
        "default": SuccessPolicy.QUARANTINE,
        "help": "how to treat a shipment delivered more than once (default: %(default)s)",
    },
    "--table": {
        "default": "final_shipments",
        "help": "catalog name (default: %(default)s)",
    },
    "--start-at": {
        "choices": full_run.STAGES,
        "default": "extract",
        "help": "the first stage",
    },
    "name": {"help": "a name for this load; repeating it inserts nothing twice"},
    "shipment_files": {"help": "a folder of booking CSV files"},
    "billing_files": {"help": "a folder of billing CSV files"},
    "files": {"help": "a folder of CSV files, each with a header"},
    "target": {"help": "the folder for the typed records and the profile of the files"},
    "history": {"help": "a folder that holds scan_events.parquet"},
    "number": {"type": int, "help": "the delivery's number, from 1"},
    "delivery": {
        "help": "a folder with the delivery's shipments, billing and scan_events"
    },
    "--complete-months": {
        "action": "store_true",
        "help": "leave out the running month",
    },
    "--holdout": {
        "type": int,
        "default": 0,
        "help": "months to leave out of the train files",
    },
    "version": {"help": "a new name to save the models under"},
    "job": {"choices": list(STREAMS)},
    "folder": {"help": "where the job keeps its output and checkpoint"},
    "--live": {
        "action": "store_true",
        "help": "keep running, with a batch every minute",
    },
    "query": {
        "choices": list(QUERIES),
        "metavar": "query",
        "help": "one of those listed below",
    },
    "--output": {"help": "write the whole result as Parquet to this new folder"},
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand. If it returns a DataFrame, its first rows are printed."""

    def decorator(command: Command) -> Command:
        _COMMANDS[command] = arg_names
        return command

    return decorator


@_register_command("root", "--table")
def chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run every job from the root's inbox to the registered final table."""
    run_chain(spark, args.root, args.table)
    return query_tier_liability(spark, args.table)


@_register_command("root", "--table", "--policy", "--start-at", "--multi-line")
def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract, transform and load, and register the final table for SQL."""
    full_run.run_all(
        spark, args.root, args.table, args.policy, args.start_at, args.multi_line
    )
    return query_tier_liability(spark, args.table)


@_register_command("root", "--multi-line")
def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the raw CSV and JSON files into typed tables."""
    run_extract(spark, args.root, args.multi_line)
    return extract_report(spark, args.root)


@_register_command("root", "--source")
def transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store quarantines, cleaned tables, first attempts and deliveries."""
    run_transform(spark, args.root, args.source)
    return transform_report(spark, args.root)


@_register_command("root", "--policy")
def load(spark: SparkSession, args: Namespace) -> None:
    """Join the transform outputs into the final table."""
    run_load(spark, args.root, args.policy)


@_register_command("root", "--table")
def register(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the stored final table in the catalog, or refresh its entry."""
    register_final(spark, Zones(args.root).final, args.table)
    return query_tier_liability(spark, args.table)


@_register_command("root", "--source")
def silver(spark: SparkSession, args: Namespace) -> None:
    """Write the analysts' review files and their version of the final table."""
    run_silver(spark, args.root, args.source)


@_register_command("root")
def gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the reports and forecasts from the final table."""
    return run_gold(spark, args.root)


@_register_command("root", "--source")
def ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dated ledger of credits and their reversals."""
    return run_ledger(spark, args.root, args.source).groupBy("entry_type").count()


@_register_command("root", "version")
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save the learned models, and publish their predictions."""
    return run_training(spark, args.root, args.version)


@_register_command("root", "--source", "--complete-months", "--holdout")
def export(spark: SparkSession, args: Namespace) -> None:
    """Write previews of the tables, and the liability series for an outside forecaster."""
    tables = dict(
        zip(SOURCE_TABLES, read_sources(spark, args.root, args.source, *SOURCE_TABLES))
    )
    final_df = read_final(spark, Zones(args.root).final)
    exports.write_previews(spark, args.root, {**tables, "final_shipments": final_df})
    records = series.series_records(series.tier_series(final_df))
    if args.complete_months:
        records = series.complete_months(records)
    exports.export_series(records, args.root, args.holdout)


@_register_command("root", "source")
def seed(spark: SparkSession, args: Namespace) -> None:
    """Start the operational tables as a copy of existing ones."""
    OperationalStore(spark, args.root).create_from(args.source)


@_register_command("root", "name", "shipment_files", "billing_files", "--multi-line")
def import_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import historical CSV files into the operational tables."""
    store = OperationalStore(spark, args.root)
    input_dirs = args.shipment_files, args.billing_files
    outcomes = store.import_history(args.name, *input_dirs, args.multi_line)
    return outcomes.groupBy("table_name", "outcome").count()


@_register_command("files", "target")
def import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store CSV files of unknown columns as a Parquet table with inferred types."""
    return import_folder(spark, args.files, args.target).orderBy(
        "file_name", "position"
    )


@_register_command("root", "name", "source")
def intake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Promise, price and insert new booking requests."""
    inputs = read_tables(
        spark, args.source, "booking_requests", "rate_card", "fuel_index"
    )
    outcomes = OperationalStore(spark, args.root).take_bookings(args.name, *inputs)
    return outcomes.groupBy("outcome").count()


@_register_command(
    "root", "--source", "--jdbc-url", "--jdbc-options", "--connections", "--since"
)
def sync(spark: SparkSession, args: Namespace) -> None:
    """Refresh the warehouse from the operational tables, a folder or a database."""
    snapshot_reader = partial(read_table, spark, args.source) if args.source else None
    if args.jdbc_url:
        snapshot_reader = partial(
            jdbc.read_snapshot,
            spark,
            args.jdbc_url,
            first=args.since,
            last=date.today(),
            connections=args.connections,
            properties=args.jdbc_options and json.loads(args.jdbc_options.read_text()),
        )
    warehouse.run_sync(spark, args.root, snapshot_reader)


@_register_command("root", "--source")
def unload(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse tables to the raw zone as CSV."""
    warehouse.run_unload(spark, args.root, args.source)


@_register_command("root", "history", "--source", "--policy")
def backfill_scans(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the scan history to the raw zone, rebuild, and publish the gain per quarter."""
    history = read_table(spark, args.history, "scan_events")
    quarterly_gain = backfill_scan_history(
        spark, args.root, history, args.source, args.policy
    )
    return quarterly_gain.orderBy("quarter", ascending=False)


@_register_command("root", "number", "delivery", "--source")
def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a delivery of bookings, bills and scans into the merged final table."""
    batch = Inputs(*read_tables(spark, args.delivery, *SOURCE_TABLES))
    changes = MergedFinal(spark, args.root, args.source).merge(args.number, batch)
    return changes.groupBy("change_type").count()


@_register_command("job", "source", "folder", "--live")
def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    STREAMS[args.job].follow(
        spark, args.source, args.folder, args.live
    ).awaitTermination()


@_register_command("query", "source", "--output")
def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made query over a folder of tables."""
    result = QUERIES[args.query](spark, args.source)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser("parcelpledge", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    subparsers.choices["query"].epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query_fn)}"
        for name, query_fn in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelpledge").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.partition("=")[::2] for setting in args.conf)
    )
    try:
        with working_tables(spark):
            if (result := args.command(spark, args)) is not None:
                result.show(_MAX_DISPLAY_ROWS, truncate=40)
    except _EXPECTED_ERRORS as error:
        log.error("%s %s", error, error.__cause__ or "")
        return 1
    return 0
