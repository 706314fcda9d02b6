"""Sync operational bookings and bills to the warehouse, and unload them to the raw zone.

The warehouse is double-buffered. A refresh writes the inactive copy and switches to it with one
commit marker, so readers get both tables from the same refresh, even after an interruption.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.jobs.operational import OperationalStore
from parcelpledge.jobs.zones import Zones
from parcelpledge.schemas import BOOKING_TABLES, TABLES
from parcelpledge.session import run_concurrently
from parcelpledge.sources import filesystem
from parcelpledge.sources.csv_files import export_csv, read_csv, write_csv
from parcelpledge.sources.tables import read_table, write_table


def current_folder(spark: SparkSession, root: str) -> str:
    """Return the folder holding both tables from the last completed refresh."""
    if not (refresh_id := _last_refresh(spark, root)):
        raise filesystem.Unfinished(
            f"{Zones(root).warehouse} has never been refreshed in full."
        )
    return _copy_path(root, refresh_id)


def run_sync(
    spark: SparkSession,
    root: str,
    read_snapshot: Callable[[str], DataFrame] | None = None,
) -> None:
    """Run a full refresh of both warehouse tables, staging the data as gzipped CSV.

    ``read_snapshot`` reads an operational table by name, for example with ``sources.jdbc``, and
    defaults to the root's operational zone. Every step overwrites its output, so the job is safe
    to retry after an interruption.
    """
    zones = Zones(root)
    refresh_id = _last_refresh(spark, root) + 1
    read_snapshot = read_snapshot or OperationalStore(spark, root).snapshot()

    def refresh_table(table: str) -> None:
        df = read_snapshot(table).select(*TABLES[table].names)
        write_csv(df, zones.staging(table), compression="gzip")
        staged = read_csv(spark, zones.staging(table), TABLES[table])
        write_table(staged, _copy_path(root, refresh_id), table)

    run_concurrently(spark, (partial(refresh_table, table) for table in BOOKING_TABLES))
    filesystem.mark_committed(spark, f"{_refreshes_path(root)}/{refresh_id}")


def run_unload(spark: SparkSession, root: str, source: str | None = None) -> None:
    """Overwrite the raw zone's CSV folders with the warehouse tables, or those in ``source``."""
    zones = Zones(root)
    folder = source or current_folder(spark, root)
    tables = {name: read_table(spark, folder, name) for name in BOOKING_TABLES}
    run_concurrently(
        spark, (partial(export_csv, tables[name], zones.raw(name)) for name in tables)
    )


def _refreshes_path(root: str) -> str:
    return f"{Zones(root).warehouse}/refreshes"


def _last_refresh(spark: SparkSession, root: str) -> int:
    return max(
        map(int, filesystem.list_subfolders(spark, _refreshes_path(root))), default=0
    )


def _copy_path(root: str, refresh: int) -> str:
    return f"{Zones(root).warehouse}/copy_{refresh % 2}"
