"""End-to-end pipeline, from a storage root's inbox to the registered final table.

The inbox contains ``booking_requests``, ``rate_card``, ``fuel_index``, ``scan_feed`` and the scan
history ``scan_events`` as Parquet tables, and historical CSV exports in ``history/shipments`` and
``history/billing``. Ingestion stages are skipped if their input is missing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.jobs import full_run, warehouse
from parcelpledge.jobs.operational import OperationalStore
from parcelpledge.jobs.zones import Zones
from parcelpledge.schemas import BOOKING_TABLES
from parcelpledge.sources import filesystem
from parcelpledge.sources.final_table import read_final
from parcelpledge.sources.json_files import GZIP_OPTIONS, write_json_lines
from parcelpledge.sources.tables import (
    read_table,
    read_tables,
    stream_table,
    table_path,
)
from parcelpledge.streaming.ingest import start_landing


def run_chain(
    spark: SparkSession, root: str, table: str = "final_shipments"
) -> DataFrame:
    """Import, ingest bookings, sync, unload, land, extract, transform, load and register ``table``.

    Returns the stored final table. A failure raises ``StageFailed`` before any later stage starts.
    Reruns are idempotent: load IDs are derived from file fingerprints, so the same files are never
    loaded twice, the feed resumes from its checkpoint, and all other outputs are overwritten.
    """
    zones = Zones(root)
    store = OperationalStore(spark, root)
    history_path = f"{zones.inbox}/history"
    requests_path, feed_path, scans_path = (
        table_path(zones.inbox, name)
        for name in ("booking_requests", "scan_feed", "scan_events")
    )

    def import_history() -> None:
        paths = (f"{history_path}/{name}" for name in BOOKING_TABLES)
        store.import_history(f"history_{_fingerprint(spark, history_path)}", *paths)

    def ingest_bookings() -> None:
        inputs = read_tables(
            spark, zones.inbox, "booking_requests", "rate_card", "fuel_index"
        )
        store.take_bookings(f"requests_{_fingerprint(spark, requests_path)}", *inputs)

    def land_feed() -> None:
        lines = stream_table(spark, zones.inbox, "scan_feed")
        start_landing(lines, zones.landing).awaitTermination()

    def land_history() -> None:
        history = read_table(spark, zones.inbox, "scan_events")
        write_json_lines(history, zones.scan_history, **GZIP_OPTIONS)

    def skip_if_missing(path: str, stage: Callable[[], None]) -> Callable[[], object]:
        return lambda: filesystem.exists(spark, path) and stage()

    full_run.run_stages(
        {
            "import-history": skip_if_missing(history_path, import_history),
            "intake": skip_if_missing(requests_path, ingest_bookings),
            "sync": lambda: warehouse.run_sync(spark, root),
            "unload": lambda: warehouse.run_unload(spark, root),
            "land-feed": skip_if_missing(feed_path, land_feed),
            "land-history": skip_if_missing(scans_path, land_history),
            **full_run.build_stages(spark, root, table),
        }
    )
    return read_final(spark, zones.final)


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file paths, sizes and modification times under ``path`` without reading contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(F.zeroifnull(digest))).first()[0]
