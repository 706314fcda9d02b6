"""Registry of streaming jobs. Each reads source tables that grow as new files are added."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelpledge.schemas import BOOKING_TABLES
from parcelpledge.sources.keyed_table import KeyedTable
from parcelpledge.sources.tables import read_tables, stream_table
from parcelpledge.streaming import alerts, final_refresh, ingest, tracking

Reader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A job's start function, output reader, and streaming (``followed``) and static inputs."""

    start: Callable[..., StreamingQuery]
    read: Reader
    followed: Sequence[str] = ("scan_events",)
    static: Sequence[str] = ()

    def follow(
        self, spark: SparkSession, source: str, folder: str, live: bool = False
    ) -> StreamingQuery:
        """Start or resume the job on the tables in ``source``, writing its output to ``folder``."""
        streams = (stream_table(spark, source, table) for table in self.followed)
        return self.start(
            *streams, *read_tables(spark, source, *self.static), folder, live
        )


def _keyed_table_reader(
    table_factory: Callable[[SparkSession, str], KeyedTable],
) -> Reader:
    return lambda spark, folder: table_factory(spark, folder).read()


STREAMS = {
    "land": StreamJob(ingest.start_landing, ingest.read_landed, ["scan_feed"]),
    "extract": StreamJob(ingest.start_extracting, ingest.read_extracted, ["scan_feed"]),
    "deduplicate": StreamJob(ingest.start_deduplicating, ingest.read_deduplicated),
    "route": StreamJob(ingest.start_routing, ingest.read_routed, static=["shipments"]),
    "first-attempts": StreamJob(
        tracking.start_first_attempts, _keyed_table_reader(tracking.first_attempt_table)
    ),
    "match": StreamJob(
        tracking.start_matching,
        _keyed_table_reader(tracking.match_table),
        ["shipments", "scan_events"],
    ),
    "hub-activity": StreamJob(
        tracking.start_hub_activity, _keyed_table_reader(tracking.hub_activity_table)
    ),
    "alerts": StreamJob(
        alerts.start_alerts,
        _keyed_table_reader(alerts.alert_table),
        static=BOOKING_TABLES,
    ),
    "refresh": StreamJob(
        final_refresh.start_refreshing,
        final_refresh.read_refreshed,
        static=BOOKING_TABLES,
    ),
}
