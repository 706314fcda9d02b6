"""Ingest the live feed: land raw lines, parse them, deduplicate scans and route orphans."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelpledge.operators import extraction, keys
from parcelpledge.operators.extraction import PARTITION_COLUMN, RECORDS
from parcelpledge.operators.skew import lookup_join
from parcelpledge.schemas import DATE, INT, LONG, SCAN_EVENTS, TEXT, struct
from parcelpledge.sources import buckets
from parcelpledge.sources.scratch import materialize
from parcelpledge.streaming import runtime

_ARRIVAL_SCHEMA = struct(arrival_date=DATE, arrival_hour=INT)
_LANDED_SCHEMA = struct(*struct(line_id=LONG), *_ARRIVAL_SCHEMA, line_text=TEXT)
_PARSED_SCHEMA = struct(
    *SCAN_EVENTS, *_ARRIVAL_SCHEMA, line_id=LONG, unreadable_text=TEXT, part=TEXT
)

VALID, ORPHANED = "valid", "orphaned"
NO_ID = "no_id"


def _with_arrival_partitions(feed: DataFrame) -> DataFrame:
    return feed.select(
        "line_id",
        F.to_date("arrived_at").alias("arrival_date"),
        F.hour("arrived_at").alias("arrival_hour"),
        "line_text",
    )


def start_landing(feed: DataFrame, folder: str, live: bool = False) -> StreamingQuery:
    """Write every raw feed line, partitioned by UTC arrival date and hour."""
    return runtime.start_append_query(
        _with_arrival_partitions(feed), folder, live, *_ARRIVAL_SCHEMA.names
    )


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed lines with their arrival partition columns."""
    return runtime.read_output(spark, folder, _LANDED_SCHEMA)


def start_extracting(
    feed: DataFrame, folder: str, live: bool = False
) -> StreamingQuery:
    """Parse lines into ``part=records`` and ``part=unreadable``, partitioned by arrival hour."""
    parsed = extraction.parse_scan_lines(_with_arrival_partitions(feed))
    return runtime.start_append_query(
        parsed, folder, live, PARTITION_COLUMN, *_ARRIVAL_SCHEMA.names
    )


def read_extracted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the extracted scans with the arrival date and hour of their source line."""
    parsed = runtime.read_output(spark, folder, _PARSED_SCHEMA)
    return extraction.get_valid_records(parsed, "scan_events", *_ARRIVAL_SCHEMA.names)


def read_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text that failed to parse, with its line ID and arrival hour."""
    return extraction.get_malformed_records(
        runtime.read_output(spark, folder, _PARSED_SCHEMA), "scan_events"
    )


def deduplicate_scans(scans: DataFrame, remember_for: str | None = None) -> DataFrame:
    """Keep the first scan to arrive for each non-null event ID.

    IDs stay in state indefinitely unless ``remember_for`` sets a processing-time TTL, such as
    ``"30 days"``. A TTL bounds the state but lets duplicates through after it expires.

    Streaming deduplication has no map-side combine, so duplicates from a stuck scanner would all
    be shuffled to one task. To limit this skew, each Arrow batch emits only one row per ID and
    skips IDs seen in the previous batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_ids = None
        for batch in batches:
            ids = batch["event_id"].unique()
            new_ids = (
                ids
                if previous_ids is None
                else ids.filter(pc.invert(pc.is_in(ids, previous_ids)))
            )
            yield batch.take(pc.index_in(new_ids, batch["event_id"]))
            previous_ids = ids

    prefiltered = scans.where(F.isnotnull("event_id")).mapInArrow(
        deduplicate_batches, scans.schema
    )
    if not remember_for:
        return prefiltered.dropDuplicates(["event_id"])
    watermarked = prefiltered.withColumn(
        "seen_at", F.current_timestamp()
    ).withWatermark("seen_at", remember_for)
    return watermarked.dropDuplicatesWithinWatermark(["event_id"]).drop("seen_at")


def start_deduplicating(
    scans: DataFrame, folder: str, live: bool = False, remember_for: str | None = None
) -> StreamingQuery:
    """Append deduplicated scans to ``part=records`` and those with a null ID to ``part=no_id``."""
    deduplicated = deduplicate_scans(scans, remember_for).withColumn(
        PARTITION_COLUMN, F.lit(RECORDS)
    )
    null_id_scans = scans.where(F.isnull("event_id")).withColumn(
        PARTITION_COLUMN, F.lit(NO_ID)
    )
    return runtime.start_append_query(
        deduplicated.unionByName(null_id_scans), folder, live, PARTITION_COLUMN
    )


def read_deduplicated(
    spark: SparkSession, folder: str, part: str = RECORDS
) -> DataFrame:
    """Read the deduplicated scans, or those with a null event ID if ``part`` is ``NO_ID``."""
    output_df = runtime.read_output(spark, folder, struct(*SCAN_EVENTS, part=TEXT))
    return output_df.where(F.col(PARTITION_COLUMN) == part).drop(PARTITION_COLUMN)


def start_routing(
    scans: DataFrame, shipments: DataFrame, folder: str, live: bool = False
) -> StreamingQuery:
    """Append scans to ``route=valid``, or to ``route=orphaned`` if not booked at query start.

    Each batch first looks up its own shipment IDs, so the full set of booked IDs is never shuffled.
    """
    join_keys = ["shipment_id"]
    booked_ids = buckets.materialize(
        keys.distinct_keys(shipments, *join_keys), "booked_labels", join_keys
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_ids = materialize(
            buckets.look_up(booked_ids, batch_df, join_keys), "known_labels"
        )
        routes = matched_ids.withColumn("route", F.lit(VALID))
        routed = lookup_join(batch_df, routes, *join_keys).fillna({"route": ORPHANED})
        runtime.write_batch(routed, folder, batch_id, "route")

    return runtime.start_foreach_batch_query(scans, folder, live, route_batch)


def read_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Read both valid and orphaned scans with their ``route`` column."""
    return runtime.read_output(spark, folder, struct(*SCAN_EVENTS, route=TEXT))
