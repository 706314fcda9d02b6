"""Incrementally refresh the shipment fact table from the scan stream.

A stateful aggregation tracks every event ID and converts scans into the ledger entries described
in ``operators.deltas``. Those entries are merged into the attempt summary stored on each fact row.
The table and its ledger are bucketed, so a batch shuffles only its own rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelpledge.operators import deltas, liability
from parcelpledge.operators.delivery import SUMMARY_COLUMNS
from parcelpledge.schemas import FINAL_SHIPMENTS, struct
from parcelpledge.sources.keyed_table import KeyedTable
from parcelpledge.sources.scratch import materialize
from parcelpledge.streaming import runtime


def refreshed_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the backing table, with the fact columns followed by the attempt summary."""
    schema = struct(*FINAL_SHIPMENTS, *deltas.summary_schema(spark))
    return KeyedTable(spark, folder, schema, ["shipment_id"], bucket_by=["shipment_id"])


def read_refreshed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current shipment fact table without the attempt summary columns."""
    return refreshed_table(spark, folder).read().drop(*SUMMARY_COLUMNS)


def stream_ledger_entries(scans: DataFrame) -> DataFrame:
    """Return ledger entries for the attempts that each batch adds or retracts (``withdrawn``).

    Only the first scan of an event ID can ever have been counted, so the state keeps that one. It
    is retracted once, by the batch containing the second scan, unless both arrive in one batch.
    """
    event_state = (
        deltas.extract_event_attempts(scans)
        .withColumn("batch", runtime.current_batch_id())
        .groupBy("event_id")
        .agg(
            F.min(F.struct("batch", "attempt")).alias("first"),
            F.max("batch").alias("last_batch"),
            F.sum("batch").alias("batch_sum"),
            F.count("*").alias("copies"),
        )
    )
    first_batch = F.col("first.batch")
    last_batch = F.col("last_batch")
    duplicate_count = F.col("copies") - 1
    all_duplicates_are_new = (first_batch < last_batch) & (
        F.col("batch_sum") == first_batch + duplicate_count * last_batch
    )
    changed = event_state.where((duplicate_count == 0) | all_duplicates_are_new)
    changed = changed.select(
        "event_id", "first.attempt", (duplicate_count > 0).alias("withdrawn")
    )
    return deltas.build_ledger_entries(changed, scans)


def start_refreshing(
    scans: DataFrame,
    shipments: DataFrame,
    billing: DataFrame,
    folder: str,
    live: bool = False,
) -> StreamingQuery:
    """Initialize all cleaned bookings as undelivered, then upsert shipments affected by scans."""
    spark = scans.sparkSession
    table = refreshed_table(spark, folder)
    ledger = deltas.ledger_table(spark, f"{folder}/ledger")
    undelivered = liability.outcomes_from_summary(
        shipments, deltas.empty_attempt_summary(spark)
    )
    table.create(
        liability.calculate_credit_liability(liability.with_bill(undelivered, billing))
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        entries = materialize(batch_df, "ledger_entries")
        ledger.apply(deltas.build_ledger_changes(entries, version), version)
        summarised = deltas.apply_ledger_entries(
            table.read(only=entries), entries, ledger
        )
        updated_facts = liability.calculate_credit_liability(
            liability.with_outcome(summarised)
        )
        table.upsert(updated_facts, version)

    return runtime.start_upsert_query(
        stream_ledger_entries(scans), table, live, upsert_batch
    )
