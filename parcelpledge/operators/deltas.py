"""Incrementally update each shipment's attempt summary without re-aggregating old scans.

New scans become *entries*: newly valid attempts, and attempts retracted (``withdrawn``) because a
duplicate event id has arrived. Entries are merged into the stored summaries. A summary is only
recomputed, from a ledger of valid attempts, if its first attempt or earliest success is retracted.
This avoids reprocessing the history of a hot key, such as a test shipment, in every batch.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpledge.functions.ordering import nulls_last
from parcelpledge.functions.scans import is_attempt, scan_time, succeeded
from parcelpledge.operators import delivery
from parcelpledge.operators.delivery import ATTEMPT_ORDER, SUMMARY_COLUMNS
from parcelpledge.schemas import INT, SCAN_EVENTS, TEXT, struct
from parcelpledge.sources.keyed_table import DELETE, UPSERT, KeyedTable
from parcelpledge.sources.scratch import materialize
from parcelpledge.sources.tables import empty_dataframe

# The ledger salts each shipment's attempts across this many buckets to avoid skew from hot keys.
LEDGER_SALT_BUCKETS = 256


class Inputs(NamedTuple):
    """Typed bookings, bills and scans: either the full source tables or one incremental batch."""

    shipments: DataFrame
    billing: DataFrame
    scan_events: DataFrame


def empty_attempt_summary(spark: SparkSession) -> DataFrame:
    """Return an empty attempt summary DataFrame."""
    return delivery.summarise_attempts(
        delivery.get_attempts(empty_dataframe(spark, SCAN_EVENTS))
    )


def summary_schema(spark: SparkSession) -> StructType:
    """Return the nullable schema of the attempt summary columns."""
    return empty_attempt_summary(spark).select(*SUMMARY_COLUMNS).schema.toNullable()


def ledger_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ledger of valid attempts, each stored as a single-attempt summary."""
    schema = struct(
        *struct(shipment_id=TEXT, slice=INT, entry=TEXT), *summary_schema(spark)
    )
    return KeyedTable(spark, path, schema, schema.names[:3], bucket_by=schema.names[:2])


def extract_event_attempts(scans: DataFrame) -> DataFrame:
    """Return each scan's non-null ``event_id`` with its ``attempt`` struct, null for non-attempts."""
    details = F.struct(
        "shipment_id", scan_time().alias("attempt_time"), "attempt_result"
    )
    attempt = F.when(is_attempt(), details).alias("attempt")
    return scans.where(F.isnotnull("event_id")).select("event_id", attempt)


def build_ledger_entries(changed_ids: DataFrame, scans: DataFrame) -> DataFrame:
    """Build entries for event ids whose ``attempt`` is newly valid or ``withdrawn``.

    Attempts with a null event id in the new ``scans`` are also included; they are always valid.
    """
    with_event_id = changed_ids.where(F.isnotnull("attempt"))
    without_event_id = delivery.get_attempts(scans.where(F.isnull("event_id")))
    return (
        with_event_id.select("event_id", "attempt.*", "withdrawn")
        .unionByName(without_event_id.withColumn("withdrawn", F.lit(False)))
        .where(F.isnotnull("shipment_id"))
    )


def build_ledger_changes(entries: DataFrame, version: int) -> DataFrame:
    """Build ledger upserts and deletes. A shipment's entries with no event id share one row."""
    with_event_id = entries.where(F.isnotnull("event_id")).select(
        "shipment_id",
        nulls_last(*ATTEMPT_ORDER).alias("first_attempt"),
        succeeded().eqNullSafe(True).cast("long").alias("successes"),
        F.when(succeeded(), F.col("attempt_time")).alias("delivered_at"),
        F.concat(F.lit("event "), "event_id").alias("entry"),
        F.when(F.col("withdrawn"), DELETE).otherwise(UPSERT).alias("change_type"),
    )
    without_event_id = delivery.summarise_attempts(entries.where(F.isnull("event_id")))
    metadata_cols = {"entry": F.lit(f"batch {version}"), "change_type": F.lit(UPSERT)}
    changes = with_event_id.unionByName(without_event_id.withColumns(metadata_cols))
    return changes.withColumn("slice", F.pmod(F.hash("entry"), LEDGER_SALT_BUCKETS))


def apply_ledger_entries(
    df: DataFrame, entries: DataFrame, ledger: KeyedTable
) -> DataFrame:
    """Apply ``entries`` to the summaries in ``df``. The ``ledger`` must already reflect them."""
    added = delivery.summarise_attempts_as_struct(
        entries.where("NOT withdrawn"), "gained"
    )
    df = df.join(added, "shipment_id", "left").withColumns(
        delivery.merge_summary_columns("gained")
    )
    if entries.where("withdrawn").isEmpty():
        return df.drop("gained")

    retracted = delivery.summarise_attempts_as_struct(
        entries.where("withdrawn"), "lost"
    )
    stale_checks = [
        F.col(f"lost.{name}") <= F.col(name)
        for name in ("first_attempt", "delivered_at")
    ]
    updates = {
        "successes": F.col("successes") - F.zeroifnull("lost.successes"),
        "is_stale": (stale_checks[0] | stale_checks[1]).eqNullSafe(True),
    }
    df = (
        df.join(retracted, "shipment_id", "left")
        .withColumns(updates)
        .drop("gained", "lost")
    )
    df = materialize(df, "revised_summaries")
    stale = df.where("is_stale").drop(*SUMMARY_COLUMNS)
    recomputed = stale.join(_recompute_summaries(stale, ledger), "shipment_id", "left")
    return df.where("NOT is_stale").unionByName(recomputed).drop("is_stale")


def _recompute_summaries(shipment_ids: DataFrame, ledger: KeyedTable) -> DataFrame:
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(LEDGER_SALT_BUCKETS - 1))).alias(
        "slice"
    )
    return (
        ledger.read(only=shipment_ids.select("shipment_id", all_salts))
        .groupBy("shipment_id")
        .agg(
            F.min("first_attempt").alias("first_attempt"),
            F.sum("successes").alias("successes"),
            F.min("delivered_at").alias("delivered_at"),
        )
    )
