"""Alerts for guaranteed shipments that are scanned as delivered late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelpledge.functions.money import credit_for
from parcelpledge.functions.scans import succeeded
from parcelpledge.operators import cleaning, delivery, liability
from parcelpledge.schemas import DATE, DOUBLE, INT, TEXT, struct
from parcelpledge.sources import buckets
from parcelpledge.sources.keyed_table import KeyedTable, diff_snapshots
from parcelpledge.sources.scratch import materialize
from parcelpledge.streaming import runtime


def alert_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the active alerts table. Each version's ``changes`` are the notifications to send."""
    schema = struct(
        shipment_id=TEXT,
        promised_delivery_date=DATE,
        delivery_date=DATE,
        days_late=INT,
        credit_liability=DOUBLE,
    )
    return KeyedTable(spark, folder, schema, ["shipment_id"], bucket_by=["shipment_id"])


def _get_guaranteed_bookings(shipments: DataFrame, billing: DataFrame) -> DataFrame:
    """Return each cleaned guaranteed booking's promised date and the credit owed if it is late."""
    bookings = cleaning.clean_shipments(shipments).where("is_guaranteed")
    billed = liability.with_bill(bookings, billing)
    credit = credit_for(F.col("total_billed")).alias("credit_liability")
    return billed.select("shipment_id", "promised_delivery_date", credit)


def start_alerts(
    scans: DataFrame,
    shipments: DataFrame,
    billing: DataFrame,
    folder: str,
    live: bool = False,
) -> StreamingQuery:
    """Create, update and retract alerts based on each shipment's earliest successful delivery.

    Each batch writes only changed rows, so duplicate scans and restarts never duplicate an alert.
    """
    table = alert_table(scans.sparkSession, folder)
    guarantees = buckets.materialize(
        _get_guaranteed_bookings(shipments, billing), "guarantees", ["shipment_id"]
    )
    deliveries = (
        delivery.get_attempts(scans)
        .where(succeeded() & F.isnotnull("shipment_id"))
        .groupBy("shipment_id")
        .agg(F.to_date(F.min("attempt_time")).alias("delivery_date"))
    )

    def update_alerts(batch_df: DataFrame, version: int) -> None:
        batch_deliveries = materialize(batch_df, "deliveries")
        late_deliveries = (
            guarantees.join(batch_deliveries.hint("shuffle_hash"), "shipment_id")
            .withColumn(
                "days_late", F.date_diff("delivery_date", "promised_delivery_date")
            )
            .where(F.col("days_late") > 0)
        )
        table.apply(
            diff_snapshots(
                table.read(only=batch_deliveries), late_deliveries, "shipment_id"
            ),
            version,
        )

    return runtime.start_upsert_query(deliveries, table, live, update_alerts)
