"""Build the shipment fact table, with delivery promise breaches and credit liability."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.money import credit_for
from parcelpledge.functions.scans import is_attempt
from parcelpledge.operators import cleaning, delivery, keys
from parcelpledge.operators.skew import one_to_many_join, lookup_join
from parcelpledge.schemas import FINAL_SHIPMENTS


class SuccessPolicy(StrEnum):
    """How to handle a shipment that was scanned as delivered more than once."""

    QUARANTINE = "quarantine"
    """Ignore all its attempts, so that it counts as never attempted."""

    FIRST = "first"
    """Use the earliest delivery."""

    FANOUT = "fanout"
    """Emit one row per delivery, each assessed and charged separately."""


def calculate_is_breached(shipments: DataFrame) -> DataFrame:
    """Add ``is_breached``, null if undelivered. Any delivery on the promised day is on time."""
    is_late = F.col("actual_delivery_date") > F.col("promised_delivery_date")
    return shipments.withColumn("is_breached", is_late)


def calculate_credit_liability(shipments: DataFrame) -> DataFrame:
    """Add ``credit_liability``: 0 unless a guarantee was breached, and then null if unbilled."""
    credit = F.when(
        F.col("is_guaranteed") & F.col("is_breached"), credit_for(F.col("total_billed"))
    )
    return shipments.withColumn("credit_liability", credit.otherwise(0.0))


def _null_if_multiple_deliveries(metrics: dict[str, Column]) -> dict[str, Column]:
    at_most_one_delivery = F.coalesce("successes", F.lit(0)) <= 1
    return {
        name: F.when(at_most_one_delivery, value) for name, value in metrics.items()
    }


def with_outcome(bookings_with_summary: DataFrame) -> DataFrame:
    """Derive each booking's outcome and breach flag from its attempt summary columns."""
    metrics = delivery.first_attempt_metrics()
    metrics["actual_delivery_date"] = F.to_date("delivered_at")
    return calculate_is_breached(
        bookings_with_summary.withColumns(_null_if_multiple_deliveries(metrics))
    )


def with_bill(bookings: DataFrame, billing: DataFrame) -> DataFrame:
    """Join each clean booking to its bill. Shipments with multiple bills are treated as unbilled."""
    return bookings.join(
        keys.keep_unique_key_rows(billing, "shipment_id"), "shipment_id", "left"
    )


def outcomes_from_summary(shipments: DataFrame, summary: DataFrame) -> DataFrame:
    """Return clean bookings with their outcome and attempt summary columns."""
    return with_outcome(
        cleaning.clean_shipments(shipments).join(summary, "shipment_id", "left")
    )


def build_shipment_outcomes(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Build the shipment fact table without billing or credit, for reports that need neither."""
    summary = delivery.summarise_attempts(delivery.get_unique_attempts(scans))
    return outcomes_from_summary(shipments, summary)


def final_shipments(
    shipments: DataFrame, billing: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return one row per clean booking with first attempt, delivery, bill, breach and credit.

    After duplicate event ids are found, attempts, bookings and bills are each reduced to one row
    per shipment, and the joins reuse those three pre-aggregated shuffles.
    """
    outcomes = build_shipment_outcomes(shipments, scans)
    return calculate_credit_liability(with_bill(outcomes, billing)).select(
        *FINAL_SHIPMENTS.names
    )


def build_silver_shipments(
    deduplicated: cleaning.DeduplicatedScans, billing: DataFrame
) -> DataFrame:
    """Build the analysts' fact table: every booking row, with outcomes from deduplicated scans.

    Rows with the same id share attempts and a bill, but each is evaluated against its own promise.
    """
    summary = delivery.summarise_attempts(
        delivery.get_attempts(deduplicated.where(is_attempt()))
    )
    lookup_df = summary.join(
        keys.keep_unique_key_rows(billing, "shipment_id"), "shipment_id", "full"
    )
    outcomes = with_outcome(
        lookup_join(deduplicated.shipments, lookup_df, "shipment_id")
    )
    return calculate_credit_liability(outcomes).select(*FINAL_SHIPMENTS.names)


def assemble_final(
    bookings: DataFrame,
    bills: DataFrame,
    first_attempts: DataFrame,
    deliveries: DataFrame,
    policy: SuccessPolicy = SuccessPolicy.QUARANTINE,
) -> DataFrame:
    """Build the fact table from already cleaned bookings and bills and the two delivery tables."""
    policy = SuccessPolicy(policy)
    metric_cols = list(delivery.first_attempt_metrics())
    with_attempts = bookings.join(
        first_attempts.select("shipment_id", *metric_cols), "shipment_id", "left"
    )
    with_bills = with_attempts.join(bills, "shipment_id", "left")
    if policy is SuccessPolicy.FANOUT:
        fact_df = one_to_many_join(with_bills, deliveries, "shipment_id")
    else:
        first_deliveries = deliveries.groupBy("shipment_id").agg(
            F.count("*").alias("successes"),
            F.min("actual_delivery_date").alias("actual_delivery_date"),
        )
        fact_df = with_bills.join(first_deliveries, "shipment_id", "left")
    if policy is SuccessPolicy.QUARANTINE:
        metrics = {name: F.col(name) for name in (*metric_cols, "actual_delivery_date")}
        fact_df = fact_df.withColumns(_null_if_multiple_deliveries(metrics))
    return calculate_credit_liability(calculate_is_breached(fact_df)).select(
        *FINAL_SHIPMENTS.names
    )


def latest_booking_row(shipments: DataFrame) -> DataFrame:
    """Return the latest ``booking_timestamp`` as a single-row DataFrame that can be stored."""
    return shipments.agg(F.max("booking_timestamp").alias("booking_timestamp"))


def latest_booking_timestamp(shipments: DataFrame) -> Column:
    """Return the latest booking timestamp as a scalar subquery.

    Reports use it as their as-of time instead of the wall clock, so that reruns are reproducible.
    """
    return latest_booking_row(shipments).scalar()
