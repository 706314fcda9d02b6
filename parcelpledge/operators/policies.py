"""Compare how different cleaning policies affect the reported metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.functions.money import from_units, to_units
from parcelpledge.functions.scans import succeeded
from parcelpledge.operators import cleaning, delivery, keys, liability
from parcelpledge.operators.liability import SuccessPolicy
from parcelpledge.sources.scratch import materialize


def _billed_bookings(shipments: DataFrame, billing: DataFrame) -> DataFrame:
    return liability.with_bill(cleaning.clean_shipments(shipments), billing)


def compare_success_policies(
    shipments: DataFrame, billing: DataFrame, scans: DataFrame
) -> DataFrame:
    """Compute row, delivery, breach and credit totals per tier under each ``SuccessPolicy``.

    All three policies are computed in one pass. Successes are pre-aggregated by shipment and day,
    so a shipment has at most one row per day however often it was delivered. Each policy then gives
    that row two weights: how many fact rows it represents, and how many have an accepted delivery.
    """
    delivery_days = (
        keys.find_duplicate_keys(scans, "event_id")
        .without(delivery.get_attempts(scans).where(succeeded()))
        .groupBy("shipment_id", F.to_date("attempt_time").alias("actual_delivery_date"))
        .agg(F.count("*").alias("times"))
    )
    bookings = _billed_bookings(shipments, billing).dropna(subset="service_tier")
    shipment_days = liability.calculate_is_breached(
        bookings.join(delivery_days, "shipment_id", "left")
    )
    window = Window.partitionBy("shipment_id").orderBy(
        F.asc_nulls_last("actual_delivery_date")
    )
    shipment_days = liability.calculate_credit_liability(shipment_days).withColumns(
        {
            "times": F.coalesce("times", F.lit(1)),
            "is_first": F.row_number().over(window) == 1,
            "is_last": F.isnull(F.lead("times").over(window)),
        }
    )

    delivery_count = F.col("times")
    is_first = F.col("is_first")
    weights = {
        SuccessPolicy.QUARANTINE: (
            is_first,
            is_first & F.col("is_last") & (delivery_count == 1),
        ),
        SuccessPolicy.FIRST: (is_first, is_first),
        SuccessPolicy.FANOUT: (delivery_count, delivery_count),
    }

    def aggregate_metrics(policy: SuccessPolicy) -> Column:
        row_weight, delivery_weight = (
            weight.cast("long") for weight in weights[policy]
        )
        delivered = F.when(
            F.isnotnull("actual_delivery_date"), delivery_weight
        ).otherwise(0)
        credit = to_units(F.col("credit_liability")) * delivery_weight
        return F.struct(
            F.lit(policy.value).alias("policy"),
            "service_tier",
            F.sum(row_weight).alias("row_count"),
            F.sum(delivered).alias("delivered_rows"),
            F.sum(F.when(F.col("is_breached"), delivery_weight).otherwise(0)).alias(
                "breached_rows"
            ),
            from_units(F.sum(credit)).alias("total_credit_liability"),
        )

    per_tier = shipment_days.groupBy("service_tier").agg(
        F.array(*map(aggregate_metrics, weights)).alias("policies")
    )
    return per_tier.select(F.inline("policies"))


def duplicate_policy_impact(
    shipments: DataFrame, billing: DataFrame, scans: DataFrame
) -> DataFrame:
    """Find shipments whose outcome differs between dropping all duplicate scans and keeping one.

    Only a retained duplicate attempt can change an outcome, so only those shipments are evaluated.
    """
    deduplicated = cleaning.DeduplicatedScans(scans, shipments)
    retained_attempts = delivery.get_attempts(deduplicated.first_copies)
    retained_summary = materialize(
        delivery.summarise_attempts_as_struct(retained_attempts, "revived"),
        "revived_attempts",
    )
    bookings, bills, attempts = (
        keys.semi_join(df, retained_summary, "shipment_id")
        for df in (shipments, billing, delivery.get_attempts(scans))
    )
    unique_summary = delivery.summarise_attempts(
        deduplicated.repeated.without(attempts)
    )
    compared_cols = {
        "fda": "fda",
        "delivery_date": "actual_delivery_date",
        "liability": "credit_liability",
    }

    def with_policy_outcome(bookings_with_summary: DataFrame, policy: str) -> DataFrame:
        outcomes = liability.calculate_credit_liability(
            liability.with_outcome(bookings_with_summary)
        )
        return outcomes.withColumn(policy, F.struct(*compared_cols.values()))

    df = _billed_bookings(bookings, bills).join(retained_summary, "shipment_id")
    df = with_policy_outcome(df.join(unique_summary, "shipment_id", "left"), "drop_all")
    df = with_policy_outcome(
        df.withColumns(delivery.merge_summary_columns("revived")), "keep_first"
    )
    return df.where(F.col("drop_all") != F.col("keep_first")).select(
        "shipment_id",
        *(
            F.col(policy)[column].alias(f"{name}_{policy}")
            for name, column in compared_cols.items()
            for policy in ("drop_all", "keep_first")
        ),
    )
