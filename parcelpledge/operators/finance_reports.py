"""Finance reports on credit liability, unpriced breaches and outstanding exposure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.money import credit_for, total
from parcelpledge.functions.parsing import parse_date
from parcelpledge.functions.periods import MONTH, QUARTER, Grain
from parcelpledge.functions.scans import NO_ACCESS, NO_ONE_HOME, REFUSED, succeeded
from parcelpledge.operators import delivery, liability


def tier_summary(final_table: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate volume, credit, billing and service rates by booking period and tier."""
    return (
        final_table.dropna(subset="service_tier")
        .groupBy(grain.start("booking_timestamp").alias("period"), "service_tier")
        .agg(
            F.count("*").alias("total_shipments"),
            total("credit_liability").alias("total_credit_liability"),
            (F.count_if("is_breached") / F.count("*")).alias("breach_rate"),
            F.avg(F.col("is_guaranteed").cast("int")).alias("guarantee_attach_rate"),
            F.avg("fda").alias("avg_fda_rate"),
            total("total_billed").alias("total_billed"),
        )
        .withColumn("period", grain.label("period"))
    )


def unpriced_breaches(outcomes: DataFrame, billing: DataFrame) -> DataFrame:
    """Return guarantee breaches with unknown credit, and the cause. Liability totals omit these."""
    bill_counts = billing.groupBy("shipment_id").agg(
        F.count("*").alias("bills"), F.count("total_billed").alias("amounts")
    )
    cause = (
        F.when(F.isnull("bills"), "no_bill")
        .when(F.col("bills") > 1, "duplicate_bill")
        .when(F.col("amounts") == 0, "no_amount")
    )
    return (
        outcomes.where(F.col("is_guaranteed") & F.col("is_breached"))
        .join(bill_counts, "shipment_id", "left")
        .select(
            "shipment_id",
            "service_tier",
            "promised_delivery_date",
            "actual_delivery_date",
            F.date_diff("actual_delivery_date", "promised_delivery_date").alias(
                "days_late"
            ),
            F.coalesce("bills", F.lit(0)).alias("billing_rows"),
            cause.alias("cause"),
        )
        .dropna(subset="cause")
    )


def breach_causes(outcomes: DataFrame, billing: DataFrame) -> DataFrame:
    """Aggregate breaches and their credit by booking quarter, tier and cause.

    Either the first attempt was made after the promised date, or it was on time but failed.
    If the first attempt shows neither, the cause is ``bad_reading``.
    """
    result = F.col("first_attempt.attempt_result")
    promised_date = F.col("promised_delivery_date")
    cause = (
        F.when(F.col("first_attempt_date") > promised_date, "late_first_attempt")
        .when(result == NO_ONE_HOME, "no_one_home")
        .when(result == NO_ACCESS, "no_access")
        .when(result == REFUSED, "refused")
        .otherwise("bad_reading")
    )
    billed = liability.with_bill(outcomes.where("is_breached"), billing)
    return (
        liability.calculate_credit_liability(billed)
        .withColumns({"quarter": QUARTER.start("booking_timestamp"), "cause": cause})
        .groupBy("quarter", "service_tier", "cause")
        .agg(
            F.count("*").alias("breaches"),
            F.avg(F.date_diff("actual_delivery_date", promised_date)).alias(
                "avg_days_late"
            ),
            total("credit_liability").alias("total_credit_liability"),
        )
        .withColumn("quarter", QUARTER.label("quarter"))
    )


def overdue_exposure(final_table: DataFrame, as_of: Column) -> DataFrame:
    """Calculate the credit at risk on overdue guaranteed shipments with no valid delivery."""
    return (
        final_table.where(F.col("is_guaranteed") & F.isnull("actual_delivery_date"))
        .dropna(subset="service_tier")
        .withColumn("days_overdue", F.date_diff(as_of, "promised_delivery_date"))
        .where(F.col("days_overdue") > 0)
        .groupBy(QUARTER.start("booking_timestamp").alias("quarter"), "service_tier")
        .agg(
            F.count("*").alias("overdue_shipments"),
            F.count_if(F.isnull("total_billed")).alias("unbilled_shipments"),
            credit_for(total("total_billed")).alias("exposure"),
            F.max("days_overdue").alias("max_days_overdue"),
        )
        .withColumn("quarter", QUARTER.label("quarter"))
    )


def late_scan_restatement(
    shipments: DataFrame, billing: DataFrame, scans: DataFrame
) -> DataFrame:
    """Report, per delivery month, the credit arising from scans ingested after month end."""
    received_on = F.min(F.when(succeeded(), parse_date(F.col("ingestion_date")))).alias(
        "received_on"
    )
    attempts = delivery.get_unique_attempts(scans, "ingestion_date")
    summary = delivery.summarise_attempts(attempts, received_on)
    billed = liability.with_bill(
        liability.outcomes_from_summary(shipments, summary), billing
    )
    is_late_arriving = F.col("received_on") > F.last_day("actual_delivery_date")
    return (
        liability.calculate_credit_liability(billed)
        .dropna(subset="actual_delivery_date")
        .groupBy(MONTH.start("actual_delivery_date").alias("period"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(is_late_arriving).alias("late_reported"),
            total("credit_liability").alias("total_credit_liability"),
            total(F.when(is_late_arriving, F.col("credit_liability"))).alias(
                "late_credit_liability"
            ),
        )
        .withColumn("period", MONTH.label("period"))
    )
