"""Calculate and audit promised delivery dates and charges using the rate card."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.periods import MONTH
from parcelpledge.operators import cleaning, keys
from parcelpledge.operators.skew import lookup_join
from parcelpledge.schemas import MONEY

# Rates rise by this factor every 365 days after the rate card's base date.
ANNUAL_RATE_MULTIPLIER = 1.03


def with_promised_date(
    bookings: DataFrame,
    rate_card: DataFrame,
    output_col: str = "promised_delivery_date",
) -> DataFrame:
    """Add the promised date: the booking date plus the tier's transit days.

    Bookings at or after the cutoff hour get an extra day. Tiers not on the rate card get null.
    """
    terms = rate_card.select("service_tier", "transit_days", "cutoff_hour")
    missed_cutoff = F.when(
        F.hour("booking_timestamp") >= F.col("cutoff_hour"), 1
    ).otherwise(0)
    promised_date = F.date_add(
        F.to_date("booking_timestamp"), F.col("transit_days") + missed_cutoff
    )
    return lookup_join(bookings, terms, "service_tier").select(
        *bookings.columns, promised_date.alias(output_col)
    )


def _base_rate(annual_multiplier: float) -> Column:
    """Compute freight at booking-date prices, multiplying as decimals so half cents round up."""
    weight_charge = F.col("weight_kg") * F.col("rate_per_kg")
    freight = F.when(weight_charge < F.col("min_rate"), F.col("min_rate")).otherwise(
        weight_charge
    )
    multiplier = F.pow(
        annual_multiplier, F.date_diff("booking_timestamp", "base_date") / 365
    )
    return (
        freight.try_cast("decimal(15,4)") * multiplier.try_cast("decimal(22,14)")
    ).try_cast(MONEY)


def with_charges(
    bookings: DataFrame,
    rate_card: DataFrame,
    fuel_index: DataFrame,
    annual_multiplier: float = ANNUAL_RATE_MULTIPLIER,
) -> DataFrame:
    """Add the five billing columns at list price.

    The fuel surcharge is looked up by the month of ``invoice_date``, which is set to the booking
    date if the column is missing. An amount is null if an input is null or it overflows its type.
    """
    if "invoice_date" not in bookings.columns:
        bookings = bookings.withColumn("invoice_date", F.to_date("booking_timestamp"))
    rates = rate_card.drop("transit_days", "cutoff_hour")
    with_month = bookings.withColumn("index_month", MONTH.start("invoice_date"))
    with_rates = lookup_join(
        lookup_join(with_month, rates, "service_tier"), fuel_index, "index_month"
    )
    surcharge = (F.col("base_rate") * F.col("fuel_surcharge_pct")).try_cast(MONEY)
    fee = (
        F.when(F.col("is_guaranteed"), F.col("guarantee_fee")).otherwise(0).cast(MONEY)
    )
    return with_rates.withColumn("base_rate", _base_rate(annual_multiplier)).select(
        *bookings.columns,
        "base_rate",
        "fuel_surcharge_pct",
        surcharge.alias("fuel_surcharge_amount"),
        fee.alias("guarantee_fee"),
        (F.col("base_rate") + surcharge + fee).try_cast(MONEY).alias("total_billed"),
    )


def promise_date_audit(shipments: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Find clean bookings whose promise differs from the rate card; ``days_off`` > 0 if later."""
    booking_cols = ["service_tier", "promised_delivery_date"]
    return (
        with_promised_date(
            cleaning.clean_shipments(shipments), rate_card, "expected_date"
        )
        .withColumn("days_off", F.date_diff("promised_delivery_date", "expected_date"))
        .where(F.col("days_off") != 0)
        .select("shipment_id", *booking_cols, "expected_date", "days_off")
    )


def billing_rerate_audit(
    shipments: DataFrame,
    billing: DataFrame,
    rate_card: DataFrame,
    fuel_index: DataFrame,
) -> DataFrame:
    """Find clean bills that differ from list price; ``overcharge`` is negative for a discount."""
    bookings = cleaning.clean_shipments(shipments)
    totals = billing.select(
        "shipment_id", "invoice_date", F.col("total_billed").alias("stored")
    )
    billed_bookings = bookings.join(
        keys.keep_unique_key_rows(totals, "shipment_id"), "shipment_id"
    )
    return (
        with_charges(billed_bookings, rate_card, fuel_index)
        .select(
            "shipment_id",
            "service_tier",
            F.col("stored").alias("total_billed"),
            F.col("total_billed").alias("expected_total"),
            (F.col("stored") - F.col("total_billed")).alias("overcharge"),
        )
        .where(F.col("overcharge") != 0)
    )
