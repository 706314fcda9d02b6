"""Finance queries: credit liability and exposure, promised dates, pricing and related audits."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.forecasting import series
from parcelpledge.functions.periods import MONTH, QUARTER
from parcelpledge.jobs.gold import run_ledger
from parcelpledge.operators import finance_reports, pricing
from parcelpledge.plans.inputs import (
    get_as_of_timestamp,
    load_shipment_fact,
    load_outcomes,
    load_source_tables,
)
from parcelpledge.schemas import BILLING, BOOKING_TABLES
from parcelpledge.sources import final_table
from parcelpledge.sources.scratch import new_folder
from parcelpledge.sources.tables import read_table, read_tables


def catalog_tier_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, register it in the catalog, and query liability per tier with SQL."""
    # Use one catalog entry per data directory; repeated calls replace it.
    table_name = f"final_shipments_{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    path = new_folder(spark, "final")
    final_table.write_final(load_shipment_fact(spark, data_dir), path)
    final_table.register_final(spark, path, table_name)
    return final_table.query_tier_liability(spark, table_name)


def gold_quarterly_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, credit, billing and service rates by booking quarter and tier."""
    return finance_reports.tier_summary(load_shipment_fact(spark, data_dir), QUARTER)


def gold_monthly_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, credit, billing and service rates by booking month and tier."""
    return finance_reports.tier_summary(load_shipment_fact(spark, data_dir), MONTH)


def monthly_liability_gapfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's gap-filled monthly credit, with its overall total."""
    return series.liability_calendar(
        series.tier_series(load_shipment_fact(spark, data_dir))
    )


def unpriced_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late guaranteed shipments whose credit can't be computed, with the billing issue."""
    billing = read_table(spark, data_dir, "billing")
    return finance_reports.unpriced_breaches(load_outcomes(spark, data_dir), billing)


def overdue_guarantee_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit at risk on overdue, undelivered guarantees, per booking quarter and tier."""
    return finance_reports.overdue_exposure(
        load_shipment_fact(spark, data_dir), get_as_of_timestamp(spark, data_dir)
    )


def late_scan_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each month's credit was reported after the month closed."""
    return finance_reports.late_scan_restatement(*load_source_tables(spark, data_dir))


def breach_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate breaches and their credit by cause: late arrival or a failed first attempt."""
    billing = read_table(spark, data_dir, "billing")
    return finance_reports.breach_causes(load_outcomes(spark, data_dir), billing)


def credit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every credit and reversal, dated by the arrival of the scan that triggered it."""
    return run_ledger(spark, new_folder(spark, "ledger"), source=data_dir)


def promise_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promised delivery date for each booking request."""
    requests, rate_card = read_tables(spark, data_dir, "booking_requests", "rate_card")
    promise_inputs = requests.select(
        "request_id", "shipment_id", "service_tier", "booking_timestamp"
    )
    return pricing.with_promised_date(promise_inputs.distinct(), rate_card)


def rate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the charges for each booking request at list price."""
    requests, *price_tables = read_tables(
        spark, data_dir, "booking_requests", "rate_card", "fuel_index"
    )
    distinct_requests = requests.drop("region", "customer_type").distinct()
    return pricing.with_charges(distinct_requests, *price_tables).select(
        "request_id", *BILLING.names
    )


def promise_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments whose stored promised date differs from the rate card's."""
    return pricing.promise_date_audit(
        *read_tables(spark, data_dir, "shipments", "rate_card")
    )


def billing_rerate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing records whose stored total differs from the list price."""
    tables = read_tables(spark, data_dir, *BOOKING_TABLES, "rate_card", "fuel_index")
    return pricing.billing_rerate_audit(*tables)
