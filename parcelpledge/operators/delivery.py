"""Derive delivery attempts, first attempts and deliveries from scan events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.ordering import nulls_last
from parcelpledge.functions.scans import fda_score, is_attempt, scan_time, succeeded
from parcelpledge.operators import keys
from parcelpledge.operators.cleaning import KeyCheckResult
from parcelpledge.operators.skew import with_row_number
from parcelpledge.schemas import FIRST_ATTEMPTS, SCAN_EVENTS

# Attempts are ordered by their time; the other two columns break ties.
ATTEMPT_ORDER = ("attempt_time", "event_id", "attempt_result")

# The aggregate columns of a shipment's attempt summary.
SUMMARY_COLUMNS = ("first_attempt", "successes", "delivered_at")


def get_attempts(scans: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the delivery attempts with parsed timestamps. ``scans`` may be a stream."""
    return scans.where(is_attempt()).select(
        "event_id",
        "shipment_id",
        scan_time().alias("attempt_time"),
        "attempt_result",
        *extra_cols,
    )


def get_unique_attempts(scans: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the delivery attempts whose event id is unique across all scan types and shipments."""
    return keys.find_duplicate_keys(scans, "event_id").without(
        get_attempts(scans, *extra_cols)
    )


def summarise_attempts(attempts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each shipment's first attempt, success count and earliest success time.

    All three are partially aggregated before the shuffle, so a hot key with a third of all scans
    costs no more than any other. ``extra_aggs`` adds aggregates, and ``attempts`` may be a stream.
    """
    return (
        attempts.where(F.isnotnull("shipment_id"))
        .groupBy("shipment_id")
        .agg(
            F.min(nulls_last(*ATTEMPT_ORDER)).alias("first_attempt"),
            F.count_if(succeeded()).alias("successes"),
            F.min(F.when(succeeded(), F.col("attempt_time"))).alias("delivered_at"),
            *extra_aggs,
        )
    )


def merge_summary_columns(struct_col: str) -> dict[str, Column]:
    """Return expressions that merge the summary in ``struct_col`` into a row's summary columns."""
    return {
        "first_attempt": F.least("first_attempt", f"{struct_col}.first_attempt"),
        "successes": F.zeroifnull("successes")
        + F.zeroifnull(f"{struct_col}.successes"),
        "delivered_at": F.least("delivered_at", f"{struct_col}.delivered_at"),
    }


def summarise_attempts_as_struct(attempts: DataFrame, name: str) -> DataFrame:
    """Run ``summarise_attempts`` and pack its three summary columns into one struct."""
    return summarise_attempts(attempts).select(
        "shipment_id", F.struct(*SUMMARY_COLUMNS).alias(name)
    )


def first_attempt_metrics() -> dict[str, Column]:
    """Return the metrics derived from a summary's ``first_attempt``, keyed by column name."""
    score = fda_score(F.col("first_attempt.attempt_result"))
    return {
        "fda": score,
        "fda_data_quality_flag": F.when(F.isnotnull("first_attempt"), score.isNull()),
        "first_attempt_date": F.to_date("first_attempt.attempt_time"),
    }


def first_attempts(check_result: KeyCheckResult) -> DataFrame:
    """Return the full scan record and FDA score of each shipment's first clean attempt.

    A first attempt with an invalid result is never replaced by a later attempt.
    """
    extra_cols = [
        name
        for name in SCAN_EVENTS.names
        if name not in ("shipment_id", *ATTEMPT_ORDER)
    ]
    first_attempt = F.min(nulls_last(*ATTEMPT_ORDER, *extra_cols)).alias(
        "first_attempt"
    )
    return (
        check_result.clean(lambda scans: get_attempts(scans, *extra_cols))
        .groupBy("shipment_id")
        .agg(first_attempt)
        .withColumns({"attempt_seq": F.lit(1), **first_attempt_metrics()})
        .select("*", "first_attempt.*")
        .select(*FIRST_ATTEMPTS.names)
    )


def actual_deliveries(check_result: KeyCheckResult) -> DataFrame:
    """Return the date of every clean, successful attempt; null if its timestamp can't be parsed."""
    return check_result.clean(
        lambda scans: get_attempts(scans).where(succeeded())
    ).select("shipment_id", F.to_date("attempt_time").alias("actual_delivery_date"))


def attempt_sequence(check_result: KeyCheckResult) -> DataFrame:
    """Number each shipment's clean attempts by time rather than the courier's ``attempt_number``."""
    attempts = check_result.clean(lambda scans: get_attempts(scans, "attempt_number"))
    order_by = [*ATTEMPT_ORDER, "attempt_number"]
    hot_keys = check_result.busy_labels
    return with_row_number(
        attempts, "shipment_id", order_by, "attempt_seq", hot_keys
    ).select(
        "shipment_id",
        "attempt_seq",
        "event_id",
        "attempt_time",
        "attempt_number",
        "attempt_result",
    )
