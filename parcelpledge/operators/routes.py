"""Build hub-to-hub route legs and compute transit times per lane."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.scans import scan_time
from parcelpledge.operators import delivery, liability, skew
from parcelpledge.operators.cleaning import KeyCheckResult
from parcelpledge.operators.ranks import get_values_at_ranks
from parcelpledge.sources.scratch import materialize

# Stops are ordered by scan time; the other two columns break ties.
_STOP_ORDER = ("time", "event_id", "carrier_hub")

# Maps each output column to the decile of a lane's leg durations that it reports.
_DECILES = {"median_hours": 5, "p90_hours": 9}
_MICROS_PER_HOUR = 3_600_000_000


def build_route_legs(key_checks: KeyCheckResult) -> DataFrame:
    """Return one row per pair of consecutive clean scans of a clean booking.

    Scans without a time or hub are skipped. Each row has both hubs, the elapsed ``micros`` and the
    shipment's ``is_breached`` flag. Scans of regular shipments are shuffled once; those of hot keys
    (test labels) are sorted in slices.
    """
    attempts = key_checks.repeated.without(delivery.get_attempts(key_checks.rows))
    summary = delivery.summarise_attempts(attempts)
    outcomes = liability.outcomes_from_summary(key_checks.shipments, summary)
    breach_flags = materialize(
        outcomes.select("shipment_id", "is_breached"), "breach_verdicts"
    )

    def get_stops(shipment_filter: Column) -> DataFrame:
        scans = key_checks.rows.where(shipment_filter).withColumn("time", scan_time())
        stops = scans.select("shipment_id", *_STOP_ORDER).dropna(
            subset=["time", "carrier_hub"]
        )
        return key_checks.repeated.without(stops)

    is_hot = skew.null_safe_isin("shipment_id", key_checks.busy_labels)
    regular_stops = get_stops(~is_hot).join(breach_flags, "shipment_id")
    stop_pairs = skew.with_lag(regular_stops, ["shipment_id"], _STOP_ORDER)
    if key_checks.busy_labels:
        hot_stops = get_stops(is_hot).join(
            F.broadcast(breach_flags.where(is_hot)), "shipment_id"
        )
        stop_pairs = stop_pairs.unionByName(
            skew.with_lag_for_hot_keys(hot_stops, "shipment_id", _STOP_ORDER)
        )
    return stop_pairs.where(F.isnotnull("previous")).select(
        "shipment_id",
        F.col("previous.carrier_hub").alias("from_hub"),
        F.col("carrier_hub").alias("to_hub"),
        "is_breached",
        (F.unix_micros("time") - F.unix_micros("previous.time")).alias("micros"),
    )


def lane_transit_times(legs: DataFrame) -> DataFrame:
    """Compute leg and shipment counts and exact median and p90 hours per lane and breach status."""
    lane = F.struct("from_hub", "to_hub", "is_breached").alias("lane")
    legs = materialize(legs.select(lane, "shipment_id", "micros"), "route_legs")
    target_ranks = (
        legs.groupBy("lane")
        .agg(
            F.count("*").alias("legs"),
            F.countDistinct("shipment_id").alias("shipments"),
        )
        .withColumn("tenths", F.explode(F.lit(list(_DECILES.values()))))
        .withColumn("place", F.expr("(legs * tenths + 9) DIV 10"))
    )
    percentile_exprs = (
        F.max(
            F.when(F.col("tenths") == decile, F.col("micros") / _MICROS_PER_HOUR)
        ).alias(name)
        for name, decile in _DECILES.items()
    )
    return (
        get_values_at_ranks(legs, target_ranks, "lane", "micros")
        .groupBy("lane", "legs", "shipments")
        .agg(*percentile_exprs)
        .select("lane.*", "legs", "shipments", *_DECILES)
    )
