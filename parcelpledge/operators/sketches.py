"""Approximate aggregates from mergeable sketches, where exact results would shuffle every scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.periods import MONTH
from parcelpledge.functions.scans import scan_time

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14

# Quantiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

_MICROSECONDS_PER_HOUR = 3_600_000_000


def hll_sketch(col_name: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _SKETCH_BITS
    )


def estimate_hub_shipments(scans: DataFrame) -> DataFrame:
    """Count scans and estimate distinct shipments per hub, by month, by year and over all time.

    The scans are read once. Longer periods merge the monthly sketches, so a shipment seen in two
    months still counts once.
    """
    monthly = (
        scans.dropna(subset=["carrier_hub", "shipment_id"])
        .groupBy("carrier_hub", MONTH.start(scan_time()).alias("month"))
        .agg(F.count("*").alias("scans"), hll_sketch("shipment_id").alias("sketch"))
    )
    periods = F.array(
        MONTH.label("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly.withColumn("period", F.explode(F.when(F.isnotnull("month"), periods)))
        .groupBy("carrier_hub", "period")
        .agg(
            F.sum("scans").alias("scans"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_shipments"),
        )
    )


def transit_percentiles(
    outcomes: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the hours from booking to delivery, per region and tier."""
    transit_micros = F.unix_micros("delivered_at") - F.unix_micros("booking_timestamp")
    probabilities = [percentile / 100 for percentile in percentiles]
    hours = F.percentile_approx(
        transit_micros / _MICROSECONDS_PER_HOUR, probabilities, _RANK_ACCURACY
    )
    return (
        outcomes.dropna(subset=["actual_delivery_date", "region", "service_tier"])
        .groupBy("region", "service_tier")
        .agg(
            F.count("*").alias("deliveries"),
            *(
                hours[i].alias(f"p{percentile}_hours")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_overscanned_labels(
    scans: DataFrame, shipments: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Find heavy-hitter labels, such as test labels and failed reads.

    A label qualifies if its fraction of all labelled scans is at least ``min_support``. A
    frequent-items sketch yields at most ``2 / min_support`` candidates, with no false negatives.
    A second pass counts just the candidates, so the other labels are never shuffled.
    """
    labels = scans.select("shipment_id").dropna()
    candidates = labels.freqItems(["shipment_id"], min_support / 2).first()[0]
    is_candidate = F.col("shipment_id").isin(candidates)
    counts = labels.groupBy(
        F.when(is_candidate, F.col("shipment_id")).alias("shipment_id")
    ).count()
    booked = shipments.where(is_candidate).select(
        "shipment_id", F.lit(True).alias("booked")
    )
    return (
        counts.agg(
            F.collect_list(F.struct("shipment_id", "count")).alias("labels"),
            F.sum("count").alias("total_scans"),
        )
        .select(F.inline("labels"), "total_scans")
        .where(is_candidate & (F.col("count") / F.col("total_scans") >= min_support))
        .join(F.broadcast(booked.distinct()), "shipment_id", "left")
        .select(
            "shipment_id",
            F.col("count").alias("approx_scans"),
            "total_scans",
            F.isnotnull("booked").alias("is_booked"),
        )
    )
