"""Monthly credit liability as gap-filled time series.

The shipment fact is first aggregated to one row per series and month, then materialized. All later
steps work per series, whose length is bounded by the number of months regardless of shipment volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.functions.money import from_units, to_units, total
from parcelpledge.functions.periods import MONTH
from parcelpledge.sources.scratch import materialize

# Lookback length and forecast horizon, in months, for the global forecasting models.
CONTEXT_LENGTH = 12
HORIZON = 12


def monthly_totals(final_df: DataFrame, *series_keys: str) -> DataFrame:
    """Sum credit liability as ``actual`` for each series and booking ``month`` with shipments."""
    month = MONTH.start("booking_timestamp").alias("month")
    return final_df.groupBy(*series_keys, month).agg(
        total("credit_liability").alias("actual")
    )


def fill_missing_months(
    totals: DataFrame, series_keys: Sequence[str], first: Column, last: Column
) -> DataFrame:
    """Return a row per series and month from ``first`` to ``last``, with ``actual`` 0 for gaps."""
    months = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    return (
        totals.select(*series_keys)
        .distinct()
        .withColumns({"first": first, "last": last})
        .select(
            *series_keys,
            F.explode(F.when(F.col("first") <= F.col("last"), months)).alias("month")
        )
        .join(totals, [*series_keys, "month"], "left")
        .withColumns(
            {"is_gap": F.isnull("actual"), "actual": F.coalesce("actual", F.lit(0.0))}
        )
    )


def tier_series(final_df: DataFrame) -> DataFrame:
    """Return monthly liability per tier over a common date range, including the current month."""
    totals = monthly_totals(final_df.dropna(subset="service_tier"), "service_tier")
    totals = materialize(totals, "monthly_liability")
    first, last = (
        totals.agg(agg_func("month")).scalar() for agg_func in (F.min, F.max)
    )
    return fill_missing_months(totals, ["service_tier"], first, last)


def liability_calendar(series: DataFrame) -> DataFrame:
    """Format ``tier_series`` as a report, adding each tier's total over all months."""
    tier_total_units = F.sum(to_units(F.col("actual"))).over(
        Window.partitionBy("service_tier")
    )
    return series.select(
        "service_tier",
        MONTH.label("month").alias("period"),
        F.col("actual").alias("total_credit_liability"),
        "is_gap",
        from_units(tier_total_units).alias("tier_total"),
    )


def series_records(series: DataFrame) -> DataFrame:
    """Build one record per tier with its ``start`` date, monthly ``target`` values and code ``cat``.

    Codes are assigned in order of first booking, so existing codes stay stable when a tier is added.
    """
    records = series.groupBy("service_tier").agg(
        F.min("month").cast("string").alias("start"),
        F.sort_array(F.collect_list(F.struct("month", "actual")))["actual"].alias(
            "target"
        ),
        F.min(F.when(~F.col("is_gap"), F.col("month"))).alias("launched"),
    )
    # All records have the same start, so the single window partition has one row per tier.
    code = (
        F.row_number().over(
            Window.partitionBy("start").orderBy("launched", "service_tier")
        )
        - 1
    )
    return records.withColumn("cat", F.array(code)).drop("launched")


def complete_months(records: DataFrame) -> DataFrame:
    """Drop the last month of ``series_records``, which is incomplete and therefore understated."""
    return records.withColumn("target", F.slice("target", 1, F.size("target") - 1))


def context_windows(records: DataFrame) -> DataFrame:
    """Split each record into sliding windows of ``context`` months followed by ``future`` months.

    The last window of a series is ``held_out``; training windows end before its horizon begins.
    Series too short for both a training and a holdout window are dropped.
    """
    length = F.size("target")
    last_origin = length - HORIZON
    origins = F.array_append(
        F.sequence(F.lit(CONTEXT_LENGTH), last_origin - HORIZON), last_origin
    )
    return (
        records.where(length >= CONTEXT_LENGTH + 2 * HORIZON)
        .withColumn("origin", F.explode(origins))
        .select(
            "service_tier",
            F.col("cat")[0].alias("code"),
            F.add_months(F.to_date("start"), F.col("origin")).alias("first_month"),
            (F.col("origin") == last_origin).alias("held_out"),
            F.slice(
                "target", F.col("origin") - CONTEXT_LENGTH + 1, CONTEXT_LENGTH
            ).alias("context"),
            F.slice("target", F.col("origin") + 1, HORIZON).alias("future"),
            _scale(F.slice("target", 1, F.col("origin"))).alias("scale"),
            F.array_min(F.slice("target", 1, F.col("origin"))).alias("lowest"),
        )
    )


def tier_windows(final_df: DataFrame) -> DataFrame:
    """Materialize every tier's ``context_windows`` for training the global forecasting models."""
    return materialize(
        context_windows(series_records(tier_series(final_df))), "series_windows"
    )


def outlook_windows(final_df: DataFrame) -> DataFrame:
    """Like ``tier_windows``, but hold out the unobserved year starting at the current month."""
    records = complete_months(series_records(tier_series(final_df)))
    null_padding = F.array_repeat(F.lit(None).cast("double"), HORIZON)
    padded_df = records.withColumn("target", F.concat("target", null_padding))
    return materialize(context_windows(padded_df), "outlook_windows")


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def _scale(history: Column) -> Column:
    """Compute the series scale from its recent mean absolute value.

    The full history gets a small weight so that an all-zero year doesn't produce a zero scale.
    """
    abs_values = F.transform(history, lambda x: F.abs(x))
    return 0.95 * array_mean(
        F.slice(abs_values, -CONTEXT_LENGTH, CONTEXT_LENGTH)
    ) + 0.05 * array_mean(abs_values)
