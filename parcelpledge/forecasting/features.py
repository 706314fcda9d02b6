"""Lagged service-rate features and their correlation with quarterly credit liability."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.functions.periods import QUARTER
from parcelpledge.operators.finance_reports import tier_summary

LAGGED_RATES = {
    "fda_rate_lag1": "avg_fda_rate",
    "breach_rate_lag1": "breach_rate",
    "guarantee_rate_lag1": "guarantee_attach_rate",
}


def lagged_rates(final_df: DataFrame, as_of: Column) -> DataFrame:
    """Return each tier's complete quarters with the rates from its previous quarter with shipments."""
    complete_quarters = tier_summary(final_df, QUARTER).where(
        F.col("period") < QUARTER.label(as_of)
    )
    tier_window = Window.partitionBy("service_tier").orderBy("period")
    return complete_quarters.select(
        "service_tier",
        "period",
        "total_shipments",
        "total_credit_liability",
        *(
            F.lag(rate).over(tier_window).alias(name)
            for name, rate in LAGGED_RATES.items()
        ),
    )


def liability_correlations(features: DataFrame) -> DataFrame:
    """Compute the per-tier Pearson correlation of liability with each lagged rate and with volume.

    The correlation is null if either variable is constant or there are fewer than two quarters.
    """
    value = F.col("value")
    credit = F.when(F.isnotnull("value"), F.col("total_credit_liability"))
    has_variance = (F.min(value) < F.max(value)) & (F.min(credit) < F.max(credit))
    # Compute the correlation manually because ``corr`` raises on constant input in ANSI mode.
    pearson = F.covar_pop(value, credit) / (F.stddev_pop(value) * F.stddev_pop(credit))
    clipped = F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    feature_cols = [*LAGGED_RATES, "total_shipments"]
    return (
        features.unpivot(
            ["service_tier", "total_credit_liability"], feature_cols, "feature", "value"
        )
        .groupBy("service_tier", "feature")
        .agg(
            F.count(value).alias("pair_count"),
            F.when(has_variance, clipped).alias("correlation"),
        )
    )
