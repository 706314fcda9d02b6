"""Future-quarter forecasts, rolling backtests and segment-level forecasts using the trend model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.forecasting.baselines import LinearFit, fit_line, trend
from parcelpledge.forecasting.evaluation import with_error
from parcelpledge.forecasting.frame import SERIES_KEYS, TEST, TRAIN
from parcelpledge.forecasting.series import fill_missing_months, monthly_totals
from parcelpledge.functions.periods import MONTH, QUARTER, month_index
from parcelpledge.operators.ops_reports import SEGMENT_COLUMNS
from parcelpledge.sources.scratch import materialize


def forecast_next_quarters(frame: DataFrame, num_quarters: int = 2) -> DataFrame:
    """Forecast each tier's liability by extrapolating a linear trend over all complete quarters."""
    history = frame.where(F.col("grain") == QUARTER.name)
    linear_fit = fit_line(F.col("actual"))
    last_quarter = F.col("last")
    horizon = F.col("horizon")
    return (
        history.groupBy("service_tier")
        .agg(
            F.count("*").alias("fitted_quarters"),
            linear_fit.slope.alias("slope"),
            linear_fit.intercept.alias("intercept"),
        )
        .withColumn("last", history.agg(F.max(F.struct("seq", "start"))).scalar())
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(num_quarters))))
        .select(
            "service_tier",
            "horizon",
            QUARTER.label(F.add_months(last_quarter["start"], 3 * horizon)).alias(
                "period"
            ),
            "fitted_quarters",
            "slope",
            "intercept",
            LinearFit(F.col("slope"), F.col("intercept"))
            .at(last_quarter["seq"] + horizon)
            .alias("prediction"),
        )
    )


def rolling_backtest(frame: DataFrame) -> DataFrame:
    """Backtest one-step-ahead trend forecasts on an expanding window of at least two periods."""
    expanding_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forecasts = frame.select(
        *SERIES_KEYS,
        "period",
        F.count("*").over(expanding_window).alias("fitted_periods"),
        "actual",
        fit_line(F.col("actual"), expanding_window)
        .at(F.col("seq"))
        .alias("prediction"),
    )
    return with_error(forecasts.where(F.col("fitted_periods") >= 2))


def segment_trends(
    final_df: DataFrame, as_of: Column, segment_cols: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Fit a monthly trend per segment and evaluate it on the last twelve complete months.

    Sparse segments have months without shipments, which are filled with 0.
    """
    totals = materialize(monthly_totals(final_df, *segment_cols), "segment_liability")
    first_month = totals.agg(F.min("month")).scalar()
    last_month = F.add_months(MONTH.start(as_of), -1)
    filled = fill_missing_months(
        totals.dropna(subset=segment_cols), segment_cols, first_month, last_month
    )
    # Index months relative to each series' end to keep values small and identify the holdout.
    seq = month_index("month") - month_index(
        F.max("month").over(Window.partitionBy(*segment_cols))
    )
    split = F.when(F.col("seq") > -MONTH.per_year, TEST).otherwise(TRAIN)
    forecasts = trend(
        filled.withColumn("seq", seq).withColumn("split", split), segment_cols
    )
    return with_error(
        forecasts.where(F.col("split") == TEST).select(
            *segment_cols, MONTH.label("month").alias("period"), "actual", "prediction"
        )
    )
