"""Closed-form per-tier baselines: seasonal naive, linear trend, and trend with seasonality.

Each takes the forecast frame and adds ``prediction``. The fits are window aggregates, so all
series are fitted in parallel after a single shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelpledge.forecasting.frame import SERIES_KEYS, train_actual
from parcelpledge.functions.periods import month_index


class LinearFit(NamedTuple):
    """Coefficients of a linear regression on ``seq``."""

    slope: Column
    intercept: Column

    def at(self, seq: Column) -> Column:
        """Return the fitted value at time index ``seq``."""
        return self.intercept + self.slope * seq


def fit_line(value: Column, window: WindowSpec | None = None) -> LinearFit:
    """Regress non-null ``value`` on ``seq`` by least squares, as aggregates or over a window.

    With one observation the slope is 0. With none, the intercept is null.
    """
    stats = [
        agg_fn(value, F.col("seq"))
        for agg_fn in (F.regr_slope, F.regr_avgx, F.regr_avgy)
    ]
    slope, mean_seq, mean_value = (
        stat.over(window) if window else stat for stat in stats
    )
    slope = F.coalesce(slope, F.lit(0.0))
    return LinearFit(slope, mean_value - slope * mean_seq)


def naive(frame: DataFrame) -> DataFrame:
    """Predict the training value from exactly one calendar year earlier, or null if it is missing."""
    prior_year_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(month_index("start"))
        .rangeBetween(-12, -12)
    )
    return frame.withColumn("prediction", F.max(train_actual()).over(prior_year_window))


def trend(frame: DataFrame, series: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Predict from a linear trend fitted to each series' training rows."""
    linear_fit = fit_line(train_actual(), Window.partitionBy(*series))
    return frame.withColumn("prediction", linear_fit.at(F.col("seq")))


def trend_season(frame: DataFrame) -> DataFrame:
    """Predict from a linear model with one slope per series and one level per season.

    This is least squares on an intercept, ``seq`` and all season indicators. The design matrix is
    collinear, so the minimum-norm solution is used:

    * The slope is estimated from within-season variation. If no season has two observations, any
      slope fits perfectly, and the minimum-norm solution is the ridge slope with penalty 1.
    * A season with no training data uses the intercept, which is the mean of the fitted levels.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    season_window = Window.partitionBy(*SERIES_KEYS, "season")
    value, seq = F.col("known"), F.col("seq")
    with_season_stats = frame.withColumn("known", train_actual()).withColumns(
        {
            "season_seq": F.regr_avgx(value, seq).over(season_window),
            "season_value": F.avg(value).over(season_window),
            "season_share": F.when(
                value.isNotNull(), 1 / F.count(value).over(season_window)
            ),
        }
    )
    centered_seq = seq - F.col("season_seq")
    centered_value = value - F.col("season_value")
    ridge_slope = F.regr_sxy(value, seq).over(series_window) / (
        1 + F.regr_sxx(value, seq).over(series_window)
    )
    with_slope = with_season_stats.withColumn(
        "slope",
        F.coalesce(
            F.regr_slope(centered_value, centered_seq).over(series_window), ridge_slope
        ),
    )

    level = F.col("season_value") - F.col("slope") * F.col("season_seq")
    weight = F.col("season_share")
    intercept = F.sum(level * weight).over(series_window) / F.sum(weight).over(
        series_window
    )
    prediction = F.coalesce(level, intercept) + F.col("slope") * seq
    return with_slope.select(*frame.columns, prediction.alias("prediction"))
