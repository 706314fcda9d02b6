"""A global quantile forecasting model shared by all tiers.

The point forecast is a weighted average of the same month a year earlier and the previous year's
mean. Deciles are learned offsets from that forecast, adjusted for each series' scale. Pooling all
tiers lets a tier with little history use growth and spread estimates from established ones.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.forecasting.series import array_mean
from parcelpledge.functions.periods import MONTH

DECILES = tuple(range(1, 10))

# Hyperparameter grid: the weight of the same month last year, and whether the spread grows with
# the square root of a series' scale (like sampling noise) or linearly.
_SEASONAL_WEIGHTS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
_SIZE_EXPONENTS = (0.5, 1.0)

# Minimum gap between deciles as a fraction of scale; even a noise-free history leaves uncertainty.
_MIN_STEP = 0.001


def pinball_loss(actual: Column, prediction: Column, decile: Column) -> Column:
    """Return the pinball (quantile) loss, which the true decile minimizes in expectation."""
    residual = actual - prediction
    return F.greatest(residual * decile / 10, residual * (decile - 10) / 10)


def clip_if_non_negative(prediction: Column) -> Column:
    """Clip the prediction at 0 if the series has no negative historical values."""
    return F.greatest(prediction, F.when(F.col("lowest") >= 0, 0.0))


def _future_months(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per forecast month, with features from its context."""
    return windows.withColumn("level", array_mean(F.col("context"))).select(
        "service_tier",
        "first_month",
        "level",
        "scale",
        "lowest",
        F.posexplode(F.arrays_zip("context", "future")).alias("step", "pair"),
        F.col("pair.context").alias("year_before"),
        F.col("pair.future").alias("actual"),
    )


def _point_forecast(seasonal_weight: Column) -> Column:
    return F.col("level") + seasonal_weight * (F.col("year_before") - F.col("level"))


@dataclass(frozen=True)
class QuantileModel:
    """The selected hyperparameters and one fitted offset per decile."""

    seasonal_weight: float = 1.0
    size_exponent: float = 1.0
    offsets: tuple[float, ...] = (0.0,) * len(DECILES)

    @classmethod
    def fit(cls, windows: DataFrame, path: str) -> "QuantileModel":
        """Fit the model on the training windows and save it to a new directory.

        For fixed hyperparameters, the offsets that minimize pinball loss are size-weighted
        percentiles of the scaled residuals. One pass computes them for every grid point and a
        second selects the grid point with the lowest loss.
        """
        param_grid = (
            F.struct(
                F.lit(weight).alias("seasonal_weight"),
                F.lit(exponent).alias("size_exponent"),
            )
            for weight, exponent in product(_SEASONAL_WEIGHTS, _SIZE_EXPONENTS)
        )
        param_cols = ["seasonal_weight", "size_exponent"]
        residuals = (
            _future_months(windows.where(~F.col("held_out") & (F.col("scale") > 0)))
            .select("*", F.inline(F.array(*param_grid)))
            .withColumn(
                "miss", F.col("actual") - _point_forecast(F.col("seasonal_weight"))
            )
            .withColumn("size", F.pow("scale", "size_exponent"))
        )
        # An exact percentile keeps every distinct value in memory, so quantize to bound cardinality.
        quantized = F.sinh(F.round(F.asinh(F.col("miss") / F.col("size")), 3))
        quantile_levels = [decile / 10 for decile in DECILES]
        offsets = F.percentile(
            quantized, quantile_levels, F.ceil(100 * F.col("size"))
        ).alias("offsets")
        candidates = residuals.groupBy(*param_cols).agg(offsets)

        loss = pinball_loss(
            F.col("miss"), F.col("size") * F.col("offset"), F.col("place") + 1
        )
        (
            residuals.join(F.broadcast(candidates), param_cols)
            .select("*", F.posexplode("offsets").alias("place", "offset"))
            .groupBy(*param_cols, "offsets")
            .agg(F.round(F.avg(loss), 9).alias("training_loss"))
            .orderBy("training_loss", *param_cols)
            .limit(1)
            .write.parquet(path)
        )
        return cls.load(windows.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QuantileModel":
        """Load a saved model, falling back to seasonal naive if it had no training data."""
        row = spark.read.parquet(path).first()
        return (
            cls(row.seasonal_weight, row.size_exponent, tuple(row.offsets))
            if row
            else cls()
        )

    def predict(self, windows: DataFrame) -> DataFrame:
        """Return the predicted deciles and actual value for each forecast month in the windows."""
        spread = F.pow("scale", self.size_exponent) * F.col("offset")
        base_prediction = clip_if_non_negative(
            _point_forecast(F.lit(self.seasonal_weight)) + spread
        )
        min_spread = (F.col("place") - len(DECILES) // 2) * _MIN_STEP * F.col("scale")
        return (
            _future_months(windows)
            .select(
                "*", F.posexplode(F.lit(list(self.offsets))).alias("place", "offset")
            )
            .select(
                "service_tier",
                MONTH.label(F.add_months("first_month", "step")).alias("period"),
                (F.col("place") + 1).alias("decile"),
                "actual",
                clip_if_non_negative(base_prediction + min_spread).alias("prediction"),
            )
        )


def decile_scores(forecasts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute accuracy metrics for decile forecasts.

    Weighted quantile loss is twice the total pinball loss divided by the sum of absolute actuals,
    averaged over the deciles. RMSE is computed on the median forecast.
    """
    actual = F.col("actual")
    prediction = F.col("prediction")
    decile = F.col("decile")
    loss = F.try_divide(
        2 * F.sum(pinball_loss(actual, prediction, decile)), F.sum(F.abs(actual))
    )
    p50_residual = F.when(decile == 5, actual - prediction)
    return forecasts.groupBy(*group_cols).agg(
        F.count(p50_residual).alias("scored_months"),
        loss.alias("mean_weighted_quantile_loss"),
        F.sqrt(F.avg(p50_residual**2)).alias("rmse"),
    )
