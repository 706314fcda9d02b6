"""Evaluate the per-tier forecasting models on the holdout year and select the best one."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.forecasting import baselines
from parcelpledge.forecasting.forest import forest
from parcelpledge.forecasting.frame import TEST
from parcelpledge.functions.money import total
from parcelpledge.functions.periods import MONTH, QUARTER
from parcelpledge.sources.scratch import materialize

# Ordered by increasing complexity; ties go to the simpler model.
MODELS = {
    "naive": baselines.naive,
    "trend": baselines.trend,
    "trend_season": baselines.trend_season,
    "forest": forest,
}
BASELINES = ("naive", "trend", "trend_season")

ERROR = "absolute_percentage_error"
ROLLED_UP = "month_to_quarter"

# MAPE values that differ by less than this are treated as tied.
_TIE_TOLERANCE = 1e-9


def with_error(forecasts: DataFrame) -> DataFrame:
    """Add the absolute error as a fraction of ``actual``; null if it is 0 or the prediction is null."""
    residual = F.col("actual") - F.col("prediction")
    return forecasts.withColumn(ERROR, F.abs(F.try_divide(residual, F.col("actual"))))


def holdout_forecasts(frame: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the prediction and error for each test row and ``model``.

    Each model adds its predictions as a column, so all models share one shuffle of the frame.
    """
    predictions = frame
    for name in models:
        predictions = MODELS[name](predictions).withColumnRenamed("prediction", name)
    test_df = predictions.where(F.col("split") == TEST)
    return with_error(
        test_df.unpivot(frame.columns, list(models), "model", "prediction")
    )


def to_quarterly(forecasts: DataFrame) -> DataFrame:
    """Roll up the monthly ``holdout_forecasts`` to quarters, the grain Finance uses for planning."""
    return with_error(
        forecasts.where(F.col("grain") == MONTH.name)
        .groupBy("model", QUARTER.label("start").alias("quarter"), "service_tier")
        .agg(
            F.count("*").cast("int").alias("test_months"),
            total("actual").alias("actual"),
            F.coalesce(F.sum("prediction"), F.lit(0.0)).alias("prediction"),
        )
    )


def _model_order(models: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(models)), F.col("model"))


def _rank_models(
    errors: DataFrame, bases: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Compute MAPE per basis and model, keeping unscored pairs, and flag the best model per basis."""
    candidates = errors.sparkSession.tvf.explode(F.lit(list(bases))).toDF("basis")
    candidates = candidates.withColumn("model", F.explode(F.lit(list(models))))
    scores = (
        errors.select("basis", "model", ERROR)
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("basis", "model")
        .agg(F.count(ERROR).alias("scored_rows"), F.avg(ERROR).alias("mape"))
    )
    basis_window = Window.partitionBy("basis")
    model_order = _model_order(models)
    flagged = scores.withColumn(
        "leads", F.col("mape") - F.min("mape").over(basis_window) < _TIE_TOLERANCE
    )
    best_order = F.min(F.when(F.col("leads"), model_order)).over(basis_window)
    return flagged.select(
        *scores.columns, model_order.eqNullSafe(best_order).alias("is_best")
    )


def scorecard(frame: DataFrame, models: Sequence[str] = tuple(MODELS)) -> DataFrame:
    """Return each model's MAPE for quarterly, monthly, and month-to-quarter rollup forecasts."""
    forecasts = materialize(holdout_forecasts(frame, models), "holdout_forecasts")
    native_grain = forecasts.withColumnRenamed("grain", "basis")
    rolled_up = to_quarterly(forecasts).withColumn("basis", F.lit(ROLLED_UP))
    errors = native_grain.unionByName(rolled_up, allowMissingColumns=True)
    return _rank_models(errors, (QUARTER.name, MONTH.name, ROLLED_UP), models)


class ModelSelection(NamedTuple):
    """The selected model's quarterly forecasts and the scores of all candidate models."""

    figures: DataFrame
    scores: DataFrame


def select_for_finance(
    frame: DataFrame, models: Sequence[str] = tuple(MODELS)
) -> ModelSelection:
    """Fit the models on monthly data and select the one with the lowest quarterly MAPE.

    Falls back to the simplest model if MAPE is undefined because the holdout year has no liability.
    """
    quarterly = materialize(
        to_quarterly(holdout_forecasts(frame, models)), "quarterly_forecasts"
    )
    scores = _rank_models(
        quarterly.withColumn("basis", F.lit(ROLLED_UP)), [ROLLED_UP], models
    )
    best_model = scores.orderBy(F.desc("is_best"), _model_order(models)).limit(1)
    best_forecasts = quarterly.join(F.broadcast(best_model), "model").select(
        "quarter", "service_tier", "model", "actual", "prediction", ERROR, "mape"
    )
    return ModelSelection(best_forecasts, scores)
