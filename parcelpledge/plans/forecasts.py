"""Credit liability forecast queries.

Evaluation scores that aren't part of a result are logged and written to the gold zone of a storage
``root``, which defaults to a new scratch directory.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.forecasting import (
    evaluation,
    features,
    frame,
    outlook,
    recurrent,
    series,
)
from parcelpledge.forecasting.evaluation import BASELINES, ERROR
from parcelpledge.forecasting.forest import forest
from parcelpledge.forecasting.quantiles import QuantileModel, decile_scores
from parcelpledge.functions.periods import GRAINS, MONTH, QUARTER, Grain
from parcelpledge.jobs.exports import export_series
from parcelpledge.jobs.zones import Zones
from parcelpledge.plans.inputs import get_as_of_timestamp, load_shipment_fact
from parcelpledge.sources.scratch import materialize, new_folder
from parcelpledge.sources.tables import replace_parquet

log = logging.getLogger(__name__)


def _load_forecast_frame(
    spark: SparkSession, data_dir: str, grains: Sequence[Grain] = GRAINS
) -> DataFrame:
    return frame.forecast_frame(
        load_shipment_fact(spark, data_dir),
        get_as_of_timestamp(spark, data_dir),
        grains,
    )


def _forecast_holdout(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    forecasts = evaluation.holdout_forecasts(
        _load_forecast_frame(spark, data_dir), [model]
    )
    return forecasts.select(*frame.SERIES_KEYS, "period", "actual", "prediction", ERROR)


def _report_scores(name: str, scores: DataFrame, root: str | None) -> None:
    """Write and log a small table of scores, with one row per grain or model."""
    spark = scores.sparkSession
    path = Zones(root or new_folder(spark, "scores")).gold(name)
    replace_parquet(scores, path)
    for row in spark.read.schema(scores.schema).parquet(path).collect():
        log.info("%s: %s", path, row.asDict())


def forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly and monthly credit per tier, with time index, season and holdout split."""
    return _load_forecast_frame(spark, data_dir).drop("start")


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout year with a seasonal naive model (same period of the previous year)."""
    return _forecast_holdout(spark, data_dir, "naive")


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout year with a linear trend per tier."""
    return _forecast_holdout(spark, data_dir, "trend")


def forecast_trend_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout year with a trend plus seasonal effects."""
    return _forecast_holdout(spark, data_dir, "trend_season")


def forecast_forest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict every period with a random forest per tier, and report test MAPE per grain."""
    predictions = materialize(
        evaluation.with_error(forest(_load_forecast_frame(spark, data_dir))), "forest"
    )
    test_predictions = predictions.where(F.col("split") == frame.TEST)
    _report_scores(
        "forest_errors",
        test_predictions.groupBy("grain").agg(F.avg(ERROR).alias("mape")),
        root,
    )
    return predictions.select(
        *frame.SERIES_KEYS, "period", "split", "actual", "prediction", ERROR
    )


def forecast_quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the three baseline models' monthly forecasts into quarterly totals."""
    monthly = evaluation.holdout_forecasts(
        _load_forecast_frame(spark, data_dir, [MONTH]), BASELINES
    )
    return evaluation.to_quarterly(monthly)


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three baseline models' MAPE on each evaluation basis, flagging the best model."""
    return evaluation.scorecard(_load_forecast_frame(spark, data_dir), BASELINES)


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``forecast_mape`` comparison with the random forest as a fourth model."""
    return evaluation.scorecard(_load_forecast_frame(spark, data_dir))


def finance_credit_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Forecast quarterly credit by tier with the best of four monthly models; report all errors."""
    selection = evaluation.select_for_finance(
        _load_forecast_frame(spark, data_dir, [MONTH])
    )
    _report_scores("candidate_errors", selection.scores, root)
    return selection.figures


def next_quarter_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast credit per tier for the current and next quarters from the quarterly trend."""
    return outlook.forecast_next_quarters(
        _load_forecast_frame(spark, data_dir, [QUARTER])
    )


def rolling_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling-origin backtest of the trend model, refitting before every period."""
    return outlook.rolling_backtest(_load_forecast_frame(spark, data_dir))


def segment_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly trend per region, tier and customer type, and evaluate it on the last year."""
    return outlook.segment_trends(
        load_shipment_fact(spark, data_dir), get_as_of_timestamp(spark, data_dir)
    )


def lagged_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's quarterly credit with its service rates lagged by one quarter."""
    return features.lagged_rates(
        load_shipment_fact(spark, data_dir), get_as_of_timestamp(spark, data_dir)
    )


def liability_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each tier's credit with volume and the previous quarter's service rates."""
    return features.liability_correlations(lagged_rate_features(spark, data_dir))


def forecast_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each tier's gap-filled monthly series as JSON Lines, and return the records."""
    records = series.series_records(
        series.tier_series(load_shipment_fact(spark, data_dir))
    )
    return export_series(records, new_folder(spark, "series"))


def global_quantile_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict deciles for each tier's last 12 months with one saved model; report its scores."""
    windows = series.tier_windows(load_shipment_fact(spark, data_dir))
    model = QuantileModel.fit(windows, new_folder(spark, "quantile_model"))
    forecasts = model.predict(windows.where("held_out"))
    _report_scores("liability_decile_scores", decile_scores(forecasts), root)
    return forecasts


def coming_year_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast deciles of each tier's monthly credit in the year ahead, for setting a reserve."""
    windows = series.outlook_windows(load_shipment_fact(spark, data_dir))
    model = QuantileModel.fit(windows, new_folder(spark, "quantile_model"))
    return model.predict(windows.where("held_out")).drop("actual")


def neural_forecast_category_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout errors of a recurrent network trained with and without the tier feature."""
    windows = series.tier_windows(load_shipment_fact(spark, data_dir))
    return recurrent.category_trial(
        recurrent.fit_and_test(windows, new_folder(spark, "network"))
    )
