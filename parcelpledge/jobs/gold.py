"""Gold: publish reports, forecasts and models from the stored final table.

Each output reads only the columns it needs from that table; only the ledger rereads scan events.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.forecasting import evaluation, features, outlook, recurrent, series
from parcelpledge.forecasting.frame import forecast_frame
from parcelpledge.forecasting.quantiles import QuantileModel, decile_scores
from parcelpledge.functions.periods import MONTH, QUARTER
from parcelpledge.jobs.extract import read_sources
from parcelpledge.jobs.load import final_as_of
from parcelpledge.jobs.zones import Zones
from parcelpledge.models import breach_risk, fda_effects
from parcelpledge.operators import finance_reports, ops_reports
from parcelpledge.operators.credit_ledger import credit_ledger
from parcelpledge.schemas import SOURCE_TABLES
from parcelpledge.session import run_concurrently
from parcelpledge.sources.final_table import read_final
from parcelpledge.sources.tables import replace_parquet


def _publish(
    spark: SparkSession, root: str, **builders: Callable[[], DataFrame]
) -> DataFrame:
    """Overwrite the named reports in the gold zone and return their row counts."""

    def write_report(name: str) -> DataFrame:
        report = builders[name]()
        path = Zones(root).gold(name)
        replace_parquet(report, path)
        published_df = spark.read.schema(report.schema).parquet(path)
        return published_df.agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(write_report, name) for name in builders)),
    )


def run_gold(spark: SparkSession, root: str) -> DataFrame:
    """Publish the Operations reports and Finance forecasts, and return their row counts."""
    final_df = read_final(spark, Zones(root).final)
    as_of = final_as_of(spark, root)
    periods_df = forecast_frame(final_df, as_of)
    monthly_df = periods_df.where(F.col("grain") == MONTH.name)
    lagged_df = features.lagged_rates(final_df, as_of)
    return _publish(
        spark,
        root,
        ops_fda_report=lambda: ops_reports.fda_report(final_df),
        fda_by_weekday=lambda: ops_reports.fda_by_weekday(final_df),
        overall_fda_rate=lambda: ops_reports.overall_fda_rate(final_df),
        quarterly_tier=lambda: finance_reports.tier_summary(final_df, QUARTER),
        monthly_tier=lambda: finance_reports.tier_summary(final_df, MONTH),
        liability_correlations=lambda: features.liability_correlations(lagged_df),
        forecast_scorecard=lambda: evaluation.scorecard(periods_df),
        credit_forecast=lambda: evaluation.select_for_finance(monthly_df).figures,
        next_quarter_liability=lambda: outlook.forecast_next_quarters(periods_df),
    )


def run_ledger(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Rebuild the credit ledger from the typed zone or ``source`` directory, and read it back."""
    ledger = credit_ledger(*read_sources(spark, root, source, *SOURCE_TABLES))
    path = Zones(root).gold("credit_ledger")
    replace_parquet(ledger, path)
    return spark.read.schema(ledger.schema).parquet(path)


def run_training(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Train the models, publish their predictions and error metrics, and return the row counts.

    The quantile, recurrent and breach-risk models are saved under ``version``, which must be new.
    """
    zones = Zones(root)
    final_df = read_final(spark, zones.final)
    windows = series.tier_windows(final_df)
    quantile_model = QuantileModel.fit(
        windows, zones.model("liability_quantiles", version)
    )
    deciles = quantile_model.predict(windows.where("held_out"))
    recurrent_deciles = recurrent.fit_and_test(
        windows, zones.model("liability_network", version)
    )
    as_of = final_as_of(spark, root)
    risk_model_path = zones.model("breach_risk", version)
    return _publish(
        spark,
        root,
        liability_deciles=lambda: deciles,
        liability_decile_scores=lambda: decile_scores(deciles),
        recurrent_deciles=lambda: recurrent_deciles,
        category_trial=lambda: recurrent.category_trial(recurrent_deciles),
        fda_effects=lambda: fda_effects.fit_segment_rates(final_df),
        breach_risk=lambda: breach_risk.score_latest_year(
            final_df, as_of, risk_model_path
        ),
    )
