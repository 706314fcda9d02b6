"""Build the training and test dataset for the per-tier forecasting models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.forecasting.series import monthly_totals
from parcelpledge.functions.money import total
from parcelpledge.functions.periods import GRAINS, Grain
from parcelpledge.sources.scratch import materialize

SERIES_KEYS = ("grain", "service_tier")
TRAIN, TEST = "train", "test"


def _period_of_month(grain: Grain) -> Column:
    return F.struct(
        F.lit(grain.name).alias("grain"),
        F.lit(grain.per_year).alias("per_year"),
        grain.start("month").alias("start"),
        grain.label("month").alias("period"),
        (F.col("month") < grain.start("as_of")).alias("is_complete"),
    )


def forecast_frame(
    final_df: DataFrame, as_of: Column, grains: Sequence[Grain] = GRAINS
) -> DataFrame:
    """Aggregate credit liability (``actual``) per grain, tier and period completed before ``as_of``.

    ``seq`` indexes the observed periods on a timeline shared by all tiers, whose last year is the
    test ``split``. ``season`` is the period's position within its year and ``season_flags`` is its
    one-hot encoding. The fact table is scanned once for all grains.
    """
    periods = (
        monthly_totals(final_df.dropna(subset="service_tier"), "service_tier")
        .withColumn("as_of", as_of)
        .select(
            "service_tier", "actual", F.inline(F.array(*map(_period_of_month, grains)))
        )
        .where("is_complete")
        .groupBy(*SERIES_KEYS, "per_year", "start", "period")
        .agg(total("actual").alias("actual"))
    )
    periods = materialize(periods, "period_liability")

    # One row per grain and calendar period, so window partitions stay small at any data volume.
    grain_window = Window.partitionBy("grain")
    timeline = periods.select("grain", "start").distinct()
    timeline = timeline.withColumns(
        {
            "seq": F.row_number().over(grain_window.orderBy("start")) - 1,
            "observed": F.count("*").over(grain_window),
        }
    )
    is_holdout = F.col("seq") >= F.col("observed") - F.col("per_year")
    season = F.ceil(F.month("start") * F.col("per_year") / 12).cast("int")
    seasons = F.sequence(F.lit(1), "per_year")
    return periods.join(F.broadcast(timeline), ["grain", "start"]).select(
        *SERIES_KEYS,
        "start",
        "period",
        "actual",
        "seq",
        F.when(is_holdout, TEST).otherwise(TRAIN).alias("split"),
        season.alias("season"),
        F.transform(seasons, lambda x: (x == season).cast("int")).alias("season_flags"),
    )


def train_actual() -> Column:
    """Return ``actual``, masked to null on test rows. Models use only this form, to avoid leakage."""
    return F.when(F.col("split") == TRAIN, F.col("actual"))
