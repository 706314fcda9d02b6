"""Train a recurrent forecaster with and without the service tier feature to measure its benefit.

Training is data-parallel. Spark splits the series into windows and hash-partitions them into shards.
Each shard trains the current weights for a few epochs, Spark averages the results, and the next pass
starts from that average. Only the weights, which grow by 32 per tier, leave the executors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpledge.forecasting.quantiles import (
    DECILES,
    decile_scores,
    clip_if_non_negative,
)
from parcelpledge.forecasting.recurrent_cell import Batch, Network
from parcelpledge.forecasting.series import CONTEXT_LENGTH, HORIZON
from parcelpledge.functions.periods import MONTH
from parcelpledge.session import cached, register_pickle_by_value

register_pickle_by_value(__name__)

PLAIN = "without_category"
WITH_TIER = "with_category"

_NUM_COVARIATES = 4

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training and sampling hyperparameters for both variants.

    ``shards`` is the number of shards trained independently and averaged. It affects the model, so
    it is never scaled automatically. Each shard must fit in one task: raise it above 1M windows.
    """

    shards: int = 4
    epochs: int = 100
    epochs_per_pass: int = 20
    batch_size: int = 64
    learning_rate: float = 0.01
    sample_paths: int = 400
    seed: int = 42


def _build_examples(windows: DataFrame) -> DataFrame:
    """Build one example per window and variant, with scaled values and monthly covariates.

    The covariates are a cyclical month-of-year encoding, the log of the series scale, and the
    12-month lag where it falls within the context.
    """
    safe_scale = F.when(F.col("scale") > 0, F.col("scale")).otherwise(1.0)

    def build_covariates(step: Column) -> Column:
        angle = (F.month("first_month") + step - CONTEXT_LENGTH) * (math.tau / 12)
        seasonal_lag = F.coalesce(F.get("context", step - 12) / safe_scale, F.lit(1.0))
        return F.array(
            F.sin(angle), F.cos(angle), F.log1p("scale") / 10, seasonal_lag - 1
        )

    category = F.when(F.col("variant") == PLAIN, 0).otherwise(F.col("code"))
    steps = F.lit(list(range(CONTEXT_LENGTH + HORIZON)))
    return (
        windows.withColumn("variant", F.explode(F.lit([PLAIN, WITH_TIER])))
        .withColumns(
            {
                "category": category,
                "scaled": F.transform(
                    F.concat("context", "future"), lambda x: x / safe_scale
                ),
                "covariates": F.flatten(F.transform(steps, build_covariates)),
            }
        )
        .drop("context")
    )


def _as_batch(pdf: pd.DataFrame) -> Batch:
    covariates = np.stack(pdf["covariates"]).reshape(len(pdf), -1, _NUM_COVARIATES)
    return Batch(np.stack(pdf["scaled"]), covariates, pdf["category"].to_numpy())


def _training_pass(
    shards: DataFrame, weights: Weights, start_epoch: int, config: TrainingConfig
) -> Weights:
    """Train each shard from the same weights and average the results, weighted by shard size."""
    epochs = min(config.epochs_per_pass, config.epochs - start_epoch)
    learning_rate = config.learning_rate * (1 - start_epoch / config.epochs)

    def train_shard(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        variant, shard = key
        data = _as_batch(pdf.sort_values(["code", "first_month"]))
        rng = np.random.default_rng([config.seed, start_epoch, int(shard)])
        num_batches = math.ceil(len(pdf) / config.batch_size)
        batches = (
            Batch(*(array[indices] for array in data))
            for _ in range(epochs)
            for indices in np.array_split(rng.permutation(len(pdf)), num_batches)
        )
        network = Network(weights[variant].copy(), _NUM_COVARIATES)
        network.descend(batches, CONTEXT_LENGTH, learning_rate)
        result = {"variant": variant, "windows": len(pdf), "weights": network.weights}
        return pd.DataFrame([result])

    averaged = (
        shards.groupBy("variant", "shard")
        .applyInPandas(
            train_shard, "variant string, windows long, weights array<double>"
        )
        .select("variant", "windows", F.posexplode("weights").alias("place", "weight"))
        .groupBy("variant", "place")
        .agg(
            (F.sum(F.col("weight") * F.col("windows")) / F.sum("windows")).alias(
                "weight"
            )
        )
        .toPandas()
        .sort_values("place")
    )
    return {
        variant: pdf["weight"].to_numpy()
        for variant, pdf in averaged.groupby("variant")
    }


def train(windows: DataFrame, config: TrainingConfig = TrainingConfig()) -> Weights:
    """Train both variants on the non-holdout windows and return their weights."""
    train_df = windows.where(~F.col("held_out") & (F.col("scale") > 0))
    num_tiers = (windows.agg(F.max("code")).first()[0] or 0) + 1
    weights = {
        variant: Network.initial(_NUM_COVARIATES, num_categories, config.seed).weights
        for variant, num_categories in ((PLAIN, 1), (WITH_TIER, num_tiers))
    }
    if train_df.isEmpty():
        return weights
    shard = F.pmod(F.hash("code", "first_month"), config.shards)
    examples = _build_examples(train_df).withColumn("shard", shard)
    with cached(
        examples.repartition(len(weights) * config.shards, "variant", "shard")
    ) as shards:
        for start_epoch in range(0, config.epochs, config.epochs_per_pass):
            weights = _training_pass(shards, weights, start_epoch, config)
    return weights


def predict(
    windows: DataFrame, weights: Weights, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Estimate deciles from sample paths for each variant, window and forecast month."""

    def forecast_window(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        variant, code, _ = key
        data = _as_batch(pdf)
        context_batch = data._replace(values=data.values[:, :CONTEXT_LENGTH])
        repeated_batch = Batch(
            *(array.repeat(config.sample_paths, axis=0) for array in context_batch)
        )
        rng = np.random.default_rng([config.seed, int(code)])
        paths = Network(weights[variant], _NUM_COVARIATES).sample(repeated_batch, rng)
        deciles = (
            np.quantile(paths, np.array(DECILES) / 10, axis=0) * pdf["scale"].item()
        )
        return pdf.assign(deciles=[deciles.T.ravel()])

    examples = _build_examples(windows)
    step = F.floor(F.col("place") / len(DECILES)).cast("int")
    decile = F.col("place") % len(DECILES)
    return (
        examples.groupBy("variant", "code", "first_month")
        .applyInPandas(
            forecast_window, f"{examples.schema.toDDL()}, deciles array<double>"
        )
        .select("*", F.posexplode("deciles").alias("place", "prediction"))
        .select(
            "variant",
            "service_tier",
            MONTH.label(F.add_months("first_month", step)).alias("period"),
            (decile + 1).alias("decile"),
            F.get("future", step).alias("actual"),
            clip_if_non_negative(F.col("prediction")).alias("prediction"),
        )
    )


def save(spark: SparkSession, weights: Weights, path: str) -> None:
    """Write both variants' weights to a new model directory."""
    rows = [(variant, values.tolist()) for variant, values in weights.items()]
    weights_df = spark.createDataFrame(rows, "variant string, weights array<double>")
    weights_df.coalesce(1).write.parquet(f"{path}/weights")


def load(spark: SparkSession, path: str) -> Weights:
    """Load the weights written by ``save``."""
    rows = spark.read.parquet(f"{path}/weights").collect()
    return {row.variant: np.array(row.weights) for row in rows}


def fit_and_test(
    windows: DataFrame, path: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train and return deciles for the holdout year, or no rows if the series are too short.

    Writes ``weights``, ``tiers`` (the tier codes) and ``deciles`` under the new directory ``path``.
    """
    spark = windows.sparkSession
    save(spark, train(windows, config), path)
    windows.select("service_tier", "code").distinct().write.parquet(f"{path}/tiers")
    forecasts = predict(windows.where("held_out"), load(spark, path), config)
    forecasts.write.parquet(f"{path}/deciles")
    return spark.read.schema(forecasts.schema).parquet(f"{path}/deciles")


def category_trial(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics per variant from the ``fit_and_test`` deciles and flag the best one."""
    rank_window = Window.orderBy(
        "mean_weighted_quantile_loss", F.col("variant") == WITH_TIER
    )
    return decile_scores(forecasts, "variant").withColumn(
        "is_best", F.row_number().over(rank_window) == 1
    )
