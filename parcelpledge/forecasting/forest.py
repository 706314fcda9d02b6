"""Random forest forecasts per grain and tier.

The data consists of many short series, so training is parallelized across series and batches of
trees instead of running a distributed fit for each tier sequentially.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpledge.forecasting.frame import SERIES_KEYS, train_actual
from parcelpledge.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_TREES = 200
SEED = 42
_TREES_PER_BATCH = 50
_VOTES_SCHEMA = (
    "grain string, service_tier string, seq int, first_tree int, votes double"
)


def forest(frame: DataFrame, num_trees: int = NUM_TREES, seed: int = SEED) -> DataFrame:
    """Add ``prediction``, averaged over fully grown trees fitted on ``seq`` and the season flags.

    Each tree is fitted on a bootstrap sample of its series' training rows. Predictions are null for
    a series with no training rows, and are deterministic for a given seed.
    """
    keys = [*SERIES_KEYS, "seq"]
    batch_starts = list(range(0, num_trees, _TREES_PER_BATCH))

    def predict_batch(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        first_tree = int(group_key[-1])
        pdf = pdf.sort_values("seq")
        prediction_sums = sum_tree_predictions(
            np.column_stack([pdf["seq"], np.stack(pdf["season_flags"])]),
            pdf["known"].to_numpy(float),
            min(_TREES_PER_BATCH, num_trees - first_tree),
            np.random.default_rng([seed, first_tree]),
        )
        return pdf[keys].assign(first_tree=first_tree, votes=prediction_sums)

    # Sum the batches in a fixed order so the floating-point result is independent of task timing.
    batch_sums = F.sort_array(F.collect_list(F.struct("first_tree", "votes")))["votes"]
    mean = F.aggregate(batch_sums, F.lit(0.0), lambda acc, x: acc + x) / num_trees
    predictions = (
        frame.select(*keys, "season_flags", train_actual().alias("known"))
        .withColumn("first_tree", F.explode(F.lit(batch_starts)))
        .groupBy(*SERIES_KEYS, "first_tree")
        .applyInPandas(predict_batch, _VOTES_SCHEMA)
        .groupBy(*keys)
        .agg(mean.alias("prediction"))
    )
    return frame.join(predictions, keys).select(*frame.columns, "prediction")


def sum_tree_predictions(
    features: np.ndarray, labels: np.ndarray, num_trees: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit ``num_trees`` regression trees and return the sum of their predictions for each row.

    ``labels`` is NaN for non-training rows. All trees are grown together, one level per iteration.
    Each node is a row of ``node_mask`` (the samples that reach it) and of ``weights`` (their
    bootstrap counts), so two matrix products score every candidate split of every node.
    """
    is_train = ~np.isnan(labels)
    if is_train.sum() < 2:
        return np.full(
            len(labels), num_trees * labels[is_train][0] if is_train.any() else np.nan
        )

    unique_values = [np.unique(column) for column in features[is_train].T]
    split_features = np.repeat(
        np.arange(len(unique_values)), [len(values) - 1 for values in unique_values]
    )
    thresholds = np.concatenate(
        [(values[:-1] + values[1:]) / 2 for values in unique_values]
    )
    goes_left = features[:, split_features] <= thresholds
    train_left = goes_left[is_train].astype(float)
    y_train = labels[is_train]

    prediction_sums = np.zeros(len(labels))
    node_mask = np.ones((num_trees, len(labels)), bool)
    weights = (
        rng.multinomial(
            len(y_train), np.full(len(y_train), 1 / len(y_train)), num_trees
        )
        * 1.0
    )
    while len(node_mask):
        node_size = weights.sum(axis=1, keepdims=True)
        node_mean = (weights @ y_train)[:, None] / node_size
        left_size = weights @ train_left
        left_residual_sum = (weights * (y_train - node_mean)) @ train_left
        size_product = left_size * (node_size - left_size)
        gain = np.where(
            size_product > 0, left_residual_sum**2 / np.maximum(size_product, 1), -1.0
        )

        # Tied splits are common in small nodes. Break ties randomly by feature, then by threshold.
        best_gain = gain.max(axis=1, keepdims=True)
        feature_priority = rng.random((len(gain), len(unique_values))).argsort()[
            :, split_features
        ]
        is_best = gain >= best_gain * (1 - 1e-9)
        best_split = np.where(
            is_best, feature_priority + rng.random(gain.shape), -1
        ).argmax(axis=1)

        is_leaf = best_gain[:, 0] < 0
        prediction_sums += node_mean[is_leaf, 0] @ node_mask[is_leaf]
        left_mask = goes_left[:, best_split[~is_leaf]].T
        node_mask = np.concatenate(
            [node_mask[~is_leaf] & left_mask, node_mask[~is_leaf] & ~left_mask]
        )
        weights = np.tile(weights[~is_leaf], (2, 1)) * node_mask[:, is_train]
    return prediction_sums
