"""What region, tier, customer type and weekday each add to the odds of first-attempt success.

The model is a logistic regression with a unit ridge penalty, which pulls thin segments towards
what their region, tier and day suggest. Shipments are first reduced to counts per segment. Each
Newton step is then one Spark aggregation over those counts that returns the model's derivatives.
Spark ML isn't used because it leaves the intercept out of the penalty.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.periods import weekday_name
from parcelpledge.operators.ops_reports import SEGMENT_COLUMNS
from parcelpledge.sources.scratch import materialize

# Limit driver memory use: the indexer labels and up to sixteen sums per segment are collected.
MAX_SEGMENTS = 500_000

_MAX_STEPS = 100
_TOLERANCE = 1e-6


class _LossDerivatives(NamedTuple):
    """The penalised loss's gradient, and the entries of the unpenalised loss's sparse Hessian."""

    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray

    def newton_step(self) -> np.ndarray:
        """Solve (Hessian + I) step = -gradient by Jacobi-preconditioned conjugate gradients."""
        size = len(self.gradient)
        diagonal = 1 + np.bincount(
            self.rows, self.curvature * (self.rows == self.columns), size
        )
        step, residual = np.zeros(size), -self.gradient
        direction = residual / diagonal
        rho = initial_rho = residual @ direction
        for _ in range(20 * size):
            if rho <= 1e-28 * initial_rho:
                break
            products = self.curvature * direction[self.columns]
            hessian_product = direction + np.bincount(self.rows, products, size)
            alpha = rho / (direction @ hessian_product)
            step = step + alpha * direction
            residual = residual - alpha * hessian_product
            prev_rho = rho
            rho = residual @ (residual / diagonal)
            direction = residual / diagonal + rho / prev_rho * direction
        return step


def _aggregate_segments(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.dropna(subset=["fda", "first_attempt_date", *SEGMENT_COLUMNS])
        .groupBy(
            *SEGMENT_COLUMNS, weekday_name("first_attempt_date").alias("day_of_week")
        )
        .agg(F.count("*").alias("rated_shipments"), F.avg("fda").alias("observed_rate"))
    )


def _with_coefficient_indices(segments: DataFrame) -> tuple[DataFrame, int]:
    """Return segments with their four coefficient indices in ``terms``, and the coefficient count."""
    factors = ["region", "service_tier", "customer_day"]
    code_cols = [f"{factor}_code" for factor in factors]
    features = segments.withColumn(
        "customer_day", F.concat_ws(" ", "day_of_week", "customer_type")
    )
    indexer = StringIndexer(inputCols=factors, outputCols=code_cols).fit(features)
    offsets = np.cumsum([1, *map(len, indexer.labelsArray)]).tolist()
    indices = (
        F.col(name).cast("int") + offset for name, offset in zip(code_cols, offsets)
    )
    terms = F.array(F.lit(0), *indices).alias("terms")
    return indexer.transform(features).select(*segments.columns, terms), offsets[-1]


def _with_fitted_rate(segments: DataFrame, coefficients: np.ndarray) -> DataFrame:
    weights = F.from_json(F.lit(json.dumps(coefficients.tolist())), "array<double>")
    log_odds = F.aggregate("terms", F.lit(0.0), lambda acc, index: acc + weights[index])
    return segments.withColumn("fitted_rate", 1 / (1 + F.exp(-log_odds)))


def _compute_derivatives(
    segments: DataFrame, coefficients: np.ndarray
) -> _LossDerivatives:
    shipment_count = F.col("rated_shipments")
    fitted_rate = F.col("fitted_rate")
    sums = (
        _with_fitted_rate(segments, coefficients)
        .withColumn("row", F.explode("terms"))
        .withColumn("column", F.explode("terms"))
        .groupBy("row", "column")
        .agg(
            F.sum(shipment_count * (fitted_rate - F.col("observed_rate"))).alias(
                "excess"
            ),
            F.sum(shipment_count * fitted_rate * (1 - fitted_rate)).alias("curvature"),
        )
        .toArrow()
    )
    rows, columns, residuals, curvature = (column.to_numpy() for column in sums.columns)
    gradient = coefficients + np.bincount(
        rows, residuals * (rows == columns), len(coefficients)
    )
    return _LossDerivatives(gradient, rows, columns, curvature)


def fit_segment_rates(outcomes: DataFrame) -> DataFrame:
    """Return observed and fitted FDA rates per region, tier, customer type and attempt weekday."""
    segments = materialize(_aggregate_segments(outcomes), "fda_segments")
    if (count := segments.count()) > MAX_SEGMENTS:
        raise ValueError(
            f"{count} segments are too many to fit; tidy the regions and tiers first."
        )
    segments, num_coefficients = _with_coefficient_indices(segments)
    coefficients = np.zeros(num_coefficients)
    for _ in range(_MAX_STEPS):
        step = _compute_derivatives(segments, coefficients).newton_step()
        max_change = np.abs(step).max()
        # Far from the optimum a full step can overshoot, so no coefficient moves by more than 1.
        coefficients += step / max(1.0, max_change)
        if max_change < _TOLERANCE:
            return _with_fitted_rate(segments, coefficients).drop("terms")
    raise ArithmeticError(f"The fit did not converge in {_MAX_STEPS} steps.")
