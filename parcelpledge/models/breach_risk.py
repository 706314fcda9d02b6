"""Predict the probability that a shipment misses its promised date from booking-time features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.periods import MONTH
from parcelpledge.sources.scratch import materialize

# Feature hashing keeps the model size fixed and handles unseen categories.
_NUM_FEATURES = 2**13

# The L2 penalty, in shipments. Rare categories shrink toward the mean; common ones barely change.
_PENALTY = 5.0


def booking_features() -> dict[str, Column]:
    """Return the categorical feature expressions by name. All use only booking-time data."""
    promised_days = F.date_diff("promised_delivery_date", "booking_timestamp")
    return {
        "destination": F.col("region"),
        "recipient": F.col("customer_type"),
        "promise": F.concat_ws(" ", "service_tier", promised_days.cast("string")),
        "promised_weekday": F.weekday("promised_delivery_date"),
        "booking_month": F.month("booking_timestamp"),
        "time_of_day": F.floor(F.hour("booking_timestamp") / 3),
    }


def fit(features_df: DataFrame) -> PipelineModel | None:
    """Fit a model of ``is_breached`` on ``booking_features``, or return None if there are no labels.

    Shipments with identical features and label are first aggregated into one weighted row, so the
    optimizer iterates over feature combinations rather than individual shipments.
    """
    feature_cols = list(booking_features())
    counts_df = (
        features_df.dropna(subset="is_breached")
        .groupBy(*feature_cols, "is_breached")
        .count()
    )
    counts_df = counts_df.withColumn("label", F.col("is_breached").cast("double"))
    counts_df = materialize(counts_df, "risk_cells")
    n_shipments = counts_df.agg(F.sum("count")).first()[0]
    if not n_shipments:
        return None
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=_NUM_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        family="binomial",
        regParam=_PENALTY / n_shipments,
        standardization=False,
    )
    return Pipeline(stages=[hasher, regression]).fit(counts_df)


def score(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``breach_probability``, which is null if ``model`` is None."""
    if model is None:
        return features_df.withColumn("breach_probability", F.lit(None).cast("double"))
    probability = vector_to_array(F.col("probability"))[1].alias("breach_probability")
    return model.transform(features_df).select(*features_df.columns, probability)


def score_latest_year(
    outcomes_df: DataFrame, as_of: Column, model_path: str
) -> DataFrame:
    """Score the latest year of bookings with a model trained on earlier bookings.

    The scoring period begins at the start of the month one year before ``as_of``. The model is
    saved to ``model_path``, which must not exist yet, and can be read with ``PipelineModel.load``.
    """
    is_recent = F.to_date("booking_timestamp") >= F.add_months(MONTH.start(as_of), -12)
    features = (expr.alias(name) for name, expr in booking_features().items())
    columns = ["shipment_id", "is_breached", is_recent.alias("is_recent"), *features]
    features_df = materialize(outcomes_df.select(columns), "risk_features")
    model = fit(features_df.where(~F.col("is_recent")))
    if model is not None:
        model.save(model_path)
    scored_df = score(features_df.where("is_recent"), model)
    return scored_df.select("shipment_id", "is_breached", "breach_probability")
