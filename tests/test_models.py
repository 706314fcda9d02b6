"""Test the shipment-level models against a dense reference fit and a holdout set."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from parcelpledge.models import breach_risk, fda_effects
from parcelpledge.plans import inputs, operations
from parcelpledge.plans.specs import load_spec_sql
from parcelpledge.schemas import FINAL_SHIPMENTS
from parcelpledge.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.rows import booking, collect_by_key, table


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fda_effects_match_dense_shipment_level_logistic_regression(
    spark, tables, request
):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT region, service_tier, customer_type, dayname(first_attempt_date) AS day, fda
        FROM ({load_spec_sql("final_shipments")})
    """
    pdf = run_sql(data_dir, sql).to_pandas().dropna()
    factors = pdf[["region", "service_tier"]].assign(
        pair=pdf["day"] + pdf["customer_type"]
    )
    design = pd.get_dummies(factors).assign(intercept=True).to_numpy(float)
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (fitted * (1 - fitted)) @ design + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, design.T @ (fitted - pdf["fda"]) + weights)

    segments = pdf.assign(fitted=fitted).groupby(list(pdf.columns[:4]), as_index=False)
    expected = segments.agg(
        rated=("fda", "size"), seen=("fda", "mean"), fitted=("fitted", "mean")
    )
    actual = operations.fda_effects_model(spark, data_dir)
    assert_same_rows(actual, expected.itertuples(index=False))


def test_breach_risk_meets_auc_and_calibration_targets_on_latest_year(
    spark, large_sample_dir
):
    scored = operations.breach_risk_model(spark, large_sample_dir).toPandas()
    sql = f"""
        SELECT shipment_id, is_breached FROM ({load_spec_sql("final_shipments")})
        WHERE booking_timestamp >= (
            SELECT date_trunc('month', max(booking_timestamp)) - INTERVAL 12 MONTH FROM shipments
        )
    """
    assert_same_rows(
        scored.iloc[:, :2].itertuples(index=False), run_sql(large_sample_dir, sql)
    )
    assert scored["breach_probability"].between(0, 1).all()

    labeled = scored.dropna()
    y_true = labeled["is_breached"].astype(bool)
    y_score = labeled["breach_probability"]
    roc_auc = (y_score.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()
    assert roc_auc >= 0.6
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.05)


def test_saved_breach_risk_model_has_no_label_leakage(spark, awkward_dir, root):
    outcomes = materialize(inputs.load_outcomes(spark, awkward_dir), "outcomes")
    as_of = F.lit(datetime(2024, 8, 9))
    is_holdout = F.col("booking_timestamp") >= "2023-08-01"
    flipped = outcomes.withColumn("is_breached", F.col("is_breached") != is_holdout)
    original_scores, flipped_scores = (
        breach_risk.score_latest_year(df, as_of, f"{root}/{name}").drop("is_breached")
        for name, df in {"true": outcomes, "flipped": flipped}.items()
    )
    assert_same_rows(original_scores, flipped_scores)

    bookings = outcomes.where(is_holdout).withColumns(breach_risk.booking_features())
    rescored = breach_risk.score(bookings, PipelineModel.load(f"{root}/true"))
    assert_same_rows(rescored.select(*original_scores.columns), original_scores)


@pytest.mark.parametrize(
    ("history", "expected"), [(None, None), (False, 0.0), (True, 1.0)]
)
def test_breach_risk_handles_fewer_than_two_training_classes(
    spark, root, history, expected
):
    old = booking("OLD", booking_timestamp=datetime(2020, 1, 1), is_breached=history)
    new = booking("NEW", region=None, service_tier="UNSEEN")
    outcomes = table(spark, FINAL_SHIPMENTS, [old, new])
    as_of = F.lit(new["booking_timestamp"])
    scored = breach_risk.score_latest_year(outcomes, as_of, root)
    assert collect_by_key(scored, "shipment_id", "breach_probability") == {
        "NEW": expected
    }


def test_too_many_segments_raises_before_collect(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(fda_effects, "MAX_SEGMENTS", 5)
    with pytest.raises(ValueError, match="too many"):
        fda_effects.fit_segment_rates(inputs.load_outcomes(spark, sample_dir))
