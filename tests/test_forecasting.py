"""Test the forecasting models for correctness, invariants and holdout accuracy."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelpledge.forecasting import baselines, evaluation, recurrent, series
from parcelpledge.forecasting.forest import forest, sum_tree_predictions
from parcelpledge.forecasting.frame import SERIES_KEYS, forecast_frame
from parcelpledge.forecasting.quantiles import QuantileModel, decile_scores
from parcelpledge.forecasting.recurrent_cell import Batch, Network
from parcelpledge.jobs.zones import Zones
from parcelpledge.plans import forecasts
from parcelpledge.plans.specs import load_spec_sql
from parcelpledge.schemas import FINAL_SHIPMENTS
from parcelpledge.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.rows import collect_by_key, table

NUM_MONTHS = 72
HOLDOUT_START_MONTH = NUM_MONTHS - 12

# Month offsets from January 2018 in which each synthetic tier has a shipment.
MONTHS_BY_TIER = {
    "steady": range(NUM_MONTHS),
    "patchy": [
        month
        for month in range(NUM_MONTHS)
        if month % 5 and (month % 12 != 3 or month > 60)
    ],
    "no season twice": range(55, NUM_MONTHS),
    "trained once": [7, 61, 70],
    "never trained": range(64, NUM_MONTHS),
}


def create_synthetic_final_df(spark, tiers=MONTHS_BY_TIER, held_out_factor=1):
    """Create shipments whose credit liability has an upward trend, a December peak and noise."""
    rng = np.random.default_rng(3)
    rows = []
    for scale, (tier, months) in enumerate(tiers.items(), start=1):
        for month in months:
            credit = scale * (
                100 + 2 * month + 90 * (month % 12 == 11) + rng.integers(-9, 10)
            )
            factor = held_out_factor if month >= HOLDOUT_START_MONTH else 1
            booked_at = datetime(2018 + month // 12, month % 12 + 1, 15)
            row = {"service_tier": tier, "booking_timestamp": booked_at}
            rows.append(row | {"credit_liability": float(credit * factor)})
    return table(spark, FINAL_SHIPMENTS, rows)


def build_forecast_frame(final_df):
    return materialize(forecast_frame(final_df, F.lit(datetime(2024, 1, 2))), "frame")


def total_pinball_loss(pdf: pd.DataFrame, prediction_col: str) -> float:
    residual = pdf["actual"] - pdf[prediction_col]
    quantile = pdf["decile"] / 10
    return np.maximum(quantile * residual, (quantile - 1) * residual).sum()


@pytest.fixture(scope="module")
def frame(spark):
    return build_forecast_frame(create_synthetic_final_df(spark))


def test_trend_season_matches_minimum_norm_least_squares(frame):
    for _, pdf in baselines.trend_season(frame).toPandas().groupby(list(SERIES_KEYS)):
        is_train = (pdf["split"] == "train").to_numpy()
        if not is_train.any():
            assert pdf["prediction"].isna().all()
            continue
        design = np.column_stack([pdf["seq"], np.stack(pdf["season_flags"])])
        centred = design - design[is_train].mean(axis=0)
        y_train = pdf["actual"][is_train]
        coefficients = np.linalg.lstsq(
            centred[is_train], y_train - y_train.mean(), rcond=1e-10
        )[0]
        np.testing.assert_allclose(
            pdf["prediction"], y_train.mean() + centred @ coefficients, 1e-9
        )


def test_holdout_values_do_not_leak_into_predictions(spark, frame):
    tripled_df = build_forecast_frame(
        create_synthetic_final_df(spark, held_out_factor=3)
    )
    results = (
        evaluation.holdout_forecasts(df, list(evaluation.MODELS)).drop(
            "actual", evaluation.ERROR
        )
        for df in (frame, tripled_df)
    )
    assert_same_rows(*results)


def test_forest_fits_training_data_and_predicts_within_its_range(frame):
    predictions_pdf = forest(frame).toPandas()
    assert len(predictions_pdf) == frame.count()
    for _, pdf in predictions_pdf.groupby(list(SERIES_KEYS)):
        train_pdf = pdf[pdf["split"] == "train"]
        if train_pdf.empty:
            assert pdf["prediction"].isna().all()
            continue
        y_train = train_pdf["actual"]
        assert (
            pdf["prediction"].between(y_train.min() - 1e-9, y_train.max() + 1e-9).all()
        )
        if len(train_pdf) >= 12:
            assert ((train_pdf["prediction"] - y_train) ** 2).mean() <= y_train.var(
                ddof=0
            ) / 2


def test_fully_grown_single_feature_tree_predicts_nearest_bootstrap_sample():
    y_train = np.random.default_rng(0).normal(size=30)
    feature = np.arange(30)
    for seed in range(20):
        sampled = np.flatnonzero(
            np.random.default_rng(seed).multinomial(30, np.full(30, 1 / 30))
        )
        y_pred = sum_tree_predictions(
            feature[:, None], y_train, 1, np.random.default_rng(seed)
        )
        lower = sampled[np.maximum(np.searchsorted(sampled, feature, "right") - 1, 0)]
        upper = sampled[np.minimum(np.searchsorted(sampled, feature), len(sampled) - 1)]
        assert (
            np.isclose(y_pred, y_train[lower]) | np.isclose(y_pred, y_train[upper])
        ).all()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_finance_forecast_uses_model_with_lowest_mape(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    scores_df = forecasts.forecast_scorecard(spark, data_dir)
    expected = run_sql(
        data_dir, f"SELECT * EXCLUDE is_best FROM ({load_spec_sql('forecast_mape')})"
    )
    assert_same_rows(scores_df.where("model != 'forest'").drop("is_best"), expected)

    mape_by_model = collect_by_key(
        scores_df.where(F.col("basis") == evaluation.ROLLED_UP), "model", "mape"
    )
    forecast_pdf = forecasts.finance_credit_forecast(spark, data_dir).toPandas()
    assert set(forecast_pdf["model"]) == {min(evaluation.MODELS, key=mape_by_model.get)}
    np.testing.assert_allclose(forecast_pdf["mape"], min(mape_by_model.values()))
    assert forecast_pdf[evaluation.ERROR].mean() == pytest.approx(
        min(mape_by_model.values())
    )


def test_finance_forecast_falls_back_to_naive_when_no_model_can_be_scored(spark):
    zero_holdout_df = build_forecast_frame(
        create_synthetic_final_df(
            spark, {"steady": range(NUM_MONTHS)}, held_out_factor=0
        )
    )
    forecast_df = evaluation.select_for_finance(
        zero_holdout_df, evaluation.BASELINES
    ).figures
    assert_same_rows(forecast_df.select("model", "mape"), [("naive", None)] * 4)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_deciles_are_monotonic_and_beat_seasonal_naive_baseline(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT *, lag(total_credit_liability, 12) OVER tier AS year_before
        FROM ({load_spec_sql("monthly_liability_gapfilled")})
        WINDOW tier AS (PARTITION BY service_tier ORDER BY period)
    """
    monthly_pdf = run_sql(data_dir, sql).to_pandas()
    pdf = (
        forecasts.global_quantile_forecast(spark, data_dir)
        .toPandas()
        .merge(monthly_pdf)
    )
    deciles_pdf = pdf.pivot(
        index=["service_tier", "period"], columns="decile", values="prediction"
    )

    assert deciles_pdf.shape == (12 * monthly_pdf["service_tier"].nunique(), 9)
    assert set(pdf["period"]) == set(sorted(set(monthly_pdf["period"]))[-12:])
    np.testing.assert_allclose(pdf["actual"], pdf["total_credit_liability"], atol=1e-9)
    assert (np.diff(deciles_pdf) >= 0).all()
    assert deciles_pdf[9].sum() > deciles_pdf[1].sum()
    assert total_pinball_loss(pdf, "prediction") < total_pinball_loss(
        pdf, "year_before"
    )


def test_quantile_model_is_saved_and_has_no_holdout_leakage(spark, root):
    results = []
    for factor in (1, 3):
        windows_df = series.tier_windows(
            create_synthetic_final_df(spark, held_out_factor=factor)
        )
        model = QuantileModel.fit(windows_df, f"{root}/{factor}")
        assert QuantileModel.load(spark, f"{root}/{factor}") == model != QuantileModel()
        results.append(model.predict(windows_df.where("held_out")).drop("actual"))
    assert_same_rows(*results)


def test_outlook_from_previous_year_matches_holdout_forecast(spark, root):
    tiers = dict.fromkeys("ab", range(NUM_MONTHS))
    year_ago_df = create_synthetic_final_df(spark, tiers, held_out_factor=0).where(
        "booking_timestamp < '2023-02'"
    )
    windows_by_name = {
        "holdout": series.tier_windows(create_synthetic_final_df(spark, tiers)),
        "outlook": series.outlook_windows(year_ago_df),
    }
    holdout_df, outlook_df = (
        QuantileModel.fit(windows_df, f"{root}/{name}").predict(
            windows_df.where("held_out")
        )
        for name, windows_df in windows_by_name.items()
    )
    assert outlook_df.count() == 2 * 12 * 9
    assert_same_rows(outlook_df.drop("actual"), holdout_df.drop("actual"))


@pytest.mark.parametrize(("months", "windows"), [(35, 0), (36, 2)])
def test_global_models_require_two_years_of_history_before_holdout(
    spark, months, windows
):
    assert (
        series.tier_windows(
            create_synthetic_final_df(spark, {"short": range(months)})
        ).count()
        == windows
    )


def test_decile_scores(spark):
    rows = [(100.0, 10.0 * decile + 46, decile) for decile in range(1, 10)]
    deciles_df = spark.createDataFrame(
        rows, "actual double, prediction double, decile int"
    )
    loss = 2 * total_pinball_loss(deciles_df.toPandas(), "prediction") / 900
    assert_same_rows(decile_scores(deciles_df), [(1, loss, 4.0)])


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    batch = Batch(rng.random((3, 6)), rng.random((3, 6, 2)), np.array([0, 1, 1]))
    weights = Network.initial(covariates=2, categories=2, seed=0).weights
    gradient = Network(weights, 2).loss_and_gradient(batch, context=3)[1]

    def loss(delta: np.ndarray) -> float:
        return Network(weights + delta, 2).loss_and_gradient(batch, context=3)[0]

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)


def test_recurrent_variants_learn_trend_and_seasonality_and_are_saved(spark, root):
    windows_df = series.tier_windows(
        create_synthetic_final_df(spark, dict.fromkeys("abcd", range(NUM_MONTHS)))
    )
    holdout_pdf = windows_df.where("held_out").toPandas()
    actuals = np.stack(holdout_pdf["future"])
    prior_year = np.stack(holdout_pdf["context"])
    naive_loss = np.abs(actuals - prior_year).sum() / actuals.sum()

    deciles_df = recurrent.fit_and_test(windows_df, root)
    reloaded_df = recurrent.predict(
        windows_df.where("held_out"), recurrent.load(spark, root)
    )
    assert_same_rows(reloaded_df, deciles_df)

    scores_pdf = recurrent.category_trial(deciles_df).toPandas().set_index("variant")
    losses = scores_pdf["mean_weighted_quantile_loss"]
    assert set(scores_pdf.index) == {recurrent.PLAIN, recurrent.WITH_TIER}
    assert (scores_pdf["scored_months"] == actuals.size).all()
    assert (losses < naive_loss).all()
    assert list(scores_pdf.index[scores_pdf["is_best"]]) == [losses.idxmin()]


def test_recurrent_trial_handles_sparse_and_negative_series(spark, awkward_dir):
    scores_pdf = forecasts.neural_forecast_category_trial(spark, awkward_dir).toPandas()
    assert len(scores_pdf) == 2
    assert np.isfinite(scores_pdf[["mean_weighted_quantile_loss", "rmse"]]).all(
        axis=None
    )


def build_context_windows(spark, *targets: list[float]):
    rows = [
        (f"tier {code}", "2018-01-01", target, [code])
        for code, target in enumerate(targets)
    ]
    schema = "service_tier string, start string, target array<double>, cat array<int>"
    return series.context_windows(spark.createDataFrame(rows, schema))


def test_each_tier_has_distinct_category_embedding(spark):
    windows_df = build_context_windows(
        spark, *np.random.default_rng(0).random((1_025, 36)).tolist()
    )
    weights = recurrent.train(windows_df, recurrent.TrainingConfig(epochs=1))
    embeddings = Network(weights[recurrent.WITH_TIER], covariates=4).categories
    assert len(np.unique(embeddings, axis=0)) == 1_025


def test_perfectly_seasonal_series_has_nonzero_decile_spread(spark, root):
    windows_df = build_context_windows(spark, [10.0 * month for month in range(12)] * 5)
    for model in (QuantileModel.fit(windows_df, root), QuantileModel()):
        deciles_pdf = model.predict(windows_df.where("held_out")).toPandas()
        sums = deciles_pdf.groupby("decile")["prediction"].sum()
        assert sums.is_monotonic_increasing and sums[9] > sums[1]


def test_only_tiers_with_negative_history_get_negative_predictions(spark):
    windows_df = build_context_windows(
        spark, [0.0, 5.0] * 18, [-1.0, 5.0] + [0.0, 5.0] * 17
    ).where("held_out")
    deciles_df = QuantileModel(offsets=tuple(np.linspace(-1, 1, 9).tolist())).predict(
        windows_df
    )
    min_by_tier = dict(deciles_df.groupBy("service_tier").min("prediction").collect())
    assert min_by_tier["tier 0"] == 0 > min_by_tier["tier 1"]


def test_coming_year_deciles_are_monotonic_for_every_tier(spark, large_sample_dir):
    deciles_pdf = forecasts.coming_year_deciles(spark, large_sample_dir).toPandas()
    history_pdf = run_sql(
        large_sample_dir, load_spec_sql("monthly_liability_gapfilled")
    ).to_pandas()
    min_by_tier = history_pdf.groupby("service_tier")["total_credit_liability"].min()
    pivot_pdf = deciles_pdf.set_index(["service_tier", "period", "decile"])[
        "prediction"
    ].unstack()
    assert pivot_pdf.shape == (12 * len(min_by_tier), 9)
    assert deciles_pdf["period"].min() == history_pdf["period"].max()
    assert (np.diff(pivot_pdf) >= 0).all()
    assert (pivot_pdf.loc[min_by_tier.index[min_by_tier >= 0]] >= 0).all(axis=None)


def test_forest_query_predicts_every_period_and_writes_error_metrics(
    spark, sample_dir, root
):
    pdf = forecasts.forecast_forest(spark, sample_dir, root).toPandas()
    periods = run_sql(sample_dir, load_spec_sql("forecast_frame"))
    assert len(pdf) == periods.num_rows and pdf["prediction"].notna().mean() > 0.9
    errors = pdf[pdf["split"] == "test"].groupby("grain")[evaluation.ERROR].mean()
    assert_same_rows(
        spark.read.parquet(Zones(root).gold("forest_errors")), errors.items()
    )


def test_quantile_and_finance_forecasts_write_error_metrics(spark, sample_dir, root):
    deciles_df = forecasts.global_quantile_forecast(spark, sample_dir, root)
    scores_df = spark.read.parquet(Zones(root).gold("liability_decile_scores"))
    assert_same_rows(scores_df, decile_scores(deciles_df))
    assert scores_df.first().rmse > 0

    forecasts.finance_credit_forecast(spark, sample_dir, root)
    candidates_pdf = spark.read.parquet(Zones(root).gold("candidate_errors")).toPandas()
    assert len(candidates_pdf) == 4 and (candidates_pdf["mape"] > 0).all()
