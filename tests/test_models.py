"""Tests for models on synthetic signals, and for model training, persistence and inference."""

import datetime as dt
import importlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from blotter.models import arima, mllib, per_series, pooled, tuning
from blotter.models.arima import ArimaOrder, fit_arima
from blotter.models.mllib import BoostingSettings
from blotter.models.seasonal import ORDERS, fit_seasonal_arima
from blotter.operators.series import STANDARD_FEATURES, build_supervised_frame
from blotter.operators.splits import VALIDATION, ordered_split, split_at_date
from blotter.sources.tables import create_dataframe
from blotter.workspace import materialize
from tests.brute_force import to_sorted_pandas, rmse
from tests.support import assert_rows, create_daily_series, collect_rows

START = dt.date(2023, 1, 1)
KEYS = ["key"]


def make_seasonal_totals(n_days: int, level: float, seed: int) -> np.ndarray:
    """Generate daily totals with weekly seasonality around `level`, plus standard normal noise."""
    rng = np.random.default_rng(seed)
    return (
        level + np.resize([0, 8, 6, 4, 9, -12, -15], n_days) + rng.normal(size=n_days)
    )


@pytest.fixture(scope="module")
def two_series(spark):
    return materialize(
        create_daily_series(
            spark,
            {
                "a": make_seasonal_totals(400, 50, 1),
                None: make_seasonal_totals(400, 90, 2),
            },
            START,
        )
    )


@pytest.fixture(scope="module")
def rings(spark):
    """Return a binary classification dataset that is not linearly separable."""
    points = np.random.default_rng(3).normal(size=(3_000, 2))
    rows = [
        ("validation" if i % 5 == 0 else "train", list(point), int(point @ point > 1.4))
        for i, point in enumerate(points)
    ]
    return create_dataframe(
        spark, rows, "split_name string, features array<double>, true_class int"
    )


def test_arima_without_ar_or_ma_terms_extrapolates_differences():
    values = make_seasonal_totals(140, 50, 5)
    expected = list(values)
    for _ in range(20):
        expected.append(expected[-1] + expected[-7] - expected[-8])
    forecast = fit_arima(values, np.empty((160, 0)), ArimaOrder(0, 0, 0, 0)).forecast
    np.testing.assert_allclose(forecast, expected[140:], atol=1e-3)


def test_arima_recovers_synthetic_holiday_effect():
    is_holiday = np.arange(760) % 23 == 0
    is_weekend = np.arange(760) % 7 >= 5
    values = make_seasonal_totals(760, 50, 6) - 20 * is_holiday
    forecast = fit_arima(
        values[:700],
        np.column_stack([is_holiday, is_weekend]).astype(float),
        ArimaOrder(1, 1),
    ).forecast
    assert rmse(forecast - values[700:]) < 1.5


def test_series_without_stable_order_falls_back_to_seasonal_naive(two_series):
    fits_df = fit_seasonal_arima(split_at_date(two_series), KEYS, [], orders=[])
    forecast = to_sorted_pandas(
        per_series.explode_predictions(fits_df.where("key = 'a'"), ["is_fallback"]),
        "fecha",
    )
    assert forecast.is_fallback.all()
    np.testing.assert_allclose(
        forecast.prediction, np.resize(make_seasonal_totals(400, 50, 1)[358:365], 35)
    )


def test_seasonal_forecast_has_no_holdout_leakage(two_series):
    original_df = split_at_date(two_series)
    masked_df = original_df.withColumn(
        "total", when(col("split_name") == "train", col("total")).otherwise(-1)
    )
    expected_df, actual_df = (
        per_series.explode_predictions(
            fit_seasonal_arima(df, KEYS, [], [ArimaOrder(0, 1)]), KEYS
        ).drop("total")
        for df in (original_df, masked_df)
    )
    assert_rows(actual_df, collect_rows(expected_df))


def test_order_search_selects_converged_fit_with_lowest_aic(two_series, monkeypatch):
    selected_fit = fit_seasonal_arima(
        split_at_date(two_series.where("key = 'a'")), KEYS, []
    ).first()
    assert selected_fit.n_unconverged == 0 and selected_fit.n_candidates > 20

    monkeypatch.setattr(arima, "MAX_STEPS", 10 * arima.MAX_STEPS)
    monkeypatch.setattr(arima, "_TOLERANCE", arima._TOLERANCE / 10)
    aic_by_order = {
        order: fit_arima(
            make_seasonal_totals(400, 50, 1)[:365], np.empty((400, 0)), order
        ).aic
        for order in ORDERS
    }
    assert ArimaOrder(*(selected_fit[name] for name in ArimaOrder._fields)) == min(
        aic_by_order, key=aic_by_order.get
    )
    assert selected_fit.aic == pytest.approx(min(aic_by_order.values()), abs=1e-3)


def test_order_search_excludes_unconverged_fits(two_series, monkeypatch):
    monkeypatch.setattr(arima, "MAX_STEPS", 1)
    selected_fit = fit_seasonal_arima(
        split_at_date(two_series), KEYS, [], [ArimaOrder(2, 2)]
    ).first()
    assert selected_fit.is_fallback and selected_fit.n_unconverged == 1


def test_shared_fit_trial_scores_match_standalone_fit(two_series, out):
    settings = [
        BoostingSettings(1, 2, 0.3),
        BoostingSettings(6, 2, 0.3),
        BoostingSettings(2, 1),
        BoostingSettings(4, 2, 0.3),
    ]
    features_df = materialize(
        ordered_split(build_supervised_frame(two_series, KEYS), KEYS)
    )
    feature_cols = STANDARD_FEATURES.names
    trials_df, best_settings = tuning.run_trials(
        features_df, feature_cols, "total", settings, out, score_on=VALIDATION
    )
    assert_rows(
        trials_df.select("trial_no", "is_best"),
        [(trial_no, trial_no == 2) for trial_no in (1, 2, 3, 4)],
    )
    assert best_settings == settings[1]

    standalone_model = settings[3].fit(
        features_df.where("split_name = 'train'"), feature_cols, "total"
    )
    scored = to_sorted_pandas(
        mllib.predict(standalone_model, features_df.where("split_name = 'validation'"))
    )
    r2 = 1 - rmse(scored.total - scored.prediction) ** 2 / scored.total.var(ddof=0)
    assert trials_df.where("trial_no = 4").first().r2 == pytest.approx(r2)


def test_random_search_samples_100_distinct_settings_within_bounds():
    settings = tuning.sample_hyperparameters()
    assert len(
        set(settings)
    ) == 100 and settings == tuning.sample_hyperparameters() != tuning.sample_hyperparameters(
        seed=1
    )
    for setting in settings:
        assert setting.n_rounds in range(100, 981, 20) and 3 <= setting.max_depth <= 9
        assert 0.005 <= setting.learning_rate <= 0.3 and 0.6 <= min(
            setting.row_sample, setting.column_sample
        )


def test_constant_training_series_forecasts_same_constant(spark):
    totals = {"busy": make_seasonal_totals(400, 50, 1), "flat": [3] * 365 + [53] * 35}
    features_df = split_at_date(
        build_supervised_frame(create_daily_series(spark, totals, START), KEYS)
    )
    forecast_df = pooled.scaled_forecast(features_df, KEYS, STANDARD_FEATURES)
    assert_rows(forecast_df.where("key = 'flat'").select("prediction"), [(3.0,)] * 35)


def test_reloaded_model_one_step_forecast_matches_direct_prediction(two_series, out):
    features_df = materialize(build_supervised_frame(two_series, KEYS))
    model = BoostingSettings(n_rounds=3).fit(
        features_df, STANDARD_FEATURES.names, "total"
    )
    mllib.save_model(model, out)
    last_day = START + dt.timedelta(399)
    history_df = two_series.where(col("fecha") < last_day)
    forecast_df = pooled.recursive_forecast(
        mllib.load_model(out), history_df, KEYS, STANDARD_FEATURES, steps=1
    )
    scored_df = mllib.predict(model, features_df.where(col("fecha") == last_day))
    assert_rows(
        forecast_df.drop("step_no"),
        collect_rows(scored_df.select("key", "fecha", "prediction")),
    )


@pytest.mark.parametrize("kind", mllib.CLASSIFIERS)
def test_classifier_trained_without_positives_predicts_negative_class(spark, kind):
    train_df = create_dataframe(spark, [(1.0, 0), (2.0, 0)], "x double, label int")
    scored_df = mllib.predict_probability(
        mllib.fit_classifier(train_df, ["x"], "label", kind), train_df
    )
    assert_rows(scored_df.select("probability", "prediction"), [(0.0, 0)] * 2)
