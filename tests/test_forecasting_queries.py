"""Tests for forecasting queries: exact results against brute-force references, ML models against holdout baselines."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from blotter.models import mllib
from blotter.models.mllib import BoostingSettings
from blotter.operators.series import STANDARD_FEATURES
from blotter.plans import city_forecast, report
from blotter.queries import forecasting, series, series_sql
from blotter.queries.shared_sql import GRIDDED_CASES
from blotter.sources.schemas import BOROUGH, NEIGHBOURHOOD
from blotter.sources.tables import load_cases, load_table
from tests.brute_force import (
    HOLDOUT_START,
    forward_pass,
    to_sorted_pandas,
    build_lag_features,
    rmse,
    load_daily_series,
    fit_min_norm_least_squares,
    sql_to_pandas,
)
from tests.support import assert_rows


@pytest.fixture
def city(data_dir) -> pd.DataFrame:
    return sql_to_pandas(data_dir, series_sql.SUPERVISED_FRAME).sort_values(
        "fecha", ignore_index=True
    )


def assert_beats_baselines(daily_pdf: pd.DataFrame, predictions) -> None:
    """Assert that test RMSE is below that of the seasonal naive (lag 7) and training mean baselines."""
    is_test = daily_pdf.split_name == "test"
    actual = daily_pdf.total[is_test].to_numpy()
    model_rmse = rmse(actual - np.asarray(predictions))
    assert model_rmse < rmse(actual - daily_pdf.total.shift(7)[is_test])
    assert model_rmse < rmse(
        actual - daily_pdf.total[daily_pdf.split_name == "train"].mean()
    )


def test_partial_autocorrelation_solves_yule_walker_equations(spark, any_dir):
    expected = []
    for name, totals in load_daily_series(any_dir, NEIGHBOURHOOD).items():
        if len(totals) > 100 and totals.nunique() > 1:
            x = (totals - totals.mean()).to_numpy()
            acf = np.array([x[k:] @ x[: len(x) - k] for k in range(51)]) / (x @ x)
            expected.append((name, 0, 1.0, 0.0))
            for k in range(1, 51):
                toeplitz = acf[np.abs(np.subtract.outer(range(k), range(k)))]
                expected.append(
                    (
                        name,
                        k,
                        np.linalg.solve(toeplitz, acf[1 : k + 1])[-1],
                        1.96 / len(x) ** 0.5,
                    )
                )
    assert_rows(series.partial_autocorrelation(spark, any_dir), expected)


def test_linear_forecast_matches_min_norm_least_squares(spark, any_dir):
    expected = []
    for name, totals in load_daily_series(any_dir, NEIGHBOURHOOD).items():
        if (totals.index[30:] < HOLDOUT_START).sum() >= 100:
            features = build_lag_features(totals)
            predictions = features[HOLDOUT_START:] @ fit_min_norm_least_squares(
                features[features.index < HOLDOUT_START], totals
            )
            expected += [
                (name, day.date(), totals[day], value)
                for day, value in predictions.items()
            ]
    assert_rows(
        forecasting.neighbourhood_linear_forecast(spark, any_dir), expected, 1e-7
    )


def test_recursive_forecast_uses_predictions_as_lag_features(spark, any_dir):
    last_day = sql_to_pandas(
        any_dir, "SELECT max(fecha_hecho) AS day FROM case_files"
    ).day[0]
    expected = []
    for name, observed in load_daily_series(any_dir, NEIGHBOURHOOD).items():
        totals = observed.reindex(
            pd.date_range(observed.index[0], last_day), fill_value=0
        ).astype(float)
        if len(totals) >= 130:
            coefficients = fit_min_norm_least_squares(
                build_lag_features(totals), totals
            )
            for step in range(1, 13):
                day = last_day + pd.Timedelta(days=step)
                totals[day] = np.nan
                totals[day] = build_lag_features(totals[-31:]).iloc[0] @ coefficients
                expected.append((name, step, day.date(), totals[day]))
    assert_rows(
        forecasting.neighbourhood_recursive_forecast(spark, any_dir), expected, 1e-7
    )


def test_backtest_trains_each_fold_on_prior_years(spark, any_dir):
    expected = []
    for name, totals in load_daily_series(any_dir, BOROUGH).items():
        features = (
            build_lag_features(totals)
            if len(totals) > 30
            else pd.DataFrame(index=totals.index[:0])
        )
        for year, test in features.groupby(features.index.year):
            train = features[features.index.year < year]
            actual = totals[test.index]
            if len(train) >= 365:
                errors = actual - test @ fit_min_norm_least_squares(train, totals)
                naive_mae = (actual - totals.shift(7)[test.index]).abs().mean()
                expected.append(
                    (
                        name,
                        year,
                        len(train),
                        len(test),
                        errors.abs().mean(),
                        rmse(errors),
                        naive_mae,
                    )
                )
    assert_rows(forecasting.rolling_origin_backtest(spark, any_dir), expected)


def test_pretrained_network_scores_every_window(spark, any_dir):
    weights = sql_to_pandas(any_dir, "FROM network_weights")
    expected = []
    for name, totals in load_daily_series(any_dir, NEIGHBOURHOOD).items():
        data_min = totals.min()
        data_range = totals.max() - totals.min()
        scaled = (totals - data_min) / (data_range or 1)
        inputs = [scaled.shift(30 - unit)[30:].to_numpy() for unit in range(30)]
        predictions = np.resize(
            data_min + data_range * forward_pass(weights, "next_day", inputs)[0],
            len(inputs[0]),
        )
        expected += [
            (name, day.date(), total, value)
            for (day, total), value in zip(totals[30:].items(), predictions)
        ]
    assert_rows(forecasting.network_sequence_scoring(spark, any_dir), expected)


def test_model_selection_forecasts_with_lowest_rmse_model(spark, data_dir, city, out):
    result = to_sorted_pandas(
        forecasting.citywide_forecast_selection(spark, data_dir, out), "fecha"
    )
    history, future = result[:-12], result[-12:]
    columns = ["fecha", "split_name", "total"]
    assert history[columns].values.tolist() == city[columns].values.tolist()
    test = history[history.split_name == "test"]
    rmse_by_model = {
        model_name: rmse(test.total - test[model_name])
        for model_name in ("linear", "forest", "boosted")
    }
    for model_name in rmse_by_model:
        assert_beats_baselines(city, test[model_name])
    best_model = min(rmse_by_model, key=rmse_by_model.get)
    assert set(result.best_model) == {best_model} and history.prediction.equals(
        history[best_model]
    )

    design_matrix = np.column_stack(
        [np.ones(len(city)), city.loc[:, "lag_1":"is_weekend"]]
    )
    is_train = city.split_name == "train"
    ols_predictions = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[is_train], city.total[is_train])[0]
    )
    np.testing.assert_allclose(history.linear, ols_predictions, atol=1e-5)

    assert list(future.fecha) == list(pd.date_range(city.fecha.max(), periods=13)[1:])
    assert set(future.split_name) == {"future"} and future.loc[
        :, "total":"boosted"
    ].isna().all(axis=None)
    assert spark.read.parquet(f"{out}/metrics").count() == 6
    model_sizes = dict(spark.read.parquet(f"{out}/sizes").collect())
    assert (
        model_sizes["linear"] == 16
        and 50 * 15 < model_sizes["forest"] <= 50 * 63
        and 30 * 7 < model_sizes["boosted"] <= 30 * 15
    )

    # Applying the saved model recursively, one day at a time, must reproduce the 12-day forecast.
    saved_model = mllib.load_model(f"{out}/model")
    totals = city.set_index("fecha").total.astype(float)
    for day in future.fecha:
        totals[day] = np.nan
        features = (
            build_lag_features(totals[-31:])
            .iloc[:, 1:]
            .set_axis(STANDARD_FEATURES.names, axis=1)
        )
        totals[day] = (
            saved_model.transform(spark.createDataFrame(pa.table(features)))
            .first()
            .prediction
        )
    np.testing.assert_allclose(future.prediction, totals[-12:], atol=1e-7)

    forecasts = to_sorted_pandas(
        city_forecast.issue_outlooks(load_cases(spark, data_dir), out),
        "origin",
        "step_no",
    )
    assert list(forecasts.origin) == list(test.fecha.repeat(12)) and set(
        forecasts.model_name
    ) == {best_model}
    one_step_ahead = forecasts[forecasts.step_no == 1].merge(
        history, on=["fecha", "total"]
    )
    assert len(one_step_ahead) > 0.9 * len(test)
    np.testing.assert_allclose(
        one_step_ahead.prediction_x, one_step_ahead.prediction_y, atol=1e-6
    )
    np.testing.assert_allclose(forecasts.prediction[-12:], future.prediction, atol=1e-6)
    with_actuals = forecasts.dropna()
    assert rmse(with_actuals.total - with_actuals.prediction) < rmse(
        with_actuals.total - totals[with_actuals.origin].to_numpy()
    )


def test_hotspot_forecast_beats_previous_month_baseline(spark, data_dir, out):
    cells = to_sorted_pandas(
        forecasting.hotspot_forecast(spark, data_dir, out),
        "month_start",
        "lat_bin",
        "lon_bin",
    )
    months = pd.date_range("2024-01-01", "2025-02-01", freq="MS")
    assert (
        list(cells.month_start) == list(months.repeat(2_500))
        and (cells.prediction >= 0).all()
    )
    sql = f"SELECT datediff('month', DATE '2023-12-01', fecha_hecho) AS k, lat_bin, lon_bin FROM {GRIDDED_CASES} WHERE k >= 0"
    counts = np.zeros((len(months), 50, 50))
    np.add.at(counts, tuple(sql_to_pandas(data_dir, sql).to_numpy().T), 1)
    history = cells[:-2_500]
    next_month = cells[-2_500:]
    assert (
        list(history.total) == list(counts[1:].ravel())
        and next_month.total.isna().all()
    )
    assert rmse(history.total - history.prediction) < min(
        rmse(np.diff(counts, axis=0)), history.total.std(ddof=0)
    )
    assert list(
        next_month.sort_values("prediction", ascending=False, kind="stable").rank_no
    ) == list(range(1, 2_501))
    assert (
        spark.read.parquet(f"{out}/next_month").where("lat_low < lat_high").count()
        == 2_500
    )


def test_top_tree_features_reflect_synthetic_weekly_seasonality(spark, planted_dir):
    top_features_df = forecasting.tree_feature_importance(spark, planted_dir).where(
        "measure = 'gain' AND rank_no = 1"
    )
    assert (
        set(to_sorted_pandas(top_features_df).feature)
        <= {"day_of_week", "is_weekend", "lag_7", "lag_14"}
        and top_features_df.count() == 2
    )


def test_tree_features_are_ranked_by_gain_and_split_count(spark, small_dir):
    rankings = to_sorted_pandas(
        forecasting.tree_feature_importance(spark, small_dir), "rank_no"
    ).groupby(["model_name", "measure"])
    assert set(rankings.groups) == {
        (model, measure)
        for model in ("forest", "boosted")
        for measure in ("gain", "splits")
    }
    for (_, measure), group in rankings:
        assert list(group.rank_no) == list(range(1, 16)) and group.feature.is_unique
        assert group.importance.is_monotonic_decreasing
        assert (
            0.9 < group.importance.sum() <= 1 + 1e-9
            if measure == "gain"
            else group.importance.sum() > 100
        )


def test_report_passes_tuned_hyperparameters_to_gbt(spark, small_dir, monkeypatch):
    def raise_with_params(estimator, _train_df):
        param_names = (
            "lossType",
            "maxIter",
            "maxDepth",
            "stepSize",
            "subsamplingRate",
            "featureSubsetStrategy",
            "seed",
        )
        raise InterruptedError([estimator.getOrDefault(name) for name in param_names])

    monkeypatch.setattr(mllib.GBTRegressor, "_fit", raise_with_params)
    monkeypatch.setattr(report, "_write_diagnostics", lambda *_: None)
    with pytest.raises(InterruptedError) as exc_info:
        forecasting.forecast_report(spark, small_dir)
    assert exc_info.value.args[0] == ["squared", 800, 6, 0.02, 0.6, "0.9", 42]


@pytest.mark.parametrize("trees", [20, pytest.param(800, marks=pytest.mark.slow)])
def test_report_predicts_test_split_and_twelve_day_horizon(
    spark, data_dir, city, out, trees
):
    cases_df = load_cases(spark, data_dir)
    holiday_rules_df = load_table(spark, data_dir, "holiday_rules")
    result = to_sorted_pandas(
        report.write_report(cases_df, holiday_rules_df, out, trees=trees), "fecha"
    )
    test = result[:-12]
    future = result[-12:]
    columns = ["fecha", "split_name", "is_holiday", "total"]
    assert (
        test[columns].values.tolist()
        == city[city.split_name == "test"][columns].values.tolist()
    )
    assert_beats_baselines(city, test.prediction)
    np.testing.assert_allclose(test.residual, test.total - test.prediction)
    assert set(future.split_name) == {"future"} and future[
        ["total", "residual"]
    ].isna().all(axis=None)
    assert list(future.fecha[future.is_holiday == 1]) == [pd.Timestamp("2025-02-10")]

    report_text = Path(out, "report.md").read_text()
    assert (
        f"{rmse(test.residual):.4f}" in report_text
        and f"{future.prediction.iloc[-1]:.4f}" in report_text
    )
    expected_counts = {
        "autocorrelation": 51,
        "partial_autocorrelation": 51,
        "residual_histogram": 50,
        "importances": 30,
    }
    expected_counts |= dict.fromkeys(
        ["series", "weekly_decomposition", "decomposition"], len(city) + 30
    )
    assert {
        name: spark.read.parquet(f"{out}/{name}").count() for name in expected_counts
    } == expected_counts


def test_forecasters_are_compared_on_same_test_split(spark, data_dir, city, out):
    cases_df = load_cases(spark, data_dir)
    holiday_rules_df = load_table(spark, data_dir, "holiday_rules")
    settings = [
        BoostingSettings(4, 3, 0.2),
        BoostingSettings(12, 3, 0.2),
        BoostingSettings(8, 4, 0.05),
    ]
    comparison_df = city_forecast.compare_forecasters(
        cases_df, holiday_rules_df, out, settings=settings
    )
    trials = to_sorted_pandas(spark.read.parquet(f"{out}/trials"), "trial_no")
    assert list(trials.n_rounds) == [4, 12, 8] and 0 < trials.r2.max() < 1
    assert spark.read.parquet(f"{out}/best_metrics").first().r2 == pytest.approx(
        trials.r2.max()
    )

    forecasts_by_model = dict(
        iter(to_sorted_pandas(comparison_df, "fecha").groupby("model_name"))
    )
    train = city[city.split_name == "train"]
    test = city[city.split_name == "test"]
    assert set(forecasts_by_model) == {"boosted", "scaled", "sarima"}
    for forecast in forecasts_by_model.values():
        assert (
            forecast[["fecha", "total"]].values.tolist()
            == test[["fecha", "total"]].values.tolist()
        )
        np.testing.assert_allclose(
            forecast.rmse, rmse(forecast.total - forecast.prediction)
        )
        np.testing.assert_allclose(
            forecast.mae, (forecast.total - forecast.prediction).abs().mean()
        )
    assert_beats_baselines(city, forecasts_by_model["boosted"].prediction)
    assert_beats_baselines(city, forecasts_by_model["scaled"].prediction)
    first_month = forecasts_by_model["sarima"][:28]
    assert rmse(first_month.total - first_month.prediction) <= 1.25 * rmse(
        first_month.total - np.resize(train.total[-7:], 28)
    )
    assert not spark.read.parquet(f"{out}/seasonal_order").first().is_fallback


def _with_borough_baselines(forecast: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    borough_frames = []
    for name, totals in load_daily_series(data_dir, BOROUGH).items():
        train = totals[totals.index < HOLDOUT_START]
        test = totals[HOLDOUT_START:]
        baselines = {
            "week_ago": totals.shift(7)[test.index],
            "train_mean": train.mean(),
        }
        borough_frames.append(
            test.to_frame().assign(
                **baselines,
                last_week=np.resize(train[-7:], len(test)),
                **{BOROUGH: name},
            )
        )
    expected = pd.concat(borough_frames).reset_index()
    joined = forecast.merge(expected, on=[BOROUGH, "fecha", "total"])
    assert (
        len(joined) == len(forecast) == len(expected)
        and np.isfinite(joined.prediction).all()
    )
    return joined


def test_pooled_model_beats_baselines(spark, data_dir, out):
    forecast = _with_borough_baselines(
        to_sorted_pandas(forecasting.pooled_scaled_forecast(spark, data_dir, out)),
        data_dir,
    )
    metrics = spark.read.parquet(f"{out}/metrics").first()
    errors = forecast.total - forecast.prediction
    r2 = 1 - rmse(errors) ** 2 / forecast.total.var(ddof=0)
    mape = 100 * (errors / forecast.total)[forecast.total > 0].abs().mean()
    assert (metrics.mae, metrics.rmse) == pytest.approx(
        (errors.abs().mean(), rmse(errors))
    )
    assert (metrics.r2, metrics.mape) == pytest.approx((r2, mape))
    baseline_rmses = rmse(forecast.total - forecast.week_ago), rmse(
        forecast.total - forecast.train_mean
    )
    assert rmse(forecast.total - forecast.prediction) < min(baseline_rmses)


def test_seasonal_arima_beats_seasonal_naive_baseline(spark, data_dir, out):
    forecast = _with_borough_baselines(
        to_sorted_pandas(forecasting.seasonal_arima_forecast(spark, data_dir, out)),
        data_dir,
    )
    first_month = forecast[forecast.fecha <= "2024-01-28"]
    assert rmse(first_month.total - first_month.prediction) < rmse(
        first_month.total - first_month.last_week
    )

    orders = to_sorted_pandas(
        forecasting.seasonal_order_search(spark, data_dir), BOROUGH
    )
    assert list(orders[BOROUGH]) == sorted(set(forecast[BOROUGH]))
    assert (
        orders.p.between(0, 3).all()
        and orders.q.between(0, 3).all()
        and np.isfinite(orders.aic).all()
    )
    assert (orders.n_unconverged == 0).all()
    assert orders.equals(to_sorted_pandas(spark.read.parquet(f"{out}/orders"), BOROUGH))


@pytest.mark.parametrize("folder", ["uniform_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", [forecasting.pooled_scaled_forecast, forecasting.seasonal_arima_forecast]
)
def test_forecast_skips_boroughs_without_training_data(spark, request, query, folder):
    assert query(spark, request.getfixturevalue(folder)).isEmpty()


def test_pooled_forecast_applies_single_least_squares_fit_recursively(spark, odd_dir):
    last_day = sql_to_pandas(
        odd_dir, "SELECT max(fecha_hecho) AS day FROM case_files"
    ).day[0]
    holidays = sql_to_pandas(
        odd_dir, f"FROM {series_sql.HOLIDAYS} WHERE year(fecha) >= 2016"
    ).fecha

    def build_features(totals: pd.Series) -> pd.DataFrame:
        return build_lag_features(totals).assign(
            holiday=totals.index[30:].isin(holidays).astype(float)
        )

    histories = {
        name: observed.reindex(
            pd.date_range(observed.index[0], last_day), fill_value=0
        ).astype(float)
        for name, observed in load_daily_series(odd_dir, NEIGHBOURHOOD).items()
    }
    design_matrix = np.vstack([build_features(totals) for totals in histories.values()])
    coefficients = np.linalg.lstsq(
        design_matrix, np.concatenate([totals[30:] for totals in histories.values()])
    )[0]
    expected = []
    for name, totals in histories.items():
        for step, day in enumerate(pd.date_range(last_day, periods=13)[1:], 1):
            totals[day] = np.nan
            totals[day] = build_features(totals[-31:]).iloc[0] @ coefficients
            expected.append((name, step, day.date(), totals[day]))
    assert_rows(
        forecasting.neighbourhood_pooled_forecast(spark, odd_dir), expected, 1e-7
    )


def test_boosted_borough_forecasts_are_close_to_recent_means(spark, data_dir):
    forecasts_by_borough = to_sorted_pandas(
        forecasting.borough_boosted_forecast(spark, data_dir)
    ).groupby(BOROUGH)
    recent_means = pd.Series(
        {
            name: totals[-180:].mean()
            for name, totals in load_daily_series(data_dir, BOROUGH).items()
        }
    )
    assert (forecasts_by_borough.size() == 12).all() and set(
        forecasts_by_borough.groups
    ) == set(recent_means.index)
    assert forecasts_by_borough.prediction.mean().corr(recent_means) > 0.8
    assert forecasts_by_borough.prediction.mean().sum() == pytest.approx(
        recent_means.sum(), rel=0.3
    )
