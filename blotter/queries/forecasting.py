"""Daily case forecasts at city, borough and neighbourhood level. The holdout period starts in 2024."""

from pyspark.sql import DataFrame, SparkSession

from blotter.models.learners import least_squares
from blotter.models.network import stored_network
from blotter.models.per_series import backtest_by_year
from blotter.models.scoring import score_windows
from blotter.operators.series import STANDARD_FEATURES
from blotter.plans import area_forecast, city_forecast, hotspots, report, sequences
from blotter.plans.cases import city_series, daily_series_by, usable_series
from blotter.sources.schemas import BOROUGH, NEIGHBOURHOOD
from blotter.sources.tables import load_cases, load_table
from blotter.workspace import scratch_path


def _load_cases_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_cases(spark, data_dir), load_table(spark, data_dir, "holiday_rules")


def citywide_forecast_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return citywide linear, random forest and boosted tree predictions, plus the best model's 12-day forecast.

    `best_model` names the model with the highest test R-squared, and `prediction` holds its output. Forecast rows
    have the split `future` and a null total.
    """
    cases = load_cases(spark, data_dir)
    return city_forecast.select_and_forecast(
        cases, out_dir or scratch_path(spark, "selection")
    )


def saved_forecaster_outlook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload the best citywide model, then forecast 12 days ahead from each holdout date.

    Group by `step_no` to see how the error grows with the forecast horizon.
    """
    cases = load_cases(spark, data_dir)
    model_dir = out_dir or scratch_path(spark, "selection")
    city_forecast.select_and_forecast(cases, model_dir)
    return city_forecast.issue_outlooks(cases, model_dir)


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features of the citywide random forest and boosted trees, by gain and by split count.

    A high split count with low gain indicates high cardinality rather than predictive power.
    """
    return city_forecast.rank_tree_features(load_cases(spark, data_dir))


def forecast_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the tuned boosted model's test predictions and residuals, plus a holiday-aware 12-day forecast.

    Also writes a report with the series decomposition, autocorrelations and feature ranking to the output
    directory.
    """
    return report.write_report(
        *_load_cases_and_rules(spark, data_dir),
        out_dir or scratch_path(spark, "report")
    )


def boosted_tuning_trials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run 100 random search trials for the citywide boosted model and return each trial's test R-squared.

    Hyperparameter sampling is seeded for reproducibility. The best trial is flagged and its model refitted.
    """
    cases, holiday_rules = _load_cases_and_rules(spark, data_dir)
    trials, _ = city_forecast.tune_boosted(
        city_series(cases), holiday_rules, out_dir or scratch_path(spark, "tuning")
    )
    return trials


def forecaster_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare tuned boosted trees, a scaled regressor and a seasonal ARIMA on the citywide holdout set.

    Returns one row per model and day, including the model's overall MAE and RMSE, to support choosing a model
    family.
    """
    cases, holiday_rules = _load_cases_and_rules(spark, data_dir)
    return city_forecast.compare_forecasters(
        cases, holiday_rules, out_dir or scratch_path(spark, "forecasters")
    )


def sequence_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the citywide daily count of usable, categorised cases from a 30-day lookback window.

    Days are split chronologically 70/15/15 into a training set, a validation set for early stopping, and a test
    set for an unbiased error estimate.
    """
    series = usable_series(load_cases(spark, data_dir))
    return sequences.forecast_sequence(
        series, out_dir or scratch_path(spark, "sequence")
    )


def sequence_forecast_challenger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the baseline sequence model with a lightweight challenger on the test set.

    Prefer the challenger if `mae_change_pct`, its change in MAE relative to the baseline, is near or below 0.
    """
    series = usable_series(load_cases(spark, data_dir))
    return sequences.challenge_base_model(
        series, out_dir or scratch_path(spark, "challenger")
    )


def early_stopped_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train one sequence model on all boroughs and return its learning curve (error per round, in squared counts).

    Training stops after 100 rounds, or after 15 consecutive rounds without improvement in validation error.
    `is_best` flags the round whose model is kept.
    """
    series = daily_series_by(load_cases(spark, data_dir), BOROUGH)
    return sequences.train_with_early_stopping(
        series, [BOROUGH], out_dir or scratch_path(spark, "early-stop")
    )


def network_sequence_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict daily counts per neighbourhood with the stored `next_day` network, given 30 days of history.

    The network was pretrained on series scaled to [0, 1], so each series is min-max scaled independently and the
    predictions are inverse-transformed to counts.
    """
    weights = load_table(spark, data_dir, "network_weights")
    network = stored_network(
        weights, "next_day", n_inputs=sequences.WINDOW, n_layers=3, n_outputs=1
    )
    series = daily_series_by(load_cases(spark, data_dir), NEIGHBOURHOOD)
    return score_windows(series, [NEIGHBOURHOOD], network, sequences.WINDOW)


def neighbourhood_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model per neighbourhood and return one-day-ahead predictions for the holdout period.

    A neighbourhood needs at least 100 training days with a full 30-day history to be modelled.
    """
    return area_forecast.predict_holdout(load_cases(spark, data_dir), NEIGHBOURHOOD)


def neighbourhood_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the next 12 days with a least-squares model per neighbourhood.

    All series extend to the last date in the case table, so that all forecasts cover the same dates.
    """
    return area_forecast.forecast_ahead(load_cases(spark, data_dir), NEIGHBOURHOOD)


def neighbourhood_pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 days for each neighbourhood with a pooled, holiday-aware model.

    Unlike the per-neighbourhood models, this also covers neighbourhoods with a short history.
    """
    return area_forecast.forecast_ahead_pooled(
        *_load_cases_and_rules(spark, data_dir), NEIGHBOURHOOD
    )


def borough_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 days for each borough with a pooled, holiday-aware boosted tree model."""
    return area_forecast.forecast_ahead_pooled(
        *_load_cases_and_rules(spark, data_dir), BOROUGH, "boosted"
    )


def hotspot_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict and rank case counts per grid cell for each holdout month and the upcoming month.

    Predictions use the monthly history of the cell and its eight neighbours.
    """
    return hotspots.forecast_hotspots(
        load_cases(spark, data_dir), out_dir or scratch_path(spark, "hotspots")
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each borough's linear model by year, retraining every January.

    The model beats the seasonal naive baseline (the count seven days earlier) where `mae` is below `naive_mae`.
    """
    series = daily_series_by(load_cases(spark, data_dir), BOROUGH)
    return backtest_by_year(series, [BOROUGH], STANDARD_FEATURES, least_squares)


def pooled_scaled_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one-day-ahead holdout predictions for each borough from a single pooled model.

    Each borough is scaled using its own training data, so high-volume boroughs do not dominate the fit.
    """
    cases, holiday_rules = _load_cases_and_rules(spark, data_dir)
    return area_forecast.forecast_pooled(
        cases, holiday_rules, BOROUGH, out_dir or scratch_path(spark, "pooled")
    )


def seasonal_arima_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the full holdout period from training data alone, with a weekly seasonal ARIMA per borough.

    If no order gives a stable forecast, the last training week is repeated and `is_fallback` is set.
    """
    cases, holiday_rules = _load_cases_and_rules(spark, data_dir)
    return area_forecast.forecast_seasonal(
        cases, holiday_rules, BOROUGH, out_dir or scratch_path(spark, "seasonal")
    )


def seasonal_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the weekly seasonal ARIMA order with the lowest training AIC for each borough.

    The search covers `p` and `q` up to 3 and seasonal orders up to 1, with first-order differencing at lags 1
    and 7.
    """
    return area_forecast.fit_seasonal(
        *_load_cases_and_rules(spark, data_dir), BOROUGH
    ).drop("predictions")
