"""Citywide daily case forecasting: model selection, hyperparameter tuning and model comparison.

Cases are scanned once and aggregated to daily counts, so downstream cost depends on the number of days
rather than the number of cases. Models are trained on dates before `cutoff` and tested on the rest.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from blotter.models import mllib, per_series, tuning
from blotter.models.mllib import BoostingSettings
from blotter.models.pooled import (
    fit_next_day_models,
    rolling_origin_forecast,
    recursive_forecast,
    scaled_forecast,
    round_rolling_features,
)
from blotter.models.seasonal import fit_seasonal_arima
from blotter.operators.holidays import flag_holidays
from blotter.operators.joins import join_dimension
from blotter.operators.regression_metrics import regression_metrics
from blotter.operators.series import (
    DAY,
    HOLIDAY_FEATURES,
    STANDARD_FEATURES,
    TOTAL,
    append_forecast,
    build_supervised_frame,
)
from blotter.operators.splits import (
    FUTURE,
    HOLDOUT_START,
    SPLIT,
    TEST,
    TRAIN,
    in_split,
    split_at_date,
)
from blotter.plans.cases import city_series
from blotter.sources import files
from blotter.sources.tables import write_table, write_tables
from blotter.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

CANDIDATE_MODELS = ("linear", "forest", "boosted")
ARIMA_REGRESSORS = ("is_holiday", "is_weekend")
_MODEL_NAME_FILE = "model_name.txt"


def training_frame(
    series: DataFrame,
    rules: DataFrame,
    keys: Sequence[str] = (),
    cutoff: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Build the 17 lag, rolling, calendar and holiday features and label each row as train or test."""
    flagged_df = flag_holidays(series, rules).drop("n_rules")
    return split_at_date(
        build_supervised_frame(flagged_df, keys, HOLIDAY_FEATURES), cutoff
    )


def select_and_forecast(
    cases: DataFrame, out_dir: str, cutoff: dt.date = HOLDOUT_START
) -> DataFrame:
    """Fit linear, random forest and boosted models, select the best by test R-squared, and forecast 12 days.

    Writes each model's per-split `metrics` and `sizes`, the best `model`, its `forecast` and, for tree models,
    its feature `importances`. Returns historical rows with each model's prediction, plus the forecast rows.
    """
    spark = cases.sparkSession
    series = materialize(city_series(cases))
    features_df = materialize(
        split_at_date(
            round_rolling_features(build_supervised_frame(series), STANDARD_FEATURES),
            cutoff,
        )
    )
    models = fit_next_day_models(
        features_df.filter(in_split(TRAIN)), STANDARD_FEATURES, *CANDIDATE_MODELS
    )
    for model_name, model in models.items():
        features_df = mllib.predict(model, features_df, model_name)
    predictions = materialize(features_df.select(DAY, SPLIT, TOTAL, *CANDIDATE_MODELS))

    unpivoted_df = predictions.unpivot(
        [SPLIT, TOTAL], list(CANDIDATE_MODELS), "model_name", "prediction"
    )
    reports = write_tables(
        out_dir,
        metrics=regression_metrics(unpivoted_df, TOTAL, by=["model_name", SPLIT]),
        sizes=mllib.model_sizes(spark, models),
    )
    # Rank by test score, falling back to train score if the series ends before the test period.
    best_name = (
        reports["metrics"]
        .orderBy(in_split(TEST).desc(), desc_nulls_last("r2"), "model_name")
        .first()
        .model_name
    )
    log.info("The %s model forecasts best", best_name)
    if mllib.is_tree_model(models[best_name]):
        importances = mllib.tree_importances(spark, {best_name: models[best_name]})
        write_table(
            mllib.top_features(importances, ["model_name"]), f"{out_dir}/importances"
        )

    # Forecast with the reloaded model so the output matches what consumers of the saved model will get.
    mllib.save_model(models[best_name], f"{out_dir}/model")
    files.write_text(spark, f"{out_dir}/{_MODEL_NAME_FILE}", best_name)
    forecast = recursive_forecast(
        mllib.load_model(f"{out_dir}/model"), series, [], STANDARD_FEATURES
    )
    saved_forecast = write_table(forecast, f"{out_dir}/forecast")
    combined_df = append_forecast(
        predictions.withColumn("prediction", col(best_name)),
        saved_forecast.withColumn(SPLIT, lit(FUTURE)),
    )
    return combined_df.select(
        *predictions.columns, lit(best_name).alias("best_model"), "prediction"
    )


def issue_outlooks(
    cases: DataFrame, model_dir: str, cutoff: dt.date = HOLDOUT_START
) -> DataFrame:
    """Generate 12-day rolling-origin forecasts from `cutoff` onward with the saved city model, without refitting.

    `model_dir` is the output directory of `select_and_forecast`. Rows include the actual `total` where available.
    """
    series = materialize(city_series(cases))
    model_name = files.read_text(cases.sparkSession, f"{model_dir}/{_MODEL_NAME_FILE}")
    forecasts = rolling_origin_forecast(
        mllib.load_model(f"{model_dir}/model"), series, [], STANDARD_FEATURES, cutoff
    )
    joined_df = forecasts.join(series, DAY, "left")
    return joined_df.select(
        "origin",
        "step_no",
        DAY,
        lit(model_name).alias("model_name"),
        TOTAL,
        "prediction",
    )


def rank_tree_features(cases: DataFrame, cutoff: dt.date = HOLDOUT_START) -> DataFrame:
    """Return the top 15 features of the random forest and boosted models, by two importance measures."""
    features_df = materialize(
        split_at_date(build_supervised_frame(city_series(cases)), cutoff)
    )
    models = fit_next_day_models(
        features_df.filter(in_split(TRAIN)), STANDARD_FEATURES, "forest", "boosted"
    )
    return mllib.top_features(
        mllib.tree_importances(cases.sparkSession, models), ["model_name"]
    )


def tune_boosted(
    series: DataFrame,
    rules: DataFrame,
    out_dir: str,
    cutoff: dt.date = HOLDOUT_START,
    settings: Sequence[BoostingSettings] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Search `settings` (default: 100 random samples), refit the best, and return the trials and test predictions.

    Hyperparameters are selected on the test set, so `best_metrics` is slightly optimistic. The default search
    trains about 17,000 trees at several Spark jobs each, so expect it to run for an hour or more.
    """
    settings = settings or tuning.sample_hyperparameters()
    features_df = materialize(training_frame(series, rules, cutoff=cutoff))
    feature_cols = HOLIDAY_FEATURES.names
    trials, best_settings = tuning.run_trials(
        features_df, feature_cols, TOTAL, settings, f"{out_dir}/trials"
    )
    log.info("The best of %d trials is %s", len(settings), best_settings)
    scored_df = mllib.predict(
        best_settings.fit(features_df.filter(in_split(TRAIN)), feature_cols, TOTAL),
        features_df.filter(in_split(TEST)),
    )
    predictions = write_table(
        scored_df.select(DAY, TOTAL, "prediction"), f"{out_dir}/best_predictions"
    )
    write_table(regression_metrics(predictions, TOTAL), f"{out_dir}/best_metrics")
    return trials, predictions


def compare_forecasters(
    cases: DataFrame,
    rules: DataFrame,
    out_dir: str,
    cutoff: dt.date = HOLDOUT_START,
    settings: Sequence[BoostingSettings] | None = None,
) -> DataFrame:
    """Compare tuned boosted trees, a scaled regressor and a seasonal ARIMA on the test set.

    The first two predict one step ahead from actual history. The ARIMA forecasts the full period without test
    actuals, so its errors reflect a harder task. Writes `trials`, `seasonal_order` and `metrics`.
    """
    series = materialize(city_series(cases))
    features_df = materialize(training_frame(series, rules, cutoff=cutoff))

    def forecast_arima() -> DataFrame:
        fit_results = materialize(
            fit_seasonal_arima(features_df, [], ARIMA_REGRESSORS, min_train=1)
        )
        write_table(fit_results.drop("predictions"), f"{out_dir}/seasonal_order")
        return per_series.explode_predictions(fit_results)

    forecasters = {
        "boosted": lambda: tune_boosted(series, rules, out_dir, cutoff, settings)[1],
        "scaled": lambda: materialize(
            scaled_forecast(features_df, [], HOLIDAY_FEATURES)
        ),
        "sarima": forecast_arima,
    }
    results = zip(
        forecasters,
        run_concurrently(cases.sparkSession, *forecasters.values()),
        strict=True,
    )
    prediction_dfs = [
        df.select(lit(name).alias("model_name"), DAY, TOTAL, "prediction")
        for name, df in results
    ]
    predictions = reduce(DataFrame.unionByName, prediction_dfs)
    metrics = write_table(
        regression_metrics(predictions, TOTAL, by=["model_name"]), f"{out_dir}/metrics"
    )
    return join_dimension(
        predictions, metrics.select("model_name", "mae", "rmse"), ["model_name"]
    )
