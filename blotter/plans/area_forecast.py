"""Batch forecasting for all boroughs or neighbourhoods.

`area_col` is the column that identifies each area. Where a holdout period is used, it starts at `cutoff`.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, posexplode, when

from blotter.functions.calendar import is_weekend
from blotter.models import per_series
from blotter.models.learners import least_squares
from blotter.models.pooled import (
    fit_next_day_models,
    recursive_forecast,
    scaled_forecast,
)
from blotter.models.seasonal import fit_seasonal_arima
from blotter.operators.holidays import flag_holidays
from blotter.operators.regression_metrics import regression_metrics
from blotter.operators.series import (
    DAY,
    HOLIDAY_FEATURES,
    STANDARD_FEATURES,
    TOTAL,
    extend,
    fill_gaps,
    future_days,
)
from blotter.operators.splits import FUTURE, HOLDOUT_START, SPLIT, TRAIN, split_at_date
from blotter.plans.cases import daily_counts_by, last_event_day, daily_series_by
from blotter.plans.city_forecast import ARIMA_REGRESSORS, training_frame
from blotter.sources.tables import write_table, write_tables
from blotter.workspace import materialize

MIN_TRAIN_DAYS = 100


def predict_holdout(
    cases: DataFrame,
    area_col: str,
    learner: per_series.Learner = least_squares,
    cutoff: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Fit a model per area on the train split and predict the holdout one step ahead from actual history."""
    series = split_at_date(daily_series_by(cases, area_col), cutoff)
    fit_results = per_series.fit_each_series(
        series, [area_col], STANDARD_FEATURES, learner, MIN_TRAIN_DAYS
    )
    return per_series.explode_predictions(fit_results, [area_col]).drop(SPLIT)


def forecast_ahead(
    cases: DataFrame,
    area_col: str,
    learner: per_series.Learner = least_squares,
    steps: int = 12,
) -> DataFrame:
    """Fit a model per area on all history up to the dataset's latest event date and forecast `steps` days ahead."""
    series = extend(
        daily_series_by(cases, area_col, until=last_event_day(cases)), [area_col], steps
    )
    series = series.withColumn(SPLIT, when(isnull(TOTAL), FUTURE).otherwise(TRAIN))
    fit_results = per_series.fit_each_series(
        series, [area_col], STANDARD_FEATURES, learner, MIN_TRAIN_DAYS
    )
    predictions = fit_results.select(area_col, posexplode("predictions"))
    return predictions.select(
        area_col, (col("pos") + 1).alias("step_no"), f"col.{DAY}", "col.prediction"
    )


def forecast_ahead_pooled(
    cases: DataFrame,
    rules: DataFrame,
    area_col: str,
    model_type: str = "linear",
    steps: int = 12,
) -> DataFrame:
    """Forecast `steps` days past the latest event date with a single MLlib model trained on all areas.

    Pooling also covers areas with too little history to fit their own model.
    """
    last_day = materialize(last_event_day(cases))
    series = fill_gaps(
        materialize(daily_counts_by(cases, area_col)), [area_col], until=last_day
    )
    model = fit_next_day_models(
        materialize(training_frame(series, rules, [area_col])),
        HOLIDAY_FEATURES,
        model_type,
    )[model_type]
    calendar = materialize(
        flag_holidays(future_days(last_day.toDF(DAY), steps=steps), rules).select(
            DAY, "is_holiday"
        )
    )
    return recursive_forecast(
        model, series, [area_col], HOLIDAY_FEATURES, steps, calendar
    )


def forecast_pooled(
    cases: DataFrame,
    rules: DataFrame,
    area_col: str,
    out_dir: str,
    cutoff: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Predict every area's holdout with one pooled model, and write predictions and metrics in unscaled counts."""
    features_df = training_frame(
        daily_series_by(cases, area_col), rules, [area_col], cutoff
    )
    predictions = write_table(
        scaled_forecast(features_df, [area_col], HOLIDAY_FEATURES),
        f"{out_dir}/predictions",
    )
    write_table(regression_metrics(predictions, TOTAL), f"{out_dir}/metrics")
    return predictions


def fit_seasonal(
    cases: DataFrame, rules: DataFrame, area_col: str, cutoff: dt.date = HOLDOUT_START
) -> DataFrame:
    """Fit the best weekly seasonal ARIMA per area, with holiday and weekend regressors, and forecast the holdout."""
    series = flag_holidays(
        split_at_date(daily_series_by(cases, area_col), cutoff), rules
    ).withColumn("is_weekend", is_weekend(DAY))
    return fit_seasonal_arima(
        series, [area_col], ARIMA_REGRESSORS, min_train=MIN_TRAIN_DAYS
    )


def forecast_seasonal(
    cases: DataFrame,
    rules: DataFrame,
    area_col: str,
    out_dir: str,
    cutoff: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Forecast each area's full holdout period, and write the selected ARIMA orders and their metrics."""
    fit_results = materialize(fit_seasonal(cases, rules, area_col, cutoff))
    predictions = per_series.explode_predictions(fit_results, [area_col, "is_fallback"])
    write_tables(
        out_dir,
        orders=fit_results.drop("predictions"),
        metrics=regression_metrics(predictions, TOTAL, by=[area_col]),
    )
    return predictions.select(area_col, DAY, TOTAL, "prediction", "is_fallback")
