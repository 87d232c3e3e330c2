"""Forecasting with a single pooled MLlib model shared by all series."""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    desc,
    get,
    isnotnull,
    lit,
    posexplode,
    reverse,
    rint,
    sort_array,
    struct,
)

from blotter.functions.columns import alias_columns
from blotter.models.mllib import fit_regressor, fit_regressors, predict
from blotter.operators.joins import join_dimension, fits_broadcast
from blotter.operators.ordering import top_n_per_group
from blotter.operators.scaling import fit_scaler, scale, unscale
from blotter.operators.series import DAY, TOTAL, FeatureSpec, series_window
from blotter.operators.splits import TRAIN, in_split
from blotter.workspace import materialize

_STEPS_PER_CHECKPOINT = 4


def round_rolling_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Round the rolling features to about nine decimal places.

    Window-based and array-based results differ in the last bit, and a tree's split threshold may fall between them.
    """
    rolling_cols = [
        f"rolling_{statistic}_{window_size}" for statistic, window_size in spec.rolling
    ]
    return df.withColumns(
        {name: rint(col(name) * 2**30) / 2**30 for name in rolling_cols}
    )


def fit_next_day_models(
    train_df: DataFrame, spec: FeatureSpec, *kinds: str
) -> dict[str, PipelineModel]:
    """Fit the named MLlib regressors on rows from `build_supervised_frame`.

    The linear model excludes perfectly collinear features, which cannot change its predictions but would leave
    the normal equations without a unique solution.
    """
    features = {
        kind: spec.independent_names if kind == "linear" else spec.names
        for kind in kinds
    }
    return fit_regressors(train_df, features, TOTAL)


def recursive_forecast(
    model: PipelineModel,
    series_df: DataFrame,
    keys: Sequence[str],
    spec: FeatureSpec,
    steps: int = 12,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Forecast `steps` days past the end of each series, feeding each prediction into the next day's features.

    All series are forecast together, with one state row per series holding its recent totals. Short histories are
    zero-padded. `calendar` supplies the columns in `spec.known` for each forecast date (`fecha`).
    """
    recent_df = top_n_per_group(series_df, [desc(DAY)], spec.memory, keys)
    history = sort_array(collect_list(struct("rank_no", TOTAL)))[TOTAL].cast(
        "array<double>"
    )
    state_df = (
        recent_df.groupBy(*keys)
        .agg(F.max(DAY).alias(DAY), history.alias("history"))
        .dropna(subset=DAY)
    )
    return _forecast_from_state(model, state_df, keys, spec, steps, calendar)


def rolling_origin_forecast(
    model: PipelineModel,
    series_df: DataFrame,
    keys: Sequence[str],
    spec: FeatureSpec,
    start_date: dt.date,
    steps: int = 12,
) -> DataFrame:
    """Forecast each series recursively from every `origin` on or after `start_date`, using only totals up to that origin."""
    recent_totals = collect_list(TOTAL).over(
        series_window(keys).rowsBetween(1 - spec.memory, 0)
    )
    history = reverse(recent_totals).cast("array<double>").alias("history")
    state_df = series_df.select(*keys, col(DAY).alias("origin"), DAY, history)
    return _forecast_from_state(
        model,
        state_df.filter(col(DAY) >= start_date),
        [*keys, "origin"],
        spec,
        steps,
        None,
    )


def _forecast_from_state(
    model: PipelineModel,
    state_df: DataFrame,
    keys: Sequence[str],
    spec: FeatureSpec,
    steps: int,
    calendar: DataFrame | None,
) -> DataFrame:
    """Forecast recursively from state rows holding the keys, last day and `history` (most recent total first)."""
    features = alias_columns(
        spec.from_history(lambda lag: get("history", lag - 1)) | spec.from_calendar()
    )
    state_df = state_df.withColumn(
        "history", concat("history", array_repeat(lit(0.0), spec.memory))
    )
    can_broadcast = calendar is not None and fits_broadcast(calendar)
    for step in range(steps):
        if step % _STEPS_PER_CHECKPOINT == 0:
            state_df = materialize(state_df)
        next_day_df = round_rolling_features(
            state_df.withColumn(DAY, date_add(DAY, 1)).select("*", *features), spec
        )
        if calendar is not None:
            next_day_df = join_dimension(
                next_day_df, calendar, [DAY], "left", broadcast=can_broadcast
            )
        scored_df = predict(model, next_day_df)
        state_df = scored_df.select(
            *keys, DAY, array_prepend("history", col("prediction")).alias("history")
        )

    forecast_df = state_df.select(
        *keys, DAY, posexplode(F.slice("history", 1, steps)).alias("back", "prediction")
    )
    step_no = steps - col("back")
    forecast_date = date_sub(DAY, "back")
    return forecast_df.select(
        *keys, step_no.alias("step_no"), forecast_date.alias(DAY), "prediction"
    )


def scaled_forecast(
    df: DataFrame, keys: Sequence[str], spec: FeatureSpec, kind: str = "linear"
) -> DataFrame:
    """Train one regressor on all series, each min-max scaled on its training days, and predict the held-out days.

    Scaling lets low- and high-volume series share a model. `df` is the output of `build_supervised_frame` with a
    `split_name` column. Series without training days are dropped.
    """
    input_df = materialize(df.withColumn("target", col(TOTAL)))
    scaler = materialize(
        fit_scaler(
            input_df.filter(in_split(TRAIN)), [*spec.names, "target"], "range", keys
        )
    )
    scaled_df = scale(input_df, scaler, keys).filter(isnotnull("target"))
    holdout_df = scaled_df.filter(~in_split(TRAIN))
    if holdout_df.isEmpty():
        return holdout_df.select(*keys, DAY, TOTAL, col("target").alias("prediction"))
    model = fit_regressor(scaled_df.filter(in_split(TRAIN)), spec.names, "target", kind)
    predictions_df = predict(model, holdout_df).select(*keys, DAY, TOTAL, "prediction")
    return unscale(predictions_df, scaler, "prediction", "target", keys)
