"""Weekly seasonal ARIMA forecasts for multiple series, with a distributed grid search over model orders."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, min_by, struct

from blotter.models.arima import ArimaFit, ArimaOrder, fit_arima
from blotter.models.per_series import (
    DAYS_PER_WEEK,
    to_matrix,
    for_each_candidate,
    build_prediction_table,
    predictions_type,
)
from blotter.operators.series import DAY, TOTAL
from blotter.operators.splits import SPLIT, TRAIN
from blotter.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, build_schema

ORDERS = tuple(
    ArimaOrder(p, q, seasonal_p)
    for p, q, seasonal_p in product(range(4), range(4), range(2))
)

# A forecast has diverged if it falls outside the historical range by more than this multiple of that range.
_DIVERGENCE_FACTOR = 5


def fit_seasonal_arima(
    series_df: DataFrame,
    keys: Sequence[str],
    regressor_cols: Sequence[str],
    orders: Sequence[ArimaOrder] = ORDERS,
    min_train: int = 100,
) -> DataFrame:
    """Select each series' weekly ARIMA by AIC on its training days and forecast all later days without their actuals.

    Failed or divergent fits are discarded. `n_candidates` counts the remaining fits, of which `n_unconverged` did not
    converge and are also excluded from selection. If none is left, a seasonal naive forecast repeats the last training
    week and `is_fallback` is true. Returns one row per series, with the selected order and its `predictions`.
    """

    def fit_candidate(table: pa.Table, order_index: int) -> dict | None:
        is_train = table[SPLIT].to_numpy() == TRAIN
        history = table[TOTAL].to_numpy()[is_train].astype(np.float64)
        if len(history) < max(min_train, 2 * DAYS_PER_WEEK):
            return None
        if order_index == len(orders):
            naive_forecast = build_prediction_table(
                table, ~is_train, np.resize(history[-DAYS_PER_WEEK:], (~is_train).sum())
            )
            fallback_summary = dict.fromkeys([*ArimaOrder._fields, "aic"]) | {
                "converged": True,
                "is_fallback": True,
            }
            return fallback_summary | {
                "n_train": len(history),
                "predictions": naive_forecast,
            }
        if not (
            fit := _try_fit_arima(
                history, to_matrix(table, regressor_cols), orders[order_index]
            )
        ):
            return None
        fit_summary = orders[order_index]._asdict() | {
            "aic": fit.aic,
            "converged": fit.converged,
            "is_fallback": False,
        }
        return fit_summary | {
            "n_train": len(history),
            "predictions": build_prediction_table(table, ~is_train, fit.forecast),
        }

    result_schema = build_schema(
        **dict.fromkeys(ArimaOrder._fields, INT),
        aic=DOUBLE,
        n_train=LONG,
        is_fallback=BOOLEAN,
        predictions=predictions_type(series_df),
    )
    input_df = series_df.select(*keys, DAY, SPLIT, TOTAL, *regressor_cols)
    fits_df = for_each_candidate(
        input_df,
        keys,
        len(orders) + 1,
        fit_candidate,
        build_schema(result_schema, converged=BOOLEAN),
    )
    sort_key = struct(~col("converged"), "is_fallback", "aic", *ArimaOrder._fields)
    best_df = fits_df.groupBy(*keys).agg(
        min_by(struct(*result_schema.names), sort_key).alias("best"),
        count("aic").alias("n_candidates"),
        count_if(~col("converged")).alias("n_unconverged"),
    )
    return best_df.filter("best IS NOT NULL").select(
        *keys, "best.*", "n_candidates", "n_unconverged"
    )


def _try_fit_arima(
    history: np.ndarray, regressors: np.ndarray, order: ArimaOrder
) -> ArimaFit | None:
    try:
        fit = fit_arima(history, regressors, order, DAYS_PER_WEEK)
    except np.linalg.LinAlgError:
        return None
    margin = _DIVERGENCE_FACTOR * max(np.ptp(history), 1.0)
    in_bounds = (fit.forecast >= history.min() - margin) & (
        fit.forecast <= history.max() + margin
    )
    return fit if np.isfinite(fit.aic) and in_bounds.all() else None
