"""Classical seasonal decomposition and (partial) autocorrelation for multiple time series."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    expr,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sqrt,
    transform,
    when,
)

from blotter.functions.matrices import from_matrix, to_matrix
from blotter.operators.series import DAY, TOTAL, series_window

# The two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.96


def decompose(
    series_df: DataFrame, keys: Sequence[str] = (), period: int = 7
) -> DataFrame:
    """Decompose each total into `trend`, `seasonal` and `residual`. Series shorter than two periods are dropped.

    The trend is the centred moving average, with half weight at both ends if the period is even. It is
    computed as a difference of cumulative sums, so its cost does not grow with the period.
    """
    window = series_window(keys)
    full_window = Window.partitionBy(*keys)
    half_period = period // 2
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_df = series_df.withColumns(
        {
            "_position": row_number().over(window) - 1,
            "_through": F.sum(TOTAL).over(running_window),
        }
    )

    cumulative_sum = col("_through")
    total = col(TOTAL)
    edge_weight = 1 if period % 2 else 0.5
    sum_at_end = lead(cumulative_sum - (1 - edge_weight) * total, half_period).over(
        window
    )
    sum_at_start = F.lag(cumulative_sum - edge_weight * total, half_period).over(window)
    trend = (sum_at_end - sum_at_start) / period
    trend_df = cumulative_df.withColumns(
        {"trend": trend, "_phase": pmod("_position", lit(period))}
    )

    detrended = total - col("trend")
    phase_means_df = trend_df.withColumn(
        "_phase_mean", avg(detrended).over(Window.partitionBy(*keys, "_phase"))
    )
    seasonal_mean = avg(when(col("_position") < period, col("_phase_mean"))).over(
        full_window
    )
    components_df = phase_means_df.withColumns(
        {
            "seasonal": col("_phase_mean") - seasonal_mean,
            "_length": count("*").over(full_window),
        }
    )
    return components_df.filter(col("_length") >= 2 * period).select(
        *keys,
        DAY,
        TOTAL,
        "trend",
        "seasonal",
        (detrended - col("seasonal")).alias("residual"),
    )


def _autocorrelations(
    series_df: DataFrame, keys: Sequence[str], lags: int, longer_than: int
) -> DataFrame:
    """Return the length `n` and autocorrelations `r` (lags 0 to `lags`) of each non-constant series with `n > longer_than`."""
    window = series_window(keys)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    centred_df = series_df.withColumn(
        "_deviation", col(TOTAL) - avg(TOTAL).over(full_window)
    )
    leads_df = centred_df.withColumn(
        "_onward", collect_list("_deviation").over(window.rowsBetween(0, lags))
    )
    lag_sums_sql = ", ".join(
        f"sum(_deviation * get(_onward, {lag}))" for lag in range(lags + 1)
    )
    sums_df = leads_df.groupBy(*keys).agg(
        count("*").alias("n"),
        (F.max(TOTAL) > F.min(TOTAL)).alias("varies"),
        expr(f"array({lag_sums_sql})").alias("sums"),
    )
    valid_df = sums_df.filter(col("varies") & (col("n") > longer_than))
    return valid_df.select(
        *keys,
        "n",
        transform("sums", lambda lag_sum: lag_sum / col("sums")[0]).alias("r"),
    )


def acf(series_df: DataFrame, keys: Sequence[str] = (), lags: int = 50) -> DataFrame:
    """Compute the autocorrelation at each `lag_no`, with the half-width of Bartlett's 95% confidence band.

    Constant series and those with at most `lags` observations are dropped.
    """
    acf_df = _autocorrelations(series_df, keys, lags, longer_than=lags).select(
        "*", posexplode("r").alias("lag_no", "acf")
    )
    sum_of_squares = aggregate(
        F.slice("r", 2, col("lag_no") - 1), lit(0.0), lambda acc, r: acc + r * r
    )
    return acf_df.select(
        *keys, "lag_no", "acf", _confidence_band(1 + 2 * sum_of_squares)
    )


def pacf(series_df: DataFrame, keys: Sequence[str] = (), lags: int = 50) -> DataFrame:
    """Compute the partial autocorrelation at each `lag_no`, with the half-width of its 95% confidence band.

    Constant series and those with at most `2 * lags` observations are dropped.
    """

    @arrow_udf("array<double>")
    def compute_pacf(correlations: pa.Array) -> pa.Array:
        return from_matrix(_durbin_levinson(to_matrix(correlations, lags + 1)))

    acf_df = _autocorrelations(series_df, keys, lags, longer_than=2 * lags)
    pacf_df = acf_df.select(
        *keys, "n", posexplode(compute_pacf("r")).alias("lag_no", "pacf")
    )
    return pacf_df.select(*keys, "lag_no", "pacf", _confidence_band(lit(1)))


def _confidence_band(variance_factor: Column) -> Column:
    return (
        when(col("lag_no") == 0, 0.0)
        .otherwise(Z_95 * sqrt(variance_factor / col("n")))
        .alias("band")
    )


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Compute the PACF as the last Yule-Walker coefficient of each order (Durbin, 1960), with one series per row."""
    pacf_values = np.ones_like(r)
    coefficients = np.empty((len(r), 0))
    variance = np.ones((len(r), 1))
    for k in range(1, r.shape[1]):
        predicted_r = (coefficients * r[:, k - 1 : 0 : -1]).sum(axis=1, keepdims=True)
        reflection_coef = (r[:, [k]] - predicted_r) / variance
        coefficients = np.hstack(
            [coefficients - reflection_coef * coefficients[:, ::-1], reflection_coef]
        )
        variance = variance * (1 - reflection_coef**2)
        pacf_values[:, [k]] = reflection_coef
    return pacf_values
