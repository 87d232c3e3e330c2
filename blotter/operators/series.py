"""Daily time series and feature engineering for forecasting.

A series table has key columns, a date column `fecha` and a value column `total`. With no keys, the whole
table is a single series. Events are aggregated by key and day before any window function runs, so each
window partition holds at most one row per calendar day, regardless of the key's event volume.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, TypeVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    lag,
    lead,
    lit,
    month,
    row_number,
    sequence,
    stddev_samp,
    to_date,
    when,
    zeroifnull,
)

from blotter.functions.calendar import is_weekend
from blotter.functions.columns import sum_columns, column, alias_columns
from blotter.operators.joins import attach
from blotter.operators.selection import drop_null_rows
from blotter.workspace import repartition_by_keys

DAY, TOTAL = "fecha", "total"

Value = TypeVar("Value")

_CALENDAR_FEATURES = {
    "day_of_week": dayofweek,
    "day_of_month": dayofmonth,
    "month_no": month,
    "is_weekend": is_weekend,
}


@dataclass(frozen=True)
class FeatureSpec:
    """Feature definitions for a next-day model, shared by training and inference to keep them consistent.

    `known` lists additional columns whose values are known in advance, such as a holiday flag.
    """

    lags: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 14, 30)
    rolling: tuple[tuple[Literal["mean", "std"], int], ...] = (
        ("mean", 7),
        ("std", 7),
        ("mean", 30),
    )
    calendar: tuple[str, ...] = tuple(_CALENDAR_FEATURES)
    known: tuple[str, ...] = ()

    @property
    def means(self) -> list[int]:
        """Window sizes of the rolling means."""
        return [
            window_size
            for statistic, window_size in self.rolling
            if statistic == "mean"
        ]

    @property
    def stds(self) -> list[int]:
        """Window sizes of the rolling sample standard deviations."""
        return [
            window_size for statistic, window_size in self.rolling if statistic == "std"
        ]

    @property
    def memory(self) -> int:
        """Number of preceding rows required to compute all features."""
        return max([*self.lags, *(window_size for _, window_size in self.rolling)])

    @property
    def day_names(self) -> list[str]:
        """Names of the calendar and known-in-advance features."""
        return [*self.calendar, *self.known]

    @property
    def names(self) -> list[str]:
        """All feature names, in model input order."""
        return [*self.from_history(float), *self.day_names]

    @property
    def independent_names(self) -> list[str]:
        """Feature names, excluding rolling means that are linear combinations of the lag features."""
        collinear = {
            f"rolling_mean_{size}"
            for size in self.means
            if set(range(1, size + 1)) <= set(self.lags)
        }
        return [name for name in self.names if name not in collinear]

    def from_history(self, get_lag: Callable[[int], Value]) -> dict[str, Value]:
        """Compute lag and rolling features. `get_lag(k)` returns the value at lag `k` as a column, array or scalar."""
        features = {f"lag_{k}": get_lag(k) for k in self.lags}
        for statistic, window_size in self.rolling:
            values = [get_lag(k) for k in range(1, window_size + 1)]
            result = sum_columns(values) / window_size
            if statistic == "std":
                deviations = [value - result for value in values]
                result = (
                    sum_columns(d * d for d in deviations) / (window_size - 1)
                ) ** 0.5
            features[f"rolling_{statistic}_{window_size}"] = result
        return features

    def from_calendar(self) -> dict[str, Column]:
        """Derive calendar features from `fecha`. Weekdays are numbered from Sunday = 1."""
        return {name: _CALENDAR_FEATURES[name](DAY) for name in self.calendar}


STANDARD_FEATURES = FeatureSpec()
HOLIDAY_FEATURES = FeatureSpec(known=("is_holiday",))
REPORT_FEATURES = FeatureSpec(
    rolling=(("mean", 7), ("std", 7)),
    calendar=("day_of_week", "month_no", "is_weekend"),
    known=("is_holiday",),
)


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date."""
    return Window.partitionBy(*keys).orderBy(DAY)


def daily_counts(
    events: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count events per key and day. Null dates are dropped, and days with no events produce no row."""
    dated_df = drop_null_rows(events, [date_col])
    return dated_df.groupBy(*keys, to_date(date_col).alias(DAY)).agg(
        count("*").alias(TOTAL)
    )


def daily_matrix(series: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    """Pivot series to wide format: `fecha`, one zero-filled column per non-null key, and the daily `total`.

    Also returns the key values in column order. Spark column names are case-insensitive, so colliding
    names get a suffix. As with any pivot, `spark.sql.pivotMaxValues` limits the number of columns.
    """
    limit = int(series.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    keyed_df = drop_null_rows(series, [key])
    pivot_values = sorted(
        value for (value,) in keyed_df.select(key).distinct().limit(limit + 1).collect()
    )
    if len(pivot_values) > limit:
        raise ValueError(
            f"{key} has more than {limit} values; raise spark.sql.pivotMaxValues to give each a column"
        )

    col_names, used_names = [], {"", DAY, TOTAL}
    for col_name in map(str, pivot_values):
        while col_name.lower() in used_names:
            col_name += "_"
        col_names.append(col_name)
        used_names.add(col_name.lower())
    pivoted_df = (
        keyed_df.groupBy(DAY).pivot(key, pivot_values).sum(TOTAL).toDF(DAY, *col_names)
    )
    cols = {col_name: zeroifnull(column(col_name)) for col_name in col_names}
    total = aggregate(
        array(*cols.values()),
        lit(0).cast(series.schema[TOTAL].dataType),
        lambda acc, x: acc + x,
    )
    return (
        pivoted_df.select(DAY, *alias_columns(cols), total.alias(TOTAL)),
        pivot_values,
    )


def fill_gaps(
    series: DataFrame, keys: Sequence[str] = (), until: DataFrame | None = None
) -> DataFrame:
    """Fill missing dates within each series with a total of 0, giving one row per day.

    If `until` (a single-row DataFrame with one date column) is given, extend every series to that date.
    """
    df = repartition_by_keys(series, keys).withColumn(
        "_next", lead(DAY).over(series_window(keys))
    )
    if until is not None:
        df = attach(df, until.toDF("_end")).withColumn(
            "_next", coalesce("_next", date_add("_end", 1))
        )
    gap_days = greatest(datediff("_next", DAY) - 1, lit(0))
    return df.withColumn("_offset", explode(sequence(lit(0), gap_days))).select(
        *keys,
        date_add(DAY, "_offset").alias(DAY),
        when(col("_offset") == 0, col(TOTAL)).otherwise(0).alias(TOTAL),
    )


def add_lags(
    series: DataFrame,
    keys: Sequence[str] = (),
    lags: Sequence[int] = STANDARD_FEATURES.lags,
) -> DataFrame:
    """Add a `lag_<k>` column for each lag, holding the total from `k` rows earlier."""
    window = series_window(keys)
    return series.withColumns({f"lag_{k}": lag(TOTAL, k).over(window) for k in lags})


def add_trailing_stats(
    series: DataFrame,
    keys: Sequence[str] = (),
    means: Sequence[int] = (7, 30),
    stds: Sequence[int] = (7,),
) -> DataFrame:
    """Add rolling means and sample standard deviations over up to `n` preceding rows, excluding the current row."""
    window = series_window(keys)
    statistics = [("mean", avg, n) for n in means] + [
        ("std", stddev_samp, n) for n in stds
    ]
    return series.withColumns(
        {
            f"rolling_{name}_{n}": agg_func(TOTAL).over(window.rowsBetween(-n, -1))
            for name, agg_func, n in statistics
        }
    )


def moving_average(
    series: DataFrame, keys: Sequence[str] = (), n: int = 30
) -> DataFrame:
    """Add `moving_avg_<n>`, the mean of the current and `n - 1` preceding rows; null until the window is full."""
    window = series_window(keys)
    is_full = row_number().over(window) >= n
    return series.withColumn(
        f"moving_avg_{n}",
        when(is_full, F.sum(TOTAL).over(window.rowsBetween(1 - n, 0)) / n),
    )


def build_supervised_frame(
    series: DataFrame, keys: Sequence[str] = (), spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Add the features in `spec` and drop each series' warm-up rows, which lack a full lookback window."""
    features_df = add_trailing_stats(
        add_lags(series, keys, spec.lags), keys, spec.means, spec.stds
    )
    numbered_df = features_df.withColumn(
        "_position", row_number().over(series_window(keys))
    )
    passthrough_cols = [name for name in series.columns if name not in spec.known]
    complete_df = numbered_df.filter(col("_position") > spec.memory)
    return complete_df.withColumns(spec.from_calendar()).select(
        *passthrough_cols, *spec.names
    )


def make_sequences(
    series: DataFrame, keys: Sequence[str] = (), length: int = 30
) -> DataFrame:
    """Add `inputs`, an array of the preceding `length` totals (oldest first), and drop rows with less history."""
    window = series_window(keys).rowsBetween(-length, -1)
    return series.withColumn("inputs", collect_list(TOTAL).over(window)).filter(
        array_size("inputs") == length
    )


def future_days(
    series: DataFrame, keys: Sequence[str] = (), steps: int = 12
) -> DataFrame:
    """Generate the `steps` dates after each series' last date, numbered by `step_no`."""
    last_dates = drop_null_rows(series.groupBy(*keys).agg(F.max(DAY).alias(DAY)), [DAY])
    horizon_df = last_dates.withColumn("step_no", explode(sequence(lit(1), lit(steps))))
    return horizon_df.select(*keys, "step_no", date_add(DAY, "step_no").alias(DAY))


def extend(series: DataFrame, keys: Sequence[str] = (), steps: int = 12) -> DataFrame:
    """Append `steps` future dates with null totals to each series, in one pass and with no additional shuffle."""
    extra_days = when(lead(DAY).over(series_window(keys)).isNull(), steps).otherwise(0)
    df = series.withColumn("_extra", extra_days).withColumn(
        "_step", explode(sequence(lit(0), "_extra"))
    )
    total = when(col("_step") == 0, col(TOTAL))
    return df.select(*keys, date_add(DAY, "_step").alias(DAY), total.alias(TOTAL))


def append_forecast(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union history and forecast rows by column name, filling missing columns with null."""
    return history.unionByName(forecast, allowMissingColumns=True)
