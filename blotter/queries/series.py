"""Daily time series, features and diagnostics for the city, its areas and its offence categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.operators import diagnostics, series
from blotter.operators.holidays import flag_holidays
from blotter.operators.scaling import fit_scaler, scale
from blotter.operators.series import DAY, TOTAL
from blotter.operators.splits import SPLIT
from blotter.plans.cases import city_series, daily_series_by
from blotter.plans.city_forecast import training_frame
from blotter.plans.sequences import split_windows
from blotter.sources.schemas import BOROUGH, CATEGORY, NEIGHBOURHOOD, EVENT_DATE
from blotter.sources.tables import load_cases, load_table
from blotter.workspace import materialize


def neighbourhood_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's daily series with a 30-day moving average to smooth out noise."""
    return series.moving_average(
        daily_series_by(load_cases(spark, data_dir), NEIGHBOURHOOD), [NEIGHBOURHOOD]
    )


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count and the number of matching holiday rules for each event date."""
    daily_counts = series.daily_counts(load_cases(spark, data_dir), EVENT_DATE)
    return flag_holidays(daily_counts, load_table(spark, data_dir, "holiday_rules"))


def supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a supervised learning dataset from citywide daily counts, split into train and test at 2024.

    The 17 lag, rolling, calendar and holiday features use counts from earlier days only, to avoid target leakage.
    Days without cases have no row, and lags are offsets in rows rather than calendar days.
    """
    return training_frame(
        city_series(load_cases(spark, data_dir)),
        load_table(spark, data_dir, "holiday_rules"),
    )


def neighbourhood_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16 lag, rolling and calendar features for each neighbourhood, excluding its first 30 days."""
    return series.build_supervised_frame(
        daily_series_by(load_cases(spark, data_dir), NEIGHBOURHOOD), [NEIGHBOURHOOD]
    )


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows per borough for a sequence model, with 30 days as `inputs` and the next as the target.

    Each series is min-max scaled over its full date range, and its windows are split chronologically 70/15/15.
    """
    keys = [BOROUGH]
    daily_counts = materialize(daily_series_by(load_cases(spark, data_dir), BOROUGH))
    scaled = scale(daily_counts, fit_scaler(daily_counts, [TOTAL], "range", keys), keys)
    return split_windows(scaled, keys).select(
        *keys, DAY, "inputs", col(TOTAL).alias("target_value"), SPLIT
    )


def weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each neighbourhood's daily series of at least two weeks into trend, weekly seasonality and residual."""
    return diagnostics.decompose(
        daily_series_by(load_cases(spark, data_dir), NEIGHBOURHOOD),
        [NEIGHBOURHOOD],
        period=7,
    )


def yearly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each offence category's series of at least two years into trend, 365-day seasonality and residual."""
    return diagnostics.decompose(
        daily_series_by(load_cases(spark, data_dir), CATEGORY), [CATEGORY], period=365
    )


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation (ACF) of each neighbourhood's daily series up to lag 50.

    Values outside +/- `band` are statistically significant and indicate candidate lag features.
    """
    return diagnostics.acf(
        daily_series_by(load_cases(spark, data_dir), NEIGHBOURHOOD), [NEIGHBOURHOOD]
    )


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighbourhood's partial autocorrelation (PACF) up to lag 50, with a 95% confidence band."""
    return diagnostics.pacf(
        daily_series_by(load_cases(spark, data_dir), NEIGHBOURHOOD), [NEIGHBOURHOOD]
    )
