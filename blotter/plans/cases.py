"""Case table filters and daily aggregations shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from blotter.functions.numeric import is_finite
from blotter.operators.selection import drop_null_rows, filter_since_year
from blotter.operators.series import daily_counts, fill_gaps
from blotter.sources.schemas import CATEGORY, LATITUDE, LONGITUDE, EVENT_DATE

# Dataset coverage starts in this year; earlier events are isolated late reports.
FIRST_YEAR = 2016


def is_usable() -> Column:
    """Return a predicate matching cases with a non-null event date and finite coordinates."""
    return isnotnull(EVENT_DATE) & is_finite(LATITUDE) & is_finite(LONGITUDE)


def filter_usable_cases(cases: DataFrame) -> DataFrame:
    """Keep cases with the event date and coordinates required for modelling."""
    return cases.filter(is_usable())


def last_event_day(cases: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the latest event date as `last_day`."""
    return cases.agg(F.max(EVENT_DATE).alias("last_day"))


def city_series(cases: DataFrame) -> DataFrame:
    """Count citywide cases per day, for events whose recorded year is `FIRST_YEAR` or later."""
    return daily_counts(filter_since_year(cases, "anio_hecho", FIRST_YEAR), EVENT_DATE)


def usable_series(cases: DataFrame) -> DataFrame:
    """Count citywide usable cases with a non-null category per day, across all years."""
    return daily_counts(
        drop_null_rows(filter_usable_cases(cases), [CATEGORY]), EVENT_DATE
    )


def daily_counts_by(cases: DataFrame, key: str) -> DataFrame:
    """Count cases per non-null `key` value and event date, from `FIRST_YEAR` onward."""
    return daily_counts(
        drop_null_rows(filter_since_year(cases, EVENT_DATE, FIRST_YEAR), [key]),
        EVENT_DATE,
        [key],
    )


def daily_series_by(
    cases: DataFrame, key: str, until: DataFrame | None = None
) -> DataFrame:
    """Build a daily series for each non-null `key` value, filling missing dates with zero."""
    return fill_gaps(daily_counts_by(cases, key), [key], until)
