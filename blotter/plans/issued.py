"""Evaluation of forecasts from external models against actual case counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from blotter.functions.numeric import is_finite
from blotter.operators.joins import attach
from blotter.operators.ordering import get_latest_records
from blotter.operators.regression_metrics import with_residual
from blotter.operators.series import DAY, TOTAL, daily_counts
from blotter.plans.cases import last_event_day
from blotter.sources.schemas import NEIGHBOURHOOD, EVENT_DATE

AREA = "colonia"
AREA_DAY = (AREA, DAY)


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued finite prediction per model, neighbourhood and day."""
    order_cols = ["issued_at", "forecast_id"]
    return get_latest_records(
        forecasts.filter(is_finite("prediction")), ["model_name", *AREA_DAY], order_cols
    ).drop(*order_cols)


def _counts_since(cases: DataFrame, first_day: DataFrame) -> DataFrame:
    """Count cases per neighbourhood and day from `first_day` onward, using a scalar subquery to filter the scan."""
    recent_df = cases.filter(col(EVENT_DATE) >= first_day.scalar()).withColumnRenamed(
        NEIGHBOURHOOD, AREA
    )
    return daily_counts(recent_df, EVENT_DATE, [AREA])


def score_forecasts(forecasts: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the latest forecasts up to the last event date, with the `actual` count and `residual`.

    Forecasts are deduplicated and cases aggregated by neighbourhood and day before the join to avoid key skew.
    """
    past_forecasts = get_latest_forecasts(
        forecasts.filter(col(DAY) <= last_event_day(cases).scalar())
    )
    joined_df = past_forecasts.join(
        _counts_since(cases, forecasts.agg(F.min(DAY))), list(AREA_DAY), "left"
    )
    return with_residual(
        joined_df.withColumn("actual", zeroifnull(TOTAL)).drop(TOTAL), "actual"
    )


def history_and_forecast(
    forecasts: DataFrame,
    cases: DataFrame,
    model_name: str,
    days_back: int = 30,
    days_ahead: int = 12,
) -> DataFrame:
    """Return actuals through the last event date, then the model's predictions, per neighbourhood in `forecasts`."""
    last_day = last_event_day(cases)
    areas = attach(forecasts.select(AREA).distinct(), last_day).dropna()
    offsets = areas.withColumn(
        "offset", explode(sequence(lit(1 - days_back), lit(days_ahead)))
    )
    actuals = _counts_since(cases, last_day.select(date_sub("last_day", days_back - 1)))
    future_forecasts = get_latest_forecasts(
        forecasts.filter(
            (col("model_name") == model_name) & (col(DAY) > last_day.scalar())
        )
    )
    date_spine = offsets.withColumn(DAY, date_add("last_day", "offset"))
    is_past = col("offset") <= 0
    return (
        date_spine.join(actuals, list(AREA_DAY), "left")
        .join(future_forecasts, list(AREA_DAY), "left")
        .select(
            *AREA_DAY,
            when(is_past, "history").otherwise("forecast").alias("kind"),
            when(is_past, zeroifnull(TOTAL)).alias(TOTAL),
            "prediction",
        )
    )
