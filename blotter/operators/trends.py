"""Counts and trends by year, month and weekday.

The optional `weight` column lets multiple summaries reuse one table of pre-aggregated daily counts
without rescanning the events. Window functions run only on aggregated periods, never on raw events.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    concat,
    count,
    dayofweek,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.calendar import (
    MONTH_ABBREVIATIONS,
    WEEKDAY_NAMES,
    calendar_label,
    day_period,
    is_weekend,
    month_start,
    parse_hour,
)
from blotter.functions.numeric import percent, percent_change
from blotter.operators.joins import attach
from blotter.operators.ranking import count_by, get_extreme_keys, argmax, argmin
from blotter.operators.selection import drop_null_rows, filter_since_year


def yearly_counts(
    df: DataFrame, date_col: str, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count events (`n`) per year (`anio`). Null dates are grouped under a null year."""
    return count_by(df, *keys, F.year(date_col).alias("anio"), weight=weight)


def monthly_counts(
    df: DataFrame,
    date_col: str,
    keys: Sequence[str] = (),
    since: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Count events (`n`) per calendar month, optionally from year `since` onward. Empty months are omitted."""
    dated_df = (
        drop_null_rows(df, [date_col])
        if since is None
        else filter_since_year(df, date_col, since)
    )
    counts = count_by(
        dated_df,
        *keys,
        F.year(date_col).alias("anio"),
        F.month(date_col).alias("mes"),
        weight=weight,
    )
    return counts.select(
        *keys, "anio", "mes", month_start("anio", "mes").alias("month_start"), "n"
    )


def month_profile(
    df: DataFrame, date_col: str, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count events per month of the year across all years, and add a `seasonal_index` with a mean of 100."""
    counts = count_by(
        drop_null_rows(df, [date_col]),
        *keys,
        F.month(date_col).alias("mes"),
        weight=weight,
    )
    seasonal_index = percent("n", avg("n").over(Window.partitionBy(*keys)))
    month_name = calendar_label("mes", MONTH_ABBREVIATIONS)
    return counts.select(
        *keys,
        "mes",
        month_name.alias("month_name"),
        "n",
        seasonal_index.alias("seasonal_index"),
    )


def weekday_profile(
    df: DataFrame, date_col: str, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count events per day of the week, numbered from Sunday = 1."""
    counts = count_by(
        drop_null_rows(df, [date_col]),
        *keys,
        dayofweek(date_col).alias("weekday_no"),
        weight=weight,
    )
    return counts.select(
        *keys,
        "weekday_no",
        calendar_label("weekday_no", WEEKDAY_NAMES).alias("weekday_name"),
        "n",
    )


def day_period_profile(
    df: DataFrame, date_col: str, time_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count events by weekend flag and period of the day. Unparseable times are grouped under a null period."""
    period = day_period(parse_hour(time_col)).alias("day_period")
    return count_by(
        drop_null_rows(df, [date_col]),
        *keys,
        is_weekend(date_col).alias("is_weekend"),
        period,
    )


def pivot_by_year(
    counts: DataFrame, group_cols: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Pivot yearly counts into `y<year>` columns and `other_years`. Empty cells are null."""
    pivot_key = when(col("anio").isin(*years), concat(lit("y"), "anio")).otherwise(
        "other_years"
    )
    pivot_values = [*(f"y{year}" for year in years), "other_years"]
    return (
        counts.withColumn("heading", pivot_key)
        .groupBy(*group_cols)
        .pivot("heading", pivot_values)
        .sum("n")
    )


def year_month_matrix(df: DataFrame, date_col: str, years: Sequence[int]) -> DataFrame:
    """Return event counts with one row per month of the year and one column per year."""
    return pivot_by_year(monthly_counts(df, date_col), ["mes"], years)


def yearly_variation(monthly_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute within-year dispersion statistics from the output of `monthly_counts`.

    `month_number_std` is the standard deviation of the month number, weighted by event count.
    `variation_pct` is the coefficient of variation of the monthly counts, as a percentage.
    """
    year_window = Window.partitionBy(*keys, "anio")
    n, month = col("n"), col("mes")
    centred_df = monthly_df.withColumn(
        "offset",
        month - F.sum(n * month).over(year_window) / F.sum(n).over(year_window),
    )
    return centred_df.groupBy(*keys, "anio").agg(
        F.sum(n).alias("n"),
        sqrt(try_divide(F.sum(n * col("offset") ** 2), F.sum(n) - 1)).alias(
            "month_number_std"
        ),
        count("*").alias("n_months"),
        avg(n).alias("monthly_mean"),
        stddev_samp(n).alias("monthly_std"),
        percent(stddev_samp(n), avg(n)).alias("variation_pct"),
    )


def growth_rate(
    counts: DataFrame,
    period_col: str = "anio",
    value_col: str = "n",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `growth_pct`, the percent change from the previous available period. Null periods are not compared."""
    window = Window.partitionBy(*keys).orderBy(asc_nulls_first(period_col))
    previous_value = lag(when(isnotnull(period_col), col(value_col))).over(window)
    return counts.withColumn("growth_pct", percent_change(value_col, previous_value))


def trend_summary(yearly_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarise `yearly_counts` per group: year range, growth (overall, mean, latest), and peak and low years."""
    growth_df = growth_rate(drop_null_rows(yearly_df, ["anio"]), keys=keys)
    return growth_df.groupBy(*keys).agg(
        F.sum("n").alias("total"),
        F.min("anio").alias("first_year"),
        F.max("anio").alias("last_year"),
        count("*").alias("n_years"),
        avg("n").alias("mean_per_year"),
        percent_change(max_by("n", "anio"), min_by("n", "anio")).alias("change_pct"),
        avg("growth_pct").alias("mean_growth_pct"),
        max_by("growth_pct", "anio").alias("latest_growth_pct"),
        argmax("anio").alias("busiest_year"),
        argmin("anio").alias("quietest_year"),
    )


def kpi_summary(
    yearly_df: DataFrame,
    month_profile_df: DataFrame,
    value_counts_df: DataFrame,
    location_col: str,
    category_col: str,
) -> DataFrame:
    """Build a single row of KPIs from the outputs of `yearly_counts`, `month_profile` and `value_counts`.

    `location_col` and `category_col` are the `column_name` values in `value_counts_df` for event location and type.
    Monthly and daily means include undated events and assume full years from the first year to the last.
    """

    def summarise_column(col_name: str, label: str) -> DataFrame:
        counts = value_counts_df.filter(col("column_name") == col_name)
        return counts.agg(
            count("*").alias(f"n_{label}s"), argmax("key_value").alias(f"top_{label}")
        )

    summaries = [
        trend_summary(yearly_df).drop("total"),
        yearly_df.agg(zeroifnull(F.sum("n")).alias("total")),
        get_extreme_keys(month_profile_df, "mes").toDF("peak_month", "low_month"),
        summarise_column(location_col, "place"),
        summarise_column(category_col, "kind"),
    ]
    year_span = col("last_year") - col("first_year") + 1
    return reduce(attach, summaries).select(
        "total",
        "first_year",
        "last_year",
        "n_years",
        "mean_per_year",
        (col("total") / (12 * year_span)).alias("mean_per_month"),
        (col("total") / (365 * year_span)).alias("mean_per_day"),
        "busiest_year",
        "quietest_year",
        "peak_month",
        "low_month",
        "change_pct",
        "mean_growth_pct",
        "latest_growth_pct",
        "n_places",
        "n_kinds",
        "top_place",
        "top_kind",
    )
