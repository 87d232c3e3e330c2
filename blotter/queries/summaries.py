"""Summary queries for case volume by time, location and offence."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import outliers, ranking, spatial, trends
from blotter.operators.joins import join_dimension
from blotter.operators.selection import drop_null_rows
from blotter.plans.cases import filter_usable_cases
from blotter.plans.exploration import explore
from blotter.sources.schemas import (
    BOROUGH,
    CASE_ID,
    CATEGORY,
    LATITUDE,
    LONGITUDE,
    NEIGHBOURHOOD,
    EVENT_DATE,
    OFFENCE,
    OPENED_DATE,
    TYPED_BOROUGH,
    TYPED_NEIGHBOURHOOD,
)
from blotter.sources.tables import load_cases, load_table
from blotter.workspace import materialize, scratch_path

REGISTER_YEARS = range(2016, 2026)


def executive_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row of key metrics: volume, growth, peak periods, and the top borough and offence.

    The underlying summary tables are written to the output directory.
    """
    return explore(
        load_cases(spark, data_dir), out_dir or scratch_path(spark, "summary")
    )


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases opened per year, with the percent change from the previous year that has cases.

    Undated cases are grouped under a null year, so the counts sum to the table's row count. Partial years are not
    annualized.
    """
    return trends.growth_rate(
        trends.yearly_counts(load_cases(spark, data_dir), OPENED_DATE)
    )


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases opened per month of the year across all years. A `seasonal_index` above 100 is above average."""
    return trends.month_profile(load_cases(spark, data_dir), OPENED_DATE)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases opened per day of the week (Sunday = 1), to show when offices need the most staff."""
    return trends.weekday_profile(load_cases(spark, data_dir), OPENED_DATE)


def day_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by offence category, period of the day and weekend flag.

    Uses event time rather than report time. Unparseable times are grouped under a null period.
    """
    return trends.day_period_profile(
        load_cases(spark, data_dir), EVENT_DATE, "hora_hecho", [CATEGORY]
    )


def recent_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases opened per calendar month from 2020 on. Predicate pushdown skips the row groups of earlier years."""
    return trends.monthly_counts(load_cases(spark, data_dir), OPENED_DATE, since=2020)


def year_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts of opened cases for a heat map: one row per month, one column per year, and null in empty cells."""
    return trends.year_month_matrix(
        load_cases(spark, data_dir), OPENED_DATE, REGISTER_YEARS
    )


def yearly_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's coefficient of variation of monthly counts. A high `variation_pct` marks a disrupted year."""
    return trends.yearly_variation(
        trends.monthly_counts(load_cases(spark, data_dir), OPENED_DATE)
    )


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each month that has cases as a high outlier, a low outlier or normal.

    Labels use IQR fences, which are robust to the outliers themselves. A band of two standard deviations around
    the mean is included for charts.
    """
    monthly_counts = trends.monthly_counts(
        load_cases(spark, data_dir), OPENED_DATE
    ).select("month_start", "n")
    return outliers.sigma_bands(outliers.iqr_anomalies(monthly_counts))


def top_anomalous_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's top five outlier months by case count, using per-neighbourhood IQR fences.

    This detects local spikes that are not visible in the citywide total.
    """
    keys = [NEIGHBOURHOOD]
    monthly_counts = trends.monthly_counts(
        drop_null_rows(load_cases(spark, data_dir), keys), OPENED_DATE, keys
    )
    top_anomalies = outliers.top_anomalies(
        outliers.iqr_anomalies(monthly_counts, keys=keys), "month_start", keys=keys
    )
    return top_anomalies.select(*keys, "rank_no", "month_start", "n", "anomaly")


def neighbourhood_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's overall, mean and latest yearly growth, with its highest- and lowest-volume years."""
    keys = [NEIGHBOURHOOD]
    yearly_counts = trends.yearly_counts(
        drop_null_rows(load_cases(spark, data_dir), keys), OPENED_DATE, keys
    )
    return trends.trend_summary(yearly_counts, keys).drop("n_years", "mean_per_year")


def leading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 boroughs, top 20 offences and top 15 categories by case count.

    `pct` is a value's share of all cases; `running_pct` is cumulative over the top values only and ends at 100.
    """
    return ranking.top_values_with_shares(
        load_cases(spark, data_dir), {TYPED_BOROUGH: 16, OFFENCE: 20, CATEGORY: 15}
    )


def shares_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart shares for the top 10 boroughs and the top 15 offences, each with an "other" bucket."""
    return ranking.top_with_other(
        load_cases(spark, data_dir), {TYPED_BOROUGH: 10, OFFENCE: 15}
    )


def top_keys_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts for the overall top ten boroughs and top five offences, to show which are still growing."""
    return ranking.top_keys_by_year(
        load_cases(spark, data_dir), OPENED_DATE, {TYPED_BOROUGH: 10, OFFENCE: 5}
    )


def borough_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts of cases opened in the top ten boroughs for a borough-by-year heat map."""
    yearly_counts = materialize(
        trends.yearly_counts(load_cases(spark, data_dir), OPENED_DATE, [TYPED_BOROUGH])
    )
    top_borough_counts = ranking.filter_top_keys(
        yearly_counts, TYPED_BOROUGH, 10, weight="n"
    )
    return trends.pivot_by_year(
        drop_null_rows(top_borough_counts, ["anio"]), [TYPED_BOROUGH], REGISTER_YEARS
    )


def offence_borough_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the top ten offences against the top ten boroughs, with 0 where a pair never occurs."""
    return ranking.top_crosstab(load_cases(spark, data_dir), OFFENCE, TYPED_BOROUGH)


def neighbourhood_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto curve over all raw neighbourhood names: rank, count and cumulative share of cases.

    The column is free text with unbounded cardinality, so the ranking is distributed across the cluster.
    """
    return ranking.pareto(load_cases(spark, data_dir), TYPED_NEIGHBOURHOOD)


def concentration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top boroughs, neighbourhoods and offences within a cumulative 80% of all cases, to prioritize effort."""
    counts = ranking.value_counts(
        load_cases(spark, data_dir), [TYPED_BOROUGH, TYPED_NEIGHBOURHOOD, OFFENCE]
    )
    return ranking.concentration(counts)


def leader_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the top 16 boroughs and top 20 offences fall within a cumulative 80% of their cases.

    A long tail of misspellings makes any column look concentrated; using only the top values excludes it.
    """
    limits = {TYPED_BOROUGH: 16, OFFENCE: 20}
    counts = ranking.value_counts(load_cases(spark, data_dir), list(limits))
    return ranking.concentration(ranking.rank_values(counts, limits))


def zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each case with its borough's zone for reporting. Cases with no match in the borough table are dropped."""
    zones = load_table(spark, data_dir, "boroughs").withColumnRenamed(
        "alcaldia", BOROUGH
    )
    return join_dimension(load_cases(spark, data_dir), zones, [BOROUGH]).select(
        CASE_ID, EVENT_DATE, OFFENCE, BOROUGH, "zona"
    )


def tagged_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case counts for the first ten borough names in sort order, tagged with the zone 'Central'.

    This derives a provisional zone dimension from the cases when no lookup table is available.
    """
    counts = materialize(ranking.count_by(load_cases(spark, data_dir), TYPED_BOROUGH))
    zones = ranking.distinct_dimension(counts, TYPED_BOROUGH, 10, zona="Central")
    return join_dimension(counts, zones, [TYPED_BOROUGH]).select(
        TYPED_BOROUGH, "zona", "n"
    )


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten densest cells per offence category on a 50 by 50 spatial grid of the usable cases.

    Density includes a cell's eight neighbours, so hotspots that cross cell boundaries are not missed.
    """
    gridded_cases = spatial.with_cells(
        filter_usable_cases(load_cases(spark, data_dir)), LATITUDE, LONGITUDE
    )
    return spatial.hotspots(drop_null_rows(gridded_cases, [CATEGORY]), [CATEGORY])
