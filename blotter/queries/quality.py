"""Data profiling and quality checks for the case table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from blotter.operators import profiling, ranking
from blotter.operators.selection import (
    ROLE_KEYWORDS,
    drop_null_rows,
    select_by_keyword,
    select_by_type,
)
from blotter.plans.cases import filter_usable_cases
from blotter.sources.schemas import CASE_ID, OFFENCE, OPENED_DATE, PARTITION_YEAR
from blotter.sources.tables import load_cases, with_partition_year


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of duplicate rows and missing values.

    Run this first on new data: a drop in `uniqueness_pct` suggests a duplicate load, and a drop in
    `completeness_pct` suggests a broken export. Only nulls count as missing; empty strings and NaN do not.
    """
    return profiling.quality_summary(load_cases(spark, data_dir), identity=CASE_ID)


def column_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column with its type, the role inferred from its name and its size as text.

    `is_main` flags the default date, location and offence columns for analysis.
    """
    return profiling.table_overview(load_cases(spark, data_dir))


def table_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's row count, column count and plain-text size in one row, for estimating export size."""
    return profiling.text_size(load_cases(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns containing nulls by descending null count, to show which are too sparse for analysis."""
    return profiling.null_profile(load_cases(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, sample standard deviation, min, max and exact quartiles of the year and coordinate columns.

    Outliers indicate mistyped years or coordinates outside the city. Non-finite values are ignored.
    """
    return profiling.describe_numeric(load_cases(spark, data_dir).drop(CASE_ID))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the year and coordinate columns within 1% rank error, in one pass without a full sort."""
    return profiling.approx_quartiles(load_cases(spark, data_dir).drop(CASE_ID))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each string column, counting null as a value.

    This distinguishes categorical columns, which can be encoded for a model, from free text.
    """
    return profiling.cardinality_profile(load_cases(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct non-null values in each string column by opening year.

    Cheap enough to run routinely; a year-over-year jump indicates a change in how a field is populated.
    """
    return profiling.approx_cardinality(
        with_partition_year(load_cases(spark, data_dir), OPENED_DATE),
        by=[PARTITION_YEAR],
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each string column, including null, to help detect placeholders."""
    return profiling.top_values(load_cases(spark, data_dir))


def case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the case count and distinct non-null counts of opening year, location and offence columns."""
    cases = load_cases(spark, data_dir)
    dimensions = select_by_keyword(
        select_by_type(cases, "categorical"),
        ROLE_KEYWORDS["place"] + ROLE_KEYWORDS["offence"],
    )
    return profiling.count_total_and_distinct(
        cases.withColumn("anio", year(OPENED_DATE)), ["anio", *dimensions.columns]
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and rank of each offence type among usable cases with a non-null offence.

    The majority class share is a classifier's baseline accuracy. `imbalance_ratio` is the largest class count
    divided by the smallest; a high value means that rare classes will be hard to learn.
    """
    return ranking.class_balance(
        drop_null_rows(filter_usable_cases(load_cases(spark, data_dir)), [OFFENCE]),
        OFFENCE,
    )
