"""Flag public holidays using a table of recurrence rules.

A rule applies in `first_year` and every `every_years` years after it, through `last_year` if set.
It matches day `day_no` of `month_no` or, if `day_no` is null, the month's `week_no`-th `weekday_no` (Sunday = 1).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    dayofmonth,
    dayofweek,
    month,
    struct,
    try_mod,
    zeroifnull,
)

from blotter.operators.joins import join_dimension
from blotter.operators.series import DAY

_RULE_FIELDS = (
    "day_no",
    "weekday_no",
    "week_no",
    "first_year",
    "last_year",
    "every_years",
)


def _rule_matches_day(rule: Column, day: Column) -> Column:
    year = F.year(day).cast("long")
    day_of_month = dayofmonth(day)
    in_year_range = year.between(rule["first_year"], coalesce(rule["last_year"], year))
    recurs_in_year = (rule["every_years"] >= 1) & (
        try_mod(year - rule["first_year"], rule["every_years"]) == 0
    )
    is_nth_weekday = (dayofweek(day) == rule["weekday_no"]) & (
        ceil(day_of_month / 7) == rule["week_no"]
    )
    return (
        in_year_range
        & recurs_in_year
        & coalesce(day_of_month == rule["day_no"], is_nth_weekday)
    )


def flag_holidays(df: DataFrame, rules: DataFrame, date_col: str = DAY) -> DataFrame:
    """Add `n_rules`, the number of rules matching the row's date, and `is_holiday`, 1 if any rule matches.

    Each date is checked against the few rules for its month. No calendar table is built, so any year is supported,
    and a rule for a date that does not exist in a given year never matches in that year.
    """
    rules_by_month = rules.groupBy(col("month_no").alias("_month")).agg(
        collect_list(struct(*_RULE_FIELDS)).alias("_rules")
    )
    joined_df = join_dimension(
        df.withColumn("_month", month(date_col)), rules_by_month, ["_month"], "left"
    )
    n_rules = zeroifnull(
        array_size(
            F.filter("_rules", lambda rule: _rule_matches_day(rule, col(date_col)))
        )
    )
    counted_df = joined_df.withColumn("n_rules", n_rules.cast("long")).drop(
        "_month", "_rules"
    )
    return counted_df.withColumn("is_holiday", (col("n_rules") > 0).cast("int"))
