"""Standard and min-max scaling, globally or per group.

A fitted scaler is a small table with one `struct<offset, spread>` per column, so it can be saved and loaded
like any other table. If a column is constant in the training data, standard scaling uses a spread of 1 and only
centres it. Min-max scaling uses a spread of 0, so every value scales to 0 and the inverse returns the constant.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from blotter.functions.columns import column, quoted, struct_of
from blotter.operators.joins import attach

Method = Literal["sample", "population", "range"]

# SQL aggregate templates for each method's (offset, spread), with `{0}` as the column placeholder.
_STATISTICS = {
    "sample": ("avg({0})", "stddev_samp({0})"),
    "population": ("avg({0})", "stddev_pop({0})"),
    "range": ("min({0})", "max({0}) - min({0})"),
}


def fit_scaler(
    df: DataFrame, columns: Sequence[str], method: Method, keys: Sequence[str] = ()
) -> DataFrame:
    """Fit a scaler on `df` using the mean and `sample` or `population` standard deviation, or the minimum and `range`."""

    def fit_column(name: str) -> Column:
        value_sql = f"double({quoted(name)})"
        offset, spread = (
            template.format(value_sql) for template in _STATISTICS[method]
        )
        # Detect constant columns with min and max, since floating-point error can make their standard deviation nonzero.
        has_variance = f"max({value_sql}) > min({value_sql}) AND {spread} > 0"
        return struct(
            expr(f"if({has_variance}, {offset}, coalesce(min({value_sql}), 0))").alias(
                "offset"
            ),
            expr(f"if({has_variance}, {spread}, {int(method != 'range')})").alias(
                "spread"
            ),
        ).alias(name)

    return df.groupBy(*keys).agg(*map(fit_column, columns))


def _with_statistics(
    df: DataFrame, scaler: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, dict[str, tuple]]:
    """Return `df` and each scaled column's (offset, spread): joined columns if `keys` are given, otherwise constants."""
    if not keys:
        return df, scaler.first().asDict()
    columns = [name for name in scaler.columns if name not in keys]
    joined_df = attach(
        df, scaler.select(*keys, struct_of(columns).alias("_scaler")), keys
    )
    field_paths = {name: f"_scaler.{quoted(name)}" for name in columns}
    return joined_df, {
        name: (col(f"{path}.offset"), col(f"{path}.spread"))
        for name, path in field_paths.items()
    }


def scale_value(
    value: Column, offset: Column | float, spread: Column | float
) -> Column:
    """Scale `value` using a fitted offset and spread."""
    if isinstance(spread, Column):
        return when(spread == 0, value * 0.0).otherwise((value - offset) / spread)
    return (value - offset) / spread if spread else value * 0.0


def scale(df: DataFrame, scaler: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replace the fitted columns with their scaled values, without clipping. Groups unseen during fitting get nulls."""
    joined_df, statistics = _with_statistics(df, scaler, keys)
    return joined_df.withColumns(
        {
            name: scale_value(column(name), *params)
            for name, params in statistics.items()
        }
    ).drop("_scaler")


def unscale(
    df: DataFrame, scaler: DataFrame, col_name: str, like: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Inverse-transform `col_name` using the offset and spread fitted for the column named by `like`."""
    joined_df, statistics = _with_statistics(
        df, scaler.select(*keys, column(like)), keys
    )
    offset, spread = statistics[like]
    return joined_df.withColumn(col_name, column(col_name) * spread + offset).drop(
        "_scaler"
    )


def zscore(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `columns` with their z-scores, using the global mean and sample standard deviation."""
    return scale(df, fit_scaler(df, columns, "sample"))
