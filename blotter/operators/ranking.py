"""Frequency rankings, shares and concentration.

Null is counted as a regular value. Ties are broken by ascending value with nulls last, so rankings are deterministic.
Multi-column operators build on `value_counts`, which scans the table once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    year,
    zeroifnull,
)

from blotter.functions.columns import column, name_at, alias_columns, quoted, translate
from blotter.functions.numeric import percent
from blotter.operators.joins import attach, join_dimension, with_row_count
from blotter.operators.ordering import top_n_per_group, running_totals
from blotter.workspace import materialize


def frequency_order(value_col: str) -> list[Column]:
    """Return the ranking sort order: count `n` descending, then value ascending with nulls last."""
    return [desc("n"), column(value_col).asc_nulls_last()]


def count_by(
    df: DataFrame, *group_cols: Column | str, weight: str | None = None
) -> DataFrame:
    """Count the rows in each group as `n`. If `weight` is given, sum that column instead."""
    return df.groupBy(*map(column, group_cols)).agg(
        (F.sum(weight) if weight else count("*")).alias("n")
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count rows as `n` per `column_name`, `key_value` (cast to string) and any `by` columns."""
    string_values = array(*[expr(f"string({quoted(name)})") for name in columns])
    # Group by column position, which is cheaper to hash and shuffle than the column name.
    exploded_df = df.select("*", posexplode(string_values).alias("_position", "_value"))
    counts = count_by(
        exploded_df, "_position", col("_value").alias("key_value"), *by, weight=weight
    )
    return counts.select(
        name_at("_position", columns).alias("column_name"), "key_value", *by, "n"
    )


def rank_values(counts: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the top rows of `value_counts` with their `rank_no`. `limits` sets how many to keep per column."""
    top_df = top_n_per_group(
        counts, frequency_order("key_value"), max(limits.values()), ["column_name"]
    )
    return top_df.filter(col("rank_no") <= translate("column_name", limits))


def top_values_with_shares(
    df: DataFrame, limits: Mapping[str, int], counts: DataFrame | None = None
) -> DataFrame:
    """Return each column's top values with their share of all rows and their cumulative share of the top values.

    Pass the table's `value_counts` as `counts` if they are already computed.
    """
    top_df = rank_values(
        value_counts(df, list(limits)) if counts is None else counts, limits
    )
    column_window = Window.partitionBy("column_name")
    running_count = F.sum("n").over(column_window.orderBy("rank_no"))
    return with_row_count(top_df, df).select(
        "column_name",
        "rank_no",
        "key_value",
        "n",
        percent("n", "n_rows").alias("pct"),
        running_count.alias("running_n"),
        percent(running_count, F.sum("n").over(column_window)).alias("running_pct"),
    )


def top_with_other(
    df: DataFrame, limits: Mapping[str, int], other_label: str = "Otros"
) -> DataFrame:
    """Return each column's top values, grouping any remaining values into one `other_label` row."""
    top_df = with_row_count(rank_values(value_counts(df, list(limits)), limits), df)
    other_df = top_df.groupBy("column_name", "n_rows").agg(
        (F.max("rank_no") + 1).alias("rank_no"), (col("n_rows") - F.sum("n")).alias("n")
    )
    other_df = other_df.filter("n > 0").withColumns(
        {"key_value": lit(other_label), "is_other": lit(True)}
    )
    return (
        top_df.withColumn("is_other", lit(False))
        .unionByName(other_df)
        .select(
            "column_name",
            "rank_no",
            "key_value",
            "is_other",
            "n",
            percent("n", "n_rows").alias("pct"),
        )
    )


def top_k(df: DataFrame, col_name: str, k: int) -> DataFrame:
    """Return a column's `k` most frequent values, in their original type, with their percentage of all rows."""
    top_df = top_n_per_group(count_by(df, col_name), frequency_order(col_name), k)
    return with_row_count(top_df, df).select(
        "rank_no", column(col_name), "n", percent("n", "n_rows").alias("pct")
    )


def _top_keys(counts: DataFrame, col_name: str, k: int) -> DataFrame:
    """Return up to `k` of the most frequent values. Null counts toward the limit but is then dropped."""
    totals = counts.groupBy(column(col_name)).agg(F.sum("n").alias("n"))
    return (
        totals.orderBy(*frequency_order(col_name))
        .limit(k)
        .select(column(col_name))
        .dropna()
    )


def filter_top_keys(
    df: DataFrame, col_name: str, k: int, weight: str | None = None
) -> DataFrame:
    """Keep rows whose value is among the `k` most frequent. Null counts toward the limit but never matches."""
    return join_dimension(
        df,
        materialize(_top_keys(count_by(df, col_name, weight=weight), col_name, k)),
        [col_name],
        "left_semi",
    )


def top_keys_by_year(
    df: DataFrame, date_col: str, limits: Mapping[str, int]
) -> DataFrame:
    """Return yearly counts for each column's overall top values. Null dates are grouped under a null year."""
    join_keys = ["column_name", "key_value"]
    yearly_counts = materialize(
        value_counts(df.withColumn("anio", year(date_col)), list(limits), by=["anio"])
    )
    top_df = rank_values(
        yearly_counts.groupBy(*join_keys).agg(F.sum("n").alias("n")), limits
    )
    # Each value has at most one row per year, so this join is not skewed.
    return yearly_counts.join(top_df, join_keys, "left_semi")


def top_crosstab(
    df: DataFrame, row_key: str, column_key: str, k: int = 10
) -> DataFrame:
    """Count every combination of two columns' top `k` values, with 0 for combinations that never occur."""
    pair_counts = materialize(count_by(df, row_key, column_key))
    column_values = _top_keys(pair_counts, column_key, k).agg(
        collect_list(column_key).alias(column_key)
    )
    all_pairs = attach(_top_keys(pair_counts, row_key, k), column_values).withColumn(
        column_key, explode(column_key)
    )
    return all_pairs.join(pair_counts, [row_key, column_key], "left").withColumn(
        "n", zeroifnull("n")
    )


def distinct_dimension(
    df: DataFrame, col_name: str, n: int = 10, **constants: object
) -> DataFrame:
    """Return a column's first `n` distinct values in sort order, adding `constants` as literal columns."""
    distinct_df = (
        df.select(column(col_name))
        .distinct()
        .orderBy(column(col_name).asc_nulls_last())
        .limit(n)
    )
    return distinct_df.select(
        "*", *alias_columns({name: lit(value) for name, value in constants.items()})
    )


def pareto(df: DataFrame, col_name: str, top: int | None = None) -> DataFrame:
    """Rank a column's values by frequency, with running totals. If `top` is set, use only that many top values."""
    counts = count_by(df, col_name)
    if top is not None:
        counts = counts.orderBy(*frequency_order(col_name)).limit(top)
    ranked_df = running_totals(
        counts, frequency_order(col_name), {"n": col("n"), "values": lit(1)}
    )
    return ranked_df.select(
        col("running_values").alias("rank_no"),
        column(col_name),
        "n",
        "running_n",
        percent("running_n", "total_n").alias("running_pct"),
    )


def concentration(counts: DataFrame, cutoff: int = 80) -> DataFrame:
    """Given `value_counts`, count each column's top values that together cover at most `cutoff` percent of its rows.

    The value that crosses the cutoff is excluded. Values with the same count are interchangeable, so only distinct
    frequencies are ranked: N rows have fewer than sqrt(2N) of them, regardless of cardinality.
    """
    freq_groups = counts.groupBy("column_name", "n").agg(
        count("*").alias("n_keys"), F.sum("n").alias("tier_rows")
    )
    column_window = Window.partitionBy("column_name")
    preceding_rows = F.sum("tier_rows").over(column_window.orderBy(desc("n"))) - col(
        "tier_rows"
    )
    # Measure the remaining capacity under the cutoff in hundredths of a row to avoid rounding.
    freq_groups = freq_groups.withColumn(
        "room", cutoff * F.sum("tier_rows").over(column_window) - 100 * preceding_rows
    )
    n_within_cutoff = greatest(lit(0), least("n_keys", expr("room DIV (100 * n)")))
    summary = freq_groups.groupBy("column_name").agg(
        F.sum("n_keys").alias("n_keys"),
        F.sum(n_within_cutoff).alias("n_core"),
        F.sum(n_within_cutoff * col("n")).alias("core_rows"),
    )
    return summary.withColumn("core_pct", percent("n_core", "n_keys"))


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's count, percentage and rank, plus the ratio of the largest class to the smallest."""
    counts = materialize(count_by(df, label_col))
    ranked_df = running_totals(
        counts, frequency_order(label_col), {"n": col("n"), "classes": lit(1)}
    )
    class_stats = ranked_df.select(
        label_col,
        "n",
        percent("n", "total_n").alias("pct"),
        col("running_classes").cast("int").alias("rank_no"),
    )
    return attach(
        class_stats, counts.agg((F.max("n") / F.min("n")).alias("imbalance_ratio"))
    )


def argmax(key_col: str, value_col: str = "n") -> Column:
    """Return an aggregate for the key with the largest value, breaking ties by ascending key with nulls last."""
    return min_by(key_col, struct(-col(value_col), isnull(key_col), key_col))


def argmin(key_col: str, value_col: str = "n") -> Column:
    """Return an aggregate for the key with the smallest value, breaking ties by ascending key with nulls last."""
    return min_by(key_col, struct(value_col, isnull(key_col), key_col))


def get_extreme_keys(
    counts: DataFrame,
    key_col: str,
    value_col: str = "n",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the keys with the largest (`busiest`) and smallest (`quietest`) value in each group."""
    return counts.groupBy(*group_cols).agg(
        argmax(key_col, value_col).alias("busiest"),
        argmin(key_col, value_col).alias("quietest"),
    )
