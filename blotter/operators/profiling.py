"""Data quality profiles. Each profile processes all its columns together instead of scanning once per column."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from blotter.functions.columns import column, name_at, quoted
from blotter.functions.numeric import finite, percent
from blotter.operators.ordering import exact_quantiles, top_n_per_group
from blotter.operators.ranking import top_values_with_shares, value_counts
from blotter.operators.selection import (
    columns_of_kind,
    get_column_kind,
    infer_column_role,
)
from blotter.sources.tables import create_dataframe

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_PRECISION_BITS = 14

_FLOATING_TYPES = ("float", "double")


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all `columns` in one pass and return one row per `column_name` and `by` group.

    `metrics` maps each output name to a SQL aggregate template with `{0}` as the column placeholder.
    """
    template = ", ".join(
        f"{aggregate} AS {output_name}" for output_name, aggregate in metrics.items()
    )
    metric_structs = array(
        *[expr(f"struct({template.format(quoted(name))})") for name in columns]
    )
    exploded_df = (
        df.groupBy(*by)
        .agg(metric_structs.alias("entries"))
        .select(*by, posexplode("entries").alias("position", "entry"))
    )
    return exploded_df.select(
        *by, name_at("position", columns).alias("column_name"), "entry.*"
    )


def _describe_columns(schema: StructType) -> Iterator[tuple]:
    seen_roles = {None}
    for position, field in enumerate(schema, 1):
        role = infer_column_role(field.name)
        yield field.name, position, field.dataType.simpleString(), get_column_kind(
            field.dataType
        ), role, role not in seen_roles
        seen_roles.add(role)


def table_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, type, inferred role and total string length, plus the table's row count.

    `is_main` marks the first column of each role. Floating-point values have no canonical string representation,
    so those columns are not read and their `text_chars` is null.
    """
    metadata_df = create_dataframe(
        df.sparkSession,
        _describe_columns(df.schema),
        "column_name string, column_no int, type_name string, kind string, column_role string, is_main boolean",
    )
    masked_df = df.withColumns(
        {name: lit("") for name, type_name in df.dtypes if type_name in _FLOATING_TYPES}
    )
    sizes = aggregate_per_column(
        masked_df,
        df.columns,
        {"n_rows": "count(*)", "text_chars": "sum(length(string({0})))"},
    )
    char_count = when(
        ~F.col("type_name").isin(*_FLOATING_TYPES), zeroifnull("text_chars")
    )
    return metadata_df.join(sizes, "column_name").withColumn("text_chars", char_count)


def text_size(df: DataFrame) -> DataFrame:
    """Return one row with the row, column, character and UTF-8 byte counts, casting every value to a string."""
    casts_sql = ", ".join(f"string({quoted(name)})" for name in df.columns)
    return df.selectExpr(f"concat_ws('', {casts_sql}) AS text").agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        zeroifnull(F.sum(length("text"))).alias("text_chars"),
        zeroifnull(F.sum(octet_length("text"))).alias("text_bytes"),
    )


def null_profile(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Return each column's null count and percentage, ranked by null count."""
    counts = aggregate_per_column(
        df, df.columns, {"n_null": "count(*) - count({0})", "n_rows": "count(*)"}
    )
    null_stats = counts.select(
        "column_name", "n_null", percent("n_null", "n_rows").alias("null_pct")
    )
    ranked_df = top_n_per_group(
        null_stats, [desc("n_null"), "column_name"], len(df.columns)
    )
    return ranked_df.filter("n_null > 0") if only_missing else ranked_df


def quality_summary(df: DataFrame, identity: str | None = None) -> DataFrame:
    """Return a single row of uniqueness and completeness metrics.

    Duplicates are detected across all columns. With an `identity` column, rows are grouped by that ID and a
    64-bit row hash, so only a few numbers per row are shuffled instead of the full table.
    """
    quoted_cols = [quoted(name) for name in df.columns]
    non_null_flags = [f"int({col} IS NOT NULL)" for col in quoted_cols]
    # xxhash64 skips nulls, so the flags are needed to distinguish rows with nulls in different positions.
    group_exprs = (
        quoted_cols
        if identity is None
        else [quoted(identity), f"xxhash64({', '.join(quoted_cols + non_null_flags)})"]
    )
    grouped_df = df.groupBy(*map(expr, group_exprs)).agg(
        count("*").alias("_copies"),
        F.sum(expr(" + ".join(non_null_flags))).alias("_filled"),
    )
    counts = grouped_df.agg(
        zeroifnull(F.sum("_copies")).alias("total_rows"),
        count("*").alias("distinct_rows"),
        zeroifnull(F.sum("_filled")).alias("filled_cells"),
    )
    n_duplicates = F.col("total_rows") - F.col("distinct_rows")
    total_cells = F.col("total_rows") * len(quoted_cols)
    return counts.select(
        "total_rows",
        "distinct_rows",
        n_duplicates.alias("duplicate_rows"),
        percent(n_duplicates, "total_rows").alias("duplicate_pct"),
        percent("distinct_rows", "total_rows").alias("uniqueness_pct"),
        lit(len(quoted_cols)).alias("n_columns"),
        total_cells.alias("total_cells"),
        "filled_cells",
        percent("filled_cells", total_cells).alias("completeness_pct"),
    )


def duplicate_profile(df: DataFrame, identity: str | None = None) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts and the duplicate percentage."""
    return quality_summary(df, identity).select(
        "total_rows", "distinct_rows", "duplicate_rows", "duplicate_pct"
    )


def _select_finite_values(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    selected_cols = columns or columns_of_kind(df, "numeric")
    return df.select(
        *[finite(column(name).cast("double")).alias(name) for name in selected_cols]
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    numeric_df = _select_finite_values(df, columns)
    metrics = {
        "n": "count({0})",
        "mean_value": "avg({0})",
        "std_value": "stddev_samp({0})",
        "min_value": "min({0})",
        "max_value": "max({0})",
    }
    summary_stats = aggregate_per_column(numeric_df, numeric_df.columns, metrics)
    quartiles = exact_quantiles(
        numeric_df.unpivot([], None, "column_name", "value"),
        "value",
        QUARTILES,
        ["column_name"],
    )
    return summary_stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "n",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str] | None = None, rel_error: float = 0.01
) -> DataFrame:
    """Estimate each column's quartiles in one pass using sketches, with a relative rank error within `rel_error`."""
    numeric_df = _select_finite_values(df, columns)
    # Use four times the requested accuracy to allow for rounding to integer ranks.
    percentile_sql = (
        f"percentile_approx({{0}}, array(0.25, 0.5, 0.75), {round(4 / rel_error)})"
    )
    estimates_df = aggregate_per_column(
        numeric_df, numeric_df.columns, {"n": "count({0})", "estimates": percentile_sql}
    )
    return estimates_df.withColumn("quartile_no", explode(lit([1, 2, 3]))).select(
        "column_name",
        "quartile_no",
        "n",
        element_at("estimates", F.col("quartile_no")).alias("estimate"),
    )


def cardinality_profile(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the exact distinct count of each string column, counting null as a value."""
    selected_cols = columns or columns_of_kind(df, "categorical")
    # Add a zero-count row per column so that every column appears in the profile even if the table is empty.
    zero_counts = create_dataframe(
        df.sparkSession,
        [(name, 0) for name in selected_cols],
        "column_name string, n long",
    )
    counts = value_counts(df, selected_cols).unionByName(
        zero_counts, allowMissingColumns=True
    )
    profile = counts.groupBy("column_name").agg(
        count_if(F.col("n") > 0).alias("n_distinct"),
        F.sum("n").alias("n_rows"),
        F.sum(when(isnull("key_value"), F.col("n"))).alias("n_null"),
    )
    return profile.withColumn("distinct_pct", percent("n_distinct", "n_rows"))


def approx_cardinality(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate each string column's non-null distinct count. Only fixed-size HyperLogLog sketches are shuffled."""
    # The sketch ignores empty strings, so that value is counted separately.
    hll_sql = f"hll_sketch_estimate(hll_sketch_agg(binary(string({{0}})), {_SKETCH_PRECISION_BITS}))"
    metrics = {
        "n_filled": "count({0})",
        "approx_distinct": hll_sql + " + least(count_if(string({0}) = ''), 1)",
    }
    return aggregate_per_column(
        df, columns or columns_of_kind(df, "categorical"), metrics, by
    )


def top_values(
    df: DataFrame, columns: Sequence[str] | None = None, k: int = 5
) -> DataFrame:
    """Return the `k` most frequent values of each string column, with their percentage of all rows."""
    limits = dict.fromkeys(columns or columns_of_kind(df, "categorical"), k)
    return top_values_with_shares(df, limits).drop("running_n", "running_pct")


def count_total_and_distinct(df: DataFrame, distinct_cols: Sequence[str]) -> DataFrame:
    """Return one row with the row count, `total`, and each column's non-null distinct count, `distinct_<name>`."""
    counts = [
        count_distinct(column(name)).alias(f"distinct_{name}") for name in distinct_cols
    ]
    return df.agg(count("*").alias("total"), *counts)
