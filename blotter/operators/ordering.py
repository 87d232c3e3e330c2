"""Order-dependent operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    desc_nulls_last,
    first,
    floor,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from blotter.functions.columns import (
    ColumnLike,
    column,
    alias_columns,
    quoted,
    struct_of,
)
from blotter.operators.joins import split_by_keys
from blotter.workspace import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    amounts: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, `running_<name>`, and a group total, `total_<name>`, for each amount.

    Rows are range-partitioned, and each partition computes its cumulative sum starting from an offset equal
    to the total of the preceding partitions. This spreads a group of any size across tasks. `order_by` must
    be unique within a group.
    """
    running_cols = {f"running_{name}": amount for name, amount in amounts.items()}
    total_cols = {f"total_{name}": f"running_{name}" for name in amounts}
    partitioned_df = df.withColumns(running_cols).repartitionByRange(*keys, *order_by)
    # Checkpoint so that both downstream consumers see the same sampled range boundaries.
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )

    range_keys = ["_range", *keys]
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned_df.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in running_cols]
    )
    offsets = materialize(
        subtotals.select(
            *range_keys,
            lit(True).alias("_is_balance"),
            *[F.sum(name).over(preceding_window).alias(name) for name in running_cols],
            *[
                F.sum(source).over(group_window).alias(name)
                for name, source in total_cols.items()
            ],
        )
    )

    # Partition directly by range ID. Hash partitioning would give some tasks several ranges and others none.
    (max_range_id,) = offsets.agg(F.max("_range")).first()
    combined_df = partitioned_df.unionByName(
        offsets, allowMissingColumns=True
    ).repartitionById((max_range_id or 1) + 1, "_range")
    offset_first_window = Window.partitionBy(*range_keys).orderBy(
        desc_nulls_last("_is_balance"), *order_by
    )
    running_window = offset_first_window.rowsBetween(Window.unboundedPreceding, 0)
    summed_df = combined_df.withColumns(
        {
            name: F.sum(name).over(running_window)
            for name in [*running_cols, *total_cols]
        }
    )
    return summed_df.filter("_is_balance IS NULL").drop("_range", "_is_balance")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute one quantile column per named probability `p`, interpolating linearly at position `p * (n - 1)`.

    Spark's `percentile` collects a group's distinct values in one buffer; this ranks them across tasks.
    """
    counts = (
        df.filter(column(value_col).isNotNull())
        .groupBy(*keys, column(value_col).alias("_value"))
        .count()
    )
    ranked_df = running_totals(counts, ["_value"], {"rows": col("count")}, keys)

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_rows") > position, col("_value").cast("double")))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("total_rows") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return ranked_df.groupBy(*keys).agg(
        *alias_columns(
            {name: interpolate_quantile(p) for name, p in probabilities.items()}
        )
    )


def top_n_per_group(
    df: DataFrame, order_by: Sequence[ColumnLike], n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's first `n` rows with their `rank_no`. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def take_ordered(
    df: DataFrame,
    order_by: Sequence[str],
    n: int,
    keys: Sequence[str] = (),
    last: bool = False,
) -> DataFrame:
    """Return the first or last `n` rows of each group, always sorted in ascending order."""
    direction = desc_nulls_last if last else asc_nulls_last
    return (
        top_n_per_group(df, [direction(name) for name in order_by], n, keys)
        .drop("rank_no")
        .orderBy(*keys, *order_by)
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record in each group according to `order_by`."""
    return _one_per_group(df, keys, lambda row: max_by(row, struct_of(order_by)))


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with equal `keys` are exact duplicates.

    Duplicates are detected from the key columns alone, so almost all full rows with unique keys avoid the shuffle.
    """
    duplicate_keys = materialize(
        df.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    unique_df, duplicates_df = split_by_keys(df, duplicate_keys, keys)
    return unique_df.unionByName(_one_per_group(duplicates_df, keys, first))


def _one_per_group(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Select one row per group by applying `agg_func` to a struct of the non-key columns.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    row_struct = struct_of(name for name in df.columns if name not in keys)
    aggregated_df = df.groupBy(*keys).agg(agg_func(row_struct).alias("_chosen"))
    return aggregated_df.select(*keys, "_chosen.*").selectExpr(*map(quoted, df.columns))
