"""Scalability tests for large, skewed tables: partition balance, column pruning and predicate pushdown."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, rpad, spark_partition_id

from blotter import workspace
from blotter.operators import joins, ordering
from blotter.queries import experiments, series, summaries
from blotter.sources.tables import create_dataframe
from tests.brute_force import to_sorted_pandas
from tests.support import assert_rows, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed table where key 0 holds a third of the rows and a tenth of the rest have a null key."""
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 500 END")
    return spark.range(9_000, numPartitions=12).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    """Return a dimension table with half of the keys (including the hot key), one duplicate key and one null key."""
    return create_dataframe(
        spark,
        [(key, str(key)) for key in [None, 2, *range(0, 500, 2)]],
        "key long, name string",
    )


def max_partition_fraction(df) -> float:
    partition_sizes = to_sorted_pandas(df.groupBy(spark_partition_id()).count())[
        "count"
    ]
    return partition_sizes.max() / partition_sizes.sum()


def test_broadcasts_only_small_tables(skewed, dimension):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_dimension(skewed, dimension, ["key"])
    )
    oversized_df = dimension.withColumn("name", rpad("name", 200_000, "x"))
    assert "SortMergeJoin" in get_physical_plan(
        joins.join_dimension(skewed, oversized_df, ["key"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        skewed.join(joins.broadcast_if_small(oversized_df), "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, dimension, no_broadcast, how):
    assert_rows(
        joins.join_dimension(skewed, dimension, ["key"], how),
        collect_rows(skewed.join(dimension, "key", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(
    skewed, dimension, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    assert max_partition_fraction(skewed.join(dimension, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(joins.join_dimension(skewed, dimension, ["key"], "left"))
        < 1 / 8
    )


def test_running_totals_range_partition_skewed_group(skewed, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    totals_df = ordering.running_totals(
        skewed, [desc("id")], {"ids": col("id")}, ["key"]
    )
    assert max_partition_fraction(totals_df.where("running_ids >= 0")) < 1 / 6

    actual = to_sorted_pandas(totals_df, "id")[::-1]
    groups = actual.groupby("key", dropna=False).id
    assert actual.running_ids.equals(groups.cumsum()) and actual.total_ids.equals(
        groups.transform("sum")
    )


def test_quantiles_are_exact_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    values = [*np.random.default_rng(5).normal(size=1_001), *[0.25] * 500]
    df = create_dataframe(spark, [(value,) for value in [*values, None]], "x double")
    probabilities = {"low": 0.0, "decile": 0.1001, "median": 0.5, "high": 1.0}
    expected = tuple(np.quantile(values, list(probabilities.values())))
    assert_rows(ordering.exact_quantiles(df, "x", probabilities), [expected])


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (
            summaries.recent_monthly_counts,
            {"fecha_inicio"},
            "GreaterThanOrEqual(fecha_inicio,2020-01-01)",
        ),
        (
            summaries.hotspot_cells,
            {"fecha_hecho", "categoria_delito", "latitud", "longitud"},
            "IsNotNull(latitud)",
        ),
        (
            series.autocorrelation,
            {"fecha_hecho", "colonia_catalogo"},
            "GreaterThanOrEqual(fecha_hecho,2016-01-01)",
        ),
        (
            experiments.training_curve_summary,
            {"run_id", "model_name", "epoch_losses", "val_loss"},
            "[]",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, small_dir, query, columns, pushed
):
    plan = get_physical_plan(query(spark, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert pushed in (re.findall(r"PushedFilters: (.*)", plan) or ["[]"])[0]


@pytest.mark.parametrize(
    "query",
    [
        series.neighbourhood_lag_features,
        series.weekly_decomposition,
        series.partial_autocorrelation,
    ],
)
def test_series_queries_shuffle_once_to_count_and_once_to_group_by_series(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
        and "SinglePartition" not in plan
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        summaries.leading_keys(spark, small_dir)
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _conf, key, default=None: f"shared://{key}/"
    )
    assert workspace.scratch_path(spark, "job").startswith(
        "shared://spark.checkpoint.dir/blotter/job-"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _conf, key, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)
