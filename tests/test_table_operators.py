"""Test selection, profiling, ranking, encoding and metric operators on small tables with known results."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import (
    class_metrics,
    encoding,
    profiling,
    ranking,
    scaling,
    selection,
    splits,
)
from blotter.queries import quality
from blotter.queries.shared_sql import TEXT_COLUMNS
from blotter.sources.tables import create_dataframe
from tests.brute_force import to_sorted_pandas, sql_to_pandas
from tests.support import assert_rows, collect_rows, run_sql


def create_single_column_df(spark, values, type_name="string"):
    return create_dataframe(spark, [(value,) for value in values], f"x {type_name}")


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [
        (dt.date(2015, 12, 31), 2015, "north", 1.5),
        (dt.date(2016, 1, 1), 2016, None, math.nan),
        (None, None, "", None),
    ]
    return create_dataframe(
        spark, rows, "Fecha date, `año.del hecho` int, zona string, `odd``name` double"
    )


def test_selects_columns_by_keyword_and_type(mixed):
    assert selection.select_by_keyword(
        mixed, selection.ROLE_KEYWORDS["date"]
    ).columns == ["Fecha", "año.del hecho"]
    assert selection.select_by_type(mixed, "numeric").columns == [
        "año.del hecho",
        "odd`name",
    ]
    assert selection.select_by_type(mixed, "categorical").columns == ["zona"]


@pytest.mark.parametrize("name", ["Fecha", "año.del hecho"])
def test_year_filter_drops_earlier_and_null_years(mixed, name):
    assert collect_rows(selection.filter_since_year(mixed, name).select("Fecha")) == [
        (dt.date(2016, 1, 1),)
    ]


def test_missing_values_are_dropped_or_filled(mixed):
    assert selection.drop_null_rows(mixed).count() == 1
    assert selection.drop_null_rows(mixed, ["zona"]).count() == 2
    filled_df = selection.fill_missing(mixed.drop("Fecha"))
    assert_rows(filled_df, [(2015, "north", 1.5), (2016, "UNKNOWN", 0.0), (0, "", 0.0)])


def test_profiling_handles_special_characters_in_column_names(mixed):
    assert_rows(
        profiling.null_profile(mixed).select("column_name", "n_null"),
        [(name, 1) for name in mixed.columns],
    )
    overview_df = profiling.table_overview(mixed).select(
        "column_name", "is_main", "text_chars"
    )
    assert_rows(
        overview_df,
        list(zip(mixed.columns, [True, False, True, False], [20, 8, 5, None])),
    )
    summary_df = profiling.describe_numeric(mixed).select("column_name", "n", "q2")
    assert_rows(summary_df, [("año.del hecho", 2, 2015.5), ("odd`name", 1, 1.5)])


@pytest.mark.parametrize("identity", [None, "id"])
def test_rows_differing_only_in_null_position_are_not_duplicates(spark, identity):
    rows = [(1, "a", None), (1, "a", None), (1, None, "a"), (2, "a", None)]
    df = create_dataframe(spark, rows, "id int, first string, second string")
    assert_rows(profiling.duplicate_profile(df, identity), [(4, 3, 1, 25.0)])


def test_footprint_counts_every_value_as_text(spark, any_dir):
    def to_spark_string(value: object) -> str:
        return (
            str(value).replace("inf", "Infinity")
            if isinstance(value, float)
            else str(value)
        )

    rows = collect_rows(run_sql(any_dir, "FROM case_files"))
    text = "".join(
        to_spark_string(value) for row in rows for value in row if value is not None
    )
    assert_rows(
        quality.table_footprint(spark, any_dir),
        [(len(rows), 21, len(text), len(text.encode()))],
    )


def test_approx_quartiles_are_within_rank_error(spark, any_dir):
    cases = sql_to_pandas(any_dir, "FROM case_files")
    estimates = collect_rows(quality.approx_quartiles(spark, any_dir))
    assert len(estimates) == 12
    for column, quartile, n, estimate in estimates:
        values = sorted(cases[column][np.isfinite(cases[column])])
        min_rank = math.floor((quartile / 4 - 0.01) * n)
        max_rank = math.ceil((quartile / 4 + 0.01) * n)
        assert n == len(values)
        assert estimate in (values[max(min_rank - 1, 0) : max_rank] or [None])


def test_approx_cardinality_is_close_to_exact_count(spark, any_dir):
    unpivot_sql = f"case_files UNPIVOT INCLUDE NULLS (value FOR name IN ({', '.join(TEXT_COLUMNS)}))"
    sql = f"SELECT year(fecha_inicio), name, count(value), count(DISTINCT value) FROM {unpivot_sql} GROUP BY ALL"
    exact = {row[:3]: row[3] for row in collect_rows(run_sql(any_dir, sql))}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(quality.approx_cardinality(spark, any_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.03)


def test_null_key_ranks_in_top_k_but_matches_no_rows(spark):
    df = create_single_column_df(spark, [None, None, None, "b", "b", "a", "a", "c"])
    assert_rows(ranking.top_k(df, "x", 2), [(1, None, 3, 37.5), (2, "a", 2, 25.0)])
    assert_rows(ranking.filter_top_keys(df, "x", 2), [("a",), ("a",)])


def test_extreme_keys_break_ties_by_key_with_nulls_last(spark):
    counts_df = create_dataframe(
        spark, [(None, 9), ("b", 9), ("c", 9), ("e", 1), ("d", 1)], "x string, n long"
    )
    assert_rows(ranking.get_extreme_keys(counts_df, "x"), [("b", "d")])


def test_pareto_percentages_cover_all_values_or_only_top_k(spark):
    df = create_single_column_df(spark, "a" * 50 + "b" * 25 + "c" * 15 + "d" * 10)
    assert list(to_sorted_pandas(ranking.pareto(df, "x"), "rank_no").running_pct) == [
        50,
        75,
        90,
        100,
    ]
    top_values = to_sorted_pandas(ranking.pareto(df, "x", top=3), "rank_no")
    assert list(top_values.running_pct) == pytest.approx([500 / 9, 750 / 9, 100])


def test_concentration_core_excludes_value_that_crosses_cutoff(spark):
    counts_df = ranking.value_counts(
        create_single_column_df(spark, "a" * 50 + "b" * 25 + "c" * 15 + "d" * 10), ["x"]
    )
    assert ranking.concentration(counts_df).first().n_core == 2
    assert ranking.concentration(counts_df, cutoff=90).first().n_core == 3
    assert (
        ranking.concentration(ranking.rank_values(counts_df, {"x": 3})).first().n_core
        == 1
    )


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("sample", [-1, 3]),
        ("population", [-(1.5**0.5), 3 * 1.5**0.5]),
        ("range", [0, 2]),
    ],
)
def test_scaler_applies_fitted_stats_without_clipping_and_is_invertible(
    spark, method, expected
):
    scaler = scaling.fit_scaler(
        create_single_column_df(spark, [1, 2, 3, None], "int"), ["x"], method
    )
    scaled_df = scaling.scale(create_single_column_df(spark, [1, 5], "int"), scaler)
    assert_rows(scaled_df, [(value,) for value in expected])
    assert_rows(scaling.unscale(scaled_df, scaler, "x", like="x"), [(1,), (5,)])


def test_scales_per_group_and_maps_constant_groups_to_zero(spark):
    train_df = create_dataframe(
        spark,
        [(None, 2), (None, 6), ("flat", 0.1), ("flat", 0.1)],
        "key string, x double",
    )
    test_df = create_dataframe(
        spark, [(None, 3), ("flat", 0.1), ("flat", 53), ("unseen", 1)], train_df.schema
    )
    scaler = scaling.fit_scaler(train_df, ["x"], "range", ["key"])
    assert_rows(
        scaling.scale(test_df, scaler, ["key"]),
        [(None, 0.25), ("flat", 0), ("flat", 0), ("unseen", None)],
    )
    assert_rows(
        scaling.unscale(test_df.where("key = 'flat'"), scaler, "x", "x", ["key"]),
        [("flat", 0.1)] * 2,
    )


def test_label_encoding_uses_sort_order_and_round_trips(spark):
    vocabulary = encoding.fit_vocabulary(
        ranking.value_counts(
            create_single_column_df(spark, ["b", "B", None, "UNKNOWN"]), ["x"]
        )
    )
    encoded_df = encoding.label_encode(
        create_single_column_df(spark, ["b", None, "unseen"]), vocabulary, {"x": "code"}
    )
    decoded_df = encoding.label_decode(encoded_df, vocabulary, {"x": "code"})
    assert_rows(
        decoded_df, [("b", 2, "b"), (None, 1, "UNKNOWN"), ("unseen", None, None)]
    )


def test_one_hot_orders_categories_by_frequency_then_lexicographically(spark):
    counts_df = ranking.value_counts(
        create_single_column_df(spark, [7, 7, 2, 10], "int"), ["x"]
    )
    vocabulary = encoding.fit_vocabulary(counts_df, frequent_first=True)
    encoded_df = encoding.one_hot(
        create_single_column_df(spark, [7, 10, 2, 99], "int"), vocabulary, ["x"]
    )
    assert_rows(
        encoded_df,
        [(7, 0, [1, 0]), (10, 1, [0, 1]), (2, 2, [0, 0]), (99, None, [0, 0])],
    )


def test_random_split_matches_fractions_and_is_independent_of_partitioning(spark):
    ids_df = spark.range(10_000)
    split_df = splits.random_split(ids_df, "id", splits.TRAIN_VALIDATION_TEST)
    fractions = (
        to_sorted_pandas(split_df).split_name.value_counts(normalize=True).to_dict()
    )
    assert fractions == pytest.approx(splits.TRAIN_VALIDATION_TEST, abs=0.02)
    assert_rows(
        splits.random_split(ids_df.repartition(3), "id", splits.TRAIN_VALIDATION_TEST),
        collect_rows(split_df),
    )


def test_time_batches_contain_each_row_exactly_once(spark):
    timestamps = [None, *(dt.datetime(2025, 3, day) for day in (1, 1, 2, 15, 31))]
    batches = splits.split_into_time_batches(
        create_single_column_df(spark, timestamps, "timestamp_ntz"), "x", 3
    )
    assert [[ts for (ts,) in collect_rows(df)] for df in batches] == [
        timestamps[:4],
        timestamps[4:5],
        timestamps[5:],
    ]


def test_hard_predictions_reduce_roc_auc(spark):
    scored_df = create_dataframe(
        spark, [(0, 0.1), (0, 0.6), (1, 0.7), (1, 0.9)], "label int, score double"
    )
    assert class_metrics.roc_auc(scored_df, "label", "score").first().auc == 1
    predictions_df = scored_df.withColumn("prediction", F.round("score"))
    assert (
        class_metrics.roc_auc(predictions_df, "label", "prediction").first().auc == 0.75
    )
    assert class_metrics.accuracy(predictions_df, "label").first().accuracy == 0.75
    assert (
        class_metrics.roc_auc(scored_df.where("label = 1"), "label", "score")
        .first()
        .auc
        is None
    )
