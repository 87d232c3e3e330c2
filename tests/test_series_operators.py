"""Test time series features and diagnostics against worked examples and invariants."""

import datetime as dt

import numpy as np
import pytest

from blotter.operators import diagnostics, series
from blotter.operators.holidays import flag_holidays
from blotter.operators.ordering import take_ordered
from blotter.operators.splits import ordered_split
from blotter.sources.holiday_calendar import federal_holiday_rules
from blotter.sources.tables import create_dataframe
from tests.brute_force import to_sorted_pandas
from tests.support import assert_rows, create_daily_series, collect_rows

START = dt.date(2024, 1, 1)
KEYS = ["key"]
NAN = np.nan


def create_single_series(spark, totals):
    return create_daily_series(spark, {"only": totals}, START).drop("key")


def assert_column(df, column, expected):
    np.testing.assert_allclose(
        to_sorted_pandas(df, df.columns[0])[column], expected, atol=1e-4
    )


def test_trailing_stats_exclude_current_row(spark):
    stats_df = series.add_trailing_stats(
        create_single_series(spark, [1, 2, 4, 8]), means=[2], stds=[2]
    )
    assert_column(stats_df, "rolling_mean_2", [NAN, 1, 1.5, 3])
    assert_column(stats_df, "rolling_std_2", [NAN, NAN, 0.7071, 1.4142])


def test_moving_average_includes_current_row_and_requires_full_window(spark):
    assert_column(
        series.moving_average(create_single_series(spark, [1, 2, 4, 8]), n=2),
        "moving_avg_2",
        [NAN, 1.5, 3, 6],
    )


def test_lags_are_row_based_and_match_days_after_gap_filling(spark):
    sparse_df = create_single_series(spark, [5, 0, 0, 7]).where("total > 0")
    assert_column(series.add_lags(sparse_df, lags=[1]), "lag_1", [NAN, 5])
    assert_column(
        series.add_lags(series.fill_gaps(sparse_df), lags=[1]), "lag_1", [NAN, 5, 0, 0]
    )
    end_date_df = create_dataframe(spark, [(dt.date(2024, 1, 6),)], "day date")
    assert_column(
        series.fill_gaps(sparse_df, until=end_date_df), "total", [5, 0, 0, 7, 0, 0]
    )


def test_future_days_start_after_last_date_of_each_series(spark):
    daily_df = create_daily_series(spark, {"long": [1, 2, 3], None: [4]}, START)
    expected = [("long", dt.date(2024, 1, 4)), ("long", dt.date(2024, 1, 5))]
    expected += [(None, dt.date(2024, 1, 2)), (None, dt.date(2024, 1, 3))]
    assert_rows(series.future_days(daily_df, KEYS, 2).drop("step_no"), expected)
    assert_rows(
        series.extend(daily_df, KEYS, 2).where("total IS NULL").drop("total"), expected
    )


def test_take_ordered_returns_latest_rows_in_ascending_order(spark):
    daily_df = create_daily_series(spark, {"a": [1, 2, 3], "b": [4]}, START)
    assert collect_rows(
        take_ordered(daily_df, ["fecha"], 2, KEYS, last=True).select("total")
    ) == [(2,), (3,), (4,)]


def test_ordered_split_rounds_split_sizes_down(spark):
    split_names = to_sorted_pandas(
        ordered_split(create_single_series(spark, range(90))), "fecha"
    ).split_name
    assert list(split_names) == ["train"] * 62 + ["validation"] * 13 + ["test"] * 15


def test_decomposition_with_odd_period(spark):
    components_df = diagnostics.decompose(
        create_single_series(spark, [1, 5, 3, 4, 8, 6]), period=3
    )
    assert_column(components_df, "trend", [NAN, 3, 4, 5, 6, NAN])
    assert_column(components_df, "seasonal", [-1, 2, -1] * 2)
    assert_column(components_df, "residual", [NAN, 0, 0, 0, 0, NAN])


def test_decomposition_with_even_period_halves_endpoint_weights(spark):
    totals = np.random.default_rng(1).integers(20, size=12)
    trend = np.convolve(totals, [1 / 8, 1 / 4, 1 / 4, 1 / 4, 1 / 8], "valid")
    assert_column(
        diagnostics.decompose(create_single_series(spark, totals), period=4),
        "trend",
        [NAN, NAN, *trend, NAN, NAN],
    )


def test_autocorrelations_match_worked_example(spark):
    daily_df = create_single_series(spark, [1, 2, 3, 4, 5])
    assert_column(diagnostics.acf(daily_df, lags=2), "acf", [1, 0.4, -0.1])
    assert_column(diagnostics.pacf(daily_df, lags=2), "pacf", [1, 0.4, -0.3095])


@pytest.mark.parametrize(
    "spec",
    [series.STANDARD_FEATURES, series.FeatureSpec(lags=(2,), rolling=(("std", 5),))],
)
def test_window_features_match_forecast_features(spark, spec):
    totals = np.random.default_rng(2).integers(50, size=40)
    last_row = to_sorted_pandas(
        series.build_supervised_frame(create_single_series(spark, totals), spec=spec),
        "fecha",
    ).iloc[-1]
    expected = spec.from_history(lambda lag: totals[-1 - lag])
    assert last_row[list(expected)].to_dict() == pytest.approx(expected)


def test_features_do_not_leak_from_future_days_or_other_series(spark):
    totals = list(np.random.default_rng(3).integers(50, size=45))
    daily_df = create_daily_series(
        spark, {"changed": [*totals[:-1], 999, 999], "other": range(60)}, START
    )
    features_df = series.build_supervised_frame(daily_df, KEYS).where(
        "key = 'changed' AND fecha <= '2024-02-14'"
    )
    assert_rows(
        features_df.drop("key", "total"),
        collect_rows(
            series.build_supervised_frame(create_single_series(spark, totals)).drop(
                "total"
            )
        ),
    )


def test_daily_matrix_disambiguates_keys_differing_only_in_case(spark):
    daily_df = create_daily_series(
        spark, {"a": [1, 2], "A": [4], "total": [8], None: [16]}, START
    )
    matrix_df, keys = series.daily_matrix(daily_df, "key")
    assert keys == ["A", "a", "total"] and matrix_df.columns == [
        "fecha",
        "A",
        "a_",
        "total_",
        "total",
    ]
    assert_rows(matrix_df.drop("fecha"), [(4, 1, 8, 13), (0, 2, 0, 2)])


def test_flags_federal_holidays_in_leap_year(spark):
    flagged = to_sorted_pandas(
        flag_holidays(
            create_single_series(spark, range(366)), federal_holiday_rules(spark)
        ),
        "fecha",
    )
    holidays = list(flagged.fecha[flagged.is_holiday == 1].dt.strftime("%m-%d"))
    assert holidays == [
        "01-01",
        "02-05",
        "03-18",
        "05-01",
        "09-16",
        "10-01",
        "11-18",
        "12-25",
    ]
