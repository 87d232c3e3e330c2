"""Tests for column expressions, covering typical inputs and edge cases. The malformed text is synthetic."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import array, lit

from blotter.functions import arrays, calendar, csv_text, numeric
from blotter.sources.schemas import DATE, DOUBLE, INT, TEXT
from blotter.sources.tables import create_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over values in column `x`, preserving input order."""

    def evaluate_expression(expression, type_name: str, values: list) -> list:
        df = create_dataframe(spark, [(value,) for value in values], f"x {type_name}")
        return df.select(expression).toArrow()[0].to_pylist()

    return evaluate_expression


def test_weekday_numbering_starts_on_sunday_or_monday(evaluate):
    sunday = dt.date(2024, 1, 7)
    new_year = dt.date(2021, 1, 1)
    dates = [sunday, new_year, None]
    assert evaluate(calendar.calendar_parts("x")["weekday"], "date", dates) == [
        1,
        6,
        None,
    ]
    assert evaluate(calendar.calendar_parts("x", "mon0")["weekday"], "date", dates) == [
        6,
        4,
        None,
    ]
    assert evaluate(calendar.calendar_parts("x")["iso_week"], "date", dates) == [
        1,
        53,
        None,
    ]
    assert evaluate(calendar.is_weekend("x"), "date", dates) == [1, 0, None]


def test_parse_hour_accepts_only_valid_time_strings(evaluate):
    expected_hours = {"00:00:00": 0, "9:5:3": 9, "23:59:59": 23}
    expected_hours |= dict.fromkeys(
        ["24:00:00", "12:30", "1:60:00", " 8:00:00", "8:00:00\n", "NA", "", None]
    )
    assert evaluate(calendar.parse_hour("x"), "string", list(expected_hours)) == list(
        expected_hours.values()
    )


def test_day_period_upper_bounds_are_inclusive(evaluate):
    periods = evaluate(
        calendar.day_period("x"), "int", [6, 7, 12, 13, 18, 19, 24, None]
    )
    assert periods == [
        "Madrugada",
        "Mañana",
        "Mañana",
        "Tarde",
        "Tarde",
        "Noche",
        None,
        None,
    ]


def test_calendar_label_is_null_when_out_of_range(evaluate):
    labels = evaluate(
        calendar.calendar_label("x", calendar.MONTH_NAMES), "int", [1, 12, 0, 13, None]
    )
    assert labels == ["Enero", "Diciembre", None, None, None]


@pytest.mark.parametrize(
    ("closed", "expected"), [("right", [0, 0, 1, 2, 3]), ("left", [0, 1, 2, 3, 3])]
)
def test_bin_index_assigns_edges_to_closed_side(evaluate, closed, expected):
    index = numeric.bin_index("x", lit(0.0), lit(4.0), 4, closed)
    assert evaluate(index, "double", [0, 1, 2, 3, 4, math.nan, None]) == [
        *expected,
        None,
        None,
    ]


def test_ratio_label_threshold_is_exclusive(evaluate):
    fares = [9.99, 10, 0, -1, math.nan, math.inf, None]
    assert evaluate(numeric.ratio_label(lit(2.0), "x"), "double", fares) == [
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


def test_cyclical_encoding_is_periodic(evaluate):
    start, quarter, end = evaluate(
        array(*numeric.cyclical_encode("x", 24)), "int", [0, 6, 24]
    )
    assert start == pytest.approx(end, abs=1e-12) and quarter == pytest.approx(
        [1, 0], abs=1e-12
    )


def test_unit_hash_is_deterministic_for_seed_and_key(evaluate):
    assert evaluate(numeric.unit_hash("x", 42), "long", [7]) == [1282935412 / 2**32]


def test_argmax_returns_first_index_on_ties(evaluate):
    assert evaluate(
        arrays.argmax("x"), "array<double>", [[0.1, 0.4, 0.4], [5.0], [], None]
    ) == [1, 0, None, None]


def test_row_mse_computes_mean_squared_error(evaluate):
    assert evaluate(
        arrays.row_mse("x", lit([1.0, 1.0])), "array<double>", [[1, 1], [3, 0], None]
    ) == [0, 2.5, None]


def test_indicators_are_all_zero_for_out_of_range_index(evaluate):
    actual = evaluate(arrays.indicators("x", 3), "int", [0, 2, 3, -1, None])
    assert actual == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0], [0, 0, 0]]


def test_split_fields_unquotes_without_trimming(evaluate):
    expected_fields = {
        " a,\\,": [" a", "\\", ""],
        '"a,b","say ""hi""","two\nlines"': ["a,b", 'say "hi"', "two\nlines"],
        '"","""",c': ["", '"', "c"],
        'a,b"c,d': None,
        'a,"b" ,c': None,
        "a,b\n,c": None,
    }
    assert evaluate(
        csv_text.split_fields("x", 3), "string", list(expected_fields)
    ) == list(expected_fields.values())


def test_split_fields_handles_very_long_quoted_field(evaluate):
    long_field = 'so, "and" on\n' * 50_000
    record = 'a,"' + long_field.replace('"', '""') + '"'
    assert evaluate(csv_text.split_fields("x", 2), "string", [record]) == [
        ["a", long_field]
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            INT,
            {"-07": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+7", " 7", "7.0", ""],
        ),
        (DOUBLE, {"-1.50": -1.5, "3": 3.0}, ["1e3", ".5", "5.", "1,5", "NaN"]),
        (
            DATE,
            {"2024-02-29": dt.date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "09/02/2024", "2024-02-09 "],
        ),
        (TEXT, {" ": " ", "NA": "NA"}, [""]),
    ],
)
def test_strict_cast_accepts_only_well_formed_values(
    evaluate, data_type, readable, unreadable
):
    actual = evaluate(
        csv_text.strict_cast("x", data_type), "string", [*readable, *unreadable]
    )
    assert actual == [*readable.values(), *[None] * len(unreadable)]
