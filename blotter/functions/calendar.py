"""Column expressions for date and time parts and their display names."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    lit,
    make_date,
    quarter,
    regexp_extract,
    weekday,
    weekofyear,
)

from blotter.functions.columns import ColumnLike, column, name_at

# Spanish display names, in calendar order; the week starts on Sunday.
MONTH_ABBREVIATIONS = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
WEEKDAY_NAMES = (
    "Domingo",
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
)

# Periods of the day, mapped to their inclusive start and end hours.
DAY_PERIODS = {
    "Madrugada": (0, 6),
    "Mañana": (7, 12),
    "Tarde": (13, 18),
    "Noche": (19, 23),
}

_CLOCK_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def calendar_parts(
    timestamp: ColumnLike, weekday_base: Literal["sun1", "mon0"] = "sun1"
) -> dict[str, Column]:
    """Extract the date, year, month, day, weekday, hour, quarter and ISO week from a date or timestamp.

    `weekday_base` numbers the weekdays from Sunday = 1 or from Monday = 0.
    """
    timestamp_col = column(timestamp)
    weekday_func = {"sun1": dayofweek, "mon0": weekday}[weekday_base]
    return {
        "date": timestamp_col.cast("date"),
        "year": F.year(timestamp_col),
        "month": F.month(timestamp_col),
        "day": dayofmonth(timestamp_col),
        "weekday": weekday_func(timestamp_col),
        "hour": F.hour(timestamp_col),
        "quarter": quarter(timestamp_col),
        "iso_week": weekofyear(timestamp_col),
    }


def parse_hour(time_str: ColumnLike) -> Column:
    """Parse the hour from an `H:M:S` string. Return null unless the entire string is a valid time."""
    return regexp_extract(column(time_str), _CLOCK_TIME_PATTERN, 1).try_cast("int")


def day_period(hour: ColumnLike) -> Column:
    """Map an hour from 0 to 23 to its period name in `DAY_PERIODS`."""
    return name_at(
        hour,
        [
            name
            for name, (start, end) in DAY_PERIODS.items()
            for _ in range(start, end + 1)
        ],
    )


def is_weekend(day: ColumnLike) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(column(day)) >= 5).cast("int")


def calendar_label(index: ColumnLike, names: Sequence[str]) -> Column:
    """Return the month or weekday name at a one-based index, or null if out of range."""
    return name_at(column(index) - 1, names)


def month_start(year: ColumnLike, month: ColumnLike) -> Column:
    """Return the first day of the given month."""
    return make_date(column(year), column(month), lit(1))
