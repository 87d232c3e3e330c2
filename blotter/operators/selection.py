"""Select columns by name or type, filter rows and handle missing values."""

import datetime as dt
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType

from blotter.functions.columns import all_of, column

ColumnKind = Literal["numeric", "categorical", "other"]

# Keywords used to infer a column's role from its name. The first matching role takes precedence.
ROLE_KEYWORDS = {
    "date": ("fecha", "date", "año", "year"),
    "place": ("alcaldia", "delegacion", "municipio", "colonia", "zona"),
    "offence": ("delito", "categoria", "tipo", "clasificacion"),
}


def _contains_keyword(col_name: str, keywords: Sequence[str]) -> bool:
    return any(keyword in col_name.lower() for keyword in keywords)


def infer_column_role(col_name: str) -> str | None:
    """Infer a column's role from its name, or return None if no keyword matches."""
    return next(
        (
            role
            for role, keywords in ROLE_KEYWORDS.items()
            if _contains_keyword(col_name, keywords)
        ),
        None,
    )


def get_column_kind(data_type: DataType) -> ColumnKind:
    """Classify a data type as numeric, categorical (any string) or other."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "categorical" if isinstance(data_type, StringType) else "other"


def columns_of_kind(df: DataFrame, kind: ColumnKind) -> list[str]:
    """Return the names of the columns of the given kind, in schema order."""
    return [
        field.name for field in df.schema if get_column_kind(field.dataType) == kind
    ]


def select_by_type(df: DataFrame, kind: ColumnKind) -> DataFrame:
    """Select the columns of the given kind."""
    return df.select(*map(column, columns_of_kind(df, kind)))


def select_by_keyword(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Select the columns whose lowercased name contains any of `keywords`, in schema order."""
    return df.select(
        *[column(name) for name in df.columns if _contains_keyword(name, keywords)]
    )


def filter_since_year(df: DataFrame, col_name: str, year: int = 2016) -> DataFrame:
    """Keep rows whose numeric year or date is in `year` or later. The filter supports predicate pushdown."""
    is_numeric_year = get_column_kind(df.schema[col_name].dataType) == "numeric"
    return df.filter(
        column(col_name) >= (year if is_numeric_year else dt.date(year, 1, 1))
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of `columns` (all columns by default)."""
    return df.filter(
        all_of(
            column(name).isNotNull()
            for name in (df.columns if columns is None else columns)
        )
    )


def fill_missing(
    df: DataFrame, numeric_fill: float = 0, string_fill: str = "UNKNOWN"
) -> DataFrame:
    """Fill missing numeric values (null or NaN) and null strings with the given constants."""
    return df.fillna(numeric_fill).fillna(string_fill)
