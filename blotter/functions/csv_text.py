"""Strict parsing of CSV records stored in string columns.

Spark's CSV reader is permissive: it trims numbers, accepts stray quotes and parses dates leniently. A
load that must account for every record needs strict validation, so these expressions only accept exact formats.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from blotter.functions.columns import ColumnLike, column

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'

_CAST_PATTERNS = {
    IntegralType: r"\A-?[0-9]++\z",
    FractionalType: r"\A-?[0-9]++(?:\.[0-9]++)?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def is_well_formed(record: ColumnLike, n_fields: int) -> Column:
    """Check for exactly `n_fields` fields, each either properly quoted or free of quotes and line breaks."""
    return column(record).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )


def is_numbered_record(line: ColumnLike, n_fields: int) -> Column:
    """Return true if the line is a complete, well-formed record whose first field is an integer."""
    return column(line).rlike(
        rf'\A(?:-?[0-9]++|"-?[0-9]++")(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\r?\z'
    )


def opens_quote(line: ColumnLike) -> Column:
    """Return true if the line parses as the start of a record and ends inside a quoted field."""
    return column(line).rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def closes_quote(line: ColumnLike) -> Column:
    """Return true if the line parses as the end of a multiline record, starting inside a quoted field."""
    return column(line).rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'
    )


def has_odd_quotes(line: ColumnLike) -> Column:
    """Return true if the line contains an odd number of double quotes."""
    text = column(line)
    return text.contains('"') & (regexp_count(text, lit('"')).bitwiseAND(1) == 1)


def split_fields(record: ColumnLike, n_fields: int) -> Column:
    """Split a record into unquoted fields. The array has `n_fields` elements only if the record is well formed.

    Most records contain no quotes and take a fast path that splits on commas; only the rest need regex parsing.
    """
    text = column(record)
    is_plain = ~(text.contains('"') | text.contains("\n") | text.contains("\r"))
    raw_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(is_plain, split(text, ",")).when(
        is_well_formed(text, n_fields), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def strict_cast(text: ColumnLike, data_type: DataType) -> Column:
    """Cast a non-empty string, plain integer, plain decimal or valid `yyyy-MM-dd` date; otherwise return null."""
    text_col = column(text)
    if isinstance(data_type, StringType):
        return when(text_col != "", text_col)
    for base_type, pattern in _CAST_PATTERNS.items():
        if isinstance(data_type, base_type):
            return when(
                text_col.rlike(pattern), text_col.try_cast(data_type.simpleString())
            )
    raise TypeError(f"No strict text form for {data_type.simpleString()}")
