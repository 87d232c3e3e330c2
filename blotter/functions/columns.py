"""Small helpers for naming columns and building expressions from Python values."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

ColumnLike = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(ref: ColumnLike) -> Column:
    """Resolve a literal name to a top-level column. Column expressions are returned unchanged."""
    return col(quoted(ref)) if isinstance(ref, str) else ref


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [expression.alias(name) for name, expression in expressions.items()]


def struct_of(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct."""
    return expr(f"struct({', '.join(map(quoted, names))})")


def sum_columns(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given expressions."""
    return reduce(operator.add, cols)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def name_at(index: ColumnLike, names: Sequence[str]) -> Column:
    """Return the element of `names` at a zero-based index, or null if out of range."""
    return get(lit(list(names)).cast("array<string>"), column(index))


def translate(key: ColumnLike, mapping: Mapping[object, object]) -> Column:
    """Look up the value or expression for `key` in `mapping`. Unmatched keys return null."""
    key_col = column(key)
    return coalesce(
        *[when(key_col == map_key, value) for map_key, value in mapping.items()]
    )
