"""Row-wise operations on score and feature arrays. Indices are zero-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    concat,
    explode,
    forall,
    lit,
    sequence,
    try_divide,
    when,
    zip_with,
)

from blotter.functions.columns import ColumnLike, column
from blotter.functions.numeric import is_finite


def explode_range(count: int) -> Column:
    """Explode each row into one row per integer from 0 to `count - 1`."""
    return explode(sequence(lit(0), lit(count - 1)))


def argmax(values: ColumnLike) -> Column:
    """Return the index of the first maximum, or null for an empty array."""
    array = column(values)
    return (array_position(array, array_max(array)) - 1).cast("int")


def all_finite(values: ColumnLike) -> Column:
    """Return true if no element is null, NaN or infinite."""
    return forall(column(values), lambda value: value.isNotNull() & is_finite(value))


def row_mse(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the mean squared error between two arrays of equal length."""
    squared_errors = zip_with(
        column(left), column(right), lambda a, b: (a - b) * (a - b)
    )
    total = aggregate(squared_errors, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, F.size(column(left)))


def indicators(position: ColumnLike, size: int) -> Column:
    """One-hot encode `position` as `size` integers. A null or out-of-range position gives all zeros."""
    index, zero = column(position), lit(0)
    one_hot = concat(
        array_repeat(zero, index), F.array(lit(1)), array_repeat(zero, size - 1 - index)
    )
    return when(index.between(0, size - 1), one_hot).otherwise(array_repeat(zero, size))
