"""Safe arithmetic for dirty data: missing values, non-finite values and zero divisors return null."""

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    cos,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sin,
    try_divide,
    when,
    xxhash64,
)

from blotter.functions.columns import ColumnLike, column


def is_finite(value: ColumnLike) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity.

    Uses two simple comparisons to allow Parquet predicate pushdown.
    """
    value_col = column(value)
    return (value_col > -math.inf) & (value_col < math.inf)


def finite(value: ColumnLike) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), column(value))


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return `part` as a percentage of `total`."""
    return try_divide(100.0 * column(part), column(total))


def percent_change(new: ColumnLike, old: ColumnLike) -> Column:
    """Return the percentage change from `old` to `new`."""
    return percent(column(new) - column(old), old)


def ratio_label(
    numerator: ColumnLike, denominator: ColumnLike, threshold: float = 0.2
) -> Column:
    """Return 1 if the denominator is positive and the ratio is strictly above `threshold`, otherwise 0."""
    ratio = try_divide(finite(numerator), finite(denominator))
    return when((column(denominator) > 0) & (ratio > threshold), 1).otherwise(0)


def cyclical_encode(value: ColumnLike, period: float) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine features that are continuous across the period boundary."""
    angle = 2 * math.pi * column(value) / period
    return sin(angle), cos(angle)


def bin_index(
    value: ColumnLike,
    low: ColumnLike,
    high: ColumnLike,
    bins: int,
    closed: Literal["left", "right"] = "left",
) -> Column:
    """Return the value's zero-based bin index, using equal-width bins between `low` and `high`.

    `closed` sets which side of each bin is inclusive. Both range endpoints are included, and a
    zero-width range maps to bin 0.
    """
    value_col = column(value)
    start = column(low)
    end = column(high)
    position = when(end > start, (value_col - start) / (end - start) * bins).otherwise(
        0.0
    )
    if closed == "left":
        index = least(floor(position), lit(bins - 1))
    elif closed == "right":
        index = greatest(ceil(position) - 1, lit(0))
    else:
        raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
    return when(is_finite(value_col), index.cast("int"))


def bin_edge(index: ColumnLike, low: ColumnLike, high: ColumnLike, bins: int) -> Column:
    """Return the lower edge of bin `index`. Pass `index + 1` for its upper edge."""
    return column(low) + column(index) * (column(high) - column(low)) / bins


def unit_hash(key: ColumnLike, seed: int) -> Column:
    """Hash the key and seed to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), column(key)), 32
    ) / float(2**32)
