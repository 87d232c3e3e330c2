"""Train/validation/test splits and time-based batching, independent of row order and partitioning."""

import datetime as dt
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    row_number,
    unix_timestamp,
    when,
    zeroifnull,
)

from blotter.functions.numeric import bin_index, unit_hash
from blotter.operators.series import DAY, series_window

SPLIT = "split_name"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
FUTURE = "future"
SEED = 42
HOLDOUT_START = dt.date(2024, 1, 1)

TRAIN_TEST = {TRAIN: 0.7, TEST: 0.3}
TRAIN_VALIDATION_TEST = {TRAIN: 0.6, VALIDATION: 0.2, TEST: 0.2}


def in_split(*names: str) -> Column:
    """Return a predicate matching rows in any of the named splits."""
    return col(SPLIT).isin(*names)


def random_split(
    df: DataFrame,
    id_col: str,
    weights: Mapping[str, float] = TRAIN_TEST,
    seed: int = SEED,
) -> DataFrame:
    """Assign splits by hashing `id_col`, so duplicate IDs share a split and results are reproducible."""
    bounds = [bound / sum(weights.values()) for bound in accumulate(weights.values())]
    *leading_splits, last_split = weights
    branches = [
        when(col("_draw") < bound, name)
        for name, bound in zip(leading_splits, bounds, strict=False)
    ]
    hashed_df = df.withColumn("_draw", unit_hash(id_col, seed))
    return hashed_df.withColumn(SPLIT, coalesce(*branches, lit(last_split))).drop(
        "_draw"
    )


def split_at_date(
    df: DataFrame, cutoff: dt.date = HOLDOUT_START, date_col: str = DAY
) -> DataFrame:
    """Label rows before `cutoff` as train and rows on or after it as test."""
    return df.withColumn(
        SPLIT, when(col(date_col) < cutoff, TRAIN).when(col(date_col) >= cutoff, TEST)
    )


def ordered_split(
    series: DataFrame,
    keys: Sequence[str] = (),
    train_fraction: float = 0.7,
    validation_fraction: float = 0.15,
) -> DataFrame:
    """Split each series chronologically. Train and validation sizes round down; the remainder is the test set."""
    window = series_window(keys)
    row_count = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered_df = series.withColumns(
        {"_position": row_number().over(window), "_length": row_count}
    )
    position = col("_position")
    train_end = floor(col("_length") * train_fraction)
    validation_end = train_end + floor(col("_length") * validation_fraction)
    split = (
        when(position <= train_end, TRAIN)
        .when(position <= validation_end, VALIDATION)
        .otherwise(TEST)
    )
    return numbered_df.withColumn(SPLIT, split).drop("_position", "_length")


def split_into_time_batches(
    changes: DataFrame, timestamp_col: str, n_batches: int = 2
) -> list[DataFrame]:
    """Split changes into batches of equal duration, oldest first. Every row belongs to exactly one batch."""
    seconds = unix_timestamp(timestamp_col)
    min_ts, max_ts = (
        lit(bound).cast("long")
        for bound in changes.agg(F.min(seconds), F.max(seconds)).first()
    )
    batch_index = zeroifnull(bin_index(seconds, min_ts, max_ts, n_batches))
    return [changes.filter(batch_index == i) for i in range(n_batches)]
