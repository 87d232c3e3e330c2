"""Fit a separate model to each daily time series.

Spark aggregates the events, partitions the series across the cluster and computes calendar features. Each
task then fits one series at a time, whose size is bounded by the number of calendar days.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, year
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from blotter.functions.arrays import explode_range
from blotter.models.learners import LinearFit
from blotter.operators.series import DAY, TOTAL, FeatureSpec, series_window
from blotter.operators.splits import FUTURE, SPLIT, TEST, TRAIN
from blotter.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from blotter.workspace import get_shuffle_partitions

Learner = Callable[[np.ndarray, np.ndarray], LinearFit]

DAYS_PER_WEEK = 7


def for_each_series(
    df: DataFrame,
    keys: Sequence[str],
    fit_fn: Callable[[pa.Table], dict | None],
    result_schema: StructType,
) -> DataFrame:
    """Apply `fit_fn` to each date-sorted series and return one row of keys and result fields, skipping None results."""
    schema = build_schema(df.select(*keys).schema, result_schema)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(table: pa.Table) -> pa.Table:
        result = fit_fn(table.sort_by(DAY))
        if result is None:
            return arrow_schema.empty_table()
        values = {key: table[key][0].as_py() for key in keys} | result
        return pa.table(
            [
                _to_singleton_array(values[field.name], field.type)
                for field in arrow_schema
            ],
            schema=arrow_schema,
        )

    return df.groupBy(*keys).applyInArrow(fit_group, schema)


def for_each_candidate(
    df: DataFrame,
    keys: Sequence[str],
    n_candidates: int,
    fit_fn: Callable[[pa.Table, int], dict | None],
    result_schema: StructType,
) -> DataFrame:
    """Like `for_each_series`, but fit each series once per index in `range(n_candidates)`, in parallel."""
    # Fits are few and slow. Explicit partition IDs give each its own task, whereas hash partitioning would cause skew.
    n_partitions = (
        max(n_candidates, get_shuffle_partitions(df.sparkSession))
        if keys
        else n_candidates
    )
    offset = F.hash(*keys).cast("long") if keys else lit(0)
    replicated_df = df.withColumn("_candidate", explode_range(n_candidates))
    assigned_df = replicated_df.withColumn(
        "_slot", pmod(offset + col("_candidate"), lit(n_partitions)).cast("int")
    )
    fits_df = for_each_series(
        assigned_df.repartitionById(n_partitions, "_slot"),
        ["_slot", "_candidate", *keys],
        lambda table: fit_fn(table, table["_candidate"][0].as_py()),
        result_schema,
    )
    return fits_df.drop("_slot", "_candidate")


def _to_singleton_array(value: object, data_type: pa.DataType) -> pa.Array:
    """Wrap a value in a one-element array. A table becomes a list of structs without conversion to Python objects."""
    if isinstance(value, pa.Table):
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in value.columns], value.column_names
        )
        return pa.ListArray.from_arrays([0, len(value)], structs).cast(data_type)
    return pa.array([value], data_type)


def predictions_type(series_df: DataFrame) -> ArrayType:
    """Return the Spark type of a column that holds the output of `build_prediction_table`."""
    day_type, total_type = (series_df.schema[name].dataType for name in (DAY, TOTAL))
    return ArrayType(
        build_schema(
            **{DAY: day_type, SPLIT: TEXT, TOTAL: total_type}, prediction=DOUBLE
        )
    )


def to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert `columns` to a float matrix with one row per day."""
    return (
        np.array([table[name].to_numpy() for name in columns], dtype=np.float64)
        .reshape(len(columns), len(table))
        .T
    )


def build_prediction_table(
    table: pa.Table, mask: np.ndarray, predictions: np.ndarray
) -> pa.Table:
    """Return the day, split and total of the rows selected by `mask`, with a `prediction` column appended."""
    return (
        table.select([DAY, SPLIT, TOTAL])
        .filter(mask)
        .append_column("prediction", pa.array(predictions))
    )


def select_model_columns(
    series_df: DataFrame, keys: Sequence[str], spec: FeatureSpec
) -> DataFrame:
    """Select the columns `build_design_matrix` needs. Lags are cheaper to compute in the task than to shuffle."""
    return series_df.withColumns(spec.from_calendar()).select(
        *keys, DAY, SPLIT, TOTAL, *spec.day_names
    )


def build_design_matrix(
    table: pa.Table, spec: FeatureSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix, totals and split names for the days with a full lookback window."""
    totals = to_matrix(table, [TOTAL])[:, 0]
    valid_rows = table.slice(spec.memory)
    history_features = spec.from_history(
        lambda lag: totals[spec.memory - lag :][: len(valid_rows)]
    )
    features = np.column_stack(
        [*history_features.values(), to_matrix(valid_rows, spec.day_names)]
    )
    return features, totals[spec.memory :], valid_rows[SPLIT].to_numpy()


def fit_each_series(
    series_df: DataFrame,
    keys: Sequence[str],
    spec: FeatureSpec,
    learner: Learner,
    min_train: int = 1,
) -> DataFrame:
    """Fit each series on its training days, as marked by `split_name`, and predict the remaining days.

    Test days are predicted one step ahead from actual totals. Future days, which come last in the series,
    are forecast recursively from unrounded predictions. Returns one row per series with at least
    `min_train` training days; flatten the result with `explode_predictions`.
    """

    def fit_series(table: pa.Table) -> dict | None:
        features, totals, splits = build_design_matrix(table, spec)
        is_train = splits == TRAIN
        if is_train.sum() < min_train:
            return None
        model = learner(features[is_train], totals[is_train])
        history = table[TOTAL].drop_null().to_numpy().tolist()
        for row_index in np.flatnonzero(splits == FUTURE):
            history_features = list(
                spec.from_history(lambda lag: history[-lag]).values()
            )
            features[row_index, : len(history_features)] = history_features
            history.append(model.predict(features[[row_index]])[0])
        return {
            "n_train": int(is_train.sum()),
            "predictions": build_prediction_table(
                table.slice(spec.memory), ~is_train, model.predict(features[~is_train])
            ),
        }

    result_schema = build_schema(n_train=LONG, predictions=predictions_type(series_df))
    return for_each_series(
        select_model_columns(series_df, keys, spec), keys, fit_series, result_schema
    )


def explode_predictions(fits_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode the `predictions` column into one row per day, with `keep_cols` as the leading columns."""
    return fits_df.select(*keep_cols, inline("predictions"))


def backtest_by_year(
    series_df: DataFrame,
    keys: Sequence[str],
    spec: FeatureSpec,
    learner: Learner,
    min_train: int = 365,
) -> DataFrame:
    """Run a yearly expanding-window backtest on each series, with a weekly seasonal naive baseline."""

    def backtest_series(table: pa.Table) -> dict:
        features, totals, _ = build_design_matrix(table, spec)
        years, naive_forecast = to_matrix(
            table.slice(spec.memory), ["year", "last_week"]
        ).T
        folds = []
        for test_year in np.unique(years):
            is_train = years < test_year
            is_test = years == test_year
            if is_train.sum() >= min_train:
                errors = totals[is_test] - learner(
                    features[is_train], totals[is_train]
                ).predict(features[is_test])
                mae = np.abs(errors).mean()
                rmse = np.sqrt(np.mean(errors**2))
                naive_mae = np.abs(totals - naive_forecast)[is_test].mean()
                folds.append(
                    (
                        int(test_year),
                        int(is_train.sum()),
                        int(is_test.sum()),
                        mae,
                        rmse,
                        naive_mae,
                    )
                )
        return {"folds": folds}

    fold_schema = build_schema(
        test_year=INT,
        n_train=LONG,
        n_test=LONG,
        mae=DOUBLE,
        rmse=DOUBLE,
        naive_mae=DOUBLE,
    )
    input_df = select_model_columns(
        series_df.withColumn(SPLIT, lit(TEST)), keys, spec
    ).withColumns(
        {
            "year": year(DAY),
            "last_week": F.lag(TOTAL, DAYS_PER_WEEK).over(series_window(keys)),
        }
    )
    return for_each_series(
        input_df, keys, backtest_series, build_schema(folds=ArrayType(fold_schema))
    ).select(*keys, inline("folds"))
