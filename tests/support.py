"""Shared test helpers."""

import datetime as dt
import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.sources.schemas import TABLES
from blotter.sources.tables import create_dataframe


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return 3, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 5))
    return (0, 0) if value is None else (1, value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return False


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual_rows = collect_rows(actual)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `actual_df` has the same columns and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.column_names
    try:
        assert_rows(actual_df, collect_rows(expected))
    except AssertionError as error:
        raise AssertionError(f"On {data_dir}: {error}") from None


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame, column_name: str) -> int:
    """Execute `df` and count the rows written by shuffles that include `column_name`. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.metrics().contains("shuffleRecordsWritten") and column_name in list(
            node.schema().fieldNames()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, broadcast nested loop join or row-at-a-time Python UDF."""
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, f"{operator} in\n{plan}"


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when the executor holding them is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def create_daily_series(
    spark: SparkSession,
    totals_by_key: Mapping[str | None, Iterable[float]],
    start_date: dt.date,
) -> DataFrame:
    """Create a time series DataFrame with one total per `key` and day, beginning on `start_date`."""
    rows = [
        (key, start_date + dt.timedelta(offset), float(total))
        for key, values in totals_by_key.items()
        for offset, total in enumerate(values)
    ]
    return create_dataframe(spark, rows[::-1], "key string, fecha date, total double")
