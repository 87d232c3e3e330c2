"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from blotter.operators import joins
from blotter.session import build_session
from tests import odd_tables, planted_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A dataset of about 2,500 cases."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A dataset of about 25,000 cases."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    """A synthetic dataset with known signals alongside edge-case rows."""
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("planted"), planted_tables.make_synthetic_tables()
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A dataset of edge-case rows."""
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("odd"), odd_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def uniform_dir(tmp_path_factory) -> str:
    """A dataset in which every column is constant or null."""
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("uniform"), odd_tables.make_constant_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset with no rows."""
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_dir", "odd_dir", "uniform_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the small, edge-case, constant and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["planted_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the datasets with enough signal to train models."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(monkeypatch, configure) -> None:
    """Disable size-based broadcast joins."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def open_folders(spark, monkeypatch) -> dict[str, int]:
    """Record, for each Parquet path written, how many concurrent file writers a task may open without sorting."""
    writer_limits = {}
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, *args, **kwargs):
        writer_limits[path] = int(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return writer_limits


@pytest.fixture
def out(tmp_path) -> str:
    """The path of a fresh output directory."""
    return str(tmp_path / "out")
