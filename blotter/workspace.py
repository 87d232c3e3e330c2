"""Helpers for storing intermediate results and distributing work across the cluster.

Results that are computed once and read several times are written to the shared directory set by
`spark.checkpoint.dir`, so that losing an executor never loses data.
"""

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class _ConfigRefCounts(Counter):
    """Per-process reference counts of active `default_setting` contexts, with the lock that guards them."""

    def __init__(self) -> None:
        super().__init__()
        self.lock = threading.Lock()

    def __reduce__(self) -> tuple:
        """Pickle as an empty instance: models ship to tasks with the code that saves them, and locks can't pickle."""
        return type(self), ()


_config_ref_counts = _ConfigRefCounts()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="blotter-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/blotter/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily set the session config `key` to `value`, unless it is already set.

    Session config is shared across threads and read during both planning and execution, so only the last context
    to exit unsets it.
    """
    with _config_ref_counts.lock:
        is_default = (
            _config_ref_counts[id(spark), key] > 0 or spark.conf.get(key, None) is None
        )
        if is_default and not _config_ref_counts[id(spark), key]:
            spark.conf.set(key, value)
        _config_ref_counts[id(spark), key] += is_default
    try:
        yield
    finally:
        with _config_ref_counts.lock:
            _config_ref_counts[id(spark), key] -= is_default
            if is_default and not _config_ref_counts[id(spark), key]:
                spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` using the full shuffle partition count, before a compute-heavy step on small data.

    Adaptive query execution coalesces partitions by byte size, and would run such a step in only a few tasks.
    """
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *keys) if keys else df
    )


def limit_partition_rows(df: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """Repartition `df` to at most about `max_rows` per partition, before a step that loads a partition into memory.

    Shuffles only if a partition exceeds the limit. Rows are then partitioned and sorted by `id_col`, so seeded
    steps are reproducible.
    """
    largest_count, total_rows = (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    if (largest_count or 0) <= max_rows:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * math.ceil(total_rows / max_rows / cores), id_col
    ).sortWithinPartitions(id_col)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
