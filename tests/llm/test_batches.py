"""Tests for worker memory cleanup after a task finishes."""

import numpy as np
import pyarrow as pa

from blotter.llm.batches import map_batches


def test_finished_task_frees_batches_and_releases_both_memory_pools(spark, monkeypatch):
    df, bytes_at_release = spark.range(1), []

    class FakeMemoryPool:
        def release_unused(self) -> None:
            bytes_at_release.append(pa.total_allocated_bytes())

    def duplicate_rows(batches):
        return ([pa.concat_arrays([batch["id"]] * 2)] for batch in batches)

    monkeypatch.setattr(type(df), "mapInArrow", lambda _df, task, _schema: task)
    monkeypatch.setattr(pa, "default_memory_pool", FakeMemoryPool)
    monkeypatch.setattr(pa, "system_memory_pool", FakeMemoryPool)
    task = map_batches(df, duplicate_rows, "id long")
    batch = pa.record_batch({"id": np.arange(1_000)})
    baseline_bytes = pa.total_allocated_bytes()
    assert sum(map(len, task(iter([batch] * 3)))) == 6_000
    assert len(bytes_at_release) == 2 and max(bytes_at_release) <= baseline_bytes
