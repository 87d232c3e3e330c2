"""Test incrementally updated stores with out-of-order batches, replayed batches and mid-write failures."""

import datetime as dt
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from blotter.operators import joins, lookup
from blotter.operators.ordering import deduplicate
from blotter.operators.splits import split_into_time_batches
from blotter.plans.revisions import CaseStore, DailyCountStore
from blotter.queries import loading_sql
from blotter.sources import batched
from blotter.sources.schemas import CASE_FILES, TABLES
from blotter.sources.tables import create_dataframe, load_cases, load_table, write_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def stop(*_args, **_kwargs):
    raise SimulatedJobFailure


def changes(spark, *entries: tuple[int, int | None, bool]):
    """Build revisions with increasing timestamps from (case ID, opening year, withdrawn) tuples."""
    schema = TABLES["case_revisions"]
    rows = [
        {
            "revision_id": revision_id,
            "revised_at": dt.datetime(2025, 2, 1 + revision_id),
            "withdrawn": withdrawn,
            "carpeta_id": case_id,
            "fecha_inicio": year and dt.date(year, 6, 1),
        }
        for revision_id, (case_id, year, withdrawn) in enumerate(entries)
    ]
    return create_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


@pytest.fixture
def store(spark, out) -> CaseStore:
    """Return a store with cases 1 and 2 in 2020, 3 in 2021, 4 in 2022 and 5 with a null year."""
    cases_df = changes(
        spark,
        *(
            (case_id, year, False)
            for case_id, year in enumerate([2020, 2020, 2021, 2022, None], 1)
        ),
    )
    case_store = CaseStore(spark, out)
    case_store.create(cases_df.select(*CASE_FILES.names))
    return case_store


@pytest.fixture
def batch(spark):
    """Return revisions that move case 1 to 2023, empty the 2021 and null-year partitions, and insert case 6."""
    return changes(
        spark, (1, 2023, False), (3, 2021, True), (5, 2020, False), (6, 2023, False)
    )


def assert_batch_is_applied(store: CaseStore) -> None:
    expected = [(1, 2023), (2, 2020), (4, 2022), (5, 2020), (6, 2023)]
    assert_rows(store.read().select("carpeta_id", "anio_parte"), expected)


def get_data_file_stats(directory: str) -> dict[Path, tuple[int, int]]:
    """Return the row count and modification time of each Parquet file."""
    files = Path(directory).rglob("*.parquet")
    return {
        file: (pq.read_metadata(file).num_rows, file.stat().st_mtime_ns)
        for file in files
    }


def stop_before_marking(df, path, partition_by):
    """Simulate a job killed after writing its data files but before writing the _SUCCESS marker."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    raise SimulatedJobFailure


def test_merge_across_all_partitions_writes_only_batch_rows(spark, store, out):
    before = get_data_file_stats(out)
    store.merge(
        changes(
            spark, (1, 2023, False), (3, 2021, False), (4, 2022, True), (5, None, False)
        )
    )
    after = get_data_file_stats(out)
    assert (
        before.items() <= after.items()
        and sum(after[file][0] for file in after.keys() - before.keys()) == 4
    )
    assert any(file.parent.name == "anio_parte=2023" for file in after)
    assert_rows(
        store.read().select("carpeta_id", "anio_parte"),
        [(1, 2023), (2, 2020), (3, 2021), (5, None)],
    )


@pytest.mark.parametrize("failure", [stop, stop_before_marking])
def test_merge_and_compaction_are_atomic_and_retryable(
    store, batch, monkeypatch, failure
):
    for operation in (partial(store.merge, batch), store.compact):
        before = collect_rows(store.read())
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(batched, "write_table", failure)
            operation()
        assert_rows(store.read(), before)
        operation()
        assert_batch_is_applied(store)
    assert "Join" not in get_physical_plan(store.read())


def test_daily_counts_recover_after_partial_refresh(spark, odd_dir, out, monkeypatch):
    count_store = DailyCountStore(spark, out)
    revisions_df = load_table(spark, odd_dir, "case_revisions")
    count_store.create(load_cases(spark, odd_dir))
    before = get_data_file_stats(out)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(DailyCountStore, "_count_new_moves", stop)
        count_store.refresh(revisions_df)
    assert count_store.read().filter("n_before != n_after").isEmpty()
    count_store.refresh(revisions_df)
    assert_matches_sql(count_store.read(), odd_dir, loading_sql.REFRESH_DAILY_COUNTS)
    assert before.items() <= get_data_file_stats(out).items()


def test_snapshot_and_batches_are_written_without_sorting_by_year(
    open_folders, store, batch
):
    store.merge(batch)
    assert_batch_is_applied(store)
    assert len(open_folders) == 2 and min(open_folders.values()) > 4


def test_reader_keeps_snapshot_after_overwrite(spark, out):
    previous_run_table, table = (
        batched.BatchedTable(spark, out, spark.range(0).schema) for _ in range(2)
    )
    previous_run_table.overwrite(spark.range(1))
    for row_count in (2, 3, 4):
        snapshot_df = table.read()
        table.overwrite(spark.range(row_count))
        assert (snapshot_df.count(), table.read().count()) == (row_count - 1, row_count)
    assert sorted(path.name for path in Path(out, "snapshots").iterdir()) == [
        "batch=1",
        "batch=3",
        "batch=4",
    ]


def test_unaffected_rows_are_not_shuffled_when_keys_exceed_broadcast_limit(
    spark, out, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", False)
    base_df, updates_df = (
        spark.range(0, 5_000, step).withColumn("note", lit(step)) for step in (1, 50)
    )
    table = batched.BatchedTable(spark, out, base_df.schema, ["id"])
    table.overwrite(base_df)
    table.append(updates_df)
    assert_rows(table.read(), [(key, 1 if key % 50 else 50) for key in range(5_000)])
    assert 100 <= count_shuffled_rows(table.read(), "note") < 500

    deduplicated_df = deduplicate(
        write_table(base_df.union(base_df.filter("id % 50 = 0")), f"{out}/copies"),
        ["id"],
    )
    assert_rows(deduplicated_df, collect_rows(base_df))
    assert 200 <= count_shuffled_rows(deduplicated_df.select("*"), "note") < 700


@pytest.mark.parametrize("filter_words", [1, 1_000])
def test_split_by_keys_is_exact_regardless_of_filter_saturation(
    spark, no_broadcast, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    rows = [(number, name) for number in [None, *range(300)] for name in (None, "a")]
    lookup_keys = [*rows[::3], rows[0], (-1, "absent")]
    input_dfs = (
        create_dataframe(spark, data, "number long, name string")
        for data in (rows * 2, lookup_keys)
    )
    unmatched_df, matched_df = joins.split_by_keys(*input_dfs, ["number", "name"])
    assert_rows(unmatched_df, [row for row in rows * 2 if row not in lookup_keys])
    assert_rows(matched_df, rows[::3] * 2)


def test_lookup_pushes_down_covering_id_ranges(spark, out):
    clustered_df = write_table(
        lookup.cluster_by_id(spark.range(-50_000, 50_000), "id"), out
    )
    lookup_ids = [
        -(2**63),
        -49_000,
        *range(100, 200),
        *range(20_000, 24_000, 100),
        2**63 - 1,
    ]
    for ids in (lookup_ids, lookup_ids[1:-1], []):
        result = lookup.lookup_by_ids(
            clustered_df,
            create_dataframe(spark, [(value,) for value in ids], "id long"),
            "id",
        )
        assert_rows(result, [(value,) for value in ids if abs(value) < 50_000])
    pruned_df = clustered_df.filter(
        lookup.build_id_range_filter(
            clustered_df.filter(col("id").isin(lookup_ids)), "id"
        )
    )
    assert (
        pruned_df.count() < 4_200
        and "GreaterThanOrEqual(id,100)" in get_physical_plan(pruned_df)
    )


def test_late_and_replayed_revisions_produce_same_result(spark, odd_dir, out):
    cases_df = load_cases(spark, odd_dir)
    older_df, newer_df = split_into_time_batches(
        load_table(spark, odd_dir, "case_revisions"), "revised_at"
    )
    case_store = CaseStore(spark, f"{out}/cases")
    count_store = DailyCountStore(spark, f"{out}/counts")
    case_store.create(cases_df)
    count_store.create(cases_df)
    for batch_df in (newer_df, older_df, newer_df):
        case_store.merge(batch_df)
        count_store.refresh(batch_df)
        if batch_df is newer_df:
            case_store.compact()
            count_store.compact()
    assert_matches_sql(case_store.read(), odd_dir, loading_sql.MERGE_CASE_REVISIONS)
    assert_matches_sql(count_store.read(), odd_dir, loading_sql.REFRESH_DAILY_COUNTS)
