"""Test streaming jobs across micro-batches, restarts and replays."""

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.queries import live, live_sql
from blotter.queries.shared_sql import USABLE_CASES
from blotter.sources.schemas import CASE_FILES
from blotter.sources.tables import load_cases, read_parquet
from blotter.streaming import jobs, suggestions
from blotter.streaming.arrivals import start_job, stream_cases
from tests.brute_force import to_sorted_pandas, sql_to_pandas
from tests.support import assert_matches_sql, assert_rows


def start_and_stop_after_second_write(stream, mode, sink, *rest):
    def write_then_fail(batch_df, batch_id):
        sink(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the batch was committed")

    return start_job(stream, mode, write_then_fail, *rest)


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (jobs.CaseIngest, live_sql.STREAM_CASE_INGEST),
        (jobs.DailyCounts, live_sql.STREAM_DAILY_COUNTS),
        (jobs.AnomalyAlerts, live_sql.STREAM_ANOMALY_ALERTS),
        (jobs.DashboardTotals, live_sql.STREAM_DASHBOARD_TOTALS),
    ],
    ids=["ingest", "counts", "alerts", "dashboard"],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, odd_dir, out, monkeypatch, job_type, sql
):
    def run_job():
        job = job_type(spark, out)
        if job_type is jobs.AnomalyAlerts:
            job.learn(load_cases(spark, odd_dir))
        job.start(
            stream_cases(spark, f"{odd_dir}/case_files.parquet", files_per_batch=1)
        ).awaitTermination()
        return job.read()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(jobs, "start_job", start_and_stop_after_second_write)
        run_job()
    assert_matches_sql(run_job().drop("raised_in_batch"), odd_dir, sql)


def test_scoring_emits_each_case_exactly_once_across_restart(
    spark, planted_dir, out, monkeypatch
):
    job = suggestions.OffenceSuggestionScorer(spark, out)
    job.learn(load_cases(spark, planted_dir))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(suggestions, "start_job", start_and_stop_after_second_write)
        job.start(
            stream_cases(spark, f"{planted_dir}/case_intake.parquet", files_per_batch=1)
        ).awaitTermination()
    monkeypatch.delattr(suggestions, "prepare_dataset")
    result = to_sorted_pandas(
        live.stream_offence_scoring(spark, planted_dir, out), "carpeta_id"
    )

    is_usable_sql = "coalesce(fecha_hecho IS NOT NULL AND isfinite(latitud + longitud), false) AS is_usable"
    cases = sql_to_pandas(
        planted_dir,
        f"SELECT DISTINCT *, {is_usable_sql} FROM case_intake ORDER BY carpeta_id",
    )
    assert result.carpeta_id.equals(cases.carpeta_id) and result.is_scored.equals(
        cases.is_usable
    )
    assert result[~result.is_scored].loc[:, "has_unseen":].isna().all(axis=None)
    scored = result[result.is_scored]
    usable = cases[cases.is_usable]
    assert list(scored.has_unseen) == list(usable.fiscalia == "a new office")
    probabilities = np.stack(scored.probabilities)
    labels = sql_to_pandas(
        planted_dir,
        f"SELECT DISTINCT coalesce(delito, 'UNKNOWN') AS name FROM {USABLE_CASES} ORDER BY 1",
    ).name
    np.testing.assert_allclose(probabilities @ np.ones(len(labels)), 1)
    assert list(scored.predicted_offence) == list(labels[probabilities.argmax(axis=1)])
    assert (
        scored.predicted_offence == usable.delito
    ).mean() > 1.5 * usable.delito.value_counts(normalize=True).max()


def test_random_forest_fits_all_training_rows_in_bounded_partitions(
    spark, planted_dir, out, monkeypatch
):
    partition_sizes = []

    def record_partition_sizes(_estimator, train_df):
        partition_sizes.extend(
            to_sorted_pandas(train_df.groupBy(spark_partition_id()).count())["count"]
        )
        raise InterruptedError

    monkeypatch.setattr(suggestions, "TRAIN_ROWS_PER_TASK", 50)
    monkeypatch.setattr(
        "pyspark.ml.classification.RandomForestClassifier.fit", record_partition_sizes
    )
    with pytest.raises(InterruptedError):
        suggestions.OffenceSuggestionScorer(spark, out).learn(
            load_cases(spark, planted_dir).coalesce(1)
        )
    assert (
        sum(partition_sizes)
        == spark.read.parquet(f"{out}/dataset/examples")
        .where("split_name = 'train'")
        .count()
        > 500
    )
    assert max(partition_sizes) < 100


def test_model_dataset_is_written_without_sorting_by_split(
    spark, odd_dir, out, open_folders
):
    suggestions.prepare_dataset(load_cases(spark, odd_dir), out)
    assert open_folders[f"{out}/examples"] > 3


def write_input_file(input_dir: Path, dates: list[dt.date]) -> None:
    """Write a new Parquet file with one case per entry in `dates`, all in the same borough."""
    cases = [
        {"carpeta_id": 1, "alcaldia_catalogo": "north", "fecha_inicio": date}
        for date in dates
    ]
    filename = f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(cases, to_arrow_schema(CASE_FILES)), input_dir / filename
    )


def test_alert_is_raised_once_and_updated_by_later_batches(spark, tmp_path, out):
    input_dir = tmp_path / "arrivals"
    today = dt.date(2024, 5, 1)
    input_dir.mkdir()
    write_input_file(input_dir, [dt.date(2023, 1, day) for day in range(1, 9)] * 2)
    job = jobs.AnomalyAlerts(spark, out)
    job.learn(read_parquet(spark, str(input_dir), CASE_FILES))

    for n_new_cases, expected in [
        (2, []),
        (1, [("north", today, 3, 2.0, 1)]),
        (4, [("north", today, 7, 2.0, 1)]),
    ]:
        write_input_file(input_dir, [today] * n_new_cases)
        job.start(stream_cases(spark, str(input_dir))).awaitTermination()
        assert_rows(job.read(), expected)
