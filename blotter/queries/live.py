"""Queries that run the streaming jobs until all available case files are processed.

When rerun with the same `out_dir`, a job resumes and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.tables import load_cases
from blotter.streaming.arrivals import stream_cases
from blotter.streaming.jobs import (
    AnomalyAlerts,
    CaseIngest,
    DailyCounts,
    DashboardTotals,
)
from blotter.streaming.suggestions import OffenceSuggestionScorer
from blotter.workspace import scratch_path


def _process_backlog(
    job: CaseIngest | DailyCounts | AnomalyAlerts | DashboardTotals,
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    job.start(stream_cases(spark, f"{data_dir}/case_files.parquet")).awaitTermination()
    return job.read()


def stream_case_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append cases to the year-partitioned store and return it. Duplicates are dropped however late they arrive."""
    return _process_backlog(
        CaseIngest(spark, out_dir or scratch_path(spark, "live-cases")), spark, data_dir
    )


def stream_daily_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return running counts by event date and offence category, matching a batch count of all cases so far."""
    return _process_backlog(
        DailyCounts(spark, out_dir or scratch_path(spark, "live-counts")),
        spark,
        data_dir,
    )


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return alerts for days from 2024 onward when a borough opened more cases than its historical upper IQR fence.

    An alert is written in the micro-batch that crosses the threshold, and later batches update its count.
    """
    job = AnomalyAlerts(spark, out_dir or scratch_path(spark, "live-alerts"))
    job.learn(load_cases(spark, data_dir))
    return _process_backlog(job, spark, data_dir).drop("raised_in_batch")


def stream_dashboard_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest dashboard metrics per borough: case count, distinct offences, date range and daily mean."""
    return _process_backlog(
        DashboardTotals(spark, out_dir or scratch_path(spark, "live-dashboard")),
        spark,
        data_dir,
    )


def stream_offence_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the offence type of each case in `case_intake` with a saved random forest trained on the case table.

    Duplicate cases are scored only once. Cases missing a date or location are returned without a score.
    """
    job = OffenceSuggestionScorer(
        spark, out_dir or scratch_path(spark, "live-suggestions")
    )
    job.learn(load_cases(spark, data_dir))
    job.start(stream_cases(spark, f"{data_dir}/case_intake.parquet")).awaitTermination()
    return job.read()
