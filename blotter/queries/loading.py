"""Queries that validate CSV exports and build and update the data stores."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.records import infer_types
from blotter.operators.splits import split_into_time_batches
from blotter.plans import ingest
from blotter.plans.revisions import CaseStore, DailyCountStore
from blotter.sources.schemas import CASE_FILES
from blotter.sources.tables import load_cases, load_table
from blotter.workspace import scratch_path


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each CSV column from all well-formed records.

    The per-type counts explain the result: even a few values in `n_other` make a date column fall back to string.
    """
    return infer_types(load_table(spark, data_dir, "case_csv"), CASE_FILES.names)


def csv_validation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count clean, malformed and unparseable records per CSV file, and report the first invalid line.

    Run this before a load to decide which files to reject. Invalid records are written out with a failure reason.
    """
    csv_lines = load_table(spark, data_dir, "case_csv")
    return ingest.validate_exports(
        csv_lines, out_dir or scratch_path(spark, "validation")
    )


def store_conversion_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report row, file and byte counts per year for the Parquet store, and the space saved compared with CSV.

    Both formats are written and read back, and the query fails if either is missing rows.
    """
    return ingest.audit_conversion(
        load_cases(spark, data_dir), out_dir or scratch_path(spark, "conversion")
    )


def merge_case_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge revisions into the year-partitioned case store in batches and return its contents.

    The result holds the latest version of each non-withdrawn case, with the applied revision in `revision_id`.
    It does not depend on batch boundaries or order.
    """
    store = CaseStore(spark, out_dir or scratch_path(spark, "case-store"))
    store.create(load_cases(spark, data_dir))
    for batch in split_into_time_batches(
        load_table(spark, data_dir, "case_revisions"), "revised_at"
    ):
        store.merge(batch)
    return store.read()


def refresh_daily_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return distinct case counts by borough and event date, before and after applying revisions.

    The refresh is incremental: only changed counts are rewritten, keeping model inputs current without a full recount.
    """
    store = DailyCountStore(spark, out_dir or scratch_path(spark, "count-store"))
    store.create(load_cases(spark, data_dir))
    store.refresh(load_table(spark, data_dir, "case_revisions"))
    return store.read()
