"""Ingestion of CSV exports into year-partitioned Parquet, with validation and reconciliation checks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, regexp_count

from blotter.errors import reconcile
from blotter.operators import records
from blotter.operators.joins import attach
from blotter.operators.selection import infer_column_role
from blotter.sources.csv_files import read_large_csv, write_csv
from blotter.sources.csv_records import read_records, scan_lines
from blotter.sources.schemas import CASE_FILES, OPENED_DATE, PARTITION_YEAR
from blotter.sources.tables import (
    get_directory_size,
    get_partition_stats,
    with_partition_year,
    write_partitioned,
    write_table,
)
from blotter.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)


def ingest_exports(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load case exports into `<out_dir>/cases`, partitioned by year, and return the table read back from storage.

    Malformed records go to `<out_dir>/rejected`. The job fails unless stored plus rejected counts match the input.
    A missing or mismatched header fails the job before the existing table is overwritten.
    """
    n_columns = len(CASE_FILES)
    raw_records, line_counts = run_concurrently(
        spark,
        lambda: read_records(spark, csv_dir, n_columns, numbered=False),
        lambda: materialize(scan_lines(spark, csv_dir).groupBy("file_name").count()),
    )
    # Cross-check the reader against raw line counts: each line is a header, a record start or a continuation.
    is_header = ~records.is_record() & ~records.is_mismatched_header(CASE_FILES.names)
    file_stats = raw_records.rest.groupBy("file_name").agg(
        bool_or(is_header).alias("has_header"),
        F.sum(regexp_count("csv_text", lit("\n"))).alias("continued"),
    )
    agg_exprs = (
        "zeroifnull(sum(count - 1 - continued))",
        "min(if(has_header, NULL, file_name))",
    )
    n_records, invalid_file = (
        line_counts.join(file_stats, "file_name", "left").selectExpr(*agg_exprs).first()
    )
    if invalid_file:
        raise ValueError(
            f"The first line of {invalid_file} is not the header of a case export"
        )

    stored_df, rejected_df = run_concurrently(
        spark,
        lambda: write_partitioned(
            records.parse_valid_records(raw_records.all(), CASE_FILES),
            f"{out_dir}/cases",
            OPENED_DATE,
        ),
        lambda: write_table(
            records.rejected_records(raw_records.rest, n_columns), f"{out_dir}/rejected"
        ),
    )
    n_stored, n_rejected = run_concurrently(spark, stored_df.count, rejected_df.count)
    reconcile("Stored plus rejected records", n_stored + n_rejected, n_records)
    log.info("Stored %d of %d records and rejected %d", n_stored, n_records, n_rejected)
    return stored_df


def convert_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Convert a well-formed CSV to Parquet with an inferred schema, partitioned on its first date column, if any."""
    df = read_large_csv(spark, csv_path)
    date_cols = [
        name
        for name, dtype in df.dtypes
        if infer_column_role(name) == "date" and dtype in ("date", "timestamp")
    ]
    return write_partitioned(
        df, f"{out_dir}/table", date_cols[0] if date_cols else None
    )


def validate_exports(exports: DataFrame, out_dir: str) -> DataFrame:
    """Write invalid records to `<out_dir>/faults` and return a per-file validation report."""
    invalid_df = write_table(
        records.get_invalid_records(exports, CASE_FILES), f"{out_dir}/faults"
    )
    return records.validation_report(exports, invalid_df)


def validate_folder(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Validate a directory of case exports without ingesting it. Writes the per-file `report` and `faults`."""
    exports = read_records(spark, csv_dir, len(CASE_FILES)).all()
    return write_table(validate_exports(exports, out_dir), f"{out_dir}/report")


def audit_conversion(cases: DataFrame, out_dir: str) -> DataFrame:
    """Write cases as CSV and year-partitioned Parquet, reconcile row counts, and compare storage sizes."""
    spark = cases.sparkSession
    csv_path = f"{out_dir}/csv_copy"
    csv_df, parquet_df, expected_counts = run_concurrently(
        spark,
        lambda: write_csv(cases, csv_path),
        lambda: write_partitioned(cases, f"{out_dir}/parquet_copy", OPENED_DATE),
        with_partition_year(cases, OPENED_DATE).groupBy(PARTITION_YEAR).count().collect,
    )
    audit_df = write_table(
        conversion_audit(csv_df, get_directory_size(spark, csv_path), parquet_df),
        f"{out_dir}/audit",
    )
    audit_rows = audit_df.collect()
    reconcile(
        "Rows per year folder",
        {row[PARTITION_YEAR]: row.n_rows for row in audit_rows},
        dict(expected_counts),
    )
    reconcile(
        "CSV records",
        audit_rows[0].csv_rows if audit_rows else 0,
        sum(dict(expected_counts).values()),
    )
    return audit_df


def conversion_audit(
    csv_df: DataFrame, csv_size_df: DataFrame, parquet_df: DataFrame
) -> DataFrame:
    """Report row, file and byte counts per year partition, along with CSV totals and overall space savings."""
    stats_df = attach(
        get_partition_stats(parquet_df), csv_df.agg(count("*").alias("csv_rows"))
    )
    compression_ratio = col("csv_bytes") / expr("sum(parquet_bytes) OVER ()")
    audit_df = attach(stats_df, csv_size_df.toDF("csv_bytes")).withColumn(
        "compression_ratio", compression_ratio
    )
    return audit_df.withColumn(
        "space_saved_pct", 100 * (1 - 1 / col("compression_ratio"))
    )
