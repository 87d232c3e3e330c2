"""Tests for CSV ingestion and Parquet writes. The malformed records are synthetic."""

import datetime as dt
import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from blotter.errors import ReconciliationError
from blotter.operators import records
from blotter.plans import ingest
from blotter.queries import loading, loading_sql
from blotter.sources import csv_records
from blotter.sources.csv_records import read_records
from blotter.sources.schemas import CASE_FILES
from blotter.sources.tables import (
    MAX_OPEN_PARTITIONS,
    create_dataframe,
    load_table,
    write_partitioned,
)
from tests.odd_tables import EDGE_CASE_NAMES, csv_field, to_csv_record
from tests.support import assert_matches_sql, assert_rows, collect_rows, run_sql

HEADER = ",".join(CASE_FILES.names)


def make_csv_record(
    case_id: int, neighbourhood: str | None, opened_date: str | None = "2024-03-01"
) -> str:
    return to_csv_record(
        {
            "carpeta_id": case_id,
            "fecha_inicio": opened_date,
            "colonia_hecho": neighbourhood,
        }
    )


def write_csv(
    directory: Path, file_name: str, lines: list[str], line_ending: str = "\n"
) -> str:
    directory.mkdir(exist_ok=True)
    content = "".join(line + line_ending for line in [HEADER, *lines]).encode()
    (directory / file_name).write_bytes(
        gzip.compress(content) if file_name.endswith(".gz") else content
    )
    return str(directory)


def test_parsed_records_match_reference_sql(spark, any_dir):
    valid_df = records.parse_valid_records(
        load_table(spark, any_dir, "case_csv"), CASE_FILES
    )
    assert_matches_sql(valid_df, any_dir, loading_sql.TYPED_RECORDS)


@pytest.mark.parametrize("block_bytes", [97, 2**27])
def test_quoted_newlines_are_preserved_across_input_splits(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    values = [*EDGE_CASE_NAMES, "a long\n" * 60, "carriage\r\nreturn"]
    lines = [make_csv_record(case_id, value) for case_id, value in enumerate(values)]
    records_df = read_records(
        spark, write_csv(tmp_path / "in", "one.csv", lines), len(CASE_FILES)
    ).all()
    assert [
        text
        for (text,) in collect_rows(records_df.orderBy("line_no").select("csv_text"))
    ] == [HEADER, *lines]


def test_continuation_line_does_not_start_new_record(spark, tmp_path):
    multiline_value = "\n" + "," * 20
    lines = [make_csv_record(case_id, multiline_value) for case_id in range(3)]
    records_df = read_records(
        spark, write_csv(tmp_path / "in", "one.csv", lines), len(CASE_FILES)
    ).all()
    assert_rows(
        records_df.select("line_no", "csv_text"),
        list(zip([0, 1, 3, 5], [HEADER, *lines])),
    )


def test_valid_records_with_random_special_characters_round_trip(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4_096)
    rng = random.Random(11)
    fields = ["".join(rng.choices('",\na', k=rng.randrange(4))) for _ in range(9_000)]
    lines = [
        ",".join(map(csv_field, fields[start : start + 3]))
        for start in range(0, len(fields), 3)
    ]
    records_df = read_records(
        spark, write_csv(tmp_path / "in", "one.csv", lines), 3
    ).all()
    assert [
        text
        for (text,) in collect_rows(records_df.orderBy("line_no").select("csv_text"))
    ] == [HEADER, *lines]


def test_ingest_reconciles_all_records_and_is_idempotent(spark, tmp_path, out):
    malformed = [
        make_csv_record(2, "cut, off")[:-8],
        "Page 1 of 9",
        make_csv_record(5, "long") + ",extra",
    ]
    lines = [
        make_csv_record(1, "plain"),
        malformed[0],
        make_csv_record(3, "after, the cut"),
        make_csv_record(4, "two\nlines"),
        *malformed[1:],
    ]
    write_csv(tmp_path / "in", "unix.csv", lines)
    write_csv(tmp_path / "in", "packed.csv.gz", [make_csv_record(1, "plain")])
    write_csv(tmp_path / "in", "header only.csv", [])
    input_dir = write_csv(
        tmp_path / "in",
        "windows.csv",
        [make_csv_record(6, "", "01/03/2024"), make_csv_record(7, "a\r\nb")],
        "\r\n",
    )

    expected = [(1, "plain", 2024)] * 2 + [
        (3, "after, the cut", 2024),
        (4, "two\nlines", 2024),
    ]
    expected += [(6, None, None), (7, "a\r\nb", 2024)]
    for _ in range(2):
        output_df = ingest.ingest_exports(spark, input_dir, out)
        assert_rows(
            output_df.select("carpeta_id", "colonia_hecho", "anio_parte"), expected
        )
    assert_rows(
        spark.read.parquet(f"{out}/rejected").select("line_no", "csv_text"),
        list(zip([2, 6, 7], malformed)),
    )
    assert Path(out, "cases", "anio_parte=2024").is_dir()

    report_df = ingest.validate_folder(spark, input_dir, out).drop("file_name")
    assert_rows(
        report_df,
        [(6, 3, 0, 3, 2), (1, 0, 0, 1, None), (0, 0, 0, 0, None), (2, 0, 1, 1, 1)],
    )
    reasons_df = (
        spark.read.parquet(f"{out}/faults").select("reason", "unreadable").distinct()
    )
    assert_rows(reasons_df, [("malformed", None), ("bad_values", "fecha_inicio")])


def test_valid_records_between_unclosed_and_stray_quotes_are_preserved(
    spark, tmp_path, out
):
    truncated = make_csv_record(1, "cut, off").partition(" off")[0]
    stray_quote = make_csv_record(4, "tubo de 5").replace("tubo de 5", 'tubo de 5"')
    lines = [
        truncated,
        make_csv_record(2, "sound"),
        make_csv_record(3, "sound"),
        stray_quote,
        make_csv_record(5, "sound"),
    ]
    output_df = ingest.ingest_exports(
        spark, write_csv(tmp_path / "in", "a.csv", lines), out
    )
    assert_rows(
        output_df.select("carpeta_id", "colonia_hecho"),
        [(2, "sound"), (3, "sound"), (5, "sound")],
    )
    assert_rows(
        spark.read.parquet(f"{out}/rejected").select("line_no", "csv_text"),
        [(1, truncated), (4, stray_quote)],
    )


def test_oversized_record_is_rejected_line_by_line(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 200)
    input_dir = write_csv(
        tmp_path / "in",
        "a.csv",
        [make_csv_record(1, "two\nlines"), make_csv_record(2, "a long\n" * 60)],
    )
    assert_rows(
        ingest.ingest_exports(spark, input_dir, out).select("carpeta_id"), [(1,)]
    )
    assert spark.read.parquet(f"{out}/rejected").count() == 61


def test_ingest_fails_reconciliation_on_missing_record(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(records, "rejected_records", lambda df, n_fields: df.limit(0))
    with pytest.raises(ReconciliationError):
        ingest.ingest_exports(
            spark,
            write_csv(
                tmp_path / "in", "a.csv", [make_csv_record(1, "plain"), "Page 1 of 9"]
            ),
            out,
        )


@pytest.mark.parametrize(
    "first_line",
    [",".join(reversed(CASE_FILES.names)), make_csv_record(2, "no header")],
)
def test_invalid_header_leaves_existing_table_unchanged(
    spark, tmp_path, out, first_line
):
    input_dir = write_csv(tmp_path / "in", "a.csv", [make_csv_record(1, "plain")])
    ingest.ingest_exports(spark, input_dir, out)
    Path(input_dir, "b.csv").write_text(
        f"{first_line}\n{make_csv_record(3, 'plain')}\n"
    )
    with pytest.raises(ValueError, match="b.csv"):
        ingest.ingest_exports(spark, input_dir, out)
    assert_rows(spark.read.parquet(f"{out}/cases").select("carpeta_id"), [(1,)])


def test_convert_csv_infers_schema_and_partitions_by_first_date_column(
    spark, tmp_path, out
):
    (tmp_path / "calls.csv").write_text(
        'id,nota,fecha,peso\n1,"a,\n""b""",2023-05-01,1.5\n2,,,2\n'
    )
    output_df = ingest.convert_csv(spark, str(tmp_path / "calls.csv"), out)
    assert [type_name for _, type_name in output_df.dtypes] == [
        "int",
        "string",
        "date",
        "double",
        "int",
    ]
    assert_rows(
        output_df,
        [(1, 'a,\n"b"', dt.date(2023, 5, 1), 1.5, 2023), (2, None, None, 2.0, None)],
    )


def test_table_without_date_column_is_partitioned_by_bucket(spark, out):
    output_df = write_partitioned(spark.range(-50, 50), out)
    assert_rows(output_df.select("id"), [(i,) for i in range(-50, 50)])
    assert sorted(
        partition_dir.name for partition_dir in Path(out).glob("bucket=*")
    ) == [f"bucket={n}" for n in range(4)]


def test_write_overwrites_all_partitions_even_in_dynamic_mode(spark, out, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for year in (2020, 2021):
        output_df = write_partitioned(
            create_dataframe(spark, [(dt.date(year, 1, 1),)], "day date"), out, "day"
        )
    assert_rows(output_df, [(dt.date(2021, 1, 1), 2021)])


def test_task_writes_year_partitions_without_buffering_all_rows(spark, out):
    def with_output_file_count(batches):
        for batch in batches:
            yield batch.assign(id=len(list(Path(out).rglob("*.parquet"))))

    input_df = spark.range(1_000_000, numPartitions=1).withColumn(
        "day", expr("make_date(2020 + int(id % 3), 1, 1)")
    )
    output_df = write_partitioned(
        input_df.mapInPandas(with_output_file_count, input_df.schema), out, "day"
    )
    assert_rows(output_df.agg(count("*"), F.max("id")), [(1_000_000, 3)])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_exceeding_max_open_partitions_preserves_all_rows(spark, out):
    output_df = write_partitioned(
        spark.range(2_000, numPartitions=1), out, buckets=MAX_OPEN_PARTITIONS + 5
    )
    assert_rows(output_df.select("id"), [(i,) for i in range(2_000)])


def test_conversion_audit_matches_files_on_disk(spark, any_dir, out):
    audit_rows = loading.store_conversion_audit(spark, any_dir, out).collect()
    expected = dict(
        collect_rows(
            run_sql(
                any_dir,
                "SELECT year(fecha_inicio), count(*) FROM case_files GROUP BY ALL",
            )
        )
    )
    assert {row.anio_parte: row.n_rows for row in audit_rows} == expected
    csv_bytes = sum(file.stat().st_size for file in Path(out, "csv_copy").glob("*.csv"))
    for row in audit_rows:
        files = list(
            Path(out, "parquet_copy").glob(
                f"anio_parte={row.anio_parte or '__*'}/*.parquet"
            )
        )
        assert (row.n_files, row.parquet_bytes) == (
            len(files),
            sum(file.stat().st_size for file in files),
        )
        assert (row.csv_rows, row.csv_bytes) == (sum(expected.values()), csv_bytes)
        assert row.compression_ratio == pytest.approx(
            csv_bytes / sum(other.parquet_bytes for other in audit_rows)
        )
        assert row.space_saved_pct == pytest.approx(100 - 100 / row.compression_ratio)
