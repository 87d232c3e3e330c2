"""Tests for the CLI, run in the shared test SparkSession."""

from pathlib import Path

import pytest

from blotter import cli
from blotter.plans.revisions import CaseStore
from blotter.queries import live_sql, loading_sql, summaries_sql
from blotter.queries.catalogue import QUERIES
from blotter.streaming.jobs import AnomalyAlerts
from tests.support import assert_matches_sql


@pytest.fixture
def cases(odd_dir) -> str:
    return f"{odd_dir}/case_files.parquet"


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(
        len(text) > 40 for text in descriptions.values()
    )


def test_unknown_query_fails_fast():
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "anywhere"])


def test_query_prints_and_writes_result(spark, odd_dir, out, capsys):
    cli.main(["query", "weekday_profile", odd_dir, out])
    assert "Miércoles" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(f"{out}/result"), odd_dir, summaries_sql.WEEKDAY_PROFILE
    )


def test_explore_writes_summary_tables(spark, odd_dir, cases, out):
    cli.main(["explore", cases, out])
    sql_by_table = {
        "by_year": summaries_sql.YEARLY_GROWTH,
        "by_month": summaries_sql.MONTH_SEASONALITY,
        "by_weekday": summaries_sql.WEEKDAY_PROFILE,
        "borough_ranking": f"FROM ({summaries_sql.LEADING_KEYS}) WHERE column_name = 'alcaldia_hecho'",
        "offence_ranking": f"FROM ({summaries_sql.LEADING_KEYS}) WHERE column_name = 'delito'",
        "indicators": summaries_sql.EXECUTIVE_SUMMARY,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(spark.read.parquet(f"{out}/{name}"), odd_dir, sql)
    anomalies_sql = f"SELECT month_start FROM ({summaries_sql.MONTHLY_ANOMALIES}) WHERE anomaly <> 'Normal'"
    assert_matches_sql(
        spark.read.parquet(f"{out}/anomalous_months").select("month_start"),
        odd_dir,
        anomalies_sql,
    )


def test_merge_applies_revisions_to_new_store(spark, odd_dir, cases, out):
    cli.main(["create-store", cases, out])
    cli.main(["merge", f"{odd_dir}/case_revisions.parquet", out])
    cli.main(["compact", out])
    assert_matches_sql(
        CaseStore(spark, out).read(), odd_dir, loading_sql.MERGE_CASE_REVISIONS
    )


def test_report_splits_at_cutoff_and_defaults_to_federal_holidays(spark, cases, out):
    cli.main(["report", cases, out, "--cutoff", "2023-12-01", "--trees", "3"])
    holidays = (
        spark.read.parquet(f"{out}/predictions").filter("is_holiday = 1").collect()
    )
    assert sorted(str(row.fecha) for row in holidays) == [
        "2023-12-25",
        "2024-01-01",
        "2024-02-05",
    ]
    assert Path(out, "report.md").read_text().startswith("# Daily case forecast")


def test_watch_processes_available_data_and_exits(spark, odd_dir, cases, out):
    cli.main(["watch", cases, out, "--job", "alerts"])
    alerts_df = AnomalyAlerts(spark, out).read().drop("raised_in_batch")
    assert_matches_sql(alerts_df, odd_dir, live_sql.STREAM_ANOMALY_ALERTS)
