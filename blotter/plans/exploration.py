"""Exploratory analysis of the case table: summary tables and KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blotter.operators import outliers, ranking, trends
from blotter.sources.schemas import OFFENCE, OPENED_DATE, TYPED_BOROUGH
from blotter.sources.tables import write_table, write_tables
from blotter.workspace import run_concurrently, materialize

_INDICATOR_NAMES = {
    "n_places": "n_boroughs",
    "n_kinds": "n_offences",
    "top_place": "top_borough",
    "top_kind": "top_offence",
}


def explore(cases: DataFrame, out_dir: str) -> DataFrame:
    """Summarise cases by opened date, borough and offence, and return a single row of KPIs.

    Writes `by_year`, `by_month`, `by_weekday`, `borough_ranking`, `offence_ranking`, `anomalous_months`
    and `indicators`. Only three case columns are scanned, once each; all outputs are derived from their
    aggregated counts.
    """
    daily_df, value_counts_df = run_concurrently(
        cases.sparkSession,
        lambda: materialize(ranking.count_by(cases, OPENED_DATE)),
        lambda: materialize(ranking.value_counts(cases, [TYPED_BOROUGH, OFFENCE])),
    )
    monthly_df = outliers.iqr_anomalies(
        trends.monthly_counts(daily_df, OPENED_DATE, weight="n")
    )
    tables = write_tables(
        out_dir,
        by_year=trends.growth_rate(
            trends.yearly_counts(daily_df, OPENED_DATE, weight="n")
        ),
        by_month=trends.month_profile(daily_df, OPENED_DATE, weight="n"),
        by_weekday=trends.weekday_profile(daily_df, OPENED_DATE, weight="n"),
        borough_ranking=ranking.top_values_with_shares(
            cases, {TYPED_BOROUGH: 16}, value_counts_df
        ),
        offence_ranking=ranking.top_values_with_shares(
            cases, {OFFENCE: 20}, value_counts_df
        ),
        anomalous_months=monthly_df.filter(col("anomaly") != outliers.NORMAL),
    )
    kpis = trends.kpi_summary(
        tables["by_year"], tables["by_month"], value_counts_df, TYPED_BOROUGH, OFFENCE
    )
    return write_table(
        kpis.withColumnsRenamed(_INDICATOR_NAMES), f"{out_dir}/indicators"
    )
