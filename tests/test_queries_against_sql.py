"""Compare every SQL-expressible query against DuckDB on typical, edge-case, constant and empty tables."""

from functools import partial

import pytest

from blotter.queries import (
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    live,
    live_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    series,
    series_sql,
    summaries,
    summaries_sql,
)
from blotter.workspace import run_concurrently
from tests.support import (
    assert_matches_sql,
    assert_scalable_plan,
    simulate_executor_loss,
)

REFERENCE_SQL = {
    loading.csv_type_inference: loading_sql.CSV_TYPE_INFERENCE,
    loading.csv_validation_report: loading_sql.CSV_VALIDATION_REPORT,
    loading.merge_case_revisions: loading_sql.MERGE_CASE_REVISIONS,
    loading.refresh_daily_counts: loading_sql.REFRESH_DAILY_COUNTS,
    quality.data_quality_summary: quality_sql.DATA_QUALITY_SUMMARY,
    quality.column_catalogue: quality_sql.COLUMN_CATALOGUE,
    quality.null_profile: quality_sql.NULL_PROFILE,
    quality.numeric_summary: quality_sql.NUMERIC_SUMMARY,
    quality.cardinality_profile: quality_sql.CARDINALITY_PROFILE,
    quality.top_values: quality_sql.TOP_VALUES,
    quality.case_totals: quality_sql.CASE_TOTALS,
    quality.class_balance: quality_sql.CLASS_BALANCE,
    summaries.executive_summary: summaries_sql.EXECUTIVE_SUMMARY,
    summaries.yearly_growth: summaries_sql.YEARLY_GROWTH,
    summaries.month_seasonality: summaries_sql.MONTH_SEASONALITY,
    summaries.weekday_profile: summaries_sql.WEEKDAY_PROFILE,
    summaries.day_period_profile: summaries_sql.DAY_PERIOD_PROFILE,
    summaries.recent_monthly_counts: summaries_sql.RECENT_MONTHLY_COUNTS,
    summaries.year_month_matrix: summaries_sql.YEAR_MONTH_MATRIX,
    summaries.yearly_variation: summaries_sql.YEARLY_VARIATION,
    summaries.monthly_anomalies: summaries_sql.MONTHLY_ANOMALIES,
    summaries.top_anomalous_months: summaries_sql.TOP_ANOMALOUS_MONTHS,
    summaries.neighbourhood_trends: summaries_sql.NEIGHBOURHOOD_TRENDS,
    summaries.leading_keys: summaries_sql.LEADING_KEYS,
    summaries.shares_with_other: summaries_sql.SHARES_WITH_OTHER,
    summaries.top_keys_by_year: summaries_sql.TOP_KEYS_BY_YEAR,
    summaries.borough_year_matrix: summaries_sql.BOROUGH_YEAR_MATRIX,
    summaries.offence_borough_crosstab: summaries_sql.OFFENCE_BOROUGH_CROSSTAB,
    summaries.neighbourhood_pareto: summaries_sql.NEIGHBOURHOOD_PARETO,
    summaries.concentration_summary: summaries_sql.CONCENTRATION_SUMMARY,
    summaries.leader_concentration: summaries_sql.LEADER_CONCENTRATION,
    summaries.zone_enrichment: summaries_sql.ZONE_ENRICHMENT,
    summaries.tagged_borough_counts: summaries_sql.TAGGED_BOROUGH_COUNTS,
    summaries.hotspot_cells: summaries_sql.HOTSPOT_CELLS,
    series.neighbourhood_daily_series: series_sql.NEIGHBOURHOOD_DAILY_SERIES,
    series.holiday_flags: series_sql.HOLIDAY_FLAGS,
    series.supervised_frame: series_sql.SUPERVISED_FRAME,
    series.neighbourhood_lag_features: series_sql.NEIGHBOURHOOD_LAG_FEATURES,
    series.sequence_windows: series_sql.SEQUENCE_WINDOWS,
    series.weekly_decomposition: series_sql.WEEKLY_DECOMPOSITION,
    series.yearly_decomposition: series_sql.YEARLY_DECOMPOSITION,
    series.autocorrelation: series_sql.AUTOCORRELATION,
    features.event_features: features_sql.EVENT_FEATURES,
    features.location_features: features_sql.LOCATION_FEATURES,
    features.label_vocabulary: features_sql.LABEL_VOCABULARY,
    features.one_hot_labels: features_sql.ONE_HOT_LABELS,
    features.prepare_model_dataset: features_sql.PREPARE_MODEL_DATASET,
    features.daily_category_export: features_sql.DAILY_CATEGORY_EXPORT,
    features.spatial_density_grid: features_sql.SPATIAL_DENSITY_GRID,
    features.trip_feature_vectors: features_sql.TRIP_FEATURE_VECTORS,
    features.tip_label_balance: features_sql.TIP_LABEL_BALANCE,
    evaluation.classifier_metrics: evaluation_sql.CLASSIFIER_METRICS,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.one_vs_rest_auc: evaluation_sql.ONE_VS_REST_AUC,
    evaluation.history_with_forecast: evaluation_sql.HISTORY_WITH_FORECAST,
    evaluation.forecast_alignment: evaluation_sql.FORECAST_ALIGNMENT,
    evaluation.forecast_metrics: evaluation_sql.FORECAST_METRICS,
    evaluation.residual_summary: evaluation_sql.RESIDUAL_SUMMARY,
    evaluation.residual_histogram: evaluation_sql.RESIDUAL_HISTOGRAM,
    evaluation.residual_density: evaluation_sql.RESIDUAL_DENSITY,
    evaluation.ensemble_forecast_errors: evaluation_sql.ENSEMBLE_FORECAST_ERRORS,
    experiments.run_store_upsert: experiments_sql.RUN_STORE_UPSERT,
    experiments.model_leaderboard: experiments_sql.MODEL_LEADERBOARD,
    experiments.task_comparison_tables: experiments_sql.TASK_COMPARISON_TABLES,
    experiments.best_model_per_task: experiments_sql.BEST_MODEL_PER_TASK,
    experiments.challenger_comparison: experiments_sql.CHALLENGER_COMPARISON,
    experiments.training_curve_summary: experiments_sql.TRAINING_CURVE_SUMMARY,
    experiments.network_input_importance: experiments_sql.NETWORK_INPUT_IMPORTANCE,
    experiments.network_sizes: experiments_sql.NETWORK_SIZES,
    live.stream_case_ingest: live_sql.STREAM_CASE_INGEST,
    live.stream_daily_counts: live_sql.STREAM_DAILY_COUNTS,
    live.stream_anomaly_alerts: live_sql.STREAM_ANOMALY_ALERTS,
    live.stream_dashboard_totals: live_sql.STREAM_DASHBOARD_TOTALS,
}

LOOKUP_QUERIES = [
    loading.merge_case_revisions,
    loading.refresh_daily_counts,
    summaries.zone_enrichment,
    series.holiday_flags,
    features.event_features,
    evaluation.residual_histogram,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(
    spark, query, small_dir, odd_dir, uniform_dir, empty_dir
):
    def check_query(data_dir: str) -> None:
        result = query(spark, data_dir)
        assert_matches_sql(result, data_dir, REFERENCE_SQL[query])
        assert_scalable_plan(result)

    run_concurrently(
        spark,
        *(
            partial(check_query, path)
            for path in (small_dir, odd_dir, uniform_dir, empty_dir)
        )
    )


@pytest.mark.parametrize("query", LOOKUP_QUERIES)
def test_query_matches_reference_sql_without_broadcast(
    spark, query, odd_dir, no_broadcast
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [
        summaries.neighbourhood_pareto,
        features.one_hot_labels,
        evaluation.one_vs_rest_auc,
    ],
)
def test_result_survives_executor_loss(spark, query, odd_dir):
    result = query(spark, odd_dir)
    result.toArrow()
    simulate_executor_loss(spark)
    assert_matches_sql(result, odd_dir, REFERENCE_SQL[query])
