"""DuckDB reference SQL for the `experiments` queries."""

from blotter.sources.schemas import RUN_METRICS

_CURRENT_RUNS = """(SELECT *,
    CASE WHEN model_name IN ('mlp', 'cnn') THEN test_accuracy WHEN model_name IN ('lstm', 'gru') THEN test_mae
        WHEN model_name = 'autoencoder' THEN mean_reconstruction_error END AS metric
    FROM model_runs
    QUALIFY row_number() OVER (PARTITION BY study_id, model_name ORDER BY finished_at DESC, run_id DESC) = 1)"""


def _pct_change(column: str) -> str:
    challenger = f"c.{column}::DOUBLE"
    baseline = f"b.{column}::DOUBLE"
    return f"CASE WHEN isfinite({challenger}) AND isfinite({baseline}) THEN 100 * ({challenger} - {baseline}) / nullif({baseline}, 0) END"


RUN_STORE_UPSERT = f"""
SELECT study_id, model_name, run_id, finished_at, params_json, num_parameters,
    len([m FOR m IN [{", ".join(RUN_METRICS)}] IF isfinite(m)])::INT AS n_metrics,
    coalesce(len(epoch_losses), 0)::INT AS n_epochs_logged
FROM {_CURRENT_RUNS}
"""

MODEL_LEADERBOARD = f"""
SELECT study_id, model_name, task, main_metric, CASE WHEN isfinite(metric) THEN factor * metric END AS metric_value,
    num_parameters, num_epochs_trained
FROM {_CURRENT_RUNS} JOIN (VALUES
    ('mlp', 'Clasificación', 'Accuracy', 100), ('cnn', 'Clasificación Espacial', 'Accuracy', 100),
    ('lstm', 'Serie Temporal', 'MAE', 1), ('gru', 'Serie Temporal', 'MAE', 1),
    ('autoencoder', 'Detección Anomalías', 'Reconstruction Error', 1)
) AS known(model_name, task, main_metric, factor) USING (model_name)
"""

_FORECAST_METRICS = ", ".join(
    f"CASE WHEN task = 'forecasting' AND isfinite(test_{name}) THEN test_{name} END AS {name}"
    for name in ("mae", "rmse", "r2", "mape")
)

TASK_COMPARISON_TABLES = f"""
SELECT study_id, if(model_name IN ('mlp', 'cnn'), 'classification', 'forecasting') AS task, model_name,
    CASE WHEN task = 'classification' AND isfinite(test_accuracy) THEN 100 * test_accuracy END AS accuracy_pct,
    CASE WHEN model_name <> 'mlp' THEN NULL WHEN test_top3_accuracy IS NULL THEN 0
        WHEN isfinite(test_top3_accuracy) THEN 100 * test_top3_accuracy END AS top3_accuracy_pct,
    {_FORECAST_METRICS}, num_parameters, num_epochs_trained
FROM {_CURRENT_RUNS} WHERE model_name IN ('mlp', 'cnn', 'lstm', 'gru')
"""

BEST_MODEL_PER_TASK = f"""
SELECT study_id, CASE WHEN model_name IN ('mlp', 'cnn') THEN 'classification'
        WHEN model_name = 'autoencoder' THEN 'anomalies' ELSE 'forecasting' END AS task,
    model_name, metric AS metric_value, count(*) OVER (PARTITION BY study_id, task) AS n_candidates
FROM {_CURRENT_RUNS} WHERE isfinite(metric)
QUALIFY row_number() OVER (PARTITION BY study_id, task
    ORDER BY CASE task WHEN 'classification' THEN -metric ELSE metric END, model_name IN ('mlp', 'gru')) = 1
"""

CHALLENGER_COMPARISON = f"""
SELECT study_id, {_pct_change("test_mae")} AS mae_change_pct, {_pct_change("test_rmse")} AS rmse_change_pct,
    {_pct_change("test_r2")} AS r2_change_pct, {_pct_change("test_mape")} AS mape_change_pct,
    {_pct_change("num_parameters")} AS size_change_pct, c.num_epochs_trained - b.num_epochs_trained AS epochs_change,
    ['worse', 'smaller', 'lower_error', 'better'][1 + 2 * (mae_change_pct < 0)::INT + (size_change_pct < 0)::INT]
        AS verdict
FROM {_CURRENT_RUNS} b JOIN {_CURRENT_RUNS} c USING (study_id) WHERE b.model_name = 'lstm' AND c.model_name = 'gru'
"""

TRAINING_CURVE_SUMMARY = """
WITH epochs AS (
    SELECT run_id, model_name, n_rounds, i::INT AS i, CASE WHEN isfinite(e.val_loss) THEN e.val_loss END AS v FROM (
        SELECT *, len(epoch_losses)::INT AS n_rounds, unnest(epoch_losses) AS e,
            generate_subscripts(epoch_losses, 1) AS i
        FROM (SELECT DISTINCT ON (run_id) * FROM model_runs)
    )
), gains AS (
    SELECT *, max(i) FILTER (is_gain) OVER w AS best_round, min(v) OVER w AS best_val_loss FROM (
        SELECT *, v < coalesce(min(v) OVER (
            PARTITION BY run_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf') AS is_gain
        FROM epochs
    ) WINDOW w AS (PARTITION BY run_id ORDER BY i)
)
SELECT run_id, model_name, n_rounds, i AS stop_round, best_round, best_val_loss, n_rounds - i AS rounds_wasted
FROM gains
WHERE best_round IS NOT NULL
    AND (i = n_rounds OR i - best_round = CASE WHEN model_name IN ('lstm', 'gru') THEN 15 ELSE 10 END)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY i) = 1
"""

NETWORK_INPUT_IMPORTANCE = """
SELECT network_name, from_unit,
    (row_number() OVER (PARTITION BY network_name ORDER BY avg(abs(weight)) DESC, from_unit))::INT AS rank_no,
    avg(abs(weight)) AS importance
FROM network_weights WHERE layer_no = 1 AND from_unit >= 0 GROUP BY network_name, from_unit QUALIFY rank_no <= 20
"""

NETWORK_SIZES = """
SELECT network_name, count(DISTINCT layer_no) AS n_layers,
    count(DISTINCT from_unit) FILTER (layer_no = 1 AND from_unit >= 0) AS n_inputs,
    count(*) FILTER (from_unit = -1) AS n_biases, count(*) AS num_parameters
FROM network_weights GROUP BY network_name
"""
