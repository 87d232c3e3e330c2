"""DuckDB reference SQL for the `evaluation` queries."""

from blotter.queries.shared_sql import grid_position

_SCORES_CTE = """scores AS (
    SELECT *, (list_position(probabilities, list_max(probabilities)) - 1)::INT AS predicted_class FROM class_scores
    WHERE true_class >= 0 AND true_class < len(probabilities)
        AND len([p FOR p IN probabilities IF isfinite(p)]) = len(probabilities)
)"""

_TOP_CLASSES_CTE = """top AS (
    SELECT model_name, true_class, count(*) AS support FROM scores GROUP BY model_name, true_class
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY support DESC, true_class) <= 10
)"""

_LATEST_FORECASTS_CTE = """standing AS (
    SELECT * FROM issued_forecasts WHERE isfinite(prediction)
    QUALIFY row_number() OVER (PARTITION BY model_name, colonia, fecha ORDER BY issued_at DESC, forecast_id DESC) = 1
), counts AS (SELECT colonia_catalogo AS colonia, fecha_hecho AS fecha, count(*) AS n FROM case_files GROUP BY ALL)"""

_SCORED_FORECASTS_CTE = f"""{_LATEST_FORECASTS_CTE}, scored AS (
    SELECT model_name, colonia, fecha, prediction, coalesce(n, 0) AS actual, actual - prediction AS r
    FROM standing LEFT JOIN counts USING (colonia, fecha) WHERE fecha <= (SELECT max(fecha_hecho) FROM case_files)
)"""

CLASSIFIER_METRICS = f"""
WITH {_SCORES_CTE}
SELECT model_name, count(*) AS n, avg((predicted_class = true_class)::INT) AS accuracy,
    avg((len([q FOR q IN probabilities IF q > own]) < 3)::INT) AS top3_accuracy,
    avg(-ln(greatest(own, 1e-7))) AS log_loss
FROM (SELECT *, probabilities[true_class + 1] AS own FROM scores) GROUP BY model_name
"""

CLASS_REPORT = f"""
WITH {_SCORES_CTE}, {_TOP_CLASSES_CTE}, tallies AS (
    SELECT t.*, count(s.score_id) AS predicted, count(*) FILTER (s.true_class = t.true_class) AS hits
    FROM top t LEFT JOIN (SELECT * FROM scores SEMI JOIN top USING (model_name, true_class)) s
        ON s.model_name = t.model_name AND s.predicted_class = t.true_class
    GROUP BY ALL
), lines AS (
    SELECT model_name, coalesce(true_class::VARCHAR, 'micro') AS row_name,
        coalesce(sum(hits) / nullif(sum(predicted), 0), 0) AS precision_score, sum(hits) / sum(support) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        sum(support)::BIGINT AS support
    FROM tallies GROUP BY model_name, ROLLUP (true_class)
)
SELECT * FROM lines
UNION ALL
SELECT model_name, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM lines WHERE row_name <> 'micro' GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT
FROM lines WHERE row_name <> 'micro' GROUP BY model_name
"""

CONFUSION_MATRIX = f"""
WITH {_SCORES_CTE}, {_TOP_CLASSES_CTE}, cells AS (
    SELECT model_name, a.true_class, b.true_class AS predicted_class FROM top a JOIN top b USING (model_name)
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY model_name, true_class), 0) AS row_share FROM (
    SELECT model_name, true_class, predicted_class, count(score_id) AS n
    FROM cells LEFT JOIN scores USING (model_name, true_class, predicted_class) GROUP BY ALL
)
"""

ONE_VS_REST_AUC = f"""
WITH {_SCORES_CTE}, trials AS (
    SELECT model_name, class_no, true_class = class_no AS is_positive,
        coalesce(probabilities[class_no + 1], 0) AS soft, predicted_class = class_no AS hard
    FROM scores JOIN (SELECT DISTINCT model_name, true_class AS class_no FROM scores) USING (model_name)
), ranked AS (
    SELECT *, (rank() OVER s + count(*) OVER s) / 2 AS soft_rank, (rank() OVER h + count(*) OVER h) / 2 AS hard_rank
    FROM trials
    WINDOW s AS (PARTITION BY model_name, class_no ORDER BY soft),
        h AS (PARTITION BY model_name, class_no ORDER BY hard)
)
SELECT model_name, class_no, count(*) FILTER (is_positive) AS n_positive, count(*) - n_positive AS n_negative,
    (avg(soft_rank) FILTER (is_positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc,
    (avg(hard_rank) FILTER (is_positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS hard_auc
FROM ranked GROUP BY model_name, class_no
"""

HISTORY_WITH_FORECAST = f"""
WITH {_LATEST_FORECASTS_CTE}, days AS (
    SELECT colonia, (SELECT max(fecha_hecho) FROM case_files) + k::INT AS fecha, k <= 0 AS is_past
    FROM (SELECT colonia, unnest(range(-29, 13)) AS k FROM issued_forecasts GROUP BY colonia)
)
SELECT colonia, fecha, CASE WHEN is_past THEN 'history' ELSE 'forecast' END AS kind,
    CASE WHEN is_past THEN coalesce(n, 0) END AS total, CASE WHEN NOT is_past THEN g.prediction END AS prediction
FROM days LEFT JOIN counts USING (colonia, fecha)
LEFT JOIN (SELECT * FROM standing WHERE model_name = 'gru') g USING (colonia, fecha) WHERE fecha IS NOT NULL
"""

FORECAST_ALIGNMENT = f"""
WITH {_SCORED_FORECASTS_CTE}
SELECT colonia, fecha, l.actual, l.prediction AS lstm_prediction, g.prediction AS gru_prediction,
    abs(l.r) AS lstm_error, abs(g.r) AS gru_error
FROM scored l JOIN scored g USING (colonia, fecha) WHERE l.model_name = 'lstm' AND g.model_name = 'gru'
"""

FORECAST_METRICS = f"""
WITH {_SCORED_FORECASTS_CTE}
SELECT model_name, colonia, count(*) AS n, avg(abs(r)) AS mae, avg(r * r) AS mse, sqrt(mse) AS rmse,
    1 - sum(r * r) / nullif(sum(d * d), 0) AS r2, 100 * avg(abs(r) / nullif(actual, 0)) AS mape,
    count(*) FILTER (actual = 0) AS n_zero_actuals
FROM (SELECT *, actual - avg(actual) OVER (PARTITION BY model_name, colonia) AS d FROM scored)
GROUP BY model_name, colonia
"""

RESIDUAL_SUMMARY = f"""
WITH {_SCORED_FORECASTS_CTE}
SELECT model_name, count(*) AS n, avg(r) AS mean_residual, stddev_pop(r) AS std_residual,
    min(r) AS min_residual, max(r) AS max_residual
FROM scored GROUP BY model_name
"""

RESIDUAL_HISTOGRAM = f"""
WITH {_SCORED_FORECASTS_CTE}, bins AS (
    SELECT model_name, min(r) AS low, max(r) - low AS span, unnest(range(50))::INT AS bin_no
    FROM scored GROUP BY model_name
), binned AS (SELECT *, least(floor({grid_position("r", "PARTITION BY model_name")}), 49)::INT AS bin_no FROM scored)
SELECT model_name, bin_no, low + bin_no * span / 50 AS bin_low, low + (bin_no + 1) * span / 50 AS bin_high,
    count(r) AS n
FROM bins LEFT JOIN binned USING (model_name, bin_no) GROUP BY ALL
"""

RESIDUAL_DENSITY = f"""
WITH {_SCORED_FORECASTS_CTE}, points AS (
    SELECT *, low + point_no * span / 199 AS point_value FROM (
        SELECT model_name, min(r) AS low, max(r) - low AS span, stddev_samp(r) * count(*) ** -0.2 AS h,
            unnest(range(200))::INT AS point_no
        FROM scored GROUP BY model_name HAVING max(r) > min(r)
    )
)
SELECT model_name, point_no, point_value,
    avg(exp(-0.5 * ((point_value - r) / h) ** 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN scored USING (model_name) GROUP BY ALL
"""

ENSEMBLE_FORECAST_ERRORS = f"""
WITH {_SCORED_FORECASTS_CTE}
SELECT colonia, fecha, actual, count(*) AS n_models, avg(prediction) AS ensemble_prediction,
    abs(avg(r)) AS ensemble_error, avg(abs(r)) AS member_error
FROM scored GROUP BY ALL
"""
