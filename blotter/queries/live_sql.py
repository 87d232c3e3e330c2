"""DuckDB SQL batch equivalents of the streaming queries in `live`, computed over the full table."""

STREAM_CASE_INGEST = (
    "SELECT DISTINCT *, year(fecha_inicio)::INT AS anio_parte FROM case_files"
)

STREAM_DAILY_COUNTS = """
SELECT fecha_hecho AS fecha, categoria_delito, count(*) AS total FROM case_files
WHERE anio_hecho >= 2016 AND fecha_hecho IS NOT NULL GROUP BY ALL
"""

STREAM_ANOMALY_ALERTS = """
WITH days AS (SELECT alcaldia_catalogo, fecha_inicio AS fecha, count(*) AS n FROM case_files GROUP BY ALL),
fences AS (
    SELECT alcaldia_catalogo, 2.5 * quantile_cont(n, 0.75) - 1.5 * quantile_cont(n, 0.25) AS upper_fence
    FROM days WHERE year(fecha) < 2024 GROUP BY ALL
)
SELECT * FROM days JOIN fences USING (alcaldia_catalogo) WHERE year(fecha) >= 2024 AND n > upper_fence
"""

STREAM_DASHBOARD_TOTALS = """
SELECT alcaldia_catalogo, count(*) AS total, count(DISTINCT [delito]) AS n_offences,
    min(fecha_inicio) AS first_opened, max(fecha_inicio) AS last_opened,
    nullif(count(*) FILTER (is_latest), 0) AS latest_year_n,
    total / (365 * (year(last_opened) - year(first_opened) + 1)) AS mean_per_day
FROM (
    SELECT *, year(fecha_inicio) = max(year(fecha_inicio)) OVER (PARTITION BY alcaldia_catalogo) AS is_latest
    FROM case_files
)
GROUP BY alcaldia_catalogo
"""
