"""DuckDB SQL equivalents of the queries in `summaries`."""

from blotter.queries.shared_sql import HOUR, GRIDDED_CASES, ranked_values

_CASES_WITH_DATE_PARTS = """(SELECT *, year(fecha_inicio)::INT AS anio, month(fecha_inicio)::INT AS mes,
    date_trunc('month', fecha_inicio)::DATE AS month_start FROM case_files WHERE fecha_inicio IS NOT NULL)"""

_YEAR_COLUMNS = ", ".join(
    [
        f"nullif(count(*) FILTER (anio = {year}), 0) AS y{year}"
        for year in range(2016, 2026)
    ]
    + ["nullif(count(*) FILTER (anio NOT BETWEEN 2016 AND 2025), 0) AS other_years"]
)

_TOTAL_ROW_COUNT = "(SELECT count(*) FROM case_files)"

_TREND_AGGREGATES = """100 * (last(n ORDER BY anio) - first(n ORDER BY anio)) / first(n ORDER BY anio) AS change_pct,
    avg(growth) AS mean_growth_pct, last(growth ORDER BY anio) AS latest_growth_pct"""

_EXTREME_YEARS = "first(anio ORDER BY n DESC, anio) AS busiest_year, first(anio ORDER BY n, anio) AS quietest_year"


def _monthly_anomaly_labels(group_key: str) -> str:
    return f"""(SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
        CASE WHEN n > upper_fence THEN 'Pico alto' WHEN n < lower_fence THEN 'Pico bajo' ELSE 'Normal' END AS anomaly
    FROM (
        SELECT *, quantile_cont(n, 0.25) OVER (PARTITION BY area) AS q1,
            quantile_cont(n, 0.75) OVER (PARTITION BY area) AS q3
        FROM (SELECT {group_key} AS area, month_start, count(*) AS n FROM {_CASES_WITH_DATE_PARTS} WHERE area IS NOT NULL GROUP BY ALL)
    ))"""


EXECUTIVE_SUMMARY = f"""
WITH years AS (
    SELECT *, 100 * (n / lag(n) OVER (ORDER BY anio) - 1) AS growth
    FROM (SELECT anio, count(*) AS n FROM {_CASES_WITH_DATE_PARTS} GROUP BY anio)
), months AS (SELECT mes, count(*) AS n FROM {_CASES_WITH_DATE_PARTS} GROUP BY mes),
places AS {ranked_values("alcaldia_hecho")}, offences AS {ranked_values("delito")}
SELECT {_TOTAL_ROW_COUNT} AS total, min(anio) AS first_year, max(anio) AS last_year, count(*) AS n_years,
    avg(n) AS mean_per_year, {_TOTAL_ROW_COUNT} / (12 * (max(anio) - min(anio) + 1)) AS mean_per_month,
    {_TOTAL_ROW_COUNT} / (365 * (max(anio) - min(anio) + 1)) AS mean_per_day, {_EXTREME_YEARS},
    (SELECT first(mes ORDER BY n DESC, mes) FROM months) AS peak_month,
    (SELECT first(mes ORDER BY n, mes) FROM months) AS low_month, {_TREND_AGGREGATES},
    (SELECT count(*) FROM places) AS n_boroughs, (SELECT count(*) FROM offences) AS n_offences,
    (SELECT key_value FROM places WHERE rank_no = 1) AS top_borough,
    (SELECT key_value FROM offences WHERE rank_no = 1) AS top_offence
FROM years
"""

YEARLY_GROWTH = """
SELECT *, 100 * (n / lag(n) OVER (PARTITION BY anio IS NULL ORDER BY anio) - 1) AS growth_pct
FROM (SELECT year(fecha_inicio)::INT AS anio, count(*) AS n FROM case_files GROUP BY ALL)
"""

MONTH_SEASONALITY = f"""
SELECT mes, split_part('Ene Feb Mar Abr May Jun Jul Ago Sep Oct Nov Dic', ' ', mes) AS month_name, n,
    100 * n / avg(n) OVER () AS seasonal_index
FROM (SELECT mes, count(*) AS n FROM {_CASES_WITH_DATE_PARTS} GROUP BY mes)
"""

WEEKDAY_PROFILE = f"""
SELECT weekday_no, split_part('Domingo Lunes Martes Miércoles Jueves Viernes Sábado', ' ', weekday_no)
    AS weekday_name, n
FROM (SELECT (dayofweek(fecha_inicio) + 1)::INT AS weekday_no, count(*) AS n FROM {_CASES_WITH_DATE_PARTS} GROUP BY ALL)
"""

DAY_PERIOD_PROFILE = f"""
SELECT categoria_delito, (isodow(fecha_hecho) >= 6)::INT AS is_weekend,
    CASE WHEN h <= 6 THEN 'Madrugada' WHEN h <= 12 THEN 'Mañana' WHEN h <= 18 THEN 'Tarde'
        WHEN h <= 23 THEN 'Noche' END AS day_period, count(*) AS n
FROM (SELECT *, {HOUR} AS h FROM case_files WHERE fecha_hecho IS NOT NULL) GROUP BY ALL
"""

RECENT_MONTHLY_COUNTS = f"SELECT anio, mes, month_start, count(*) AS n FROM {_CASES_WITH_DATE_PARTS} WHERE anio >= 2020 GROUP BY ALL"

YEAR_MONTH_MATRIX = (
    f"SELECT mes, {_YEAR_COLUMNS} FROM {_CASES_WITH_DATE_PARTS} GROUP BY mes"
)

YEARLY_VARIATION = f"""
SELECT *, 100 * monthly_std / monthly_mean AS variation_pct
FROM (SELECT anio, count(*) AS n, stddev_samp(mes) AS month_number_std FROM {_CASES_WITH_DATE_PARTS} GROUP BY anio)
JOIN (
    SELECT anio, count(*) AS n_months, avg(m) AS monthly_mean, stddev_samp(m) AS monthly_std
    FROM (SELECT anio, mes, count(*) AS m FROM {_CASES_WITH_DATE_PARTS} GROUP BY ALL) GROUP BY anio
) USING (anio)
"""

MONTHLY_ANOMALIES = f"""
SELECT month_start, n, lower_fence, upper_fence, anomaly, avg(n) OVER () AS mean_n,
    mean_n - 2 * stddev_samp(n) OVER () AS band_low, mean_n + 2 * stddev_samp(n) OVER () AS band_high
FROM {_monthly_anomaly_labels("'city'")}
"""

TOP_ANOMALOUS_MONTHS = f"""
SELECT area AS colonia_catalogo, (row_number() OVER (PARTITION BY area ORDER BY n DESC, month_start))::INT AS rank_no,
    month_start, n, anomaly
FROM {_monthly_anomaly_labels("colonia_catalogo")} WHERE anomaly <> 'Normal' QUALIFY rank_no <= 5
"""

NEIGHBOURHOOD_TRENDS = f"""
SELECT colonia_catalogo, sum(n)::BIGINT AS total, min(anio) AS first_year, max(anio) AS last_year,
    {_TREND_AGGREGATES}, {_EXTREME_YEARS}
FROM (
    SELECT *, 100 * (n / lag(n) OVER (PARTITION BY colonia_catalogo ORDER BY anio) - 1) AS growth
    FROM (SELECT colonia_catalogo, anio, count(*) AS n FROM {_CASES_WITH_DATE_PARTS} WHERE colonia_catalogo IS NOT NULL GROUP BY ALL)
) GROUP BY colonia_catalogo
"""

LEADING_KEYS = f"""
SELECT column_name, rank_no, key_value, n, 100 * n / {_TOTAL_ROW_COUNT} AS pct,
    (sum(n) OVER (PARTITION BY column_name ORDER BY rank_no))::BIGINT AS running_n,
    100 * running_n / sum(n) OVER (PARTITION BY column_name) AS running_pct
FROM {ranked_values("alcaldia_hecho", "delito", "categoria_delito")}
WHERE rank_no <= CASE column_name WHEN 'alcaldia_hecho' THEN 16 WHEN 'delito' THEN 20 ELSE 15 END
"""

SHARES_WITH_OTHER = f"""
SELECT column_name, least(r, k + 1) AS rank_no, CASE WHEN r > k THEN 'Otros' ELSE v END AS key_value,
    r > k AS is_other, sum(m)::BIGINT AS n, 100 * sum(m) / {_TOTAL_ROW_COUNT} AS pct
FROM (
    SELECT column_name, key_value AS v, n AS m, rank_no AS r, CASE column_name WHEN 'delito' THEN 15 ELSE 10 END AS k
    FROM {ranked_values("alcaldia_hecho", "delito")}
) GROUP BY 1, 2, 3, 4
"""

TOP_KEYS_BY_YEAR = " UNION ALL ".join(
    f"""SELECT column_name, key_value, year(fecha_inicio)::INT AS anio, count(*) AS n
    FROM case_files JOIN {ranked_values(col_name)} ON {col_name} = key_value WHERE rank_no <= {top_n} GROUP BY ALL"""
    for col_name, top_n in (("alcaldia_hecho", 10), ("delito", 5))
)

BOROUGH_YEAR_MATRIX = f"""
SELECT alcaldia_hecho, {_YEAR_COLUMNS} FROM {_CASES_WITH_DATE_PARTS}
WHERE alcaldia_hecho IN (SELECT key_value FROM {ranked_values("alcaldia_hecho")} WHERE rank_no <= 10)
GROUP BY alcaldia_hecho
"""

OFFENCE_BOROUGH_CROSSTAB = f"""
WITH leaders AS (
    SELECT * FROM {ranked_values("delito", "alcaldia_hecho")} WHERE rank_no <= 10 AND key_value IS NOT NULL
), cells AS (
    SELECT key_value AS delito,
        unnest((SELECT list(key_value) FROM leaders WHERE column_name = 'alcaldia_hecho')) AS alcaldia_hecho
    FROM leaders WHERE column_name = 'delito'
)
SELECT delito, alcaldia_hecho, count(carpeta_id) AS n
FROM cells LEFT JOIN case_files USING (delito, alcaldia_hecho) GROUP BY ALL
"""

NEIGHBOURHOOD_PARETO = f"""
SELECT rank_no::BIGINT AS rank_no, key_value AS colonia_hecho, n, (sum(n) OVER (ORDER BY rank_no))::BIGINT AS running_n,
    100 * running_n / {_TOTAL_ROW_COUNT} AS running_pct
FROM {ranked_values("colonia_hecho")}
"""

_CONCENTRATION_AGGREGATES = """column_name, count(*) AS n_keys, count(*) FILTER (is_core) AS n_core,
    coalesce(sum(n) FILTER (is_core), 0)::BIGINT AS core_rows, 100 * n_core / n_keys AS core_pct"""

CONCENTRATION_SUMMARY = f"""
SELECT {_CONCENTRATION_AGGREGATES} FROM (
    SELECT *, 5 * sum(n) OVER (PARTITION BY column_name ORDER BY rank_no) <= 4 * {_TOTAL_ROW_COUNT} AS is_core
    FROM {ranked_values("alcaldia_hecho", "colonia_hecho", "delito")}
) GROUP BY column_name
"""

LEADER_CONCENTRATION = f"""
SELECT {_CONCENTRATION_AGGREGATES} FROM (
    SELECT *, 5 * running_n <= 4 * max(running_n) OVER (PARTITION BY column_name) AS is_core
    FROM ({LEADING_KEYS}) WHERE column_name <> 'categoria_delito'
) GROUP BY column_name
"""

ZONE_ENRICHMENT = """
SELECT carpeta_id, fecha_hecho, delito, alcaldia_catalogo, zona
FROM case_files JOIN boroughs ON alcaldia_catalogo = alcaldia
"""

TAGGED_BOROUGH_COUNTS = """
SELECT alcaldia_hecho, 'Central' AS zona, count(*) AS n FROM case_files
JOIN (SELECT DISTINCT alcaldia_hecho FROM case_files ORDER BY 1 NULLS LAST LIMIT 10) USING (alcaldia_hecho) GROUP BY ALL
"""

HOTSPOT_CELLS = f"""
WITH cells AS (SELECT categoria_delito, lat_bin, lon_bin, count(*) AS cell_n FROM {GRIDDED_CASES} GROUP BY ALL),
blocks AS (
    SELECT a.*, sum(b.cell_n)::BIGINT AS block_n FROM cells a JOIN cells b ON a.categoria_delito = b.categoria_delito
        AND abs(a.lat_bin - b.lat_bin) <= 1 AND abs(a.lon_bin - b.lon_bin) <= 1
    GROUP BY ALL
)
SELECT categoria_delito,
    (row_number() OVER (PARTITION BY categoria_delito ORDER BY block_n DESC, cell_n DESC, lat_bin, lon_bin))::INT
        AS rank_no,
    lat_bin, lon_bin, cell_n, block_n
FROM blocks QUALIFY rank_no <= 10
"""
