"""DuckDB SQL equivalents of the queries in `series`."""

from blotter.queries.shared_sql import gap_free_series

_NEIGHBOURHOODS = gap_free_series("colonia_catalogo")

HOLIDAYS = """(SELECT fecha, count(*) AS n_rules FROM (
    SELECT month_no, y, first_day + CASE WHEN day_no IS NOT NULL THEN day_no - 1
        WHEN weekday_no BETWEEN 1 AND 7 THEN (weekday_no + 6 - dayofweek(first_day)) % 7 + 7 * (week_no - 1)
    END::INT AS fecha
    FROM (
        SELECT *, make_date(y, month_no, 1) AS first_day FROM (
            SELECT *, unnest(generate_series(first_year, coalesce(last_year, 2200), every_years)) AS y
            FROM holiday_rules WHERE every_years >= 1 AND month_no BETWEEN 1 AND 12
        )
    )
) WHERE month(fecha) = month_no AND year(fecha) = y GROUP BY fecha)"""

_FEATURE_EXPRESSIONS = f"""{", ".join(f"lag(total, {lag}) OVER w AS lag_{lag}" for lag in (1, 2, 3, 4, 5, 6, 7, 14, 30))},
    avg(total) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
    stddev_samp(total) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
    avg(total) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_mean_30,
    (dayofweek(fecha) + 1)::INT AS day_of_week, day(fecha)::INT AS day_of_month, month(fecha)::INT AS month_no,
    (isodow(fecha) >= 6)::INT AS is_weekend"""


def _decomposition(key: str, period: int) -> str:
    return f"""
    WITH trends AS (
        SELECT *, CASE WHEN count(*) OVER centred = {period} THEN avg(total) OVER centred END AS trend,
            (row_number() OVER w - 1) % {period} AS phase
        FROM {gap_free_series(key)}
        WINDOW w AS (PARTITION BY {key} ORDER BY fecha),
            centred AS (w ROWS BETWEEN {period // 2} PRECEDING AND {period // 2} FOLLOWING)
        QUALIFY count(*) OVER (PARTITION BY {key}) >= {2 * period}
    ), phases AS (
        SELECT {key}, phase, a - avg(a) OVER (PARTITION BY {key}) AS seasonal
        FROM (SELECT {key}, phase, avg(total - trend) AS a FROM trends GROUP BY ALL)
    )
    SELECT {key}, fecha, total, trend, seasonal, total - trend - seasonal AS residual
    FROM trends JOIN phases USING ({key}, phase)
    """


NEIGHBOURHOOD_DAILY_SERIES = f"""
SELECT *, CASE WHEN count(*) OVER w = 30 THEN avg(total) OVER w END AS moving_avg_30 FROM {_NEIGHBOURHOODS}
WINDOW w AS (PARTITION BY colonia_catalogo ORDER BY fecha ROWS 29 PRECEDING)
"""

HOLIDAY_FLAGS = f"""
SELECT fecha, total, coalesce(h.n_rules, 0) AS n_rules, (h.n_rules IS NOT NULL)::INT AS is_holiday
FROM (SELECT fecha_hecho AS fecha, count(*) AS total FROM case_files WHERE fecha IS NOT NULL GROUP BY ALL)
LEFT JOIN {HOLIDAYS} h USING (fecha)
"""

SUPERVISED_FRAME = f"""
SELECT fecha, total, {_FEATURE_EXPRESSIONS}, (n_rules IS NOT NULL)::INT AS is_holiday,
    CASE WHEN year(fecha) < 2024 THEN 'train' ELSE 'test' END AS split_name
FROM (
    SELECT fecha_hecho AS fecha, count(*) AS total FROM case_files
    WHERE anio_hecho >= 2016 AND fecha IS NOT NULL GROUP BY ALL
) LEFT JOIN {HOLIDAYS} USING (fecha)
WINDOW w AS (ORDER BY fecha) QUALIFY row_number() OVER w > 30
"""

NEIGHBOURHOOD_LAG_FEATURES = f"""
SELECT *, {_FEATURE_EXPRESSIONS} FROM {_NEIGHBOURHOODS}
WINDOW w AS (PARTITION BY colonia_catalogo ORDER BY fecha) QUALIFY row_number() OVER w > 30
"""

SEQUENCE_WINDOWS = f"""
WITH scaled AS (
    SELECT *, coalesce((total - min(total) OVER p) / nullif(max(total) OVER p - min(total) OVER p, 0), 0) AS x
    FROM {gap_free_series("alcaldia_catalogo")} WINDOW p AS (PARTITION BY alcaldia_catalogo)
), windows AS (
    SELECT alcaldia_catalogo, fecha,
        list(x) OVER (PARTITION BY alcaldia_catalogo ORDER BY fecha ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
            AS inputs,
        x AS target_value, row_number() OVER (PARTITION BY alcaldia_catalogo ORDER BY fecha) - 30 AS i,
        (count(*) OVER (PARTITION BY alcaldia_catalogo) - 30)::DOUBLE AS m
    FROM scaled
)
SELECT * EXCLUDE (i, m), CASE WHEN i <= floor(m * 0.7) THEN 'train'
    WHEN i <= floor(m * 0.7) + floor(m * 0.15) THEN 'validation' ELSE 'test' END AS split_name
FROM windows WHERE i > 0
"""

WEEKLY_DECOMPOSITION = _decomposition("colonia_catalogo", 7)

YEARLY_DECOMPOSITION = _decomposition("categoria_delito", 365)

AUTOCORRELATION = f"""
WITH centred AS (
    SELECT colonia_catalogo, count(*) AS n, list(d ORDER BY fecha) AS x, unnest(range(51))::INT AS lag_no
    FROM (SELECT *, total - avg(total) OVER (PARTITION BY colonia_catalogo) AS d FROM {_NEIGHBOURHOODS})
    GROUP BY colonia_catalogo HAVING n > 50 AND max(total) > min(total)
)
SELECT colonia_catalogo, lag_no, acf, CASE WHEN lag_no = 0 THEN 0 ELSE 1.96 * sqrt((2 * sum(acf * acf) OVER (
    PARTITION BY colonia_catalogo ORDER BY lag_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1) / n)
    END AS band
FROM (SELECT *, list_dot_product(x[1 + lag_no:], x[:n - lag_no]) / list_dot_product(x, x) AS acf FROM centred)
"""
