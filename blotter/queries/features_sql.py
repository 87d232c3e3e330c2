"""DuckDB SQL equivalents of the queries in `features`."""

import re

from blotter.plans.features import FEATURES
from blotter.queries.shared_sql import (
    HOUR,
    GRIDDED_CASES,
    USABLE_CASES,
    grid_position,
    union_all,
    z_score,
)


def _label_code(column: str) -> str:
    return f"(dense_rank() OVER (ORDER BY coalesce({column}, 'UNKNOWN')) - 1)::INT"


_WITH_DENSITY = f"""(SELECT *, CASE WHEN d IS NOT NULL
        THEN coalesce((d - min(d) OVER ()) / nullif(max(d) OVER () - min(d) OVER (), 0), 0) END AS d_norm
    FROM (SELECT *, nullif(count(alcaldia_hecho) OVER (PARTITION BY alcaldia_hecho), 0) AS d FROM {USABLE_CASES}))"""

EVENT_FEATURES = f"""
SELECT carpeta_id, year(fecha_hecho)::INT AS anio, month(fecha_hecho)::INT AS mes, day(fecha_hecho)::INT AS dia,
    (isodow(fecha_hecho) - 1)::INT AS dia_semana, quarter(fecha_hecho)::INT AS trimestre,
    week(fecha_hecho)::INT AS semana_anio, sin(2 * pi() * mes / 12) AS mes_sin, cos(2 * pi() * mes / 12) AS mes_cos,
    sin(2 * pi() * dia_semana / 7) AS dia_semana_sin, cos(2 * pi() * dia_semana / 7) AS dia_semana_cos,
    (dia_semana >= 5)::INT AS es_fin_semana, {z_score("latitud")} AS latitud_norm,
    {z_score("longitud")} AS longitud_norm,
    coalesce(d_norm, 0) AS densidad_alcaldia_norm, coalesce(h, 0) AS hora,
    coalesce(sin(2 * pi() * h / 24), 0) AS hora_sin, coalesce(cos(2 * pi() * h / 24), 0) AS hora_cos,
    {_label_code("categoria_delito")} AS categoria_delito_encoded, {_label_code("alcaldia_hecho")} AS alcaldia_hecho_encoded,
    {_label_code("fiscalia")} AS fiscalia_encoded, {_label_code("delito")} AS delito_encoded
FROM (SELECT *, {HOUR} AS h FROM {_WITH_DENSITY})
"""

LOCATION_FEATURES = f"""
SELECT carpeta_id, greatest(ceil({grid_position("latitud")}) - 1, 0)::INT AS lat_bin,
    greatest(ceil({grid_position("longitud")}) - 1, 0)::INT AS lon_bin,
    d AS densidad_alcaldia, d_norm AS densidad_alcaldia_norm
FROM {_WITH_DENSITY}
"""

LABEL_VOCABULARY = "SELECT * FROM " + union_all(
    f"""SELECT '{column}' AS column_name, code_no, coalesce({column}, 'UNKNOWN') AS key_value, count(*) AS n
    FROM (SELECT *, {_label_code(column)} AS code_no FROM {USABLE_CASES} QUALIFY count({column}) OVER () > 0) GROUP BY ALL"""
    for column in ("delito", "categoria_delito", "alcaldia_hecho", "fiscalia")
)

ONE_HOT_LABELS = f"""
SELECT carpeta_id, true_class, [(i = true_class)::INT FOR i IN range(k)] AS indicators
FROM (SELECT *, max(true_class) OVER () + 1 AS k
    FROM (SELECT carpeta_id, {_label_code("delito")} AS true_class FROM {USABLE_CASES}))
"""

_SCALED_FEATURES = ", ".join(
    f"""({feature} - (SELECT avg({feature}) FROM train))
        / (SELECT CASE WHEN max({feature}) > min({feature}) THEN stddev_pop({feature}) ELSE 1 END FROM train)"""
    for feature in FEATURES
)

# The five primes of the XXH64 hash function.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def _xxhash64(value: str, seed: str) -> str:
    """Build SQL for the XXH64 hash of a 64-bit integer, using 128-bit arithmetic masked to 64 bits at each step."""
    steps = (
        f"h * {_P2}",
        "(h << 31) | (h >> 33)",
        f"xor(h * {_P1}, {seed} + {_P5 + 8})",
        "(h << 27) | (h >> 37)",
        f"h * {_P1} + {_P4}",
        f"xor(h, h >> 33) * {_P2}",
        f"xor(h, h >> 29) * {_P3}",
        "xor(h, h >> 32)",
    )
    hash_expr = f"[({value}::HUGEINT & ((1::HUGEINT << 64) - 1))::UHUGEINT]"
    for step in steps:
        hash_expr = f"[({step}) & {2**64 - 1} FOR h IN {hash_expr}]"
    return f"{hash_expr}[1]"


_SPLIT_HASH = re.sub(
    r"\d{19,}",
    r"\g<0>::UHUGEINT",
    _xxhash64("carpeta_id", _xxhash64("42", "42::UHUGEINT")),
)

PREPARE_MODEL_DATASET = f"""
WITH examples AS MATERIALIZED (
    SELECT *, CASE WHEN draw < 0.6 THEN 'train' WHEN draw < 0.8 THEN 'validation' ELSE 'test' END AS split_name
    FROM (SELECT *, ({_SPLIT_HASH} >> 32)::BIGINT / 2 ** 32 AS draw FROM ({EVENT_FEATURES}))
), train AS (SELECT * FROM examples WHERE split_name = 'train')
SELECT carpeta_id, split_name, delito_encoded AS true_class, [{_SCALED_FEATURES}] AS features FROM examples
"""

DAILY_CATEGORY_EXPORT = f"""
WITH kept AS (
    SELECT carpeta_id, fecha_hecho AS fecha, categoria_delito FROM {USABLE_CASES} WHERE categoria_delito IS NOT NULL
), cells AS (
    SELECT fecha, count(*) AS day_total, unnest((SELECT list(DISTINCT categoria_delito) FROM kept)) AS categoria_delito
    FROM kept GROUP BY fecha
)
SELECT fecha, categoria_delito, count(carpeta_id) AS n, day_total
FROM cells LEFT JOIN kept USING (fecha, categoria_delito) GROUP BY ALL
"""

SPATIAL_DENSITY_GRID = f"""
WITH cells AS (
    SELECT *, (cell // 50)::INT AS lat_bin, (cell % 50)::INT AS lon_bin FROM (
        SELECT min(latitud) AS south, max(latitud) - south AS height, min(longitud) AS west,
            max(longitud) - west AS width, unnest(range(2500)) AS cell
        FROM {USABLE_CASES} HAVING count(*) > 0
    )
)
SELECT lat_bin, lon_bin, south + lat_bin * height / 50 AS lat_low, south + (lat_bin + 1) * height / 50 AS lat_high,
    west + lon_bin * width / 50 AS lon_low, west + (lon_bin + 1) * width / 50 AS lon_high, count(carpeta_id) AS n
FROM cells LEFT JOIN {GRIDDED_CASES} USING (lat_bin, lon_bin) GROUP BY ALL
"""

TRIP_FEATURE_VECTORS = f"""
WITH kept AS (
    SELECT trip_id, hour(tpep_pickup_datetime) AS h, dayofweek(tpep_pickup_datetime) + 1 AS d,
        [{z_score("trip_distance")}, {z_score("passenger_count")}, {z_score("trip_duration")}] AS scaled
    FROM taxi_trips
    WHERE h IS NOT NULL AND passenger_count IS NOT NULL AND trip_duration IS NOT NULL AND isfinite(trip_distance)
), hours AS (SELECT h, (row_number() OVER (ORDER BY count(*) DESC, h::VARCHAR) - 1)::INT AS hour_index
    FROM kept GROUP BY h),
days AS (SELECT d, (row_number() OVER (ORDER BY count(*) DESC, d::VARCHAR) - 1)::INT AS day_index FROM kept GROUP BY d)
SELECT trip_id, hour_index, day_index, scaled || [(i = hour_index)::DOUBLE FOR i IN range(last_hour)]
    || [(i = day_index)::DOUBLE FOR i IN range(last_day)] AS features
FROM (
    SELECT *, max(hour_index) OVER () AS last_hour, max(day_index) OVER () AS last_day
    FROM kept JOIN hours USING (h) JOIN days USING (d)
)
"""

TIP_LABEL_BALANCE = """
SELECT threshold_pct, CASE WHEN isfinite(fare_amount) AND isfinite(tip_amount) AND fare_amount > 0
    AND tip_amount / fare_amount > threshold_pct / 100 THEN 1 ELSE 0 END AS tip_label,
    count(*) AS n, 100 * n / (SELECT count(*) FROM taxi_trips) AS pct
FROM (SELECT *, unnest([20, 10]) AS threshold_pct FROM taxi_trips) GROUP BY 1, 2
"""
