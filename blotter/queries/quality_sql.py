"""DuckDB SQL equivalents of the queries in `quality`."""

from blotter.queries.shared_sql import (
    TEXT_COLUMNS,
    USABLE_CASES,
    ranked_values,
    union_all,
)
from blotter.sources.schemas import CASE_FILES

_COLUMN_SIZES = union_all(
    f"""SELECT '{field.name}' AS column_name, {position} AS column_no, '{field.dataType.simpleString()}' AS type_name,
        count(*) AS n_rows, count({field.name}) AS n_filled, sum(length({field.name}::VARCHAR)) AS characters
    FROM case_files"""
    for position, field in enumerate(CASE_FILES, 1)
)

DATA_QUALITY_SUMMARY = f"""
SELECT total_rows, distinct_rows, total_rows - distinct_rows AS duplicate_rows,
    100 * duplicate_rows / nullif(total_rows, 0) AS duplicate_pct,
    100 * distinct_rows / nullif(total_rows, 0) AS uniqueness_pct, 21 AS n_columns, 21 * total_rows AS total_cells,
    filled_cells, 100 * filled_cells / nullif(total_cells, 0) AS completeness_pct
FROM (
    SELECT max(n_rows) AS total_rows, sum(n_filled)::BIGINT AS filled_cells,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM case_files)) AS distinct_rows
    FROM {_COLUMN_SIZES}
)
"""

COLUMN_CATALOGUE = f"""
SELECT column_name, column_no, type_name,
    CASE type_name WHEN 'string' THEN 'categorical' WHEN 'date' THEN 'other' ELSE 'numeric' END AS kind,
    CASE WHEN regexp_matches(column_name, 'fecha|date|año|year') THEN 'date'
        WHEN regexp_matches(column_name, 'alcaldia|delegacion|municipio|colonia|zona') THEN 'place'
        WHEN regexp_matches(column_name, 'delito|categoria|tipo|clasificacion') THEN 'offence' END AS column_role,
    column_role IS NOT NULL AND column_no = min(column_no) OVER (PARTITION BY column_role) AS is_main, n_rows,
    CASE WHEN type_name <> 'double' THEN coalesce(characters, 0)::BIGINT END AS text_chars
FROM {_COLUMN_SIZES}
"""

NULL_PROFILE = f"""
SELECT column_name, n_rows - n_filled AS n_null, 100 * n_null / n_rows AS null_pct,
    (row_number() OVER (ORDER BY n_filled, column_name))::INT AS rank_no
FROM {_COLUMN_SIZES} WHERE n_filled < n_rows
"""

NUMERIC_SUMMARY = "SELECT * FROM " + union_all(
    f"""SELECT '{column}' AS column_name, count(*) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM case_files) WHERE isfinite(x)"""
    for column in ("anio_inicio", "anio_hecho", "latitud", "longitud")
)

CARDINALITY_PROFILE = "SELECT *, 100 * n_distinct / nullif(n_rows, 0) AS distinct_pct FROM " + union_all(
    f"""SELECT '{column}' AS column_name, count(DISTINCT [{column}]) AS n_distinct, count(*) AS n_rows,
        count(*) - count({column}) AS n_null FROM case_files"""
    for column in TEXT_COLUMNS
)

TOP_VALUES = f"""
SELECT column_name, rank_no, key_value, n, 100 * n / (SELECT count(*) FROM case_files) AS pct
FROM {ranked_values(*TEXT_COLUMNS)} WHERE rank_no <= 5
"""

CASE_TOTALS = """
SELECT count(*) AS total, count(DISTINCT year(fecha_inicio)) AS distinct_anio,
    count(DISTINCT delito) AS distinct_delito, count(DISTINCT categoria_delito) AS distinct_categoria_delito,
    count(DISTINCT alcaldia_hecho) AS distinct_alcaldia_hecho,
    count(DISTINCT alcaldia_catalogo) AS distinct_alcaldia_catalogo,
    count(DISTINCT colonia_hecho) AS distinct_colonia_hecho,
    count(DISTINCT colonia_catalogo) AS distinct_colonia_catalogo
FROM case_files
"""

CLASS_BALANCE = f"""
SELECT delito, n, 100 * n / sum(n) OVER () AS pct, (row_number() OVER (ORDER BY n DESC, delito))::INT AS rank_no,
    max(n) OVER () / min(n) OVER () AS imbalance_ratio
FROM (SELECT delito, count(*) AS n FROM {USABLE_CASES} WHERE delito IS NOT NULL GROUP BY delito)
"""
