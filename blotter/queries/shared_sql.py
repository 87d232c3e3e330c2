"""DuckDB SQL subqueries and expressions shared across queries."""

TEXT_COLUMNS = (
    "mes_inicio hora_inicio mes_hecho hora_hecho delito categoria_delito competencia alcaldia_hecho "
    "alcaldia_catalogo colonia_hecho colonia_catalogo fiscalia agencia unidad_investigacion"
).split()

USABLE_CASES = "(SELECT * FROM case_files WHERE fecha_hecho IS NOT NULL AND isfinite(latitud) AND isfinite(longitud))"

HOUR = """CASE WHEN regexp_full_match(hora_hecho, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
        AND try_cast(split_part(hora_hecho, ':', 1) AS INT) <= 23
        AND try_cast(split_part(hora_hecho, ':', 2) AS INT) <= 59
        AND try_cast(split_part(hora_hecho, ':', 3) AS INT) <= 59
    THEN try_cast(split_part(hora_hecho, ':', 1) AS INT) END"""


def union_all(queries) -> str:
    """Combine queries into one subquery with UNION ALL."""
    return "(" + " UNION ALL ".join(f"({query})" for query in queries) + ")"


def ranked_values(*columns: str) -> str:
    """Build a subquery with the count and frequency rank of each value in the given case columns."""
    return union_all(
        f"""SELECT '{column}' AS column_name, {column} AS key_value, count(*) AS n,
            (row_number() OVER (ORDER BY count(*) DESC, {column} NULLS LAST))::INT AS rank_no
        FROM case_files GROUP BY {column}""" for column in columns
    )


def grid_position(column: str, window_spec: str = "") -> str:
    """Build an expression that min-max scales a column to a grid position in [0, 50]."""
    min_expr = f"min({column}) OVER ({window_spec})"
    max_expr = f"max({column}) OVER ({window_spec})"
    return f"coalesce(({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0) * 50, 0)"


def z_score(column: str) -> str:
    """Build a z-score expression using the sample standard deviation. Constant columns evaluate to 0."""
    return f"""CASE WHEN max({column}) OVER () > min({column}) OVER ()
        THEN ({column} - avg({column}) OVER ()) / stddev_samp({column}) OVER () ELSE 0 END"""


GRIDDED_CASES = f"""(SELECT *, least(floor({grid_position("latitud")}), 49)::INT AS lat_bin,
    least(floor({grid_position("longitud")}), 49)::INT AS lon_bin FROM {USABLE_CASES})"""


def gap_free_series(key: str) -> str:
    """Build a subquery of daily counts per key from 2016 onward, filling missing dates with zero."""
    return f"""(WITH counts AS (
        SELECT {key}, fecha_hecho AS fecha, count(*) AS n FROM case_files
        WHERE {key} IS NOT NULL AND year(fecha_hecho) >= 2016 GROUP BY ALL
    ), days AS (
        SELECT {key}, unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
        FROM counts GROUP BY {key}
    )
    SELECT {key}, fecha, coalesce(n, 0) AS total FROM days LEFT JOIN counts USING ({key}, fecha))"""
