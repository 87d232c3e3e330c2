"""DuckDB SQL equivalents of the queries in `loading`."""

from blotter.sources.schemas import CASE_FILES

_CSV_FIELD_PATTERN = r"""("([^"]|"")*"|[^",\r\n]*)"""
_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in CASE_FILES}
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": r"\d{4}-\d\d-\d\d",
}
_CASE_COLUMNS = ", ".join(_COLUMN_TYPES)


def _parse_field(raw_expr: str, type_name: str) -> str:
    if type_name == "string":
        return raw_expr
    year_check = f" AND {raw_expr} NOT LIKE '0000%'" if type_name == "date" else ""
    format_check = f"regexp_full_match({raw_expr}, '{_TYPE_PATTERNS[type_name]}')"
    return f"CASE WHEN {format_check}{year_check} THEN try_cast({raw_expr} AS {type_name}) END"


_RECORDS = f"""(SELECT *, CASE WHEN regexp_full_match(csv_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{20}}') THEN [
        nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(csv_text || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] END AS fields FROM case_csv WHERE line_no > 0)"""

_VALUES = {
    column: (f"fields[{i}]", _parse_field(f"fields[{i}]", type_name))
    for i, (column, type_name) in enumerate(_COLUMN_TYPES.items(), 1)
}

TYPED_RECORDS = f"""
SELECT {", ".join(f"{parsed_expr} AS {column}" for column, (_, parsed_expr) in _VALUES.items())}
FROM {_RECORDS} WHERE fields IS NOT NULL
"""

CSV_TYPE_INFERENCE = f"""
WITH names AS (SELECT unnest({list(_COLUMN_TYPES)}) AS column_name, unnest(range(1, 22)) AS i),
cells AS (
    SELECT i, text, CASE WHEN text IS NULL THEN 'empty'
        WHEN {_parse_field("text", "bigint")} IS NOT NULL THEN 'integer'
        WHEN {_parse_field("text", "double")} IS NOT NULL THEN 'decimal'
        WHEN {_parse_field("text", "date")} IS NOT NULL THEN 'date' ELSE 'other' END AS form
    FROM (SELECT unnest(fields) AS text, generate_subscripts(fields, 1) AS i FROM {_RECORDS})
)
SELECT column_name, count(*) FILTER (form = 'empty') AS n_empty, count(*) FILTER (form = 'integer') AS n_integer,
    count(*) FILTER (form = 'decimal') AS n_decimal, count(*) FILTER (form = 'date') AS n_date,
    count(*) FILTER (form = 'other') AS n_other,
    CASE count(text) WHEN 0 THEN 'string' WHEN count({_parse_field("text", "int")}) THEN 'int' WHEN n_integer THEN 'bigint'
        WHEN n_integer + n_decimal THEN 'double' WHEN n_date THEN 'date' ELSE 'string' END AS inferred_type
FROM names LEFT JOIN cells USING (i) GROUP BY column_name
"""

CSV_VALIDATION_REPORT = f"""
WITH judged AS (
    SELECT file_name, line_no, CASE WHEN fields IS NULL THEN 'malformed'
        WHEN {" OR ".join(f"({raw_expr} IS NOT NULL AND {parsed_expr} IS NULL)" for raw_expr, parsed_expr in _VALUES.values())}
        THEN 'bad' ELSE 'clean' END AS status
    FROM {_RECORDS}
)
SELECT file_name, count(status) AS n_records, count(*) FILTER (status = 'malformed') AS n_malformed,
    count(*) FILTER (status = 'bad') AS n_bad_values, count(*) FILTER (status = 'clean') AS n_clean,
    min(line_no) FILTER (status <> 'clean') AS first_bad_line
FROM (SELECT DISTINCT file_name FROM case_csv) LEFT JOIN judged USING (file_name) GROUP BY file_name
"""

MERGE_CASE_REVISIONS = f"""
WITH deciding AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY carpeta_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT {_CASE_COLUMNS}, year(fecha_inicio)::INT AS anio_parte, revision_id FROM deciding WHERE NOT withdrawn
UNION ALL
SELECT DISTINCT {_CASE_COLUMNS}, year(fecha_inicio)::INT, NULL FROM case_files ANTI JOIN deciding USING (carpeta_id)
"""

REFRESH_DAILY_COUNTS = f"""
SELECT alcaldia_catalogo, fecha_hecho AS fecha, count(DISTINCT carpeta_id) FILTER (NOT is_after) AS n_before,
    count(*) FILTER (is_after) AS n_after
FROM (
    SELECT *, false AS is_after FROM case_files
    UNION ALL BY NAME SELECT *, true AS is_after FROM ({MERGE_CASE_REVISIONS})
)
WHERE alcaldia_catalogo IS NOT NULL AND fecha_hecho IS NOT NULL GROUP BY ALL
"""
