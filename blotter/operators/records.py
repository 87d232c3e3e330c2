"""Parse, validate and profile raw CSV records, stored as rows of `file_name`, `line_no` and `csv_text`.

Rows whose `line_no` is 0 or less are headers. Each record is validated independently, so the raw text is
never shuffled and the distribution of records across files does not matter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StringType, StructType

from blotter.functions.csv_text import is_well_formed, split_fields, strict_cast
from blotter.sources.schemas import DATE, DOUBLE, LONG
from blotter.sources.tables import create_dataframe

MALFORMED, BAD_VALUES = "malformed", "bad_values"


def is_record() -> Column:
    """Return a predicate that is true for data rows and false for headers."""
    return isnull("line_no") | (col("line_no") > 0)


def is_mismatched_header(expected_cols: Sequence[str]) -> Column:
    """Return a predicate that is true for headers that differ from `expected_cols` in names or order."""
    return ~is_record() & ~split_fields("csv_text", len(expected_cols)).eqNullSafe(
        lit(list(expected_cols))
    )


def _pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` in a generator to block predicate pushdown, which would copy it into every pushed filter."""
    return explode(array(expr))


def _with_fields(records: DataFrame, n_fields: int) -> DataFrame:
    """Drop headers, then add the parsed `fields` and an `is_sound` flag for well-formed records."""
    parsed_df = records.filter(is_record()).withColumn(
        "fields", _pushdown_barrier(split_fields("csv_text", n_fields))
    )
    return parsed_df.withColumn("is_sound", array_size("fields").eqNullSafe(n_fields))


def parse_valid_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse well-formed records into `schema`. Fields that are empty or fail to cast become null."""
    typed_cols = [
        strict_cast(get("fields", position), field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    return _with_fields(records, len(schema)).filter("is_sound").select(*typed_cols)


def rejected_records(records: DataFrame, n_fields: int) -> DataFrame:
    """Return records that have invalid quoting or do not have exactly `n_fields` fields."""
    return records.filter(is_record() & ~is_well_formed("csv_text", n_fields))


def get_invalid_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return invalid records with a `reason` and, in `unreadable`, the names of the columns that failed to cast."""
    cast_failures = []
    for position, field in enumerate(schema):
        if not isinstance(field.dataType, StringType):
            raw_value = get("fields", position)
            cast_failures.append(
                when(
                    (raw_value != "") & strict_cast(raw_value, field.dataType).isNull(),
                    field.name,
                )
            )
    failed_cols = when(col("is_sound"), concat_ws(", ", *cast_failures))
    validated_df = _with_fields(records, len(schema)).withColumn(
        "unreadable", _pushdown_barrier(failed_cols)
    )
    reason = when(col("is_sound"), BAD_VALUES).otherwise(MALFORMED)
    return validated_df.filter("NOT is_sound OR unreadable != ''").select(
        "file_name", "line_no", reason.alias("reason"), "unreadable", "csv_text"
    )


def validation_report(records: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Count valid and invalid records per file, using the output of `get_invalid_records` to avoid rereading the text."""
    combined_df = records.select(
        "file_name", is_record().alias("is_record")
    ).unionByName(
        invalid_df.select("file_name", "reason", "line_no"), allowMissingColumns=True
    )
    return combined_df.groupBy("file_name").agg(
        count_if("is_record").alias("n_records"),
        count_if(col("reason") == MALFORMED).alias("n_malformed"),
        count_if(col("reason") == BAD_VALUES).alias("n_bad_values"),
        (count_if("is_record") - count("reason")).alias("n_clean"),
        F.min("line_no").alias("first_bad_line"),
    )


def _infer_field_type(raw_value: Column) -> Column:
    """Return the name of the narrowest type that `raw_value` can be cast to, or `empty` for an empty string."""
    long_value = strict_cast(raw_value, LONG)
    return (
        when(raw_value == "", "empty")
        # Numbers and dates start with a minus sign or a digit, so one range check short-circuits most other strings.
        .when(~raw_value.between("-", ":"), "string")
        .when(
            long_value.isNotNull(),
            when(long_value.between(-(2**31), 2**31 - 1), "int").otherwise("bigint"),
        )
        .when(strict_cast(raw_value, DOUBLE).isNotNull(), "double")
        .when(strict_cast(raw_value, DATE).isNotNull(), "date")
        .otherwise("string")
    )


def infer_types(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values in each column, and count the values of each type."""
    well_formed_df = _with_fields(records, len(columns)).filter("is_sound")
    fields_df = well_formed_df.select(posexplode("fields").alias("position", "text"))
    type_counts = fields_df.groupBy(
        "position", _infer_field_type(col("text")).alias("form")
    ).count()

    def count_fields(*type_names: str) -> Column:
        return F.sum(when(col("form").isin(*type_names), col("count")).otherwise(0))

    n_non_empty = count_fields("int", "bigint", "double", "date", "string")
    inferred_type = (
        when(n_non_empty == 0, "string")
        .when(n_non_empty == count_fields("int"), "int")
        .when(n_non_empty == count_fields("int", "bigint"), "bigint")
        .when(n_non_empty == count_fields("int", "bigint", "double"), "double")
        .when(n_non_empty == count_fields("date"), "date")
        .otherwise("string")
    )
    columns_df = create_dataframe(
        records.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return (
        columns_df.join(type_counts, "position", "left")
        .groupBy("column_name")
        .agg(
            count_fields("empty").alias("n_empty"),
            count_fields("int", "bigint").alias("n_integer"),
            count_fields("double").alias("n_decimal"),
            count_fields("date").alias("n_date"),
            count_fields("string").alias("n_other"),
            inferred_type.alias("inferred_type"),
        )
    )
