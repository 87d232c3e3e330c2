"""Label, frequency and one-hot encoding of categorical columns.

Vocabularies are DataFrames rather than lists on the driver, so high-cardinality columns, such as free text
with millions of distinct values, are encoded the same way as low-cardinality ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, isnotnull, lit
from pyspark.sql.types import ArrayType

from blotter.functions.arrays import indicators
from blotter.operators.joins import join_dimension, is_broadcast_size
from blotter.operators.ordering import running_totals
from blotter.operators.ranking import frequency_order, count_by
from blotter.operators.scaling import fit_scaler, scale
from blotter.workspace import materialize

UNKNOWN = "UNKNOWN"


def fit_vocabulary(counts_df: DataFrame, frequent_first: bool = False) -> DataFrame:
    """Assign each column's values from `value_counts` a zero-based `code_no`, ordered by value or by frequency.

    Nulls are treated as `UNKNOWN`. `all_null` flags columns that contain only nulls.
    """
    values_df = counts_df.groupBy(
        "column_name", coalesce("key_value", lit(UNKNOWN)).alias("key_value")
    ).agg(F.sum("n").alias("n"), count("key_value").alias("n_stored"))
    sort_order = frequency_order("key_value") if frequent_first else ["key_value"]
    ranked_df = running_totals(
        values_df, sort_order, {"codes": lit(1)}, ["column_name"]
    )
    return ranked_df.select(
        "column_name",
        (col("running_codes") - 1).cast("int").alias("code_no"),
        "key_value",
        "n",
        ((col("total_codes") == 1) & (col("n_stored") == 0)).alias("all_null"),
    )


def vocabulary_sizes(vocab_df: DataFrame) -> dict[str, int]:
    """Return the vocabulary size of each column."""
    return dict(vocab_df.groupBy("column_name").count().collect())


def _get_column_vocabulary(vocab_df: DataFrame, col_name: str) -> DataFrame:
    return vocab_df.filter(col("column_name") == col_name).select(
        "key_value", "code_no"
    )


def _large_columns(vocab_df: DataFrame) -> set[str]:
    """Find, in a single pass, the columns whose vocabularies are too large to broadcast."""
    size_check = is_broadcast_size(vocab_df.select("key_value", "code_no").schema)
    return {
        name
        for name, can_broadcast in vocab_df.groupBy("column_name")
        .agg(size_check)
        .collect()
        if not can_broadcast
    }


def label_encode(
    df: DataFrame, vocab_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add a label-encoded column for each `{input column: output column}` pair. Out-of-vocabulary values map to null."""
    large_cols = _large_columns(vocab_df)
    encoded_df = df
    for name, output_col in output_cols.items():
        keyed_df = encoded_df.withColumn(
            "_value", coalesce(col(name).cast("string"), lit(UNKNOWN))
        )
        lookup_df = _get_column_vocabulary(vocab_df, name).toDF("_value", output_col)
        encoded_df = join_dimension(
            keyed_df, lookup_df, ["_value"], "left", broadcast=name not in large_cols
        ).drop("_value")
    return encoded_df


def label_decode(
    df: DataFrame, vocab_df: DataFrame, code_cols: Mapping[str, str]
) -> DataFrame:
    """Add the decoded value as `<column>_decoded` for each `{column: code column}` pair."""
    large_cols = _large_columns(vocab_df)
    decoded_df = df
    for name, code_col in code_cols.items():
        lookup_df = _get_column_vocabulary(vocab_df, name).toDF(
            f"{name}_decoded", "_code"
        )
        keyed_df = decoded_df.withColumn("_code", col(code_col))
        decoded_df = join_dimension(
            keyed_df, lookup_df, ["_code"], "left", broadcast=name not in large_cols
        ).drop("_code")
    return decoded_df


def one_hot(
    df: DataFrame,
    vocab_df: DataFrame,
    input_cols: Sequence[str],
    drop_last: bool = True,
) -> DataFrame:
    """Add each column's code as `<column>_index` and its one-hot array as `<column>_indicators`.

    `drop_last` omits the last category's indicator to avoid collinearity in linear models.
    Out-of-vocabulary values are encoded as all zeros.
    """
    sizes = vocabulary_sizes(vocab_df)
    widths = {name: max(sizes.get(name, 0) - drop_last, 0) for name in input_cols}
    encoded_df = label_encode(
        df, vocab_df, {name: f"{name}_index" for name in input_cols}
    )
    return encoded_df.withColumns(
        {
            f"{name}_indicators": indicators(f"{name}_index", widths[name])
            for name in input_cols
        }
    )


def frequency_table(counts_df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Return each non-null value's count `n` as `output_col` and its min-max scaled count as `<output_col>_norm`."""
    scaled_col = f"{output_col}_norm"
    lookup_df = counts_df.filter(isnotnull(input_col)).select(
        input_col, col("n").alias(output_col), col("n").alias(scaled_col)
    )
    return scale(lookup_df, fit_scaler(lookup_df, [scaled_col], "range"))


def frequency_encode(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Frequency-encode `input_col` by left-joining its `frequency_table`. Null values get null frequencies."""
    lookup_df = frequency_table(
        materialize(count_by(df, input_col)), input_col, output_col
    )
    return join_dimension(df, materialize(lookup_df), [input_col], "left")


def assemble_features(
    df: DataFrame, input_cols: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Concatenate numeric scalar and array columns, in order, into one array of doubles."""
    array_cols = {
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    }
    if array_cols.isdisjoint(input_cols):
        return df.withColumn(output_col, array(*input_cols).cast("array<double>"))
    arrays = [
        (col(name) if name in array_cols else array(name)).cast("array<double>")
        for name in input_cols
    ]
    return df.withColumn(output_col, concat(*arrays))
