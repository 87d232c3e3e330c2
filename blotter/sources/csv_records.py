"""Split CSV files of any size into records, reading each file in parallel and handling malformed input safely.

Most lines are complete records and pass straight through. Only the rest, called fragments, are indexed and reassembled.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from blotter.errors import reconcile
from blotter.functions.csv_text import (
    closes_quote,
    has_odd_quotes,
    is_numbered_record,
    is_well_formed,
    opens_quote,
)
from blotter.operators.joins import attach, broadcast_if_small, split_by_keys
from blotter.operators.ordering import running_totals
from blotter.workspace import default_setting, materialize

# Fragments that would form a larger record are not joined, so they end up as malformed records.
MAX_RECORD_BYTES = 64 * 1024 * 1024

_BLOCK_KEYS = ["file_name", "block_start"]
_LINE_KEYS = ["file_name", "line_no"]
_SPAN_KEYS = ["file_name", "span_no"]


@dataclass(frozen=True)
class CsvRecords:
    """CSV records with their `file_name`, the `line_no` of their first line (0 is the header) and `csv_text`.

    `whole` holds the lines that are valid records on their own; `rest` holds all other records.
    """

    whole: DataFrame
    rest: DataFrame

    def all(self) -> DataFrame:
        """Return the union of `whole` and `rest`."""
        return self.whole.unionByName(self.rest)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every `line` under `path` with its `file_name`, `block_start` and a `serial` that increases within a block."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )


def read_records(
    spark: SparkSession, path: str, width: int, numbered: bool = True
) -> CsvRecords:
    """Read CSV records, joining lines only if they form a well-formed record of `width` fields.

    Every other line is its own record. A record truncated inside quotes and a later stray quote can look like one
    multiline record, so a well-formed line with an integer in its first field is never merged into another record.
    If `numbered` is false, such lines get a null `line_no`, which avoids materializing the full input.
    """
    lines = scan_lines(spark, path).withColumn(
        "is_whole", is_numbered_record("line", width)
    )
    if numbered:
        lines = materialize(lines)
    line_index = _build_line_index(lines, ~col("is_whole"))
    fragments = line_index.filter("line IS NOT NULL")
    multiline_df = _multiline_records(fragments, width)
    merged_lines = multiline_df.select(
        "file_name", explode(sequence("line_no", "last_line")).alias("line_no")
    )
    unmerged_df = fragments.join(merged_lines, _LINE_KEYS, "left_anti").select(
        *_LINE_KEYS, _strip_carriage_return(col("line"))
    )

    single_line_df = lines.filter("is_whole")
    single_line_df = (
        _add_line_numbers(single_line_df, line_index)
        if numbered
        else single_line_df.withColumn("line_no", lit(None).cast("long"))
    )
    return CsvRecords(
        single_line_df.select(*_LINE_KEYS, _strip_carriage_return(col("line"))),
        materialize(unmerged_df.union(multiline_df.select(*unmerged_df.columns))),
    )


@contextmanager
def read_sound_records(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the records of well-formed CSV files of any schema. Lines with an odd number of quotes must come in pairs.

    Only multiline records are materialized. The rest are re-read from the files, so plan all work on the records
    inside the `with` block, where file splits stay the same across scans even if executors are added or removed.
    """
    with default_setting(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    ):
        lines = scan_lines(spark, path)
        line_index = _build_line_index(lines, has_odd_quotes("line"))
        boundary_lines = line_index.filter("is_edge").selectExpr(
            *_LINE_KEYS, "line", "n_edges", "(n_edges + 1) div 2 AS span_no"
        )
        is_valid_boundary = when(
            col("n_edges") % 2 == 1, opens_quote("line")
        ).otherwise(closes_quote("line"))
        bounds = F.min("line_no").alias("first"), F.max("line_no").alias("last")
        spans = materialize(
            boundary_lines.groupBy(*_SPAN_KEYS).agg(
                *bounds, count_if(is_valid_boundary).alias("ends")
            )
        )
        reconcile("Stray or unclosed quotes", spans.filter("ends < 2").count(), 0)

        interior_keys = spans.filter("last > first + 1").selectExpr(
            *_SPAN_KEYS, "explode(sequence(first + 1, last - 1)) AS line_no"
        )
        single_line_df, fragments = _add_line_numbers(lines, line_index).filter(
            ~has_odd_quotes("line")
        ), boundary_lines.drop("n_edges")
        if not interior_keys.isEmpty():
            single_line_df, interior_lines = split_by_keys(
                single_line_df, interior_keys, _LINE_KEYS
            )
            fragments = fragments.union(
                interior_lines.join(interior_keys, _LINE_KEYS).select(
                    *fragments.columns
                )
            )
        multiline_df = materialize(
            fragments.groupBy(*_SPAN_KEYS).agg(
                F.min("line_no").alias("line_no"), _concat_lines()
            )
        )
        yield single_line_df.select(
            *_LINE_KEYS, _strip_carriage_return(col("line"))
        ).union(multiline_df.drop("span_no"))


def _add_line_numbers(lines: DataFrame, line_index: DataFrame) -> DataFrame:
    """Add `line_no`. `lines` must have the same file splits that were used to build `line_index`."""
    offsets = line_index.select(
        *_BLOCK_KEYS, expr("line_no - serial AS shift")
    ).distinct()
    return lines.join(broadcast_if_small(offsets), _BLOCK_KEYS).withColumn(
        "line_no", expr("serial + shift")
    )


def _build_line_index(lines: DataFrame, is_fragment: Column) -> DataFrame:
    """Index lines in a single pass: one row per fragment, plus one row with a null `line` for the rest of each block.

    A boundary line (`is_edge`) is a fragment with an odd number of quotes. Each row has its `line_no` and `n_edges`,
    the running count of boundary lines in its file.
    """
    fragment_cols = [
        when(is_fragment, col(name)).alias(f"piece_{name}")
        for name in ("serial", "line")
    ]
    line_counts = lines.groupBy(*_BLOCK_KEYS, *fragment_cols).agg(
        count("*").alias("n"), F.min("serial").alias("serial")
    )
    line_index = materialize(
        line_counts.withColumnRenamed("piece_line", "line").withColumn(
            "is_edge", has_odd_quotes("line")
        )
    )
    block_stats = line_index.groupBy(*_BLOCK_KEYS).agg(
        F.sum("n").alias("n"),
        F.min("serial").alias("first_serial"),
        count_if("is_edge").alias("edges"),
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before, boundaries_before = (
        zeroifnull(F.sum(name).over(preceding_window)) for name in ("n", "edges")
    )
    offsets = block_stats.select(
        *_BLOCK_KEYS,
        (lines_before - col("first_serial")).alias("shift"),
        boundaries_before.alias("edges"),
    )
    boundaries_in_block = count_if("is_edge").over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("serial")
    )
    position_cols = {
        "line_no": expr("serial + shift"),
        "n_edges": col("edges") + boundaries_in_block,
    }
    numbered_df = line_index.join(offsets, _BLOCK_KEYS).withColumns(position_cols)
    return materialize(
        numbered_df.select(*_BLOCK_KEYS, "serial", "line", "is_edge", *position_cols)
    )


def _multiline_records(fragments: DataFrame, width: int) -> DataFrame:
    """Reassemble records with quoted line breaks. Each spans consecutive boundary lines with only fragments between.

    Span sizes are checked before their text is collected, so no group exceeds `MAX_RECORD_BYTES`.
    """
    # Boundary line n opens span n and closes span n - 1.
    closing_flags = when(col("is_edge"), lit([0, 1])).otherwise(lit([0]))
    span_lines = fragments.withColumn("closes", explode(closing_flags)).withColumn(
        "span_no", expr("n_edges - closes")
    )
    is_valid_boundary = when(col("closes") == 1, closes_quote("line")).when(
        col("is_edge"), opens_quote("line")
    )
    is_record = (
        (count_if(is_valid_boundary) == 2)
        & (count("*") == F.max("line_no") - F.min("line_no") + 1)
        & (F.sum(octet_length("line") + 1) <= MAX_RECORD_BYTES)
    )
    valid_spans = (
        span_lines.groupBy(*_SPAN_KEYS)
        .agg(is_record.alias("is_record"))
        .filter("is_record")
    )
    records = (
        span_lines.join(valid_spans, _SPAN_KEYS, "left_semi")
        .groupBy(*_SPAN_KEYS)
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("line_no").alias("last_line"),
            _concat_lines(),
        )
    )
    return _drop_overlapping_records(
        materialize(records.filter(is_well_formed("csv_text", width)))
    )


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Keep every other record in a chain of overlaps, the rare case where a line ends one record and starts another."""
    if records.join(
        records.select("file_name", expr("span_no + 1 AS span_no")),
        _SPAN_KEYS,
        "left_semi",
    ).isEmpty():
        return records
    ranked_df = running_totals(records, ["span_no"], {"spans": lit(1)}, ["file_name"])
    chained_df = ranked_df.withColumn("chain", expr("span_no - running_spans"))
    chain_keys = ["file_name", "chain"]
    chain_starts = chained_df.groupBy(*chain_keys).agg(
        F.min("span_no").alias("first_span")
    )
    return (
        attach(chained_df, chain_starts, chain_keys)
        .filter("(span_no - first_span) % 2 = 0")
        .select(*records.columns)
    )


def _concat_lines() -> Column:
    """Return an aggregate expression that concatenates a group's lines into one record, ordered by `line_no`."""
    return _strip_carriage_return(
        array_join(sort_array(collect_list(struct("line_no", "line")))["line"], "\n")
    )


def _strip_carriage_return(text: Column) -> Column:
    """Drop the carriage return that a Windows line ending leaves behind."""
    return (
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("csv_text")
    )
