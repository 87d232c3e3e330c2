"""Read and write Parquet input and output tables, and report their size on disk."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, year
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.functions.columns import column
from blotter.sources.schemas import PARTITION_YEAR, TABLES
from blotter.workspace import run_concurrently, default_setting

# Always overwrite the entire table and write a _SUCCESS marker, regardless of the session's defaults.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Maximum concurrent partition writers per task. By default, Spark first sorts all of a task's decoded rows by
# partition, which takes about twenty times their Parquet size and spills to disk once memory is full.
MAX_OPEN_PARTITIONS = 64


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory with partition discovery. If given, `schema` also sets the column order."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*map(column, schema.names))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name])


def load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `case_files` table from `data_dir`."""
    return load_table(spark, data_dir, "case_files")


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small typed DataFrame from local rows. Using Arrow means later scans need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Snappy-compressed Parquet, overwriting any existing table, and return the table read back."""
    writer = df.write.options(**_WRITE_OPTIONS).mode("overwrite")
    if partition_by:
        with default_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            MAX_OPEN_PARTITIONS,
        ):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_tables(out_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to `<out_dir>/<name>`, and return the tables read back."""
    spark = next(iter(tables.values())).sparkSession
    write_jobs = [
        partial(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_jobs), strict=True))


def with_partition_year(df: DataFrame, date_col: str) -> DataFrame:
    """Add the year partition column derived from `date_col`. Rows with a null date get a null year."""
    return df.withColumn(PARTITION_YEAR, year(column(date_col)))


def write_partitioned(
    df: DataFrame, path: str, date_col: str | None = None, buckets: int = 4
) -> DataFrame:
    """Write a table partitioned by the year of `date_col` or, if omitted, by a hash bucket of the first column.

    Every task writes its own rows, so there is no shuffle and a large partition is written by many tasks.
    """
    if date_col is None:
        bucketed_df = df.withColumn(
            "bucket", pmod(F.hash(column(df.columns[0])), lit(buckets))
        )
        return write_table(bucketed_df, path, ["bucket"])
    return write_table(with_partition_year(df, date_col), path, [PARTITION_YEAR])


def get_partition_stats(
    df: DataFrame, partition_col: str = PARTITION_YEAR
) -> DataFrame:
    """Return the row count, data file count and bytes per partition. `df` must be read directly from Parquet."""
    file_stats = df.groupBy(
        partition_col, "_metadata.file_name", "_metadata.file_size"
    ).count()
    return file_stats.groupBy(partition_col).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_files"),
        F.sum("file_size").alias("parquet_bytes"),
    )


def get_directory_size(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with `n_bytes`, the total size of a directory's data files. Files are listed but not opened."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.agg(F.sum("length").alias("n_bytes"))
