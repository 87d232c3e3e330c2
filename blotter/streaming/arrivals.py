"""Streaming source for incoming cases and a helper for starting streaming queries."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.sources.schemas import CASE_FILES


def stream_cases(
    spark: SparkSession, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream with the case schema."""
    parent, name = posixpath.split(path.rstrip("/"))
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    pattern = posixpath.join(parent, "{" + name + "}")
    return (
        spark.readStream.schema(CASE_FILES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def start_job(
    stream: DataFrame,
    output_mode: str,
    sink: Callable[[DataFrame, int], None],
    out_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `sink`, resuming from `<out_dir>/checkpoint`.

    With a `trigger_interval` such as "5 minutes", the query keeps running. Otherwise it processes all available data
    and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode).foreachBatch(sink).trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()
