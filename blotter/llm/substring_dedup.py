"""Substring deduplication using one suffix array per small bucket of the corpus.

A window is a substring of the minimum match length. Its anchor (minimizer) is the short substring within it that has
the lowest hash. Equal windows have equal anchors, so the corpus can be bucketed by anchor with no cross-bucket matches:

1. Split texts into segments of consecutive windows that share an anchor. An anchor seen once rules out a duplicate.
2. Deduplicate segments, keeping the earliest occurrence, so that copies do not inflate a bucket.
3. Build a suffix array per bucket to group equal windows, and keep the earliest of each group.
4. Remove the bytes covered by all other windows of those segments, since each duplicates an earlier window.

Buckets with a single distinct segment need no sorting. Large buckets are sorted in separate partitions, and the
remaining windows are then deduplicated across partitions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from blotter.functions.columns import column
from blotter.llm.batches import SLICE_BYTES, map_batches, map_groups, slice_batch
from blotter.llm.ragged import (
    binary_array,
    item_at,
    item_sums,
    list_items,
    sizes_to_offsets,
    run_offsets,
    span_hasher,
    span_indices,
    string_bytes,
    true_runs,
)
from blotter.llm.shuffles import skew_join, checkpoint_and_clean_shuffles
from blotter.llm.suffix_array import suffix_arrays

ANCHOR_BYTES = 32
BUCKET_SEGMENTS = 32

# Periodic text has the same anchor throughout, so cap segments at roughly this many windows.
_SEGMENT_WINDOWS = 128


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings are matched against the original input, may
    overlap, and never cross documents. Each input row yields its id, `n_bytes`, `n_removed`, the maximal removed
    `spans` as half-open byte ranges, and the `kept` bytes, which may not be valid UTF-8.

    Null text is treated as empty, and null ids sort first. Rows with the same id and text count as one document and get
    the same result; different texts with the same id are ordered by hash. Other columns are ignored. Suffix arrays
    compare raw bytes; segments, and windows from different partitions of a bucket, are considered equal if two 64-bit
    hashes match.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    content = coalesce(column(text).cast("string"), lit("")).cast("binary")
    doc_key = struct(column(doc_id).alias("id"), F.hash(content).alias("version"))
    texts = docs.select(doc_key.alias("doc"), content.alias("bytes"))

    segment_ddl = "start int, n_windows int, anchor long, digest long, n_anchors int"
    segments = map_batches(
        texts,
        partial(_find_segments, length=length),
        _schema_with_doc(texts, segment_ddl),
    )
    repeated_anchors = checkpoint_and_clean_shuffles(
        segments.groupBy("anchor").agg(F.sum("n_anchors").alias("n")).filter("n > 1")
    )
    candidates = checkpoint_and_clean_shuffles(
        skew_join(segments, repeated_anchors, "anchor", "n").drop("n")
    )
    first_occurrences = checkpoint_and_clean_shuffles(
        _first_occurrence_windows(texts, candidates, length)
    )

    markers = candidates.select(
        "doc", "start", "n_windows", lit(False).alias("is_first")
    ).unionByName(first_occurrences)
    # A document's markers are spread across all tasks, so map-side aggregation would only add a sort.
    marker = struct("start", "n_windows", "is_first")
    markers_by_doc = (
        markers.repartition("doc")
        .groupBy("doc.id", "doc")
        .agg(collect_list(marker).alias("marks"))
    )
    marked_texts = texts.join(markers_by_doc, "doc", "left").select(
        "doc", "marks", "bytes"
    )
    output_ddl = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    deduplicated = map_batches(
        marked_texts,
        partial(_remove_repeated_spans, length=length),
        _schema_with_doc(texts, output_ddl),
    )
    return deduplicated.select(col("doc.id").alias(doc_id), *deduplicated.columns[1:])


def _schema_with_doc(texts: DataFrame, ddl: str) -> StructType:
    return StructType([texts.schema["doc"], *StructType.fromDDL(ddl)])


def _first_occurrence_windows(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return the runs of candidate windows that have no earlier occurrence in the corpus."""
    earliest = F.min(struct("doc", "start", "n_windows")).alias("place")
    # A segment with a repeated anchor may contain duplicate windows itself, so count it twice.
    weight = least(F.max("n_anchors"), lit(2)).alias("weight")
    distinct_segments = checkpoint_and_clean_shuffles(
        candidates.groupBy("anchor", "digest")
        .agg(weight, earliest)
        .select("*", "place.*")
        .drop("place")
    )
    buckets = checkpoint_and_clean_shuffles(
        distinct_segments.groupBy("anchor").agg(
            F.sum("weight").alias("count"), earliest
        )
    )
    segments_to_sort = skew_join(
        distinct_segments, buckets.filter("count > 1").drop("place"), "anchor", "count"
    )
    partition_id = pmod("digest", ceil(col("count") / BUCKET_SEGMENTS)).alias("part")
    segment = struct("start", "n_windows", "count", "anchor", partition_id)
    segments_by_doc = (
        segments_to_sort.repartition("doc")
        .groupBy("doc.id", "doc")
        .agg(collect_list(segment).alias("segments"))
    )

    source_docs = (
        texts.dropDuplicates(["doc"])
        .join(checkpoint_and_clean_shuffles(segments_by_doc), "doc")
        .select("doc", "segments", "bytes")
    )
    segment_schema = _schema_with_doc(
        texts, "start int, count long, anchor long, part long, bytes binary"
    )
    segment_data = map_batches(
        source_docs, partial(_read_segments, length=length), segment_schema
    )
    # Batch buckets of similar size together, since the largest one determines the number of iterations.
    bucket_keys = ["count", "anchor", "part"]
    run_schema = _schema_with_doc(texts, "start int, n_windows int, contested binary")
    sort_fn = partial(_sort_buckets, length)
    runs = checkpoint_and_clean_shuffles(
        map_groups(
            segment_data,
            bucket_keys,
            ["doc", "start"],
            sort_fn,
            run_schema,
            SLICE_BYTES,
        )
    )

    unresolved = runs.filter("contested IS NOT NULL").selectExpr(
        "*", "explode(sequence(0, n_windows - 1)) AS shift"
    )
    window_bytes = substring("contested", col("shift") + 1, lit(length))
    windows = unresolved.withColumns(
        {"start": col("start") + col("shift"), "n_windows": lit(1)}
    )
    earliest_windows = (
        windows.groupBy(xxhash64(window_bytes), xxhash64(lit(1), window_bytes))
        .agg(earliest)
        .select("place.*")
    )
    singleton_segments = buckets.filter("count = 1").select("place.*")
    first_occurrences = (
        runs.filter("contested IS NULL")
        .drop("contested")
        .unionByName(earliest_windows)
        .unionByName(singleton_segments)
    )
    return first_occurrences.withColumn("is_first", lit(True))


def _find_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list]:
    anchor_bytes = min(ANCHOR_BYTES, length // 2)
    for batch in batches:
        for chunk in slice_batch(batch, SLICE_BYTES // 8):
            data, offsets = string_bytes(chunk["bytes"])
            if len(data) < length:
                continue
            hash_spans = span_hasher(data)
            hashes = hash_spans(slice(None, -anchor_bytes), slice(anchor_bytes, None))
            anchor_positions = _sliding_argmin(hashes, length - anchor_bytes + 1)
            is_boundary = np.concatenate(
                ([True], anchor_positions[1:] != anchor_positions[:-1], [True])
            )
            is_boundary[
                np.concatenate((offsets, offsets - length + 1)).clip(
                    0, len(anchor_positions)
                )
            ] = True
            boundaries = np.flatnonzero(is_boundary)
            rows = item_at(offsets, boundaries[:-1])
            in_bounds = boundaries[:-1] + length <= offsets[rows + 1]
            rows = rows[in_bounds]
            starts = boundaries[:-1][in_bounds]
            ends = boundaries[1:][in_bounds]

            anchors = hashes[anchor_positions[starts]].view(np.int64)
            segment_offsets = run_offsets(
                rows, anchors, (starts - offsets[rows]) // _SEGMENT_WINDOWS
            )
            first_indices = segment_offsets[:-1]
            rows = rows[first_indices]
            starts = starts[first_indices]
            ends = ends[segment_offsets[1:] - 1]
            digests = hash_spans(starts, ends + length - 1).view(np.int64)
            location_cols = [
                chunk["doc"].take(rows),
                starts - offsets[rows],
                ends - starts,
            ]
            yield [
                *location_cols,
                anchors[first_indices],
                digests,
                np.diff(segment_offsets),
            ]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of `width` hashes, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _flatten_struct_lists(batch: pa.RecordBatch, col_name: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column into an array of parent row indices, followed by one array per field."""
    items, offsets = list_items(batch[col_name])
    return [
        np.arange(batch.num_rows).repeat(np.diff(offsets)),
        *(field.to_numpy(False) for field in items.flatten()),
    ]


def _read_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list]:
    for batch in batches:
        for chunk in slice_batch(batch):
            data, offsets = string_bytes(chunk["bytes"])
            rows, starts, n_windows, *bucket_keys = _flatten_struct_lists(
                chunk, "segments"
            )
            sizes = n_windows + (length - 1)
            segment_bytes = binary_array(
                data[span_indices(offsets[rows] + starts, sizes)],
                sizes_to_offsets(sizes),
            )
            yield [chunk["doc"].take(rows), starts, *bucket_keys, segment_bytes]


def _sort_buckets(length: int, pieces: pa.RecordBatch, buckets: np.ndarray) -> list:
    """Return the runs of first-occurrence windows in each bucket. A bucket's segments must be in corpus order."""
    data, offsets = string_bytes(pieces["bytes"])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[span_indices(offsets[:-1], np.diff(offsets) - length + 1)] = True
    suffixes = suffix_arrays(data, offsets[buckets])
    ranks = np.flatnonzero(is_window_start[suffixes])
    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)[
        suffixes[ranks]
    ]
    group_offsets = run_offsets(windows, item_at(offsets[buckets], ranks))
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffixes[ranks], group_offsets[:-1])] = True

    starts, ends = true_runs(is_first)
    rows = item_at(offsets, starts)
    is_partitioned = pieces["count"].to_numpy()[rows] > BUCKET_SEGMENTS
    sizes = (ends - starts + length - 1) * is_partitioned
    unresolved_bytes = pc.if_else(
        is_partitioned,
        binary_array(data[span_indices(starts, sizes)], sizes_to_offsets(sizes)),
        None,
    )
    starts_in_text = pieces["start"].to_numpy()[rows] + starts - offsets[rows]
    return [pieces["doc"].take(rows), starts_in_text, ends - starts, unresolved_bytes]


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[list]:
    for batch in batches:
        for chunk in slice_batch(batch):
            data, offsets = string_bytes(chunk["bytes"])
            rows, starts, n_windows, is_first = _flatten_struct_lists(chunk, "marks")
            is_duplicate_start = np.zeros(len(data), bool)
            is_duplicate_start[span_indices(offsets[rows] + starts, n_windows)] = True
            is_duplicate_start[
                span_indices((offsets[rows] + starts)[is_first], n_windows[is_first])
            ] = False

            starts, ends = true_runs(is_duplicate_start)
            rows = item_at(offsets, starts)
            ends = ends + length - 1
            merge_offsets = run_offsets(rows, np.cumsum(starts > np.roll(ends, 1)))
            rows = rows[merge_offsets[:-1]]
            starts = starts[merge_offsets[:-1]]
            ends = ends[merge_offsets[1:] - 1]
            span_offsets = np.searchsorted(rows, np.arange(chunk.num_rows + 1))
            n_removed = item_sums(ends - starts, span_offsets, np.int64)
            removed_spans = pa.StructArray.from_arrays(
                [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
            )
            kept_bytes = binary_array(
                np.delete(data, span_indices(starts, ends - starts)),
                offsets - sizes_to_offsets(n_removed),
            )
            yield [
                chunk["doc"],
                np.diff(offsets),
                n_removed,
                pa.ListArray.from_arrays(span_offsets, removed_spans),
                kept_bytes,
            ]
