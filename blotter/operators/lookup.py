"""Look up a batch's IDs in a large stored table without a full scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from blotter.operators.joins import broadcast_if_small, join_dimension
from blotter.operators.ordering import deduplicate
from blotter.workspace import materialize

MAX_RANGES = 32
_BINS = 4096


def cluster_by_id(
    df: DataFrame, id_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort rows so that each output Parquet file and page covers a narrow ID range."""
    return df.repartitionByRange(*partition_cols, id_col).sortWithinPartitions(
        *partition_cols, id_col
    )


def build_id_range_filter(ids_df: DataFrame, id_col: str) -> Column:
    """Build a predicate that covers all the integer IDs with at most `MAX_RANGES` ranges, skipping the widest gaps."""
    id_value = col(id_col)
    min_id, max_id = ids_df.agg(F.min(id_value), F.max(id_value)).first()
    if min_id is None:
        return lit(False)
    bins = ids_df.groupBy(
        shiftright(id_value, ((max_id - min_id) // _BINS).bit_length())
    ).agg(F.min(id_value), F.max(id_value))
    _, starts, ends = zip(*sorted(bins.collect()))
    gaps = sorted(
        sorted(zip(ends, starts[1:]), key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    predicate = lit(False)
    for lower, upper in zip(
        [min_id, *(gap_end for _, gap_end in gaps)],
        [*(gap_start for gap_start, _ in gaps), max_id],
    ):
        predicate |= id_value.between(lower, upper)
    return predicate


def lookup_by_ids(stored_df: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Return the stored rows whose ID is in `ids_df`, which should already be materialized.

    If the table was written with `cluster_by_id`, data skipping limits the scan to ranges around those IDs.
    """
    candidates_df = stored_df.filter(build_id_range_filter(ids_df, id_col))
    return candidates_df.join(
        broadcast_if_small(ids_df.select(id_col)), id_col, "left_semi"
    )


def get_new_records(
    batch_df: DataFrame, stored_df: DataFrame, id_col: str
) -> DataFrame:
    """Return one row per ID in `batch_df` that is not yet stored. Rows sharing an ID must be exact duplicates."""
    batch_ids = materialize(batch_df.select(id_col).distinct())
    existing_ids = materialize(
        lookup_by_ids(stored_df.select(id_col), batch_ids, id_col)
    )
    return join_dimension(
        deduplicate(batch_df, [id_col]), existing_ids, [id_col], "left_anti"
    )
