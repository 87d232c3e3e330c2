"""Skew-tolerant joins between a large table and a derived or smaller table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from blotter.functions.columns import column, quoted, struct_of
from blotter.workspace import materialize, get_shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_FACT_SIDE_JOINS = ("inner", "left", "left_semi", "left_anti")

# Salt buckets are hash-partitioned, so several may land in one task. Small buckets keep that from causing skew.
_SALT_BUCKETS_PER_TASK = 4

# Bloom filter of 64-bit words. The false positive rate is about 0.5% up to four million keys and rises beyond that.
MAX_FILTER_WORDS = 1 << 20
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_BITS_PER_KEY = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to estimate its size and return whether it is small enough to broadcast."""
    return df.agg(is_broadcast_size(df.schema)).first()[0]


def is_broadcast_size(schema: StructType) -> Column:
    """Return an aggregate that checks whether rows of `schema` total at most `BROADCAST_BYTES`."""
    size_exprs = [
        _estimate_bytes_sql(quoted(field.name), field.dataType) for field in schema
    ]
    return (
        zeroifnull(expr(f"sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)})"))
        <= BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` is small enough, otherwise a sort-merge join. Assumes the keys are not skewed."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def _estimate_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's size in bytes, erring on the high side."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"4L * {_estimate_bytes_sql(f'to_json({value_sql})', StringType())}"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(zeroifnull(octet_length({value_sql})) + 16L)"
    return "8"


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast: bool | None = None,
) -> DataFrame:
    """Equi-join `fact_df` to `dim_df`. Null keys never match.

    Uses a broadcast join if the dimension's estimated size allows it, otherwise a salted join. Pass `broadcast`
    only when the size is already known. Materialize the dimension first if it is expensive to compute.
    """
    if how not in _FACT_SIDE_JOINS:
        raise ValueError(f"how must be one of {_FACT_SIDE_JOINS}, not {how!r}")
    if fits_broadcast(dim_df) if broadcast is None else broadcast:
        return fact_df.join(F.broadcast(dim_df), list(on), how)
    return _salted_join(fact_df, dim_df, on, how)


def _salted_join(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys to spread their fact rows across tasks."""
    max_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(fact_df.sparkSession)
    key_hash = xxhash64(*map(column, on))
    key_counts = materialize(fact_df.groupBy(key_hash.alias("_key")).count())
    counts_with_total = attach(
        key_counts, key_counts.agg(F.sum("count").alias("all_rows"))
    )
    # Fewer than `max_buckets` keys can each hold more than 1 / `max_buckets` of the rows, which bounds this broadcast.
    n_buckets = ceil(col("count") / col("all_rows") * max_buckets)
    hot_keys = materialize(
        counts_with_total.select("_key", n_buckets.alias("_ways")).filter("_ways > 1")
    )

    def add_bucket_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", key_hash)
            .join(F.broadcast(hot_keys), "_key", "left")
            .fillna({"_ways": 1})
        )

    # Salt by input partition ID rather than a random number so that a row gets the same salt on task retry.
    salted_df = add_bucket_count(fact_df).withColumn(
        "_salt", pmod(spark_partition_id(), "_ways")
    )
    replicated_df = add_bucket_count(dim_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_ways") - 1))
    )
    temp_cols = ("_key", "_ways")
    return (
        salted_df.drop(*temp_cols)
        .join(replicated_df.drop(*temp_cols).hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (unmatched, matched) rows by whether their `keys` are in `lookup_df`. Matching is null-safe.

    If the key set is too large to broadcast, a Bloom filter is broadcast instead. Only rows that pass it are
    shuffled for the exact join, so the shuffle scales with `lookup_df` rather than `df`. The key columns must
    have the same types in both tables.
    """
    keyed_df = df.withColumn("_keys", struct_of(keys))
    known = lookup_df.select(struct_of(keys).alias("_keys"))
    can_broadcast, n_keys = known.agg(
        is_broadcast_size(known.schema), count("*")
    ).first()
    if can_broadcast:
        unmatched_df, matched_df = (
            join_dimension(keyed_df, known, ["_keys"], how, True)
            for how in ("left_anti", "left_semi")
        )
    else:
        excluded_df, candidates_df = _bloom_split(keyed_df, known, "_keys", n_keys)
        joined_df = join_dimension(
            candidates_df,
            known.distinct().withColumn("_found", lit(True)),
            ["_keys"],
            "left",
            False,
        )
        unmatched_df = excluded_df.unionByName(
            joined_df.filter("_found IS NULL").drop("_found")
        )
        matched_df = joined_df.filter("_found").drop("_found")
    return unmatched_df.drop("_keys"), matched_df.drop("_keys")


def _bloom_split(
    df: DataFrame, known: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` is definitely not in `known` and possible matches."""
    key_hash = xxhash64(key)
    n_words = min(n_keys // _BLOOM_KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = pmod(shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), lit(n_words))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = known.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(~might_contain).drop("_word", "_bits"), probed_df.filter(
        might_contain
    ).drop("_word", "_bits")


def attach(df: DataFrame, statistics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Left-join per-group `statistics` onto `df`, using null-safe key matching.

    Without keys, `statistics` must be a single row, which is added through a scalar subquery.
    """
    stat_cols = [column(name) for name in statistics.columns if name not in keys]
    if not keys:
        stats_subquery = statistics.select(struct(*stat_cols)).scalar()
        return (
            df.withColumn("_statistics", stats_subquery)
            .select("*", "_statistics.*")
            .drop("_statistics")
        )
    group_key = struct(*keys).alias("_group")
    group_stats = materialize(statistics.select(group_key, *stat_cols))
    return join_dimension(
        df.select("*", group_key), group_stats, ["_group"], "left"
    ).drop("_group")


def with_row_count(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add `n_rows`, the row count of `source_df`. Columnar formats provide it without decoding any column."""
    return attach(df, source_df.agg(count("*").alias("n_rows")))
