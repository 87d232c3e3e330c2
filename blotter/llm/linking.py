"""Find connected components of near duplicates from hash buckets of any size, without materializing their pairs.

Each near-duplicate operator defines how to hash an item and how to verify a pair. This module handles the rest:

1. Exact duplicates are collapsed into one item with a copy count.
2. Each bucket is split into blocks of bounded rows and bytes. Each pair of blocks is a tile, processed by one task.
3. A pair is a candidate only in the first bucket where its items collide, so it is verified and counted once.
4. Candidates are prefiltered on their hashes, and content is fetched for exact verification only for those that pass.
5. Each tile emits a link count and one spanning-tree edge per item, and the edges determine the components.

Near duplicates collide in most of their buckets, so items with many buckets are first grouped into clusters (the
`family` column). Each cluster is tiled once, like a single bucket, leaving only cross-cluster pairs to the buckets.

Counting the links among n distinct, mutually similar items takes n * n / 2 comparisons, distributed across tasks.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    inline,
    least,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from blotter.functions.columns import column
from blotter.llm.batches import SLICE_BYTES, map_batches, map_groups, sanitize_text
from blotter.llm.components import connected_components, union_sets
from blotter.llm.ragged import item_sums, sizes_to_offsets, chunk_by_size, span_indices
from blotter.llm.shuffles import skew_join, checkpoint_and_clean_shuffles
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ordering import top_n_per_group

BLOCK_ROWS = 512
BLOCK_BYTES = 4 << 20
_PAIR_BATCH_SIZE = 1 << 18
_PAIRS_IN_CACHE = 1 << 11
_KEY_BATCH_SIZE = 16

# Items that share only boilerplate rarely collide in this many buckets. This affects performance, not results.
_CLUSTER_COLLISION_THRESHOLD = 4

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


class Matcher(ABC):
    """Strategy for hashing items into buckets, `slice_bytes` at a time, and verifying the pairs that collide."""

    probes: int = 1
    slice_bytes: int = SLICE_BYTES // 2

    # Number of trailing keys per row that `screen` reads, or None for all. Setting it enables clustering.
    screened_keys: int | None = None

    @abstractmethod
    def buckets(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the linkable items, and a row of distinct 64-bit bucket keys for each of them.

        A row has `probes` keys per hash table: the item's own bucket, followed by the other buckets it probes.
        """

    def screen(self, keys: np.ndarray) -> PairPredicate:
        """Return a cheap prefilter for row pairs that uses only their bucket keys. By default all pairs pass."""
        return lambda left, right: np.ones(len(left), bool)

    @abstractmethod
    def verifier(self, contents: pa.Array, tiles: np.ndarray) -> PairPredicate:
        """Return the exact check for row pairs. Both rows of a pair lie between the same two offsets in `tiles`."""


def content_digest(value: Column) -> Column:
    """Return the 128-bit digest used to detect exact duplicates."""
    return unhex(substring(sha2(value, 256), 1, 32))


def text_items(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Convert documents to the input schema of `link_items`."""
    content = sanitize_text(text_col)
    items = docs.select(
        column(id_col).cast("long"),
        content_digest(content),
        octet_length(content),
        content,
    )
    return items.toDF("id", "digest", "n_bytes", "content")


def link_items(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Link near duplicates in `items`, which have an integer `id`, `content`, its `digest` and its size `n_bytes`.

    Returns one row per input row, with `id`, `n_links` (the number of other ids directly linked to it), `component_id`
    (the smallest id in its connected component) and `kept` (whether that id is its own). Rows that share an id are
    treated as one item, using the linkable content with the lowest digest. Rows with a null id are never linked and
    always kept.
    """
    sketch_schema = "id long, digest binary, n_bytes long, buckets array<long>"
    sketches = checkpoint_and_clean_shuffles(
        map_batches(items, partial(_sketch, matcher), sketch_schema)
    )
    linkable = sketches.filter("id IS NOT NULL AND size(buckets) > 0")
    members = checkpoint_and_clean_shuffles(
        top_n_per_group(linkable, ["digest"], 1, ["id"]).drop("rank_no")
    )
    first_values = [first(name).alias(name) for name in ("n_bytes", "buckets")]
    distinct = checkpoint_and_clean_shuffles(
        members.groupBy("digest").agg(
            F.min("id").alias("id"), count("*").alias("copies"), *first_values
        )
    )

    count_links = (
        _count_bucket_links if matcher.screened_keys is None else _count_cluster_links
    )
    link_counts = checkpoint_and_clean_shuffles(count_links(items, distinct, matcher))

    components = checkpoint_and_clean_shuffles(
        _resolve_components(distinct, link_counts)
    )
    results = skew_join(members.select("id", "digest"), components, "digest", "copies")
    component_id = coalesce("component", "id")
    return (
        sketches.select("id")
        .join(results, "id", "left")
        .select(
            "id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def _count_bucket_links(
    items: DataFrame, distinct: DataFrame, matcher: Matcher
) -> DataFrame:
    """Count links among all pairs that collide in a bucket."""
    entries = distinct.select("id", "n_bytes", explode("buckets").alias("bucket"))
    keyed_entries = skew_join(
        entries.drop("n_bytes"), _shared_buckets(entries), "bucket", "n"
    ).join(distinct, "id")
    candidate_rows = _filter_candidate_rows(_assign_tiles(keyed_entries), matcher)
    return _count_tile_links(
        candidate_rows.join(_lookup_contents(items, distinct, candidate_rows), "id"),
        ["side"],
        matcher,
        _candidate_pairs,
    )


def _count_cluster_links(
    items: DataFrame, distinct: DataFrame, matcher: Matcher
) -> DataFrame:
    """Count links within each cluster, and among cross-cluster pairs that collide in a bucket."""
    clusters = _assign_clusters(distinct)
    keyed_entries = _with_keys(_cross_cluster_entries(clusters), distinct, matcher)
    cross_cluster_rows = _filter_candidate_rows(
        _assign_tiles(keyed_entries, "family", "rank"), matcher
    )

    entries = clusters.selectExpr("id", "n_bytes", "rank", "family AS bucket")
    prefilter_keys = F.slice(
        "buckets", -matcher.screened_keys, matcher.screened_keys
    ).alias("buckets")
    members = skew_join(entries, _shared_buckets(entries), "bucket", "n")
    members = checkpoint_and_clean_shuffles(
        members.join(distinct.select("id", "copies", prefilter_keys), "id")
    )

    contents = _lookup_contents(
        items, distinct, cross_cluster_rows.select("id").union(members.select("id"))
    )
    intra_cluster_rows = _assign_tiles(members.join(contents, "id"), "rank", "content")
    link_counts = _count_tile_links(
        intra_cluster_rows, ["side", "rank"], matcher, _cluster_candidate_pairs
    )
    return link_counts.union(
        _count_tile_links(
            cross_cluster_rows.join(contents, "id"),
            ["side", "rank"],
            matcher,
            _candidate_pairs,
        )
    )


def _assign_clusters(distinct: DataFrame) -> DataFrame:
    """Return each item that has a collision, with its `shared` buckets, its cluster id (`family`) and its `rank`.

    An item's leader is the smallest id that is the minimum of several of its buckets, and its cluster id is its
    leader's leader. Items in larger buckets are more representative of their near duplicates and get a lower rank.
    """
    entries = distinct.select("id", explode("buckets").alias("bucket"))
    bucket_stats = checkpoint_and_clean_shuffles(
        entries.groupBy("bucket")
        .agg(count("*").alias("n"), F.min("id").alias("head"))
        .filter("n > 1")
    )
    list_aggs = collect_list("bucket").alias("shared"), sort_array(
        collect_list("head")
    ).alias("heads")
    colliding_items = (
        skew_join(entries, bucket_stats, "bucket", "n")
        .groupBy("id")
        .agg(*list_aggs, (-F.sum("n")).alias("rank"))
    )
    frequent_heads = F.filter(
        "heads",
        lambda head, index: head
        == get("heads", index + _CLUSTER_COLLISION_THRESHOLD - 1),
    )
    members = checkpoint_and_clean_shuffles(
        colliding_items.select(
            "id",
            "shared",
            "rank",
            coalesce(get(frequent_heads, 0), "id").alias("leader"),
        )
    )
    leader_clusters = members.selectExpr("id AS leader", "leader AS family")
    leaders = checkpoint_and_clean_shuffles(
        members.groupBy("leader")
        .agg(count("*").alias("n"))
        .join(leader_clusters, "leader")
    )
    clusters = skew_join(members, leaders, "leader", "n").drop("leader", "n")
    return checkpoint_and_clean_shuffles(
        clusters.join(distinct.select("id", "n_bytes"), "id")
    )


def _n_blocks(n_items: Column, n_bytes: Column) -> Column:
    return least(n_items, ceil(greatest(n_items / BLOCK_ROWS, n_bytes / BLOCK_BYTES)))


def _shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets that hold multiple items, with their item count `n` and block count `n_blocks`."""
    sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("n"), F.sum("n_bytes").alias("n_bytes"))
        .filter("n > 1")
    )
    return checkpoint_and_clean_shuffles(
        sizes.select(
            "bucket", "n", _n_blocks(col("n"), col("n_bytes")).alias("n_blocks")
        )
    )


def _cross_cluster_entries(clusters: DataFrame) -> DataFrame:
    """Return the entries of multi-cluster buckets, each with its block (`own`) and partner block count (`n_met`).

    A bucket's largest cluster fills the last blocks, which are paired only with earlier blocks, not with each other.
    """
    entries = clusters.select(
        "id", "n_bytes", "family", "rank", explode("shared").alias("bucket")
    )
    cluster_sizes = entries.groupBy("bucket", "family").agg(
        count("*").alias("n"), F.sum("n_bytes").alias("n_bytes")
    )
    totals = (F.sum(name).alias(name) for name in ("n", "n_bytes"))
    bucket_sizes = cluster_sizes.groupBy("bucket").agg(
        *totals, F.max(struct("n", "n_bytes", "family")).alias("main")
    )
    n_main_blocks = _n_blocks(col("main.n"), col("main.n_bytes")).alias("n_main")
    n_other_blocks = _n_blocks(
        expr("n - main.n"), expr("n_bytes - main.n_bytes")
    ).alias("n_rest")
    mixed_buckets = checkpoint_and_clean_shuffles(
        bucket_sizes.filter("n > main.n").select(
            "bucket",
            "n",
            col("main.family").alias("main"),
            n_main_blocks,
            n_other_blocks,
        )
    )
    return skew_join(entries, mixed_buckets, "bucket", "n").selectExpr(
        "*",
        "n_rest + n_main AS n_blocks",
        "if(family = main, n_rest + pmod(xxhash64(id), n_main), pmod(xxhash64(id), n_rest)) AS own",
        "if(family = main, n_rest, n_rest + n_main) AS n_met",
    )


def _assign_tiles(entries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Replicate each item to all of its tiles. `side` is 0 where a block is paired with itself, otherwise -1 or 1.

    Entries without an `own` column are hash-partitioned across their bucket's blocks and paired with every block.
    """
    if "own" not in entries.columns:
        entries = entries.selectExpr(
            "*", "pmod(xxhash64(id), n_blocks) AS own", "n_blocks AS n_met"
        )
    return (
        entries.selectExpr("*", "explode(sequence(0L, n_met - 1)) AS other")
        .withColumn("tile", expr("least(own, other) * n_blocks + greatest(own, other)"))
        .selectExpr(
            "bucket",
            "tile",
            "int(sign(own - other)) AS side",
            "id",
            "copies",
            "buckets",
            *passthrough_cols
        )
    )


def _with_keys(entries: DataFrame, distinct: DataFrame, matcher: Matcher) -> DataFrame:
    """Attach the item's bucket keys to each cross-cluster entry.

    Keys that no other cluster shares and that the prefilter does not read are replaced with the item's id, which also
    matches nothing and compresses well.
    """

    def mask_unused_key(key: Column, index: Column) -> Column:
        is_prefilter_key = index >= size("buckets") - matcher.screened_keys
        return when(is_prefilter_key | array_contains("shared", key), key).otherwise(
            col("id")
        )

    block_assignments = collect_list(
        struct("bucket", "n_blocks", "own", "n_met")
    ).alias("entries")
    items = entries.groupBy("id", "family", "rank").agg(
        collect_list("bucket").alias("shared"), block_assignments
    )
    keyed_items = items.join(distinct, "id").withColumn(
        "buckets", transform("buckets", mask_unused_key)
    )
    return keyed_items.select(
        "id", "family", "rank", "copies", "buckets", inline("entries")
    )


def _filter_candidate_rows(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Keep only the rows that belong to a candidate pair in their tile."""
    return checkpoint_and_clean_shuffles(
        map_groups(
            tiles,
            ["bucket", "tile"],
            ["side"],
            partial(_keep_paired, matcher),
            tiles.schema,
        )
    )


def _lookup_contents(
    items: DataFrame, distinct: DataFrame, rows: DataFrame
) -> DataFrame:
    """Look up the `content` of each `id` in `rows`."""
    lookup_keys = checkpoint_and_clean_shuffles(
        distinct.join(rows, "id", "left_semi").select("id", "digest")
    )
    contents = items.join(
        broadcast_if_small(lookup_keys), ["id", "digest"], "left_semi"
    ).dropDuplicates(["id"])
    return contents.select("id", "content")


def _count_tile_links(
    tiles: DataFrame,
    sort_cols: list[str],
    matcher: Matcher,
    candidates: Callable[..., Pairs],
) -> DataFrame:
    count_links = partial(_count_links, matcher, candidates)
    return map_groups(
        tiles,
        ["bucket", "tile"],
        sort_cols,
        count_links,
        "id long, n_links long, root long",
    )


def _resolve_components(distinct: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return the per-copy link count and the component of each digest that has an exact or near duplicate."""
    link_totals = link_counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        link_counts.select("id", "root")
    ).withColumnRenamed("node", "id")
    joined = (
        distinct.select("id", "digest", "copies")
        .join(link_totals, "id", "left")
        .join(components, "id", "left")
    )
    output_exprs = [
        "zeroifnull(n_links) + copies - 1 AS n_links",
        "coalesce(component, id) AS component",
    ]
    return joined.selectExpr("digest", "copies", *output_exprs).filter("n_links > 0")


def _sketch(matcher: Matcher, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for rows in chunk_by_size(batch["n_bytes"].to_numpy(), matcher.slice_bytes):
            chunk = batch[rows]
            is_linkable, keys = matcher.buckets(chunk["content"])
            key_lists = pa.ListArray.from_arrays(
                sizes_to_offsets(is_linkable * keys.shape[1]),
                keys.ravel().view(np.int64),
            )
            yield [chunk["id"], chunk["digest"], chunk["n_bytes"], key_lists]


def _candidate_pairs(
    matcher: Matcher, rows: pa.RecordBatch, tiles: np.ndarray
) -> Pairs:
    """Yield bounded batches of the row pairs that first collide in their tile and pass the prefilter."""
    keys = rows["buckets"].flatten().to_numpy().reshape(rows.num_rows, -1)
    if matcher.probes == 1:
        key_batches = [
            keys[:, start : start + _KEY_BATCH_SIZE].copy()
            for start in range(0, keys.shape[1], _KEY_BATCH_SIZE)
        ]
        find_first_collisions = partial(_first_collisions_by_key, key_batches)
    else:
        find_first_collisions = partial(
            _first_collisions,
            np.ascontiguousarray(keys.T).reshape(-1, matcher.probes, len(keys)),
        )
    bucket, pairs = rows["bucket"].to_numpy(), _tile_pairs(rows, tiles)
    if "family" in rows.column_names:
        pairs = _cross_cluster_pairs(pairs, rows["family"].to_numpy())
    return _prefilter_pairs(
        (find_first_collisions(bucket, *pair_batch) for pair_batch in pairs),
        matcher.screen(keys),
    )


def _cluster_candidate_pairs(
    matcher: Matcher, rows: pa.RecordBatch, tiles: np.ndarray
) -> Pairs:
    """Yield bounded batches of the intra-cluster row pairs that pass the prefilter."""
    keys = rows["buckets"].flatten().to_numpy().reshape(rows.num_rows, -1)
    return _prefilter_pairs(_tile_pairs(rows, tiles), matcher.screen(keys))


def _tile_pairs(rows: pa.RecordBatch, tiles: np.ndarray) -> Pairs:
    side = rows["side"].to_numpy()
    sizes = np.diff(tiles)
    row_indices = np.arange(rows.num_rows)
    tile_end = tiles[1:].repeat(sizes)
    n_right_rows = item_sums(side > 0, tiles, np.int64).repeat(sizes)
    n_partners = np.select(
        [side == 0, side < 0], [tile_end - row_indices - 1, n_right_rows]
    )
    for chunk in chunk_by_size(n_partners, _PAIR_BATCH_SIZE):
        counts = n_partners[chunk]
        yield row_indices[chunk].repeat(counts), span_indices(
            tile_end[chunk] - counts, counts
        )


def _cross_cluster_pairs(pairs: Pairs, cluster_ids: np.ndarray) -> Pairs:
    for left, right in pairs:
        is_cross_cluster = cluster_ids[left] != cluster_ids[right]
        yield left[is_cross_cluster], right[is_cross_cluster]


def _prefilter_pairs(pairs: Pairs, predicate: PairPredicate) -> Pairs:
    buffer = np.empty((2, 0), np.int64)
    for left, right in pairs:
        keep_mask = predicate(left, right)
        buffer = np.hstack((buffer, (left[keep_mask], right[keep_mask])))
        # Buffer the pairs: few in a dense tile have their first collision there, and verification is cheaper in bulk.
        if buffer.shape[1] >= _PAIR_BATCH_SIZE // 8:
            yield buffer[0], buffer[1]
            buffer = buffer[:, :0]
    if buffer.size:
        yield buffer[0], buffer[1]


def _first_collisions_by_key(
    strips: list[np.ndarray], bucket: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Single-probe variant of `_first_collisions` that compares one batch of keys from `strips` at a time."""
    matches = [np.empty((2, 0), np.int64)]
    for start in range(0, len(left), _PAIRS_IN_CACHE):
        a = left[start : start + _PAIRS_IN_CACHE]
        b = right[start : start + _PAIRS_IN_CACHE]
        for key_batch in strips:
            left_keys = key_batch.take(a, axis=0)
            is_equal = left_keys == key_batch.take(b, axis=0)
            first_match = is_equal.argmax(axis=1) + np.arange(
                0, is_equal.size, key_batch.shape[1]
            )
            collides = is_equal.take(first_match)
            collides_in_bucket = collides & (left_keys.take(first_match) == bucket[a])
            matches.append((a[collides_in_bucket], b[collides_in_bucket]))
            a, b = a[~collides], b[~collides]
            if not len(a):
                break
    return np.concatenate(matches, axis=1)


def _first_collisions(
    tables: np.ndarray, bucket: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairs that first collide in `bucket`. Two items collide when one probes the other's own bucket."""
    matches = []
    for table in tables:
        left_keys = table.take(left, axis=1)
        right_keys = table.take(right, axis=1)
        in_left_bucket = (right_keys == left_keys[0]).any(axis=0)
        in_right_bucket = (left_keys == right_keys[0]).any(axis=0)
        collision_key = np.where(
            in_left_bucket & (~in_right_bucket | (left_keys[0] < right_keys[0])),
            left_keys[0],
            right_keys[0],
        )
        collides = in_left_bucket | in_right_bucket
        collides_in_bucket = collides & (collision_key == bucket[left])
        matches.append((left[collides_in_bucket], right[collides_in_bucket]))
        left, right = left[~collides], right[~collides]
        if not len(left):
            break
    return np.concatenate(matches, axis=1)


def _keep_paired(matcher: Matcher, rows: pa.RecordBatch, tiles: np.ndarray) -> list:
    is_paired = np.zeros(rows.num_rows, bool)
    for left, right in _candidate_pairs(matcher, rows, tiles):
        is_paired[left] = is_paired[right] = True
    return rows.filter(is_paired).columns


def _count_links(
    matcher: Matcher,
    candidates: Callable[..., Pairs],
    rows: pa.RecordBatch,
    tiles: np.ndarray,
) -> list:
    """Return each linked item's id, link count weighted by copies, and smallest reachable id within these tiles."""
    ids, node_indices = np.unique(rows["id"].to_numpy(), return_inverse=True)
    copies = rows["copies"].to_numpy()
    verify_pairs = matcher.verifier(rows["content"], tiles)
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in candidates(matcher, rows, tiles):
        is_linked = verify_pairs(left, right)
        left, right = left[is_linked], right[is_linked]
        np.add.at(n_links, node_indices[left], copies[right])
        np.add.at(n_links, node_indices[right], copies[left])
        union_sets(roots, node_indices[left], node_indices[right])
    return [values[n_links > 0] for values in (ids, n_links, ids[roots])]
