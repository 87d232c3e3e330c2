"""Weighted source mixing by Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents form a ring (a circular sequence) in seeded order, split into blocks of equal word count. Output
blocks are allocated to the sources with the highest quotients `target / (2 * blocks allocated + 1)` and assigned to
shards in that order, so every shard has integer quotas close to the target shares. Each source fills its quotas
starting from a seeded block of its ring, and repeats no word until all of its words have been used.

Only ids and sizes are shuffled, and a source of any size is distributed across many tasks. Quotas are computed for
every (shard, source) pair, so use larger shards when there are very many sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.functions.columns import column, struct_of
from blotter.llm.words import word_count
from blotter.operators.joins import attach, join_dimension
from blotter.operators.ordering import running_totals
from blotter.workspace import materialize, repartition_by_keys

# Block size is reduced until the smallest target spans this many blocks, keeping each source within about 1% of target.
_BLOCKS_IN_SMALLEST_TARGET = 100
_SHARDS_PER_RANGE = 1024


@dataclass(frozen=True)
class MixSettings:
    """Mix size as a multiple of the corpus, maximum uses per word, and block and shard sizes in words."""

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_words: int = 1 << 22
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or self.max_epochs < 1
            or not 1 <= self.block_words <= self.shard_words
        ):
            raise ValueError(
                "A mix needs a budget of 0 or more, an epoch, and shards that hold a block."
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    - `targets`: each source's `weight`, plus its `source_size` and `target` in words.
    - `quotas`: per `shard` and source, the `n_blocks` of `block_words` words to read from block offset `blocks_before`.
    - `pieces`: a shard's document slices, each `n_words` from `first_word`, in pass `lap` over the source's ring.
    - `documents`: per input row, its `size`, its source's size and target, and the words `taken`, including repeats.
    """

    targets: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame


def compute_document_sizes(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size` in words, scanning the texts once.

    Null text has size 0, and null is a valid id or source. Rows that match on all three columns are collapsed into
    one, with their count in `n_rows`. Other columns are ignored.
    """
    return materialize(
        docs.groupBy(*_document_key_columns(id_col, source_col, text_col)).agg(
            count("*").alias("n_rows")
        )
    )


def _document_key_columns(id_col: str, source_col: str, text_col: str) -> list[Column]:
    return [
        column(id_col).alias("doc_id"),
        column(source_col).alias("source"),
        word_count(text_col).alias("size"),
    ]


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with null last."""
    numbered = running_totals(
        sizes.select("source").distinct(),
        [asc_nulls_last("source")],
        {"sources": lit(1)},
    )
    cycle_idx = ((col("running_sources") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_idx).alias("weight"),
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Build a mix plan from `sizes` (see `compute_document_sizes`) and `weights`, a table of source and weight.

    Sources with no words or no positive weight contribute nothing, and empty input produces empty tables. Quotient
    ties go to the first source. The plan is deterministic for a given seed, regardless of row order or partitioning.
    """
    targets = materialize(source_targets(sizes, weights, settings))
    # Sum as decimals so the total does not depend on row order.
    total_target, min_target = (
        targets.filter("target > 0")
        .selectExpr("sum(target::decimal(38, 6))", "min(target)")
        .first()
    )
    block_words = min(
        settings.block_words,
        max(int((min_target or 0) / _BLOCKS_IN_SMALLEST_TARGET), 1),
    )
    n_blocks = round((total_target or 0) / block_words)
    shard_blocks = settings.shard_words // block_words
    quotas = materialize(
        apportion_blocks(targets, n_blocks, shard_blocks).withColumn(
            "block_words", lit(block_words)
        )
    )

    ring_order = [xxhash64(lit(settings.seed), "doc_id"), "doc_id", "size"]
    doc_offsets = running_totals(
        sizes, ring_order, {"words": col("size") * col("n_rows")}, ["source"]
    )
    # Bin each ring into cells to range-join documents to shards. A cell spans at most the source's average shard quota.
    cell_words = greatest(
        ceil(col("target") * shard_blocks / max(n_blocks, shard_blocks)),
        lit(block_words),
    )
    sources = targets.withColumn(
        "cell_words", least(cell_words, lit(16 * settings.block_words))
    )
    rings = materialize(attach(doc_offsets.drop("total_words"), sources, ["source"]))
    doc_slices = _select_blocks(
        rings, attach(quotas, sources, ["source"]), block_words, settings
    )
    return MixPlan(
        targets,
        quotas,
        doc_slices.drop("size", "row_no"),
        _count_selected_words(rings, doc_slices),
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the budget by weight, cap each source at `max_epochs` times its size, and redistribute the excess.

    Uses water-filling: sources reach their caps in order of limit / weight. For each source, assuming that all earlier
    ones are capped gives a level (words per unit of weight) for the rest. The highest of these is the actual level.
    """
    source_sizes = sizes.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.max(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight")
    )
    sources = materialize(attach(source_sizes, source_weights, ["source"]))
    weight = col("weight")
    limit = col("source_size") * settings.max_epochs
    (corpus_size,) = sources.agg(zeroifnull(F.sum("source_size"))).first()

    cumulative = running_totals(
        sources.filter(weight > 0),
        [limit / weight, "source"],
        {"limit": limit, "weight": weight},
    )
    remaining_words = corpus_size * settings.budget - (col("running_limit") - limit)
    remaining_weight = col("total_weight") - col("running_weight") + weight
    with_level = attach(
        sources,
        cumulative.agg(F.max(remaining_words / remaining_weight).alias("level")),
    )
    target = when(
        weight > 0, least(limit.cast("double"), weight * col("level"))
    ).otherwise(0.0)
    return with_level.select("source", "weight", "source_size", target.alias("target"))


def apportion_blocks(targets: DataFrame, n_blocks: int, shard_blocks: int) -> DataFrame:
    """Allocate `n_blocks` by highest quotient and count each source's blocks in every shard of `shard_blocks` blocks.

    With m sources, a source's allocation from the first h blocks lies between its rounded shares of h - m and h + m.
    Only quotients within those bounds are ranked, independently per shard, so no step enumerates or sorts all blocks.
    """
    active_sources = targets.filter("target > 0").select("source", "target")
    n_sources, total_target = active_sources.agg(count("*"), F.sum("target")).first()
    last_shard = max(n_blocks - 1, 0) // shard_blocks
    range_starts = sequence(
        lit(0).cast("long"), lit(last_shard), lit(_SHARDS_PER_RANGE)
    )
    ranges = repartition_by_keys(
        active_sources.withColumn("range", explode(range_starts)), ["source", "range"]
    )
    range_end = least(col("range") + (_SHARDS_PER_RANGE - 1), lit(last_shard))
    source_shards = ranges.withColumn("shard", explode(sequence("range", range_end)))

    n_allocated = least((col("shard") + 1) * shard_blocks, lit(n_blocks))
    share = col("target") / (total_target or 1.0)
    min_blocks = floor(share * greatest(n_allocated - n_sources, lit(0)) + 0.5)
    max_blocks = floor(share * (n_allocated + n_sources) + 0.5)
    candidates = source_shards.withColumn("certain", min_blocks).withColumn(
        "held", explode(sequence("certain", max_blocks))
    )
    shard_window = Window.partitionBy("shard")
    quotient = col("target") / (2 * col("held") + 1)
    rank = row_number().over(
        shard_window.orderBy(quotient.desc(), asc_nulls_last("source"))
    )
    n_remaining = n_allocated - F.sum(
        when(col("held") == col("certain"), col("certain"))
    ).over(shard_window)
    cumulative = (
        candidates.withColumn("wins", rank <= n_remaining)
        .groupBy("shard", "source")
        .agg((F.min("certain") + count_if("wins")).alias("blocks"))
    )

    # A source's cumulative block count is both its end offset in this shard and its start offset in the next.
    bounds = cumulative.selectExpr(
        "source",
        "stack(2, shard, 0L, blocks, shard + 1, blocks, -blocks) AS (shard, opening, n)",
    )
    quotas = bounds.groupBy("shard", "source").agg(
        F.sum("opening").alias("blocks_before"), F.sum("n").alias("n_blocks")
    )
    return quotas.filter("n_blocks > 0")


def _explode_rows(rings: DataFrame) -> DataFrame:
    return rings.withColumn("row_no", explode(sequence(lit(1), "n_rows")))


def _select_blocks(
    rings: DataFrame, quotas: DataFrame, block_words: int, settings: MixSettings
) -> DataFrame:
    """Unroll each ring from its seeded first block and intersect the documents with each shard's word range."""
    ring_size = col("source_size")
    first_block = pmod(
        xxhash64(lit(settings.seed), "source"), ceil(ring_size / block_words)
    )
    passes = _explode_rows(rings.filter("size > 0")).withColumn(
        "lap", explode(lit(list(range(settings.max_epochs + 1))))
    )
    ring_offset = col("running_words") - col("row_no") * col("size")
    unrolled = passes.withColumn(
        "start", ring_offset + col("lap") * ring_size - first_block * block_words
    )
    range_end = least(
        col("low") + col("n_blocks") * block_words, ring_size * settings.max_epochs
    )
    shard_ranges = quotas.withColumn(
        "low", col("blocks_before") * block_words
    ).withColumn("high", range_end)

    def explode_cells(df: DataFrame, low: str, high: str) -> DataFrame:
        cells = expr(
            f"explode(sequence(greatest({low}, 0) div cell_words, ({high} - 1) div cell_words))"
        )
        binned = df.filter(f"{high} > greatest({low}, 0)").withColumn("cell", cells)
        return binned.withColumn("cell", struct("source", "cell"))

    shard_cells = explode_cells(shard_ranges, "low", "high").select(
        "cell", "shard", "low", "high"
    )
    joined = explode_cells(unrolled, "start", "start + size").join(
        shard_cells.hint("merge"), "cell"
    )
    deduplicated = joined.filter("cell.cell = greatest(low, start) div cell_words")
    return deduplicated.selectExpr(
        *("shard", "source", "doc_id", "size", "row_no", "lap"),
        "greatest(low, start) - start AS first_word",
        "least(high, start + size) - greatest(low, start) AS n_words",
    ).filter("n_words > 0")


def _count_selected_words(rings: DataFrame, doc_slices: DataFrame) -> DataFrame:
    key_cols = ["doc_id", "source", "size", "row_no"]
    input_rows = _explode_rows(rings).select(*key_cols, "source_size", "target")
    totals = (
        input_rows.unionByName(
            doc_slices.select(*key_cols, "n_words"), allowMissingColumns=True
        )
        .groupBy(*key_cols)
        .agg(
            F.max("source_size").alias("source_size"),
            F.max("target").alias("target"),
            F.sum("n_words").alias("n"),
        )
    )
    return totals.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("n").alias("taken"),
        "source",
    )


def apply_mix(
    docs: DataFrame,
    plan: MixPlan,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated as many times as the plan samples it.

    Texts are never split: the two documents containing the start and end of a source's blocks are rounded to whole
    copies. Rows with the same id, source and size each get their group's average number of copies.
    """
    grouped = plan.documents.filter("size > 0").groupBy(
        struct("doc_id", "source", "size").alias("identity")
    )
    copies = grouped.agg(
        F.round(avg(col("taken") / col("size"))).cast("int").alias("copies")
    ).filter("copies > 0")
    rows = docs.select(
        struct(*_document_key_columns(id_col, source_col, text_col)),
        struct_of(docs.columns),
    ).toDF("identity", "row")
    # The plan has one row per document, so always use a shuffle join rather than a broadcast.
    return join_dimension(rows, copies, ["identity"], broadcast=False).select(
        inline(array_repeat("row", "copies"))
    )
