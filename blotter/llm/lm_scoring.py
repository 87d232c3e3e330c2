"""Document scoring with a word-level recurrent language model trained across the cluster.

Tokens are ASCII-lowercased words, plus one end token per document. The most frequent words have dedicated slots in the
network. Other words are hashed by prefix into shared slots and split a slot's probability in proportion to their
counts, so the model covers the full vocabulary while the vocabulary remains a distributed table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
    zeroifnull,
)

from blotter.functions.columns import struct_of
from blotter.llm.batches import (
    SLICE_BYTES,
    get_passthrough_columns,
    map_column,
    map_groups,
    sanitize_text,
)
from blotter.llm.gru import Weights
from blotter.llm.ragged import (
    binary_array,
    hash_spans,
    item_sums,
    sizes_to_offsets,
    string_bytes,
)
from blotter.llm.recurrent_lm import END, initial_weights, log_likelihoods, train
from blotter.llm.shuffles import skew_join, checkpoint_and_clean_shuffles
from blotter.llm.words import top_words, count_words, split_words

SMOOTHING = 0.5
SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_SHARING_BYTES = 4
_SEGMENT_TOKENS = 4096


@dataclass(frozen=True)
class TrainingSettings:
    """Network dimensions and training hyperparameters. The network has `classes` squared slots.

    Training tokens are hash-partitioned into `rounds`, and each round into shards of about `shard_tokens`. Each shard
    is trained for one pass, starting from the previous round's averaged weights. The top `frequent_words` words are
    looked up locally in each task and the rest through a join; this cutoff does not affect the counts.
    """

    embedding_size: int = 16
    width: int = 32
    classes: int = 64
    rounds: int = 4
    shard_tokens: int = 1_000_000
    learning_rate: float = 0.02
    frequent_words: int = 200_000
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and training word counts: a DataFrame for all words and arrays for the frequent ones."""

    counts: DataFrame
    frequent: pa.Array
    frequent_counts: np.ndarray
    n_documents: int
    n_tokens: int
    n_distinct: int
    slot_masses: np.ndarray
    weights: Weights


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    training: TrainingSettings = TrainingSettings(),
) -> LanguageModel:
    """Count all tokens in `docs` and train the network on the deduplicated texts. Null text is treated as empty.

    The model depends only on the texts and settings, not on the cluster. Empty input returns the untrained network.
    """
    if not 2 <= training.classes <= 256:
        raise ValueError(
            "Slots are stored in 16 bits, so there can be 2 to 256 classes."
        )
    word_counts = checkpoint_and_clean_shuffles(count_words(docs, text_col))
    n_slots = training.classes**2
    frequent_words, frequent_counts = top_words(
        word_counts, max(training.frequent_words, n_slots)
    )
    slot_vocabulary = frequent_words.take(np.arange(len(frequent_words))[:n_slots])
    n_documents = docs.count()

    def get_slots(words: pa.Array) -> np.ndarray:
        return _look_up(words, slot_vocabulary, n_slots)[1]

    slot_counts = map_column(
        word_counts,
        col("word"),
        lambda words: [get_slots(words)],
        "slot int",
        ["count"],
    )
    slot_totals, n_words = np.zeros((2, n_slots), np.int64)
    slot_totals[END], n_words[END] = n_documents, n_documents > 0
    for slot, total, n in (
        slot_counts.groupBy("slot").agg(F.sum("count"), count("*")).collect()
    ):
        slot_totals[slot], n_words[slot] = total, n
    # Each shared slot also reserves smoothing mass for one out-of-vocabulary word.
    slot_masses = slot_totals + SMOOTHING * (
        n_words + (np.arange(n_slots) >= _first_shared_slot(n_slots))
    )
    slot_masses[END] = n_documents + SMOOTHING

    def encode(texts: pa.Array) -> list[pa.Array]:
        words, offsets = split_words(pc.ascii_lower(texts))
        return [binary_array(*_append_end_tokens(get_slots(words), offsets))]

    encoded = map_column(docs, sanitize_text(text_col), encode, "slots binary", [])
    untrained_weights = initial_weights(
        slot_masses, training.embedding_size, training.width, training.seed
    )
    weights = _train_network(encoded, untrained_weights, training)
    corpus_stats = n_documents, int(slot_totals.sum()), int(n_words.sum())
    return LanguageModel(
        word_counts,
        frequent_words,
        frequent_counts,
        *corpus_stats,
        slot_masses,
        weights,
    )


def _first_shared_slot(n_slots: int) -> int:
    return n_slots * 3 // 4


def _look_up(
    words: pa.Array, frequent_words: pa.Array, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's rank in `frequent_words` (-1 if absent) and its slot."""
    ranks = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
    first_shared = _first_shared_slot(n_slots)
    slots = (ranks + 1).astype(np.uint16)
    is_shared = (ranks < 0) | (ranks + 1 >= first_shared)
    data, offsets = string_bytes(
        pc.binary_slice(words.filter(is_shared).cast(pa.binary()), 0, _SHARING_BYTES)
    )
    slots[is_shared] = first_shared + hash_spans(data, offsets[:-1], offsets[1:]) % (
        n_slots - first_shared
    )
    return ranks, slots


def _append_end_tokens(
    slots: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(slots, offsets[1:], END), offsets + np.arange(len(offsets))


def _train_network(
    encoded: DataFrame, weights: Weights, training: TrainingSettings
) -> Weights:
    """Run rounds of local training and weight averaging. Texts are segmented and deduplicated to avoid shard skew."""
    segment_bytes = 2 * _SEGMENT_TOKENS
    starts = encoded.selectExpr(
        "slots", f"explode(sequence(1, length(slots), {segment_bytes})) AS start"
    )
    distinct = starts.select(
        substring("slots", col("start"), lit(segment_bytes)).alias("slots")
    ).distinct()
    segments = checkpoint_and_clean_shuffles(
        distinct.withColumn("draw", xxhash64(lit(training.seed), "slots"))
    )
    (n_tokens,) = segments.agg(zeroifnull(F.sum(length("slots"))) / 2).first()
    n_shards = max(math.ceil(n_tokens / training.rounds / training.shard_tokens), 1)
    sharded = segments.withColumn(
        "shard", pmod("draw", lit(training.rounds * n_shards))
    )
    rates = np.linspace(
        training.learning_rate, training.learning_rate / 10, training.rounds + 1
    ).tolist()

    for round_idx in range(training.rounds):
        train_fn = partial(
            _train_shard, weights, (rates[round_idx], rates[round_idx + 1])
        )
        round_shards = sharded.filter(col("shard") % training.rounds == round_idx)
        trained = map_groups(
            round_shards,
            ["shard"],
            ["draw"],
            train_fn,
            "place int, weight float",
            slice_bytes=1,
        )
        avg_weights = (
            trained.groupBy("place")
            .agg(avg("weight").cast("float").alias("weight"))
            .toArrow()
        )
        if avg_weights.num_rows:
            flat_weights = avg_weights.sort_by("place")["weight"].to_numpy()
            parts = np.split(
                flat_weights, np.cumsum([values.size for values in weights.values()])
            )
            weights = {
                name: part.reshape(values.shape)
                for (name, values), part in zip(weights.items(), parts)
            }
    return weights


def _train_shard(
    start: Weights, rates: tuple[float, float], shard: pa.RecordBatch, _: np.ndarray
) -> list:
    weights = train(start, string_bytes(shard["slots"])[0].view(np.uint16), rates)
    flat_weights = np.concatenate([values.ravel() for values in weights.values()])
    return [np.arange(len(flat_weights)), flat_weights]


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row's full text and return the scores with the `keep` columns, which should be narrow.

    `score` is the model's log10 probability of the `n_tokens` tokens, of which `n_known` were seen in training.
    `base_score` is the log10 probability under a unigram baseline over the `train_tokens`, with add-0.5 smoothing and
    one class for unknown words. Score columns replace `keep` columns of the same name. Null or empty text is scored as
    a single end token, and duplicate rows are preserved.
    """
    frequent_words = model.frequent
    weights = model.weights
    n_documents = model.n_documents
    # Rare words are treated as unseen until the join below supplies their counts.
    log_counts = np.log10(np.append(model.frequent_counts, 0) + SMOOTHING)
    log_masses = np.log10(np.maximum(model.slot_masses, SMOOTHING))

    def score_batch(texts: pa.Array) -> list:
        words, offsets = split_words(pc.ascii_lower(texts))
        ranks, slots = _look_up(words, frequent_words, len(log_masses))
        n_rare = item_sums(ranks < 0, offsets, np.int64)
        tokens, token_offsets = _append_end_tokens(slots, offsets)
        slot_log_probs = log_likelihoods(weights, tokens, token_offsets) / math.log(10)
        return [
            np.diff(token_offsets),
            np.diff(offsets) - n_rare + (n_documents > 0),
            item_sums(log_counts[ranks], offsets) + math.log10(n_documents + SMOOTHING),
            slot_log_probs - item_sums(log_masses[tokens], token_offsets),
            pa.ListArray.from_arrays(sizes_to_offsets(n_rare), words.filter(ranks < 0)),
        ]

    # Checkpoint to keep the generated row ids stable. They are the join key, as document ids may be null or duplicated.
    passthrough_cols = get_passthrough_columns(docs, keep, SCORE_COLUMNS)
    packed = docs.select(
        struct_of(passthrough_cols).alias("kept"), sanitize_text(text_col).alias("text")
    )
    score_schema = "n_tokens long, n_known long, log_counts double, log_per_count double, rare array<string>"
    scored = map_column(
        packed, col("text"), score_batch, score_schema, ["kept"], 8 * SLICE_BYTES
    )
    rows = checkpoint_and_clean_shuffles(
        scored.withColumn("row", monotonically_increasing_id())
    )

    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    all_log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    return rows.join(_rare_word_counts(rows, model.counts), "row", "left").select(
        "kept.*",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        (all_log_counts - col("n_tokens") * log_total).alias("base_score"),
        least(all_log_counts + col("log_per_count"), lit(0.0)).alias("score"),
    )


def _rare_word_counts(rows: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Count each row's rare words that were seen in training and compute the correction to its log counts."""
    rare_words = rows.select("row", explode("rare").alias("word"))
    # A word that was rare in training may be frequent in the scored texts, so detect hot keys from those texts.
    lookup = checkpoint_and_clean_shuffles(
        rare_words.groupBy("word")
        .agg(count("*").alias("n_uses"))
        .join(word_counts, "word", "left")
    )
    known_words = skew_join(rare_words, lookup, "word", "n_uses").filter(
        "count IS NOT NULL"
    )
    correction = F.sum(log10(col("count") / SMOOTHING + 1))
    return known_words.groupBy("row").agg(
        count("*").alias("rare_known"), correction.alias("rare_log_counts")
    )
