"""Document-level toxicity scoring with a recurrent attention network trained on a bounded sample."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from blotter.functions.columns import column
from blotter.llm.attention_network import AttentionNetwork, train_network
from blotter.llm.batches import SLICE_BYTES, map_column, sanitize_text
from blotter.workspace import materialize


@dataclass(frozen=True)
class TrainingSettings:
    """Per-class sample limits (number of texts and total bytes) and training hyperparameters."""

    max_texts: int = 3000
    max_bytes: int = 8 << 20
    steps: int = 400
    learning_rate: float = 0.02
    seed: int = 42


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    training: TrainingSettings = TrainingSettings(),
) -> AttentionNetwork:
    """Train the network on a seeded sample of the documents labelled 0 or 1, using text as the only feature.

    Sampling uses only ids and sizes, so only the sampled texts are shuffled. Other labels, null ids and texts that
    alone exceed the byte limit are excluded. Texts are deduplicated, keeping the higher label. With no labelled text,
    the network returns a constant low score.
    """
    texts = docs.select(column(doc_id).alias("id"), sanitize_text(text).alias("text"))
    valid_labels = labels.select(
        column(doc_id).alias("id"), column(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sizes = texts.groupBy("id").agg(F.sum(octet_length("text") + 1).alias("n_bytes"))
    eligible = materialize(
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(sizes.filter(col("n_bytes") <= training.max_bytes), "id")
        .withColumn("draw", xxhash64(lit(training.seed), "id"))
    )
    non_toxic, toxic = (
        eligible.filter(col("label") == k)
        .orderBy("draw", "id")
        .limit(training.max_texts)
        for k in (0, 1)
    )
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("label").orderBy("draw", "id")
    )
    sampled_ids = (
        non_toxic.union(toxic)
        .withColumn("fits", cumulative_bytes <= training.max_bytes)
        .filter("fits")
    )
    sample = (
        texts.join(broadcast(sampled_ids), "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .toArrow()
    )
    sample = sample.sort_by("text")
    hyperparams = training.steps, training.learning_rate, training.seed
    return train_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), *hyperparams
    )


def score_toxicity(
    docs: DataFrame,
    network: AttentionNetwork,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) and a toxicity `score` from 0 to 1 for each text, without a shuffle.

    The score is the maximum over the text's `n_windows` overlapping windows, and `worst_word` is the start of the first
    window with that score. Existing columns with these names are overwritten. Null or empty text is scored as one empty
    window, and duplicate rows are preserved.
    """
    score_ddl = "score double, worst_word long, n_windows long"
    return map_column(
        docs, sanitize_text(text), network.score, score_ddl, keep, 4 * SLICE_BYTES
    )
