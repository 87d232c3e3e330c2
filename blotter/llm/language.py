"""Language identification using character language models, with a calibrated rejection threshold.

Each text is assigned the language whose Kneser-Ney model gives the lowest cross-entropy. It is rejected if its
cross-entropy is far above that of the language's held-out texts, as with gibberish and unknown languages. This test
scores each segment with its best model, so a text is not rejected for quoting another known language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    struct,
    var_samp,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from blotter.functions.columns import column
from blotter.llm.batches import (
    get_passthrough_columns,
    map_batches,
    map_column,
    slice_batch,
    sanitize_text,
)
from blotter.llm.kneser_ney import CharacterModel, ModelTables, character_ngrams
from blotter.llm.linking import content_digest
from blotter.llm.ragged import item_sums, sizes_to_offsets, span_indices
from blotter.llm.shuffles import checkpoint_and_clean_shuffles
from blotter.operators.joins import join_dimension
from blotter.workspace import materialize

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols long, rejected boolean"
_SEGMENT_LENGTH = 64
_CALIBRATION_FOLDS = 5
_MIN_CALIBRATION_TEXTS = 10

# A conservative estimate of the variance of per-character surprisal, in bits. It widens the margin for short texts.
_CHARACTER_VARIANCE = 9.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their held-out cross-entropy mean and variance, and a margin in standard deviations.

    Models too large to send to the executors stay in `tables`, and `models` then holds excerpts of them.
    """

    models: dict[str, CharacterModel]
    calibration: dict[str, tuple[float, float]]
    margin: float
    tables: ModelTables | None = None

    def rare_ngrams(self, texts: pa.Array) -> list:
        """Return a single column listing each text's 4-grams that are missing from the excerpts."""
        grams, offsets = character_ngrams(texts)
        distinct_grams, indices = _dictionary_encode(grams)
        is_rare = np.isnan(
            next(iter(self.models.values())).probabilities(distinct_grams)
        ).take(indices)
        return [
            pa.ListArray.from_arrays(
                sizes_to_offsets(is_rare)[offsets], grams[is_rare].view(np.int64)
            )
        ]

    def _probabilities(
        self, grams: np.ndarray, rare_probs: pa.Array | None
    ) -> Iterator[np.ndarray]:
        """Yield each model's probabilities for distinct 4-grams, filling in missing values from `rare_probs`."""
        if rare_probs is not None:
            rare_grams, values = rare_probs.flatten().flatten()
            indices = pc.index_in(rare_grams, pa.array(grams.view(np.int64))).to_numpy()
            values = values.flatten().to_numpy().reshape(-1, len(self.models))
        for model_index, model in enumerate(self.models.values()):
            probabilities = model.probabilities(grams)
            if rare_probs is not None:
                probabilities[indices] = values[:, model_index]
            yield probabilities

    def predict(self, texts: pa.Array, rare_probs: pa.Array | None = None) -> list:
        """Compute the columns added by `identify_language` for a batch, using `rare_probs` for its rare 4-grams."""
        grams, offsets = character_ngrams(texts)
        sizes = np.diff(offsets)
        has_no_letters = sizes == 0
        lengths = np.maximum(sizes, 1)
        if not self.models:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
                sizes,
                has_no_letters,
            ]

        distinct_grams, indices = _dictionary_encode(grams)
        surprisals = (
            -np.log2(probabilities).take(indices)
            for probabilities in self._probabilities(distinct_grams, rare_probs)
        )
        n_segments = -(-sizes // _SEGMENT_LENGTH)
        segment_starts = offsets[:-1].repeat(
            n_segments
        ) + _SEGMENT_LENGTH * span_indices(0, n_segments)
        segment_bits = np.array(
            [
                item_sums(bits, np.append(segment_starts, len(grams)))
                for bits in surprisals
            ]
        )
        entropies = (
            np.array(
                [item_sums(bits, sizes_to_offsets(n_segments)) for bits in segment_bits]
            )
            / lengths
        )
        best_index = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        posterior = 1 / np.exp2((min_entropy - entropies) * lengths).sum(axis=0)

        mean, variance = np.array(
            [self.calibration.get(lang, (np.inf, 0.0)) for lang in self.models]
        )[best_index].T
        segmentwise_entropy = (
            item_sums(segment_bits.min(axis=0), sizes_to_offsets(n_segments)) / lengths
        )
        exceeds_threshold = segmentwise_entropy > mean + self.margin * np.sqrt(
            variance + _CHARACTER_VARIANCE / lengths
        )
        labels = pa.array([*self.models, UNDETERMINED]).take(
            np.where(has_no_letters, len(self.models), best_index)
        )
        return [
            labels,
            posterior * ~has_no_letters,
            pa.array(min_entropy, mask=has_no_letters),
            sizes,
            exceeds_threshold | has_no_letters,
        ]


def _dictionary_encode(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and each input n-gram's index into them."""
    encoded = pa.array(grams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def fit_identifier(
    labelled: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    false_rejections: float = 0.005,
    max_ngrams: int = 4_000_000,
) -> LanguageIdentifier:
    """Fit an identifier on all rows with a language label and at least one letter. Rows are not deduplicated.

    The models use every n-gram in those rows. `max_ngrams` only limits what is collected and sent to the executors and
    does not affect results: larger models are estimated in Spark, and their rarer n-grams are looked up with a join.

    For calibration, a fifth of the texts is held out and scored by models trained on the rest. By Cantelli's
    inequality, the fraction of such texts beyond the margin is at most `false_rejections`, whatever their
    distribution. A language with fewer than ten held-out texts has no rejection threshold.
    """
    if not 0 < false_rejections < 1:
        raise ValueError("false_rejections must lie between 0 and 1")
    # Split on the text's hash so that duplicates land in the same fold.
    is_held_out = pmod(xxhash64(column(text_col)), lit(_CALIBRATION_FOLDS)) == 0
    samples = labelled.filter(column(language_col).isNotNull()).select(
        column(language_col).cast("string").alias("lang"),
        is_held_out.alias("calibrates"),
        sanitize_text(text_col).alias("text"),
    )
    counts = _ngram_counts(samples)
    margin = (1 / false_rejections - 1) ** 0.5

    calibration_identifier = _build_identifier(
        counts, "trial_count", max_ngrams, margin
    )
    correct_predictions = identify_language(
        samples.filter("calibrates"), calibration_identifier, keep=["lang"]
    ).filter("lang = lang_pred")
    entropy_stats = correct_predictions.groupBy("lang").agg(
        count("cross_entropy").alias("n"),
        avg("cross_entropy"),
        var_samp("cross_entropy"),
    )
    reliable_stats = entropy_stats.filter(col("n") >= _MIN_CALIBRATION_TEXTS).collect()
    calibration = {lang: (mean, variance) for lang, _, mean, variance in reliable_stats}
    return replace(
        _build_identifier(counts, "count", max_ngrams, margin), calibration=calibration
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        indexed = pa.table(batch).append_column(
            "row", pa.array(np.arange(batch.num_rows))
        )
        for group in (
            indexed.group_by(["lang", "calibrates"], False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            for chunk in slice_batch(batch.take(group["row_list"])):
                grams, counts = pc.value_counts(
                    character_ngrams(chunk["text"])[0].view(np.int64)
                ).flatten()
                yield [
                    pa.repeat(group["lang"], len(grams)),
                    pa.repeat(group["calibrates"], len(grams)),
                    grams,
                    counts,
                ]


def _ngram_counts(samples: DataFrame) -> DataFrame:
    """Count each n-gram per language, both including and excluding the calibration texts."""
    partial_counts = map_batches(
        samples, _count_ngrams, "lang string, calibrates boolean, gram long, n long"
    )
    return materialize(
        partial_counts.groupBy("lang", "gram").agg(
            F.sum("n").alias("count"),
            F.sum(when(col("calibrates"), 0).otherwise(col("n"))).alias("trial_count"),
        )
    )


def _build_identifier(
    counts: DataFrame, count_col: str, max_ngrams: int, margin: float
) -> LanguageIdentifier:
    """Build an uncalibrated identifier from all n-grams with a positive value in `count_col`."""
    observed = counts.select("lang", "gram", col(count_col).alias("n")).filter("n > 0")
    if observed.count() > max_ngrams:
        tables = ModelTables.from_counts(observed)
        top_grams = _top_ngrams(observed, max(max_ngrams // len(tables.names), 1))
        return LanguageIdentifier(tables.excerpts(top_grams), {}, margin, tables)

    collected, models = observed.toArrow(), {}
    for lang in sorted(collected["lang"].unique().to_pylist()):
        lang_counts = collected.filter(pc.field("lang") == lang)
        models[lang] = CharacterModel.from_counts(
            lang_counts["gram"].to_numpy().view(np.uint64), lang_counts["n"].to_numpy()
        )
    return LanguageIdentifier(models, {}, margin)


def _top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    ranked = (
        counts.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(desc("n"), "gram")
    )
    return ranked.limit(limit).repartition("gram")


def identify_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) and each text's predicted language. Only table-backed models shuffle.

    `lang_pred` is the language with the lowest `cross_entropy`, in bits per character over `n_symbols` characters;
    ties are broken by name. `score` is its posterior probability among the known languages, and `rejected` flags texts
    above its rejection threshold. Existing columns with these names are replaced. A text that is null or has no
    letters is labelled `und`, scores 0 and is rejected. An identifier fitted on no data labels all other texts `und`
    too, but does not reject them.
    """
    if identifier.tables is None:
        return map_column(
            docs,
            sanitize_text(text_col),
            identifier.predict,
            _PREDICTION_SCHEMA,
            keep,
            made_from=text_col,
        )

    prediction_schema = StructType.fromDDL(_PREDICTION_SCHEMA)
    picklable_identifier = replace(identifier, tables=None)
    projected = docs.select(
        *map(column, get_passthrough_columns(docs, keep, prediction_schema.names)),
        sanitize_text(text_col),
    )
    passthrough_cols = [
        f"_{position}" for position in range(len(projected.columns) - 1)
    ]
    # Checkpoint because the rows are read more than once and must be identical each time.
    texts = checkpoint_and_clean_shuffles(
        projected.toDF(*passthrough_cols, "text").withColumn(
            "digest", content_digest(col("text"))
        )
    )
    joined = join_dimension(
        texts,
        _rare_probabilities(texts, picklable_identifier, identifier.tables),
        ["digest"],
        "left",
        broadcast=False,
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in slice_batch(batch):
                yield [
                    *chunk.columns[:-2],
                    *picklable_identifier.predict(chunk["text"], chunk["rare"]),
                ]

    schema = StructType([*projected.schema.fields[:-1], *prediction_schema.fields])
    return map_batches(
        joined.select(*passthrough_cols, "rare", "text"), predict, schema
    )


def _rare_probabilities(
    texts: DataFrame, identifier: LanguageIdentifier, tables: ModelTables
) -> DataFrame:
    """Return, per text `digest`, the `rare` 4-grams missing from the excerpts and their probabilities."""
    gram_lists = map_column(
        texts, col("text"), identifier.rare_ngrams, "grams array<long>", ["digest"]
    )
    missing_grams = gram_lists.select(
        "digest", array_distinct("grams").alias("grams")
    ).filter("size(grams) > 0")
    lookup_keys = checkpoint_and_clean_shuffles(
        missing_grams.dropDuplicates(["digest"])
    ).select("digest", explode("grams").alias("gram"))
    rare_probs = join_dimension(
        lookup_keys,
        checkpoint_and_clean_shuffles(tables.probabilities(lookup_keys)),
        ["gram"],
        broadcast=False,
    )
    return rare_probs.groupBy("digest").agg(
        collect_list(struct("gram", "probabilities")).alias("rare")
    )


def drop_rejected(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Drop the rows the identifier rejects. Input columns are preserved, even if named like prediction columns."""
    other_cols = docs.drop(text_col).columns
    temp_names = [
        f"_{position}" if name in other_cols else "text"
        for position, name in enumerate(docs.columns)
    ]
    return (
        identify_language(docs.toDF(*temp_names), identifier)
        .filter("NOT rejected")
        .select(*temp_names)
        .toDF(*docs.columns)
    )
