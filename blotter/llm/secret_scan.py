"""Secret detection and redaction: broad rules match candidates, and a random forest filters out false positives."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from blotter.errors import NoTrainingDataError
from blotter.functions.columns import struct_of
from blotter.llm.batches import (
    get_passthrough_columns,
    map_batches,
    slice_batch,
    sanitize_text,
)
from blotter.llm.linking import content_digest
from blotter.llm.secret_candidates import RULES, Featuriser, find_candidates
from blotter.llm.secret_examples import COMMON_WORDS
from blotter.llm.shuffles import checkpoint_and_clean_shuffles
from blotter.llm.words import top_words, count_words
from blotter.operators.joins import join_dimension

MASK = "[SECRET]"
FINDING_COLUMNS = ("rule", "value", "path", "before", "after")


@dataclass(frozen=True)
class SecretFilter:
    """Random forest classifier that flags a candidate as a secret if its probability is at least `threshold`."""

    featuriser: Featuriser
    forest: RandomForestClassificationModel
    threshold: float = 0.5

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add `score` and `is_secret` to a DataFrame that contains `FINDING_COLUMNS`."""
        features = candidates.select(
            struct_of(candidates.columns).alias("row"), _features(self.featuriser)
        )
        predictions = self.forest.transform(features)
        scored = predictions.select(
            "row", vector_to_array("probability")[1].alias("score")
        )
        passthrough_cols = [
            col("row")[name].alias(name)
            for name in get_passthrough_columns(
                candidates, None, ["score", "is_secret"]
            )
        ]
        return scored.select(
            *passthrough_cols,
            "score",
            (col("score") >= self.threshold).alias("is_secret"),
        )


def build_dictionary(
    docs: DataFrame, text: str = "text", size: int = 50_000
) -> list[str]:
    """Return the `size` most frequent words of 4 to 16 letters (a-z) that occur more than twice in the corpus."""
    words, _ = top_words(
        count_words(docs, text).filter("count > 2 AND word RLIKE '^[a-z]{4,16}$'"), size
    )
    return words.to_pylist()


def fit_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 100_000,
    n_trees: int = 60,
    seed: int = 42,
) -> SecretFilter:
    """Train the random forest on labelled findings, which must contain `FINDING_COLUMNS` and `is_secret`.

    Uses a seeded sample of at most `max_findings` rows. Unlabelled rows are dropped; other nulls become empty strings.
    """
    featuriser = Featuriser([*dictionary, *COMMON_WORDS])
    sample = (
        findings.filter("is_secret IS NOT NULL")
        .orderBy(xxhash64(lit(seed), *FINDING_COLUMNS))
        .limit(max_findings)
    )
    training_data = checkpoint_and_clean_shuffles(
        sample.select(
            _features(featuriser), col("is_secret").cast("double").alias("label")
        )
    )
    if training_data.select("label").distinct().count() < 2:
        raise NoTrainingDataError(
            "The filter needs findings of both kinds, secrets and false alarms."
        )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
    )
    return SecretFilter(featuriser, classifier.fit(training_data))


def _features(featuriser: Featuriser) -> Column:
    @arrow_udf("array<double>")
    def extract_features(candidates: pa.Array) -> pa.Array:
        rows = [
            list(map(float, featuriser(**candidate)))
            for candidate in candidates.to_pylist()
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    finding = struct(*[sanitize_text(name).alias(name) for name in FINDING_COLUMNS])
    return array_to_vector(extract_features(finding)).alias("features")


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Prefilter texts with one combined regex, then run the individual rules only on the texts that match."""
    combined_pattern = "|".join(RULES.values())
    for batch in batches:
        for chunk in slice_batch(
            batch.filter(pc.match_substring_regex(batch["text"], combined_pattern))
        ):
            texts = enumerate(chunk["text"].to_pylist())
            matches = [
                (row, *candidate)
                for row, text in texts
                for candidate in find_candidates(text)
            ]
            if matches:
                rows, *columns = map(list, zip(*matches))
                yield [chunk["origin"].take(rows), *columns]


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    text: str = "text",
    path: str | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Scan each full text and return the `keep` columns (all by default), its `findings` and the `redacted` text.

    A finding has a half-open code point range, a rule, a score and an `is_secret` flag; each secret is replaced with
    `MASK`. Existing `findings` and `redacted` columns are overwritten. Null text has no findings and stays null, a null
    path is treated as empty, and duplicate rows are preserved. Each distinct (text, path) pair is scored once.
    """
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in get_passthrough_columns(docs, keep, ["findings", "redacted"])
    ]
    return _scan_rows(docs, secret_filter, text, path).select(
        *passthrough_cols, "findings", "redacted"
    )


def redact(
    docs: DataFrame,
    secret_filter: SecretFilter,
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Mask the secrets that `scan_secrets` detects in the text column, preserving all rows and columns of `docs`."""
    columns = [
        (col("redacted") if name == text else col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return _scan_rows(docs, secret_filter, text, path).select(*columns)


def _scan_rows(
    docs: DataFrame, secret_filter: SecretFilter, text: str, path: str | None
) -> DataFrame:
    join_key = struct(
        content_digest(sanitize_text(text)).alias("digest"),
        sanitize_text(path or lit("")).alias("path"),
    )
    texts = docs.select(join_key.alias("origin"), sanitize_text(text).alias("text"))
    candidate_schema = StructType.fromDDL(
        "rule string, start int, end int, value string, before string, after string"
    )
    candidates = map_batches(
        texts, _find_candidates, StructType([texts.schema["origin"], *candidate_schema])
    )
    scored = secret_filter.judge(
        candidates.distinct().withColumn("path", col("origin.path"))
    )
    finding = struct("start", "end", "rule", "score", "is_secret")
    findings = checkpoint_and_clean_shuffles(
        scored.groupBy("origin").agg(
            array_sort(collect_list(finding)).alias("findings")
        )
    )

    @arrow_udf("string")
    def mask_secrets(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask, contents.to_pylist(), spans.to_pylist()), pa.string()
        )

    keyed_docs = docs.select(
        join_key.alias("origin"), struct_of(docs.columns).alias("row")
    )
    empty_findings = array().cast(findings.schema["findings"].dataType)
    joined = join_dimension(keyed_docs, findings, ["origin"], "left").withColumn(
        "findings", coalesce("findings", empty_findings)
    )
    original = col("row")[text]
    secrets = F.filter("findings", lambda item: item["is_secret"])
    redacted = mask_secrets(when(F.size(secrets) > 0, sanitize_text(original)), secrets)
    return joined.select(
        "row", "findings", coalesce(redacted, original).alias("redacted")
    )


def _mask(text: str | None, secrets: list[dict]) -> str | None:
    if text is None:
        return None
    starts = [secret["start"] for secret in secrets]
    ends = [secret["end"] for secret in secrets]
    return MASK.join(
        text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
    )
