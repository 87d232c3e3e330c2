"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, sha2, size

from blotter.llm import (
    bpe,
    embedding_dedup,
    fingerprints,
    jaccard,
    language,
    lm_scoring,
    mixing,
    secret_scan,
    substring_dedup,
    toxicity,
)
from blotter.llm.ragged import binary_array, list_items
from blotter.llm.secret_examples import generate_synthetic_findings
from blotter.sources.tables import read_parquet

SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a stored table that has fewer partitions than the cluster has cores; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Return the 50,257-token byte-level BPE tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of the corpus, with source weights cycling through 3, 1, 2 and at most two epochs."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))


def default_secret_filter(docs: DataFrame) -> secret_scan.SecretFilter:
    """Train a secret filter on synthetic findings, using a dictionary built from this corpus."""
    dictionary = secret_scan.build_dictionary(docs)
    return secret_scan.fit_filter(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the weighted source mix samples from each document."""
    return default_mix(load(spark, data_dir)).documents


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine similarity >= 0.98) and its duplicate cluster."""
    return embedding_dedup.find_embedding_duplicates(
        ensure_min_partitions(load(spark, data_dir, "embeddings")), label="label"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte substring, with a checksum of the remainder."""
    return substring_dedup.remove_repeats(
        ensure_min_partitions(load(spark, data_dir))
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with checksums of its token ids and decoded text."""
    tokenizer = default_tokenizer()

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        token_ids, offsets = list_items(id_lists)
        packed = binary_array(token_ids.to_numpy().astype("<i4", copy=False), offsets)
        return pa.array(
            [hashlib.sha256(item.as_buffer()).hexdigest() for item in packed]
        )

    return bpe.encode(
        ensure_min_partitions(load(spark, data_dir)), tokenizer, keep=["doc_id"]
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2(bpe.decode("token_ids", tokenizer), 256).alias("decoded_sha256"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matches (Jaccard similarity >= 0.8 on five-word shingles) and its duplicate cluster."""
    return jaccard.jaccard_join(ensure_min_partitions(load(spark, data_dir)))


def edit_distance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matches (normalized edit distance <= 2%) and its duplicate cluster."""
    return fingerprints.find_edit_duplicates(
        ensure_min_partitions(load(spark, data_dir))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    docs = ensure_min_partitions(load(spark, data_dir)).withColumn(
        "held_out", in_fold(2, 4)
    )
    identifier = language.fit_identifier(docs.filter("NOT held_out"))
    return language.identify_language(docs, identifier, keep=["doc_id", "held_out"])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models trained with a fifth held out."""
    docs = ensure_min_partitions(load(spark, data_dir)).withColumn(
        "held_out", in_fold(1, 5)
    )
    model = lm_scoring.fit_language_model(docs.filter("NOT held_out"))
    return lm_scoring.score_documents(docs, model, keep=["doc_id", "held_out"])


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate credentials, the forest classifier's predictions, and the redacted text."""
    docs = ensure_min_partitions(load(spark, data_dir))
    scanned = secret_scan.scan_secrets(
        docs, default_secret_filter(docs), path="source", keep=["doc_id"]
    )
    n_secrets = size(F.filter("findings", lambda finding: finding["is_secret"])).cast(
        "long"
    )
    return scanned.select(
        "doc_id", n_secrets.alias("n_secrets"), "findings", "redacted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = ensure_min_partitions(load(spark, data_dir))
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "worst_word",
        "n_windows",
    )
