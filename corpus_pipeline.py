"""Build a tokenized training mix from raw documents in five stages, writing each stage's output to Parquet.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, size

from blotter.llm import bpe, jaccard, language, mixing, secret_scan
from blotter.llm.queries import (
    default_mix,
    default_secret_filter,
    default_tokenizer,
    load,
    ensure_min_partitions,
)
from blotter.session import build_session
from blotter.sources.tables import write_table
from blotter.workspace import scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents, and drop documents with no letters or no known language."""
    return language.drop_rejected(docs, language.fit_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster (0.8 Jaccard threshold on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No rows are dropped, and texts without secrets are unchanged."""
    masked = secret_scan.redact(docs, default_secret_filter(docs), path="source")
    return masked.withColumn("n_chars", char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by the mix weights. Each appears zero, one or two times, and copies share the same ID."""
    return mixing.apply_mix(docs, default_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, language, source, BPE token IDs and token count. Null or empty text has no tokens."""
    encoded = bpe.encode(docs, default_tokenizer(), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared directory, and return the last."""
    docs = ensure_min_partitions(load(spark, sf_dir))
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
