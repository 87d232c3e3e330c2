"""Tokenization on ASCII whitespace and corpus-level word counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, octet_length, regexp_count, zeroifnull

from blotter.functions.columns import ColumnLike, column
from blotter.llm.batches import SLICE_BYTES, map_batches, slice_batch, sanitize_text
from blotter.llm.ragged import list_items, sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: ColumnLike) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return zeroifnull(regexp_count(column(text), lit(WORD_PATTERN))).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into a flat array of words and return it with each text's offset into that array."""
    words, offsets = list_items(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if is_word.all()
        else (words.filter(is_word), sizes_to_offsets(is_word)[offsets])
    )


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return each ASCII-lowercased `word` in the corpus and its `count`, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in slice_batch(batch, 8 * SLICE_BYTES):
                words, _ = split_words(pc.ascii_lower(chunk["text"]))
                yield pc.value_counts(words).flatten()

    partial_counts = map_batches(
        docs.select(sanitize_text(text).alias("text")),
        count_partition,
        "word string, count long",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def top_words(counts: DataFrame, n: int) -> tuple[pa.Array, np.ndarray]:
    """Return the `n` most frequent words and their counts from the output of `count_words`.

    Words longer than 64 bytes are excluded. Ties are broken by word in ascending order.
    """
    top = (
        counts.filter(octet_length("word") <= 64)
        .orderBy(desc("count"), "word")
        .limit(n)
        .toArrow()
    )
    top = top.sort_by([("count", "descending"), ("word", "ascending")])
    return top["word"].combine_chunks(), top["count"].to_numpy()
