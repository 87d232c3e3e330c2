"""Interpolated Kneser-Ney character 4-gram models, stored either in a sorted hash array or in Spark tables.

An n-gram is packed into an integer, 16 bits per character with the predicted character in the lowest bits, so a right
shift gives its context and a bit mask gives its lower-order suffix.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    lit,
    map_from_entries,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    zip_with,
)

from blotter.llm.ragged import code_points, item_sums, mix64, sizes_to_offsets
from blotter.llm.shuffles import checkpoint_and_clean_shuffles

ORDER = 4
_BITS_PER_CHAR = 16
_SPACE = ord(" ")
_ALL_SPACES = sum(_SPACE << _BITS_PER_CHAR * position for position in range(ORDER))
_SURROGATES = range(0xD800, 0xE000)
_DEFAULT_DISCOUNT = 0.75


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and each text's offset into that array.

    Letters are lowercased, and each run of characters between words is collapsed to one space. A text with no letters
    has no n-grams.
    """
    points, offsets = code_points(texts, after=" ")
    points = points.astype(np.intp)
    occurrences = np.bincount(points)
    symbol_table = np.full(len(occurrences), _SPACE, np.uint16)
    is_letter = np.zeros(len(occurrences), bool)
    for point in np.flatnonzero(occurrences).tolist():
        category = unicodedata.category(chr(point))[0]
        lower = ord(chr(point).lower()[0])
        is_letter[point] = category == "L"
        if category in "LM":
            # Map code points wider than 16 bits into the surrogate range, which no valid character uses.
            symbol_table[point] = (
                lower
                if lower < 1 << _BITS_PER_CHAR
                else _SURROGATES[lower % len(_SURROGATES)]
            )

    symbols = symbol_table.take(points)
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask &= np.logical_or.reduceat(is_letter.take(points), offsets[:-1]).repeat(
        np.diff(offsets)
    )
    sizes = item_sums(keep_mask, offsets, np.int64)
    grams = symbols[keep_mask].astype(np.uint64)
    offsets = sizes_to_offsets(sizes)
    grams[1:] |= grams[:-1] << _BITS_PER_CHAR
    grams[2:] |= grams[:-2] << 2 * _BITS_PER_CHAR
    for length in range(1, ORDER):
        pad_indices = offsets[:-1][sizes >= length] + length - 1
        grams[pad_indices] = _ngram_suffix(grams[pad_indices], length) | (
            _ALL_SPACES >> _BITS_PER_CHAR * length << _BITS_PER_CHAR * length
        )
    return grams, offsets


def _ngram_suffix(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & ((1 << _BITS_PER_CHAR * length) - 1)


def _gram_hash(grams: np.ndarray, length: int) -> np.ndarray:
    return mix64(grams) + 2 * length


def _context_hash(contexts: np.ndarray, length: int) -> np.ndarray:
    return mix64(contexts) + (2 * length + 1)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context back-off weights, keyed by sorted `hashes`."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from distinct 4-grams and their counts. Lower orders use continuation counts."""
        hashes, values = [], []
        for length in range(ORDER, 0, -1):
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (
                n_singletons / (n_singletons + 2 * n_doubletons)
                if n_singletons and n_doubletons
                else _DEFAULT_DISCOUNT
            )
            contexts, context_indices, n_successors = np.unique(
                grams >> _BITS_PER_CHAR, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts)
            hashes += [_gram_hash(grams, length), _context_hash(contexts, length)]
            values += [
                (counts - discount) / totals[context_indices],
                discount * n_successors / totals,
            ]
            grams, counts = np.unique(
                _ngram_suffix(grams, length - 1), return_counts=True
            )
        order = np.argsort(all_hashes := np.concatenate(hashes))
        return cls(all_hashes[order], np.concatenate(values)[order])

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each 4-gram's last character given its first three."""
        probability = np.full(len(grams), 0.5**_BITS_PER_CHAR)
        for length in range(1, ORDER + 1):
            suffixes = _ngram_suffix(grams, length)
            back_off = self._look_up(
                _context_hash(suffixes >> _BITS_PER_CHAR, length), missing=1.0
            )
            probability = (
                self._look_up(_gram_hash(suffixes, length), missing=0.0)
                + back_off * probability
            )
        return probability

    def _look_up(self, hashes: np.ndarray, missing: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], missing)


class ModelExcerpt(CharacterModel):
    """Precomputed probabilities for a subset of a larger model's 4-grams, keyed by sorted `hashes`."""

    @classmethod
    def from_probabilities(
        cls, grams: np.ndarray, probabilities: np.ndarray
    ) -> "ModelExcerpt":
        """Build an excerpt from distinct 4-grams and their probabilities."""
        order = np.argsort(hashes := _gram_hash(grams, ORDER))
        return cls(hashes[order], probabilities[order])

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each 4-gram, or NaN if it is not in the excerpt."""
        return self._look_up(_gram_hash(grams, ORDER), missing=np.nan)


@dataclass(frozen=True)
class ModelTables:
    """Distributed models of any size for the languages in `names`, with the same estimates as `CharacterModel`.

    For each n-gram length, `shares` holds the discounted n-gram probabilities by language, and `back_offs` the context
    back-off weights. An n-gram has at most one extension per character, so the joins have no hot keys.
    """

    names: list[str]
    shares: dict[int, DataFrame]
    back_offs: dict[int, DataFrame]

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "ModelTables":
        """Estimate the models from one row per `lang` and 4-gram `gram`, with its count in `n`."""
        discounted_probs = {}
        back_offs = {}
        n = col("n")
        n_singletons = count_if(n == 1)
        n_doubletons = count_if(n == 2)
        discount = when(
            (n_singletons > 0) & (n_doubletons > 0),
            n_singletons / (n_singletons + 2 * n_doubletons),
        ).otherwise(_DEFAULT_DISCOUNT)
        for length in range(ORDER, 0, -1):
            discounts = checkpoint_and_clean_shuffles(
                counts.groupBy("lang").agg(discount.alias("discount"))
            )
            grams = counts.join(broadcast(discounts), "lang").withColumn(
                "context", _context_column()
            )
            back_off = (first("discount") * count("*") / F.sum(n)).alias("back_off")
            contexts = grams.groupBy("lang", "context").agg(
                F.sum(n).alias("total"), back_off
            )
            with_totals = grams.join(contexts.hint("merge"), ["lang", "context"])
            discounted_probs[length] = _collect_language_map(
                with_totals, "gram", (n - col("discount")) / col("total"), "shares"
            )
            back_offs[length] = _collect_language_map(
                contexts, "context", col("back_off"), "back_offs"
            )
            if length > 1:
                counts = checkpoint_and_clean_shuffles(
                    counts.groupBy(
                        "lang", _suffix_column(length - 1).alias("gram")
                    ).agg(count("*").alias("n"))
                )
        return cls(
            sorted(row.lang for row in discounts.collect()), discounted_probs, back_offs
        )

    def probabilities(self, grams: DataFrame, length: int = ORDER) -> DataFrame:
        """Return each distinct `gram` with its per-language `probabilities`, in the order of `names`."""
        distinct_grams = grams.select("gram").distinct()
        df = distinct_grams.withColumns(
            {"context": _context_column(), "shorter": _suffix_column(length - 1)}
        )
        if length == 1:
            df = df.withColumn(
                "lower", array_repeat(lit(0.5**_BITS_PER_CHAR), len(self.names))
            )
        else:
            df = checkpoint_and_clean_shuffles(df)
            lower_order = self.probabilities(
                df.select(col("shorter").alias("gram")), length - 1
            )
            df = df.join(lower_order.toDF("shorter", "lower").hint("merge"), "shorter")
        df = df.join(self.back_offs[length].hint("merge"), "context", "left")
        df = df.join(self.shares[length].hint("merge"), "gram", "left")

        def interpolate(lang: Column, lower_order_prob: Column) -> Column:
            back_off = coalesce(try_element_at("back_offs", lang), lit(1.0))
            return (
                coalesce(try_element_at("shares", lang), lit(0.0))
                + back_off * lower_order_prob
            )

        return df.select(
            "gram",
            zip_with(lit(self.names), "lower", interpolate).alias("probabilities"),
        )

    def excerpts(self, grams: DataFrame) -> dict[str, ModelExcerpt]:
        """Collect each language's probabilities for `grams` to the driver. The caller must limit the input size."""
        collected = self.probabilities(grams).toArrow()
        collected_grams = collected["gram"].to_numpy().view(np.uint64)
        values = (
            collected["probabilities"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.names))
        )
        return {
            lang: ModelExcerpt.from_probabilities(collected_grams, lang_probs)
            for lang, lang_probs in zip(self.names, values.T)
        }


def _context_column() -> Column:
    return shiftrightunsigned("gram", _BITS_PER_CHAR)


def _suffix_column(length: int) -> Column:
    return col("gram").bitwiseAND((1 << _BITS_PER_CHAR * length) - 1)


def _collect_language_map(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    return checkpoint_and_clean_shuffles(
        df.groupBy(key).agg(
            map_from_entries(collect_list(struct("lang", value))).alias(output_col)
        )
    )
