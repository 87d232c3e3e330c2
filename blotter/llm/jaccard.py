"""Document self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

Candidate pairs share a MinHash band. Their signatures are compared incrementally, and a pair is pruned as soon as the
posterior probability that it reaches the threshold falls below a tolerance (Satuluri and Parthasarathy, "Bayesian
locality sensitive hashing", 2012). The remaining pairs are verified against their full shingle sets.
"""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blotter.functions.columns import column, struct_of
from blotter.llm.batches import sanitize_text
from blotter.llm.linking import (
    Matcher,
    PairPredicate,
    content_digest,
    link_items,
    text_items,
)
from blotter.llm.ragged import (
    MULTIPLIER,
    hash_spans,
    item_at,
    mix64,
    sizes_to_offsets,
    run_offsets,
    span_indices,
    string_bytes,
)
from blotter.llm.words import WORD_PATTERN, split_words
from blotter.operators.ordering import top_n_per_group

_BANDS_PER_CHECK = 4
_SHINGLE_BATCH_SIZE = 4096


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for every shingle of `width` lowercased words, and each text's offset into the hashes.

    A text with fewer than `width` words produces a single shingle, and a text with no words produces none.
    """
    words, offsets = split_words(pc.utf8_lower(texts))
    data, byte_offsets = string_bytes(words)
    n_words, padding = np.diff(offsets), width - 1
    padded = np.insert(
        hash_spans(data, byte_offsets[:-1], byte_offsets[1:]),
        offsets[1:].repeat(padding),
        0,
    )
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for i in range(width):
        hashes = hashes * MULTIPLIER + padded[i : i + len(hashes)]
    sizes = np.maximum(n_words - padding, n_words > 0)
    return mix64(
        hashes[span_indices(offsets[:-1] + padding * np.arange(len(texts)), sizes)]
    ), sizes_to_offsets(sizes)


@dataclass(frozen=True)
class JaccardMatcher(Matcher):
    """Links texts by Jaccard similarity. MinHash values are truncated to one byte and packed into a bucket key per band.

    With the defaults, a pair exactly at the threshold shares no band with probability about 3e-6 and is pruned at a
    similar rate. Both false negative rates drop quickly above the threshold. Pairs below it are never linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 42
    band_values: int = 6
    tolerance: float = 1e-7
    seed: int = 42

    def __post_init__(self) -> None:
        fits_in_key = 0 < self.band_values < 8 and 0 < self.bands < 256
        if not (0 < self.threshold < 1 and self.shingle_words > 0 and fits_in_key):
            raise ValueError(
                "The join needs a threshold between 0 and 1, and up to 255 bands of up to 7 values."
            )

    def buckets(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = shingle_hashes(contents, self.shingle_words)
        has_words = np.diff(offsets) > 0
        shingles, starts = shingles.astype(np.uint32) | 1, offsets[:-1][has_words]
        hash_indices = np.arange(self.bands * self.band_values, dtype=np.uint64)
        multipliers = (
            mix64((hash_indices + 1) * MULTIPLIER + self.seed).astype(np.uint32) | 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        keys = np.zeros((len(starts), self.bands, 8), np.uint8)
        keys[..., : self.band_values] = mix64(minhashes.T.astype(np.uint64)).reshape(
            -1, self.bands, self.band_values
        )
        keys[..., -1] = np.arange(self.bands)
        return has_words, keys.view(np.uint64)[..., 0]

    def posterior(self, n_hashes: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to `n_hashes`, assuming a uniform prior."""
        similarity = (np.arange(1000) + 0.5) / 1000
        match_prob = similarity + (1 - similarity) / 256
        matches = np.arange(n_hashes + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (n_hashes - matches) * np.log1p(
            -match_prob
        )
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        return likelihood[:, int(self.threshold * 1000) :].sum(axis=1) / likelihood.sum(
            axis=1
        )

    def screen(self, keys: np.ndarray) -> PairPredicate:
        signatures = (
            keys[..., None]
            .view(np.uint8)[..., : self.band_values]
            .reshape(len(keys), -1)
        )
        offsets = [
            *range(0, signatures.shape[1], _BANDS_PER_CHECK * self.band_values),
            signatures.shape[1],
        ]
        pruning_rounds = [
            (
                signatures[:, start:stop].copy(),
                np.count_nonzero(self.posterior(stop) < self.tolerance),
            )
            for start, stop in pairwise(offsets)
        ]

        def may_reach_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            active = np.arange(len(left))
            matches = np.zeros(len(left), np.int64)
            for minhashes, min_matches in pruning_rounds:
                matches += (
                    minhashes.take(left[active], axis=0)
                    == minhashes.take(right[active], axis=0)
                ).sum(axis=1)
                active = active[matches >= min_matches]
                matches = matches[matches >= min_matches]
            return np.bincount(active, minlength=len(left)) > 0

        return may_reach_threshold

    def verifier(self, contents: pa.Array, tiles: np.ndarray) -> PairPredicate:
        shingles, offsets = shingle_hashes(contents, self.shingle_words)

        @cache
        def get_shingle_set(row: int) -> np.ndarray:
            sorted_shingles = np.sort(shingles[offsets[row] : offsets[row + 1]])
            return sorted_shingles[run_offsets(sorted_shingles)[:-1]]

        def reaches_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            similarity = np.empty(len(left))
            tile_order = left.argsort()
            for start, stop in pairwise(run_offsets(item_at(tiles, left[tile_order]))):
                pairs = tile_order[start:stop]
                rows, inverse = np.unique(
                    np.append(left[pairs], right[pairs]), return_inverse=True
                )
                overlap, (a, b) = intersection_sizes(
                    [get_shingle_set(row) for row in rows.tolist()]
                ), inverse.reshape(2, -1)
                similarity[pairs] = overlap[a, b] / (
                    overlap[a, a] + overlap[b, b] - overlap[a, b]
                )
            return similarity >= self.threshold

        return reaches_threshold


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose."""
    sizes = [len(elements) for elements in sets]
    order = (elements := np.concatenate(sets)).argsort()
    counts = np.diff(run_offsets(elements[order]))
    set_ids = np.arange(len(sets)).repeat(sizes)[order[(counts > 1).repeat(counts)]]
    counts = counts[counts > 1]
    offsets = sizes_to_offsets(counts)
    overlap = np.zeros((len(sets), len(sets)))
    for start in range(0, len(counts), _SHINGLE_BATCH_SIZE):
        batch = counts[start : start + _SHINGLE_BATCH_SIZE]
        incidence = np.zeros((len(batch), len(sets)), np.float32)
        incidence[
            np.arange(len(batch)).repeat(batch),
            set_ids[offsets[start] : offsets[start + len(batch)]],
        ] = 1
        overlap += incidence.T @ incidence
    np.fill_diagonal(overlap, sizes)
    return overlap


def jaccard_join(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    matcher: JaccardMatcher = JaccardMatcher(),
) -> DataFrame:
    """Find near-duplicates by Jaccard similarity and return each row's id, `n_links`, `component_id` and `kept` flag.

    The threshold is inclusive, and the smallest id in each connected component is kept. Texts that are null or have
    no words are never linked. Other columns are ignored; for null and duplicate ids see `linking.link_items`.
    """
    return link_items(text_items(docs, doc_id, text), matcher).withColumnRenamed(
        "id", doc_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    matcher: JaccardMatcher = JaccardMatcher(),
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row per connected component and all rows with a null id."""
    duplicates_df = link_items(text_items(docs, doc_id, text), matcher).filter(
        "NOT kept"
    )
    content = sanitize_text(text)
    keyed_df = docs.select(
        column(doc_id).cast("long"),
        ~content.rlike(WORD_PATTERN),
        content_digest(content),
        struct_of(docs.columns),
    )
    non_null_id_df = keyed_df.toDF("id", "is_blank", "digest", "row").filter(
        "id IS NOT NULL"
    )
    unique_id_df = top_n_per_group(non_null_id_df, ["is_blank", "digest"], 1, ["id"])
    return (
        unique_id_df.join(duplicates_df, "id", "left_anti")
        .select("row.*")
        .union(docs.filter(column(doc_id).isNull()))
    )
