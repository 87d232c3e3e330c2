"""Near-duplicate embedding detection using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed to the index and
sign of its largest-magnitude coordinate. Several hashes are combined into a bucket key. Each vector also probes its
nearest alternative buckets, and every candidate pair is verified by cosine similarity in double precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, lit, struct, to_json, zeroifnull

from blotter.functions.columns import column
from blotter.llm.linking import Matcher, PairPredicate, content_digest, link_items
from blotter.llm.ragged import MULTIPLIER, hash_spans, list_items, mix64, string_bytes

_ROTATION_ROUNDS = 3
_MIN_DIMENSIONS = 64
_VERTICES_CONSIDERED = 3
_VALUE_BATCH_SIZE = 1 << 18


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape, n_blocks = values.shape, 1
    while n_blocks < shape[0]:
        halves = values.reshape(n_blocks, 2, -1)
        values = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=values[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=values[:, 1])
        n_blocks *= 2
    return values.reshape(shape)


def _unit_vectors(contents: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, unit vectors) per dimension, for finite, non-zero vectors with a non-null label."""
    items, offsets = list_items(contents.field("vector"))
    values = items.to_numpy(False)
    dimensions = np.diff(offsets) * contents.field("label").is_valid().to_numpy(False)
    for dimension in np.unique(dimensions[dimensions > 0]):
        rows = np.flatnonzero(dimensions == dimension)
        vectors = values[offsets[rows, None] + np.arange(dimension)]
        max_abs = np.abs(vectors).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        if is_valid.any():
            # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
            scaled = np.ldexp(
                vectors[is_valid], -np.frexp(max_abs[is_valid])[1][:, None]
            )
            yield rows[is_valid], scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class CosineMatcher(Matcher):
    """Cosine similarity LSH with `tables` hash tables of `hashes` hashes each, probing `probes` buckets per table.

    With the defaults, each table has at least 2**28 buckets per label, and recall at the threshold exceeds 99.9%.
    """

    threshold: float = 0.98
    tables: int = 14
    hashes: int = 4
    probes: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if self.tables < 1 or not 1 <= self.probes <= 1 + self.hashes * (
            _VERTICES_CONSIDERED - 1
        ):
            raise ValueError(
                "The search needs a table, and one to 1 + 2 * hashes probes."
            )

    def buckets(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        label_bytes, offsets = string_bytes(contents.field("label").fill_null(""))
        label_hashes = hash_spans(label_bytes, offsets[:-1], offsets[1:])
        is_valid = np.zeros(len(contents), bool)
        keys = np.zeros((len(contents), self.tables, self.probes), np.uint64)
        for rows, vectors in _unit_vectors(contents):
            is_valid[rows] = True
            for table in range(self.tables):
                namespace_hashes = mix64(
                    label_hashes[rows] + (vectors.shape[1] * self.tables + table)
                )
                keys[rows, table] = (
                    namespace_hashes + self._probe_codes(self._rotate(vectors, table))
                ).T
        return is_valid, keys.reshape(len(contents), -1)[is_valid]

    def _rotate(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Apply each of a table's rotations and return an array indexed by (coordinate, rotation, vector)."""
        padded_dim = max(1 << (vectors.shape[1] - 1).bit_length(), _MIN_DIMENSIONS)
        shape = (_ROTATION_ROUNDS, padded_dim, self.hashes, 1)
        rotated = np.zeros((padded_dim, 1, len(vectors)), np.float32)
        rotated[: vectors.shape[1], 0] = vectors.T
        for signs in np.random.default_rng([self.seed, table]).choice(
            np.float32([-1, 1]), shape
        ):
            rotated = hadamard_transform(rotated * signs)
        return rotated

    def _probe_codes(self, rotated: np.ndarray) -> np.ndarray:
        """Return the hash code of each vector's nearest vertices, then the lowest-cost codes with one vertex changed."""
        by_hash = np.ascontiguousarray(rotated.transpose(1, 2, 0))
        magnitudes = np.abs(by_hash)
        codes = []
        scores = []
        for _ in range(_VERTICES_CONSIDERED):
            axis = magnitudes.argmax(axis=2)[..., None]
            coordinate = np.take_along_axis(by_hash, axis, 2)[..., 0]
            np.put_along_axis(magnitudes, axis, -1, 2)
            vertex = (2 * axis[..., 0] + (coordinate < 0)) * self.hashes + np.arange(
                self.hashes
            )[:, None]
            codes.append(mix64((vertex.astype(np.uint64) + 1) * MULTIPLIER))
            scores.append(np.abs(coordinate))
        primary = codes[0].sum(axis=0)
        alternatives = np.concatenate([primary - codes[0] + code for code in codes[1:]])
        costs = np.concatenate([scores[0] - score for score in scores[1:]])
        return np.vstack(
            (
                primary,
                np.take_along_axis(
                    alternatives,
                    costs.argsort(axis=0, kind="stable")[: self.probes - 1],
                    0,
                ),
            )
        )

    def verifier(self, contents: pa.Array, tiles: np.ndarray) -> PairPredicate:
        dimension_groups = list(_unit_vectors(contents))
        labels = contents.field("label").dictionary_encode().indices.to_numpy()

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = np.zeros(len(left), bool)
            for rows, vectors in dimension_groups:
                index = np.full(len(contents), -1)
                index[rows] = np.arange(len(rows))
                comparable = np.flatnonzero(
                    (index[left] >= 0)
                    & (index[right] >= 0)
                    & (labels[left] == labels[right])
                )
                for pairs in np.array_split(
                    comparable,
                    len(comparable) * vectors.shape[1] // _VALUE_BATCH_SIZE + 1,
                ):
                    similarities = np.einsum(
                        "ij,ij->i",
                        vectors[index[left[pairs]]],
                        vectors[index[right[pairs]]],
                    )
                    is_match[pairs] = similarities >= self.threshold
            return is_match

        return is_similar


def find_embedding_duplicates(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = None,
    matcher: CosineMatcher = CosineMatcher(),
) -> DataFrame:
    """Cluster near-duplicate embeddings and return each row's id, `n_links`, `component_id` and `kept` flag.

    `n_links` counts matches with other vectors, and `kept` marks the smallest id in each component. Vectors are
    compared only if they have the same dimension and, when `label` is given, the same non-null label. Null, empty and
    zero vectors never match, nor do vectors containing null or non-finite values. Other columns are ignored. See
    `linking.link_items` for how null and duplicate ids are handled.
    """
    vector = column(embedding).cast("array<double>")
    content = struct(
        (column(label) if label else lit("")).cast("string").alias("label"),
        vector.alias("vector"),
    )
    n_bytes = 8 * zeroifnull(array_size(vector))
    items = vectors.select(
        column(vec_id).cast("long"), content_digest(to_json(content)), n_bytes, content
    )
    return link_items(
        items.toDF("id", "digest", "n_bytes", "content"), matcher
    ).withColumnRenamed("id", vec_id)
