"""Document fingerprints that embed edit distance in Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk emits its current character and advances by a random bit determined by the step and that
character. All texts use the same random bits, so two walks misaligned by an edit soon resynchronise, and texts with a
small edit distance produce nearly identical output.

A fingerprint holds six-bit samples from eight walks, taken at evenly spaced steps across the whole text. The sampling
interval is 2 ** level, so the steps sampled for a longer text also lie on the sampling grid of a shorter one.

A large number of edits can desynchronise whole-text walks permanently. To find near-duplicates of any length, texts
also get a MinHash signature over short character shingles, which are unaffected by edits elsewhere in the text.
"""

import string
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from blotter.functions.columns import ColumnLike, column
from blotter.llm.batches import SLICE_BYTES, sanitize_text
from blotter.llm.components import union_sets
from blotter.llm.edit_bounds import build_consensus, edit_distance_lower_bounds
from blotter.llm.linking import Matcher, PairPredicate, link_items, text_items
from blotter.llm.ragged import (
    MULTIPLIER,
    binary_array,
    code_points,
    mix64,
    sizes_to_offsets,
    chunk_by_size,
    run_offsets,
    span_indices,
    string_bytes,
)

NUM_WALKS = 8
SAMPLES_PER_WALK = 32
_PERIOD = 2048
_ALPHABET_SIZE = 256
_CODE_POINT_BITS = 21
_FINGERPRINT_LENGTH = 1 + NUM_WALKS * SAMPLES_PER_WALK

# Fingerprint encoding alphabet. The first digit represents a sample past the end of the text.
_DIGITS = np.frombuffer(
    f".{string.digits}{string.ascii_uppercase}_{string.ascii_lowercase}".encode(),
    np.uint8,
)

# Minimum batch size to vectorise. Below this, NumPy call overhead makes plain Python faster.
_FEWEST_VECTORISED = 8

# Shingles are sized so that the allowed edits affect at most a fifth of them. Two linked texts then share each MinHash
# value with probability at least (1 - 1/5) / (1 + 1/5) = 2/3, regardless of text length or edit positions.
_EDITED_SHINGLE_FRACTION = 0.2
_MAX_SHINGLE_WIDTH = 32
_NUM_MINHASHES = 144
_MINHASHES_PER_BAND = 3
_BAND_CLASSES = 8

# More than five standard deviations below the 96 MinHash matches expected at the maximum allowed edit distance.
_MIN_MATCHES = 64

# Pairs are verified in batches sized to fit in the CPU cache.
_DIAGONAL_BATCH_SIZE = 1 << 16
_CHAR_BATCH_SIZE = 1 << 19
_SHORTEST_WINDOW, _LONGEST_WINDOW = 128, 4096

# Computing a group's distance bounds costs roughly this many alignments per text, plus a fixed overhead in DP cells.
_PAIRS_PER_BOUND = 6
_CELLS_PER_BOUND = 1 << 17


def embed(texts: pa.Array, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampling levels and the samples, shaped (text, walk, sample): 1 to 63, or 0 past the end of a text."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    symbols = np.concatenate(
        [_encode_symbols(texts[rows]) for rows in chunk_by_size(lengths, SLICE_BYTES)]
    )
    n_steps = _max_walk_steps(lengths)
    levels = _sampling_level(n_steps)

    walker = _Walker(symbols, seed)
    samples = np.zeros((len(texts), NUM_WALKS, SAMPLES_PER_WALK), np.uint8)
    rows, step = np.arange(len(texts)), 0
    positions = sizes_to_offsets(lengths + 1)[:-1, None].repeat(NUM_WALKS, axis=1)
    while len(rows):
        min_level = int(levels[rows].min())
        stop = ((step >> min_level) + 1) << min_level
        # A walk emits its current character before moving, so stop short of the sampled step's move.
        walker.advance(positions.reshape(-1), max(step - 1, 0), stop - 1)
        step = stop
        is_due = (step % (1 << levels[rows]) == 0) & (step <= n_steps[rows])
        samples[rows[is_due], :, (step >> levels[rows[is_due]]) - 1] = symbols[
            positions[is_due]
        ]
        rows, positions = rows[n_steps[rows] > step], positions[n_steps[rows] > step]
    return levels, np.where(samples > 0, samples % (len(_DIGITS) - 1) + 1, 0)


def _max_walk_steps(lengths: np.ndarray) -> np.ndarray:
    """Return a high-probability upper bound on walk length. A walk averages two steps per character."""
    return 2 * lengths + (8 * np.sqrt(lengths)).astype(np.int64) + 16


def _sampling_level(n_steps: np.ndarray) -> np.ndarray:
    """Return the exponent of the smallest power-of-two sampling interval that covers the whole walk."""
    return np.frexp((n_steps - 1) // SAMPLES_PER_WALK)[1].astype(np.int64)


def _encode_symbols(texts: pa.Array) -> np.ndarray:
    """Encode characters as bytes 1 to 255, unique within any 255 consecutive code points, ending each text with 0."""
    codes, offsets = code_points(texts, after=" ")
    symbols = (codes % (_ALPHABET_SIZE - 1) + 1).astype(np.uint8)
    symbols[offsets[1:] - 1] = 0
    return symbols


class _Walker:
    """Advances random walks through `symbols` using shared random bits. A walk stops at its text's 0 terminator."""

    def __init__(self, symbols: np.ndarray, seed: int) -> None:
        words = mix64(
            np.arange(
                1, _PERIOD * NUM_WALKS * _ALPHABET_SIZE // 64 + 1, dtype=np.uint64
            )
            * MULTIPLIER
            + seed
        )
        moves = np.unpackbits(words.astype("<u8").view(np.uint8)).reshape(
            _PERIOD, NUM_WALKS, _ALPHABET_SIZE
        )
        moves[..., 0] = 0
        self.symbols = symbols
        self.by_step = list(moves.reshape(_PERIOD, -1))
        self.by_walk = [
            [row.tobytes() for row in moves[:, walk]] for walk in range(NUM_WALKS)
        ]

    def advance(self, positions: np.ndarray, start: int, stop: int) -> None:
        """Advance `positions` in place from step `start` to `stop`. It has one entry per walk, grouped by text."""
        step_range = start % _PERIOD, start % _PERIOD + stop - start
        if len(positions) >= _FEWEST_VECTORISED * NUM_WALKS:
            walk_offsets = (
                np.arange(len(positions)) % NUM_WALKS * _ALPHABET_SIZE
            ).astype(np.uint16)
            for moves in islice(cycle(self.by_step), *step_range):
                positions += moves.take(self.symbols.take(positions) + walk_offsets)
            return
        symbols = self.symbols.data
        for i, position in enumerate(positions.tolist()):
            for moves in islice(cycle(self.by_walk[i % NUM_WALKS]), *step_range):
                position += moves[symbols[position]]
            positions[i] = position


def _minhash_signatures(texts: pa.Array, width: int, seed: int) -> np.ndarray:
    """Return each text's minimum shingle hash in each of `_NUM_MINHASHES` bins.

    A text's shingles are rehashed until every bin is filled (Dahlgaard, Knudsen and Thorup, 2017).
    """
    hashes, rows = _hash_char_shingles(texts, width, seed)
    empty = np.iinfo(np.uint64).max
    signatures = np.full((len(texts), _NUM_MINHASHES), empty, np.uint64)
    while len(rows):
        hashes = mix64(hashes + MULTIPLIER)
        minima = np.full_like(signatures, empty)
        np.minimum.at(
            minima.reshape(-1),
            rows * _NUM_MINHASHES + (hashes % _NUM_MINHASHES).view(np.int64),
            hashes,
        )
        signatures = np.where(signatures == empty, minima, signatures)
        has_empty_bins = (signatures == empty).any(axis=1)[rows]
        hashes = hashes[has_empty_bins]
        rows = rows[has_empty_bins]
    return signatures


def _hash_char_shingles(
    texts: pa.Array, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and the text's row index for every shingle of `width` characters.

    Each occurrence of a shingle gets a distinct hash. Otherwise, a few edits would dominate a repetitive text.
    """
    codes, offsets = code_points(texts, after=" " * width)
    hashes = np.full(len(codes) - width + 1, seed, np.uint64)
    for i in range(width):
        hashes += codes[i : i + len(hashes)]
        hashes *= MULTIPLIER
    hashes = np.concatenate(
        [
            np.sort(hashes[start : end - width + 1])
            for start, end in pairwise(offsets.tolist())
        ]
    )
    rows = np.arange(len(texts)).repeat(np.diff(offsets) - width + 1)
    return (
        hashes + span_indices(0, np.diff(run_offsets(hashes, rows))).view(np.uint64),
        rows,
    )


def fingerprint(text: ColumnLike, seed: int = 42) -> Column:
    """Return a 257-character fingerprint that depends only on the text and the seed. Null is treated as empty."""

    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        levels, samples = embed(texts, seed)
        values = np.column_stack((levels, samples.reshape(len(texts), -1)))
        return binary_array(
            _DIGITS[values.ravel()], np.arange(len(texts) + 1) * _FINGERPRINT_LENGTH
        ).cast(pa.string())

    return compute_fingerprints(sanitize_text(text))


def fingerprint_similarity(first: ColumnLike, second: ColumnLike) -> Column:
    """Return the fraction of matching samples in two fingerprints, ignoring steps where both walks have ended.

    Identical texts score 1 and unrelated prose about 0.1 or less. The result is null if either fingerprint is invalid.
    """

    @arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        (left_valid, left_levels, left_samples), (
            right_valid,
            right_levels,
            right_samples,
        ) = map(_parse_fingerprints, (left, right))
        levels = np.maximum(left_levels, right_levels)
        indices = np.arange(SAMPLES_PER_WALK)
        a = _samples_at(left_samples, levels - left_levels, indices)
        b = _samples_at(right_samples, levels - right_levels, indices)
        n_compared = np.maximum(((a > 0) | (b > 0)).sum(axis=(1, 2)), 1)
        return pa.array(
            1 - (a != b).sum(axis=(1, 2)) / n_compared, mask=~(left_valid & right_valid)
        )

    return compute_similarity(column(first), column(second))


def _parse_fingerprints(
    fingerprints: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    valid = pc.match_substring_regex(
        fingerprints, rf"^[.\w]{{{_FINGERPRINT_LENGTH}}}$"
    ).fill_null(False)
    data, _ = string_bytes(pc.if_else(valid, fingerprints, "." * _FINGERPRINT_LENGTH))
    values = (
        np.searchsorted(_DIGITS, np.arange(256))
        .astype(np.uint8)[data]
        .reshape(-1, _FINGERPRINT_LENGTH)
    )
    return (
        valid.to_numpy(False),
        values[:, 0].astype(np.int64),
        values[:, 1:].reshape(-1, NUM_WALKS, SAMPLES_PER_WALK),
    )


def _samples_at(
    samples: np.ndarray, level_diffs: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return the samples at `indices` after downsampling each text by `level_diffs` levels."""
    source_indices = (
        (indices + 1)
        << np.minimum(level_diffs, SAMPLES_PER_WALK.bit_length())[:, None, None]
    ) - 1
    return np.take_along_axis(
        np.pad(samples, ((0, 0), (0, 0), (0, 1))),
        np.minimum(source_indices, SAMPLES_PER_WALK),
        axis=2,
    )


def within_edits(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most `limit`, using diagonal transitions (Ukkonen, 1985)."""
    length_diff = len(second) - len(first)
    centre = limit + 1
    if abs(length_diff) > limit:
        return False
    left = _pack_trigrams(first, sys.maxunicode + 1)
    right = _pack_trigrams(second, sys.maxunicode + 2)
    diagonals = np.arange(-centre, centre + 1)
    wavefront = np.where(diagonals == 0, -1, -limit - 2)
    ends = np.minimum(len(first), len(second) - diagonals)
    for edits in range(limit + 1):
        low = centre + max(-edits, length_diff - limit + edits, -len(first))
        high = centre + min(edits, length_diff + limit - edits, len(second)) + 1
        replaced_or_deleted = (
            np.maximum(wavefront[low:high], wavefront[low + 1 : high + 1]) + 1
        )
        starts = np.minimum(
            np.maximum(replaced_or_deleted, wavefront[low - 1 : high - 1]),
            ends[low:high],
        )
        # Most matches end within three characters, so compare the first trigram on all diagonals at once.
        diff_bits = left[starts] ^ right[starts + diagonals[low:high]]
        wavefront[low:high] = (
            starts
            + (diff_bits < 1 << 2 * _CODE_POINT_BITS)
            + (diff_bits < 1 << _CODE_POINT_BITS)
        )
        for i in (diff_bits == 0).nonzero()[0].tolist():
            wavefront[low + i] = _end_of_match(
                first, second, int(starts[i]) + 3, low + i - centre
            )
        if wavefront[centre + length_diff] == len(first):
            return True
    return False


def _pack_trigrams(text: str, sentinel: int) -> np.ndarray:
    """Pack each trigram into an integer, first code point in the high bits, padding the text with `sentinel`."""
    codes = np.append(
        np.frombuffer(text.encode("utf-32-le"), np.uint32),
        np.full(3, sentinel, np.int64),
    )
    return (
        codes[:-2] << 2 * _CODE_POINT_BITS | codes[1:-1] << _CODE_POINT_BITS | codes[2:]
    )


def _end_of_match(first: str, second: str, position: int, shift: int) -> int:
    end = min(len(first), len(second) - shift)
    stride = 1
    while stride := min(stride, end - position):
        if (
            first[position : position + stride]
            == second[position + shift : position + shift + stride]
        ):
            position, stride = position + stride, 2 * stride
        else:
            stride //= 2
    return position


class _EditVerifier:
    """Batched `within_edits` over a fixed set of texts, vectorised across pairs of similar size.

    The first text in each connected component of candidate pairs is its pivot, and every text is aligned with it once.
    By the triangle inequality, a pair's distance lies between the difference and the sum of its pivot distances. If
    many pairs remain unresolved, `edit_bounds` tightens the bounds. Only pairs that are still unresolved are aligned.
    """

    def __init__(self, texts: pa.Array, max_edit_share: float) -> None:
        self.texts = texts
        self.max_edit_share = max_edit_share
        codes, offsets = code_points(texts, after=" ")
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets) - 1
        # End each text with an unused code, different on each side, so that matches cannot run past the end.
        sentinel = int(codes.max(initial=0)) + 1
        self.sides = np.zeros(
            (2, len(codes) + _LONGEST_WINDOW), np.min_scalar_type(sentinel + 1)
        )
        self.sides[:, : len(codes)] = codes
        self.sides[:, offsets[1:] - 1] = [[sentinel], [sentinel + 1]]
        self.windows = sliding_window_view(self.sides, _LONGEST_WINDOW, axis=1)
        self.pivots = np.arange(len(texts))
        self.at_least, self.at_most = np.zeros((2, len(texts)), np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limits = self._limits(left, right)
        is_match = np.zeros(len(left), bool)
        candidates = (
            abs(self.lengths[left] - self.lengths[right]) <= limits
        ).nonzero()[0]
        left = left[candidates]
        right = right[candidates]
        limits = limits[candidates]
        self._align_with_pivots(left, right)
        lower_bounds = np.maximum(
            self.at_least[left] - self.at_most[right],
            self.at_least[right] - self.at_most[left],
        )
        upper_bounds = self.at_most[left] + self.at_most[right]
        for pairs in self._crowds(
            left, limits, (lower_bounds <= limits) & (limits < upper_bounds)
        ):
            lower_bounds[pairs], upper_bounds[pairs] = self._narrow(
                left[pairs], right[pairs], int(limits[pairs].max())
            )
        unresolved = (lower_bounds <= limits) & (limits < upper_bounds)
        _, upper_bounds[unresolved] = self._align(
            left[unresolved], right[unresolved], limits[unresolved]
        )
        is_match[candidates] = upper_bounds <= limits
        return is_match

    def _limits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self.max_edit_share * np.maximum(self.lengths[left], self.lengths[right])
        ).astype(np.int64)

    def _align_with_pivots(self, left: np.ndarray, right: np.ndarray) -> None:
        prev_pivots = self.pivots.copy()
        union_sets(self.pivots, left, right)
        rows = (self.pivots != prev_pivots).nonzero()[0]
        pivots = self.pivots[rows]
        self.at_least[rows], self.at_most[rows] = self._align(
            rows, pivots, self._limits(rows, pivots)
        )

    def _crowds(
        self, left: np.ndarray, limits: np.ndarray, unresolved: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Group unresolved pairs by pivot and yield the groups large enough to justify tightening their bounds."""
        pairs = unresolved.nonzero()[0]
        pivots = self.pivots[left[pairs]]
        n_texts = np.bincount(self.pivots)
        n_pairs = np.bincount(pivots, minlength=len(n_texts))
        n_cells = np.bincount(pivots, limits[pairs] ** 2 / 2, len(n_texts))
        should_tighten = (n_pairs > _PAIRS_PER_BOUND * n_texts) & (
            n_cells >= _CELLS_PER_BOUND
        )
        return (pairs[pivots == pivot] for pivot in should_tighten.nonzero()[0])

    def _narrow(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's distance, up to `limit`, using a consensus text as the pivot."""
        is_used = np.zeros(len(self.lengths), bool)
        is_used[left] = is_used[right] = True
        texts = self.texts.filter(is_used)
        index_map = is_used.cumsum() - 1
        left = index_map[left]
        right = index_map[right]
        variants = texts.to_pylist()
        pivot = build_consensus(variants, limit)
        lower_bounds = edit_distance_lower_bounds(pivot, texts, limit)[left, right]

        rows = np.union1d(left[lower_bounds <= limit], right[lower_bounds <= limit])
        pivot_upper_bounds = np.maximum(self.lengths[is_used], len(pivot))
        verifier = _EditVerifier(pa.array([*variants, pivot]), self.max_edit_share)
        _, pivot_upper_bounds[rows] = verifier._align(
            rows, np.full_like(rows, len(texts)), np.full_like(rows, limit)
        )
        return lower_bounds, pivot_upper_bounds[left] + pivot_upper_bounds[right]

    def _align(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper distance bounds tight enough to decide whether each pair is within its limit."""
        shorter, longer = np.where(
            self.lengths[left] <= self.lengths[right], (left, right), (right, left)
        )
        length_diffs = self.lengths[longer] - self.lengths[shorter]
        lower_bounds = length_diffs.copy()
        upper_bounds = self.lengths[longer]
        size_classes = (2 * np.log2(limits + 1)).astype(np.int64)
        order = np.lexsort((length_diffs, size_classes))
        order = order[(length_diffs <= limits)[order]]
        for size_group in np.split(order, run_offsets(size_classes[order])[1:-1]):
            for batch in chunk_by_size(limits[size_group] + 1, _DIAGONAL_BATCH_SIZE):
                pairs = size_group[batch]
                if len(pairs) >= _FEWEST_VECTORISED:
                    lower_bounds[pairs] = edits = self._together(
                        shorter[pairs], longer[pairs], limits[pairs]
                    )
                    is_match = edits <= limits[pairs]
                else:
                    edits = limits[pairs]
                    is_match = np.array(
                        self._one_by_one(shorter[pairs], longer[pairs], edits), bool
                    )
                    lower_bounds[pairs[~is_match]] = edits[~is_match] + 1
                upper_bounds[pairs[is_match]] = edits[is_match]
        return lower_bounds, upper_bounds

    def _one_by_one(
        self, shorter: np.ndarray, longer: np.ndarray, limits: np.ndarray
    ) -> list[bool]:
        first, second = (
            self.texts.take(rows).to_pylist() for rows in (shorter, longer)
        )
        return list(map(within_edits, first, second, limits.tolist()))

    def _together(
        self, shorter: np.ndarray, longer: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute edit distances for a batch of pairs, capping each at its limit plus one.

        `wavefront` holds, per diagonal and pair, the furthest position in the shorter text at the current edit count.
        """
        length_diffs = self.lengths[longer] - self.lengths[shorter]
        centre = int(limits.max()) + 1
        starts = self.starts[shorter]
        ends = self.starts[shorter] + self.lengths[shorter]
        diagonals = np.arange(-centre, centre + 1)[:, None]
        shifts = self.starts[longer] - starts + diagonals
        max_positions = ends + np.minimum(length_diffs - diagonals, 0)
        wavefront = starts + np.where(diagonals == 0, -1, -centre - 1)
        min_diagonal = int((length_diffs - limits).min())
        max_diagonal = int((length_diffs + limits).max())
        target_cells = (centre + length_diffs, np.arange(len(length_diffs)))
        distances = limits + 1
        for edits in range(centre):
            low = centre + max(-edits, min_diagonal + edits)
            high = centre + min(edits, max_diagonal - edits) + 1
            positions = np.maximum(wavefront[low:high], wavefront[low + 1 : high + 1])
            positions += 1
            np.maximum(positions, wavefront[low - 1 : high - 1], out=positions)
            np.minimum(positions, max_positions[low:high], out=wavefront[low:high])
            self._follow_matches(
                wavefront[low:high].reshape(-1), shifts[low:high].reshape(-1)
            )
            distances[(wavefront[target_cells] == ends) & (edits < distances)] = edits
            if distances.max() <= edits + 1:
                break
        return distances

    def _follow_matches(self, positions: np.ndarray, shifts: np.ndarray) -> None:
        """Advance `positions` in place while the characters at `positions` and `positions + shifts` match."""
        first, second = self.sides
        active = (first.take(positions) == second.take(positions + shifts)).nonzero()[0]
        # Most matches end within three characters. Extend the rest using exponentially growing windows.
        for _ in range(3):
            positions[active] = current = positions[active] + 1
            active = active[
                first.take(current) == second.take(current + shifts[active])
            ]
        width = _SHORTEST_WINDOW
        while len(active):
            current = positions[active]
            width = min(width, _LONGEST_WINDOW, _CHAR_BATCH_SIZE // len(active) + 2)
            mismatches = (
                self.windows[0][current, :width]
                != self.windows[1][current + shifts[active], :width]
            )
            mismatches[:, -1] = True
            match_lengths = mismatches.argmax(axis=1)
            positions[active] = current + match_lengths
            active = active[match_lengths == width - 1]
            width = 4 * width


@dataclass(frozen=True)
class EditMatcher(Matcher):
    """Links texts whose edit distance is at most `max_edit_share` of the longer one's length.

    Each walk produces `bands` LSH bucket keys, each hashed from `band_samples` random fingerprint samples. Texts are
    binned by length, with bins as wide as the allowed edit distance, and get keys for their own bin and the next.

    Each band of three MinHash values adds another key. With these keys alone, the false negative rate at the maximum
    allowed distance is below roughly one in a million, regardless of text length.
    """

    max_edit_share: float = 0.02
    bands: int = 4
    band_samples: int = 8
    seed: int = 42
    slice_bytes = 16 * SLICE_BYTES
    screened_keys = _NUM_MINHASHES // 16

    def __post_init__(self) -> None:
        if not (
            0 < self.max_edit_share <= 0.2
            and self.bands > 0
            and 0 < self.band_samples <= SAMPLES_PER_WALK
        ):
            raise ValueError(
                f"The share of edits must be above 0 and up to 0.2; a band has 1 to {SAMPLES_PER_WALK} samples."
            )

    def buckets(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = pc.utf8_length(contents).to_numpy()
        growth = 1 / (1 - self.max_edit_share)
        levels, samples = embed(contents, self.seed)
        length_bins = (np.log(np.maximum(lengths, 1)) / np.log(growth)).astype(np.int64)
        draws = np.random.default_rng(self.seed).random(
            (2, self.bands, 1, NUM_WALKS, SAMPLES_PER_WALK)
        )
        keys = []
        for parity, band_draws in enumerate(draws):
            # Texts in adjacent length bins must put the keys for their shared bin in the same columns.
            shared_bins = length_bins + (length_bins + parity) % 2
            bin_levels = _sampling_level(
                _max_walk_steps(np.ceil(growth ** (shared_bins + 1.0)).astype(np.int64))
            )
            n_in_bounds = (2 * growth ** (shared_bins - 1.0)).astype(
                np.int64
            ) >> bin_levels
            for draw in band_draws:
                indices = (
                    draw + (np.arange(SAMPLES_PER_WALK) >= n_in_bounds[:, None, None])
                ).argsort()[..., : self.band_samples]
                key = (
                    shared_bins[:, None] << 20
                    | len(keys) * NUM_WALKS + np.arange(NUM_WALKS)
                ).astype(np.uint64)
                for sample in _samples_at(
                    samples, bin_levels - levels, indices
                ).transpose(2, 0, 1):
                    key = mix64(key * MULTIPLIER + sample)
                keys.append(key)
        batches = chunk_by_size(lengths + _NUM_MINHASHES, SLICE_BYTES // 4)
        keys.append(
            np.vstack(
                [
                    self._anchor_keys(contents[rows], length_bins[rows])
                    for rows in batches
                ]
            )
        )
        return lengths > 0, np.hstack(keys)[lengths > 0]

    def _anchor_keys(self, texts: pa.Array, length_bins: np.ndarray) -> np.ndarray:
        """Return one key per MinHash band, followed by keys that pack four bits of each MinHash value for `screen`."""
        signatures = _minhash_signatures(
            texts,
            min(
                int(_EDITED_SHINGLE_FRACTION / self.max_edit_share), _MAX_SHINGLE_WIDTH
            ),
            self.seed,
        )
        # Bands span `_BAND_CLASSES` length bins and are staggered, so only one in that many separates adjacent bins.
        bands = np.arange(_NUM_MINHASHES // _MINHASHES_PER_BAND)
        keys = ((length_bins[:, None] + bands) // _BAND_CLASSES << 20 | bands).astype(
            np.uint64
        )
        for minhashes in np.hsplit(signatures, _MINHASHES_PER_BAND):
            keys = mix64(keys * MULTIPLIER + minhashes)
        bits = (mix64(signatures) & 15).astype(np.uint8)
        return np.hstack((keys, (bits[:, ::2] << 4 | bits[:, 1::2]).view(np.uint64)))

    def screen(self, keys: np.ndarray) -> PairPredicate:
        words = np.ascontiguousarray(keys[:, -self.screened_keys :].T).view(np.uint64)

        def has_min_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            n_mismatches = np.zeros(len(left), np.uint8)
            for word in words:
                diff_bits = word.take(left) ^ word.take(right)
                diff_bits |= diff_bits >> 2
                n_mismatches += np.bitwise_count(
                    (diff_bits | diff_bits >> 1) & 0x1111111111111111
                )
            return n_mismatches <= _NUM_MINHASHES - _MIN_MATCHES

        return has_min_matches

    def verifier(self, contents: pa.Array, tiles: np.ndarray) -> PairPredicate:
        return _EditVerifier(contents, self.max_edit_share)


def find_edit_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    matcher: EditMatcher = EditMatcher(),
) -> DataFrame:
    """Find near-duplicates by edit distance and return each row's id, `n_links`, `component_id` and `kept` flag.

    Candidate pairs share a fingerprint band or a MinHash band and are verified by exact edit distance.
    Null and empty texts are never linked. Other columns are ignored; for null and duplicate ids see
    `linking.link_items`.
    """
    return link_items(text_items(docs, doc_id, text), matcher).withColumnRenamed(
        "id", doc_id
    )
