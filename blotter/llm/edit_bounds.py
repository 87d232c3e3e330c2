"""Lower bounds on pairwise edit distances between near-duplicate texts, comparing each text only once with a pivot.

The pivot is split into short pieces, most of which occur in each text. If a piece matches in one text but is missing
from another, any alignment of the two incurs the cost of aligning that piece to the second text. The bounds are valid
for any pivot, but are tighter when the pivot is representative of the texts.
"""

from collections import Counter

import numpy as np
import pyarrow as pa

from blotter.llm.ragged import code_points, chunk_by_size, span_indices, true_runs

_PIECE = 32
_CONSENSUS_SAMPLE_SIZE = 31
_COST_BATCH_SIZE = 1 << 16


def build_consensus(texts: list[str], limit: int) -> str:
    """Build a pivot from the first text, using the most common variant wherever most of the next few texts differ."""
    first = texts[0]
    sample = texts[:_CONSENSUS_SAMPLE_SIZE]
    positions = _locate_pieces(first, sample, limit)
    # The remainder after the last full piece is always chosen by vote.
    needs_vote = np.append((positions >= 0).mean(axis=0) <= 0.5, True)
    starts = np.pad(np.where(positions >= 0, positions + _PIECE, -1), ((0, 0), (1, 0)))
    ends = np.column_stack(
        (positions, np.full(len(sample), -1), list(map(len, sample)))
    )
    parts, prev_end = [], 0
    for start, end in zip(*true_runs(needs_vote)):
        votes = Counter(
            text[a:b]
            for text, a, b in zip(sample, starts[:, start], ends[:, end])
            if min(a, b) >= 0
        )
        parts += [
            first[prev_end * _PIECE : start * _PIECE],
            max(votes, key=votes.get, default=""),
        ]
        prev_end = end
    return "".join(parts)


def edit_distance_lower_bounds(pivot: str, texts: pa.Array, limit: int) -> np.ndarray:
    """Return pairwise lower bounds on edit distance, valid for pairs whose distance is at most `limit`.

    An edit inside a matched piece of both texts is counted in both directions. Edits in matched pieces therefore cost
    one half-edit and all others cost two, so the two directions can be summed without double counting.
    """
    positions, (chars, offsets) = _locate_pieces(
        pivot, texts.to_pylist(), limit
    ), code_points(texts)
    is_matched = positions >= 0
    expected = _expected_positions(pivot, np.diff(offsets))
    weights = np.full(len(chars), 2, np.uint8)
    weights[
        span_indices(
            (offsets[:-1, None] + positions)[is_matched],
            np.full(is_matched.sum(), _PIECE),
        )
    ] = 1

    # Relative to the texts' midpoints, an alignment within the limit shifts any position by at most half the limit.
    max_shift = (
        int(abs(positions - expected)[is_matched].max(initial=0)) + limit // 2 + 1
    )
    window = np.arange(-max_shift - 1, _PIECE + max_shift)[:, None]
    pieces = np.frombuffer(
        pivot[: is_matched.shape[1] * _PIECE].encode("utf-32-le"), np.uint32
    ).reshape(-1, _PIECE)
    # Compare only the low byte of each code point. Collisions can only lower a cost, so the bounds still hold.
    chars = chars.astype(np.uint8)
    pieces = pieces.astype(np.uint8)
    costs, (rows, missing) = (
        np.zeros(is_matched.shape),
        (~is_matched & is_matched.any(axis=0)).nonzero(),
    )
    for batch in chunk_by_size(np.full(len(rows), len(window)), _COST_BATCH_SIZE):
        window_indices = (
            offsets[rows[batch]] + expected[rows[batch], missing[batch]] + window
        )
        targets = chars.take(window_indices, mode="clip")
        edit_costs = weights.take(window_indices, mode="clip")
        costs[rows[batch], missing[batch]] = _fitting_alignment_costs(
            pieces[missing[batch]].T.copy(), targets, edit_costs
        )
    directed_costs = (costs @ is_matched.T.astype(np.float64)).astype(np.int64)
    return (directed_costs + directed_costs.T + 1) // 2


def _expected_positions(pivot: str, lengths: np.ndarray) -> np.ndarray:
    """Return expected start offsets, indexed by (text, piece), with the pivot and text aligned at their midpoints."""
    return (lengths[:, None] - len(pivot)) // 2 + _PIECE * np.arange(
        len(pivot) // _PIECE
    )


def _locate_pieces(pivot: str, texts: list[str], max_shift: int) -> np.ndarray:
    """Return non-overlapping match offsets by (text, piece), or -1 if none is within `max_shift` of the expected."""
    positions = _expected_positions(pivot, np.fromiter(map(len, texts), np.int64))
    pieces = [pivot[start : start + _PIECE] for start in range(0, len(pivot), _PIECE)]
    for row, text in zip(positions, texts):
        prev_end = 0
        for i, (piece, expected) in enumerate(zip(pieces, row.tolist())):
            row[i] = pos = text.find(
                piece,
                max(prev_end, expected - max_shift),
                max(expected + max_shift + _PIECE, 0),
            )
            prev_end = prev_end if pos < 0 else pos + _PIECE
    return positions


def _fitting_alignment_costs(
    pieces: np.ndarray, targets: np.ndarray, edit_costs: np.ndarray
) -> np.ndarray:
    """For each column, return the minimum weighted edit distance from the piece to any substring of the target."""
    # No best alignment costs more than deleting the whole piece, so a few power-of-two lengths cover all useful gaps.
    gap_costs, max_gap = {1: edit_costs[1:]}, 1
    while max_gap < _PIECE:
        gap_costs[2 * max_gap] = (
            gap_costs[max_gap][max_gap:] + gap_costs[max_gap][:-max_gap]
        )
        max_gap *= 2
    costs = np.zeros_like(edit_costs)
    for chars in pieces:
        substitution_costs = (
            costs[:-1] + (targets[1:] != chars).view(np.uint8) * edit_costs[1:]
        )
        costs += edit_costs
        np.minimum(costs[1:], substitution_costs, out=costs[1:])
        for length, gap_cost in gap_costs.items():
            np.minimum(costs[length:], costs[:-length] + gap_cost, out=costs[length:])
    return costs.min(axis=0)
