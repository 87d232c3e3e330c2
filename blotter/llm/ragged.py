"""NumPy helpers for ragged arrays: variable-length strings or lists stored contiguously in one flat array."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio constant. The multiplier must be odd to be invertible modulo 2**64.
MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def span_indices(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the indices `start, ..., start + size - 1` of every span, concatenated in order."""
    shifts = (starts + sizes - sizes.cumsum()).repeat(sizes)
    return shifts + np.arange(len(shifts))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of True."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def item_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each item's values, returning 0 for empty items. Each sum is independent of adjacent items."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is less than `limit`."""
    boundaries = run_offsets(sizes_to_offsets(sizes)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its item offsets."""
    _, offset_buffer, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_items(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a list array's flattened elements and list offsets. Null lists are treated as empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def item_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position in the flat array."""
    return np.searchsorted(offsets, positions, "right") - 1


def code_points(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in `before` and `after`, and return the flattened code points and text offsets."""
    padded = [f"{before}{text}{after}" for text in texts.to_pylist()]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return points, sizes_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )


def span_hasher(
    data: np.ndarray,
) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """Return a function that computes a 64-bit polynomial hash of each `data[start:end]` from one prefix sum."""
    powers = np.full(len(data) + 1, MULTIPLIER, np.uint64)
    np.multiply.accumulate(powers, out=powers)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.add(data, 1, out=prefix[1:], dtype=np.uint64)
    prefix *= powers
    np.cumsum(prefix, out=prefix)
    inverse_powers = powers[::-1] * pow(MULTIPLIER, -len(data), 2**64)
    return lambda starts, ends: (prefix[ends] - prefix[starts]) * inverse_powers[starts]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans with `span_hasher`, then mix so that the low bits are as well distributed as the high bits."""
    return mix64(span_hasher(data)(starts, ends))
