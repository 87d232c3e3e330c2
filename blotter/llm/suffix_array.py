"""Non-recursive suffix array construction by Lyndon prefix grouping (Baier, "Linear-time suffix sorting", 2016).

The Lyndon prefix of a suffix extends to the next smaller suffix. The first phase sorts the suffixes into groups with
equal Lyndon prefixes, and the second orders each group by the suffix that follows that prefix.

Both phases are sequential within a text, so they are vectorized across texts: each NumPy operation advances all texts
in lockstep. Every text is delimited by two sentinels and occupies the suffix array slots between them. A group is
identified by the index of its first slot.
"""

import numpy as np

from blotter.llm.ragged import sizes_to_offsets, run_offsets, span_indices


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts delimited by `offsets`, as indices into `data`."""
    sentinels = offsets + np.arange(len(offsets))
    text_ids = np.arange(len(offsets)).repeat(np.append(np.diff(sentinels), 1))
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    groups = _SuffixGroups(text_ids << 9 | symbols)
    next_smaller = _group_by_lyndon_prefix(groups, sentinels)
    return np.delete(
        _induce_suffix_order(groups.group_of, next_smaller, sentinels) - text_ids - 1,
        sentinels,
    )


class _SuffixGroups:
    """An ordered partition of the suffixes, initially by first symbol and refined as prefixes grow.

    Each group's member list is written once, in text order. Moving a suffix leaves a stale entry that lookups skip.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self.group_of, self.size, self.list_start, self.list_size = np.zeros(
            (4, n), np.int64
        )
        self.below = np.zeros(n + 1, np.int64)
        # Each suffix causes at most one move, so 2n entries are enough.
        self.lists = np.empty(2 * n, np.int64)
        sorted_keys = np.sort(symbols << 32 | np.arange(n))
        self.n_listed = 0
        self._open(
            sorted_keys & 0xFFFFFFFF, np.arange(n), run_offsets(sorted_keys >> 32)
        )

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in each of `groups`, in text order."""
        sizes = self.list_size[groups]
        entries = self.lists[span_indices(self.list_start[groups], sizes)]
        return entries[self.group_of[entries] == groups.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups directly above their current ones, in ascending order of `repeat_counts`."""
        keys = self.group_of[suffixes] << 32 | repeat_counts
        order = keys.argsort(kind="stable")
        keys = keys[order]
        boundaries = run_offsets(keys >> 32)
        old_groups = keys[boundaries[:-1]] >> 32
        n_moved = boundaries[1:] - boundaries[:-1]
        self.size[old_groups] = n_remaining = self.size[old_groups] - n_moved
        self.below[(old_groups + n_remaining)[n_remaining > 0]] = old_groups[
            n_remaining > 0
        ]
        self._open(
            suffixes[order],
            span_indices(old_groups + n_remaining, n_moved),
            run_offsets(keys),
        )

    def _open(
        self, suffixes: np.ndarray, slots: np.ndarray, boundaries: np.ndarray
    ) -> None:
        groups = slots[boundaries[:-1]]
        sizes = boundaries[1:] - boundaries[:-1]
        self.group_of[suffixes] = groups.repeat(sizes)
        self.size[groups] = self.list_size[groups] = sizes
        self.below[groups + sizes] = groups
        self.list_start[groups] = self.n_listed + boundaries[:-1]
        self.lists[self.n_listed : self.n_listed + len(suffixes)] = suffixes
        self.n_listed += len(suffixes)


def _group_by_lyndon_prefix(groups: _SuffixGroups, sentinels: np.ndarray) -> np.ndarray:
    """Refine `groups` in descending order and return the position of each suffix's next smaller suffix.

    Unprocessed suffixes form a linked list in text order, so the predecessor of a run of members is their previous
    smaller suffix. Appending the run to that suffix's prefix ranks it above the rest of its group.
    """
    positions = np.arange(sentinels[-1] + 1)
    prev_pos, next_pos = positions - 1, positions + 1
    current_groups = groups.below[sentinels[1:]]
    lower_bounds = sentinels[:-1]
    while (is_active := current_groups > lower_bounds).any():
        current_groups = current_groups[is_active]
        lower_bounds = lower_bounds[is_active]
        members = groups.members(current_groups)
        predecessors = prev_pos[members]
        boundaries = np.concatenate(
            ([True], predecessors[1:] != members[:-1], [True])
        ).nonzero()[0]
        previous_smaller = predecessors[boundaries[:-1]]
        successors = next_pos[members[boundaries[1:] - 1]]
        next_pos[previous_smaller], prev_pos[successors] = successors, previous_smaller
        groups.promote(previous_smaller, boundaries[1:] - boundaries[:-1])
        current_groups = groups.below[current_groups]
    return next_pos


def _induce_suffix_order(
    group_ids: np.ndarray, next_smaller: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Fill the suffix array in ascending order by induced sorting.

    For each placed suffix, the suffixes whose Lyndon prefix ends at it take the first free slot of their group.
    """
    suffixes = np.delete(np.arange(len(group_ids)), sentinels)
    dependents = np.sort(next_smaller[suffixes] << 32 | suffixes) & 0xFFFFFFFF
    n_dependents = np.bincount(next_smaller[suffixes], minlength=len(group_ids))
    dependent_offsets = sizes_to_offsets(n_dependents)

    order = np.zeros_like(group_ids)
    next_free_slot = np.arange(len(group_ids))
    order[sentinels[:-1]] = sentinels[1:]
    slots = sentinels[:-1]
    last_slots = sentinels[1:] - 1
    while (is_active := slots < last_slots).any():
        slots = slots[is_active]
        last_slots = last_slots[is_active]
        current_suffixes = order[slots]
        induced = dependents[
            span_indices(
                dependent_offsets[current_suffixes], n_dependents[current_suffixes]
            )
        ]
        target_groups = group_ids[induced]
        target_slots = next_free_slot[target_groups]
        order[target_slots], next_free_slot[target_groups] = induced, target_slots + 1
        slots = slots + 1
    return order
