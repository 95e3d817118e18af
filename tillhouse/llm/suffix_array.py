"""Non-recursive, linear-time suffix array construction that groups suffixes by their longest Lyndon prefix.

See Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016).
"""

from __future__ import annotations

import numpy as np

NO_INDEX = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes of a sequence of non-negative integers, in lexicographic order."""
    text = np.append(symbols.astype(np.int64), -1)
    return np.array(_induce_suffix_order(*_build_lyndon_groups(text))[1:], np.int64)


def _build_lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group start in the suffix array and its previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. All larger suffixes
    are processed before the current group, so skipping processed suffixes leads each member to its previous smaller
    suffix. That suffix's Lyndon prefix is extended by the group's prefix once per member that points to it, and it
    moves to a new group directly above its old one. Unprocessed groups form a linked list and use lazy deletion for
    members that have moved.
    """
    _, initial_groups, sizes = np.unique(text, return_inverse=True, return_counts=True)
    members = [
        group.tolist()
        for group in np.split(np.argsort(text, kind="stable"), np.cumsum(sizes)[:-1])
    ]
    sentinel_group = len(members)
    members.append([])
    prev_group = list(range(-1, sentinel_group))
    next_group = list(range(1, sentinel_group + 2))
    # NO_INDEX points to the sentinel entry after the last suffix. It is never processed, so pointer jumping ends there.
    group_ids = [*initial_groups.tolist(), sentinel_group]
    prev_smaller = [NO_INDEX] * len(text)
    group_start = [0] * len(text)
    free_slots = len(text)

    current_group = sentinel_group
    while (current_group := prev_group[current_group]) != NO_INDEX:
        suffixes = [
            suffix
            for suffix in members[current_group]
            if group_ids[suffix] == current_group
        ]
        if not suffixes:
            continue
        free_slots -= len(suffixes)
        ref_counts: dict[int, int] = {}
        for suffix in suffixes:
            smaller = suffix - 1
            while group_ids[smaller] is None:
                smaller = prev_smaller[smaller]
            prev_smaller[suffix], group_start[suffix], group_ids[suffix] = (
                smaller,
                free_slots,
                None,
            )
            ref_counts[smaller] = ref_counts.get(smaller, 0) + 1
        ref_counts.pop(NO_INDEX, None)

        new_groups: dict[tuple[int, int], int] = {}
        for parent in (
            sorted(ref_counts, key=ref_counts.get, reverse=True)
            if len(suffixes) > len(ref_counts)
            else ref_counts
        ):
            old_group = group_ids[parent]
            new_group = new_groups.setdefault(
                (old_group, ref_counts[parent]), len(members)
            )
            if new_group == len(members):
                members.append([])
                prev_group.append(old_group)
                next_group.append(next_group[old_group])
                prev_group[next_group[old_group]] = next_group[old_group] = new_group
            members[new_group].append(parent)
            group_ids[parent] = new_group
    return group_start, prev_smaller


def _induce_suffix_order(group_start: list[int], prev_smaller: list[int]) -> list[int]:
    """Build the suffix array from the Lyndon groups by induced sorting.

    Within a group, suffixes are ordered by what follows their common prefix, which is always a smaller suffix. The
    suffixes whose prefix ends just before a given suffix lie on the chain of previous smaller suffixes from there,
    so a left-to-right scan of the array visits each group's members in sorted order.
    """
    size = len(prev_smaller)
    suffix_array = [size - 1] * size
    next_free = list(range(size))
    is_pending = [*[True] * size, False]
    for sorted_suffix in suffix_array:
        suffix = sorted_suffix - 1
        while is_pending[suffix]:
            start = group_start[suffix]
            suffix_array[next_free[start]], is_pending[suffix] = suffix, False
            next_free[start] += 1
            suffix = prev_smaller[suffix]
    return suffix_array
