"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for selected suffixes of an in-memory buffer.

Multikey quicksort is fast when suffixes differ early, but rescans a long common prefix in every partitioning step.
It therefore stops at a shallow depth, and each group that is still tied is sorted with a blind trie, which inserts a
suffix with a single comparison.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rainfare.llm.arrays import (
    sliding_byte_windows,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

SHALLOW_DEPTH = 48


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, zero-padding past the end of ``data``.

    Returns the sort order as indices into ``starts``, and the length of each suffix's longest common prefix (LCP) with
    its predecessor, capped at ``depth``.
    """
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    prefixes = sliding_window_view(padded, depth)[starts]
    order, tied_starts, tied_sizes = _multikey_quicksort(
        padded, starts, min(shallow_depth, depth)
    )
    for start, size in zip(tied_starts.tolist(), tied_sizes.tolist(), strict=True):
        group = order[start : start + size]
        group[:] = group[
            _blind_trie_order([prefixes[suffix].tobytes() for suffix in group.tolist()])
        ]

    prefixes = prefixes[order]
    is_mismatch = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[1:, :depth])
    return order, is_mismatch.argmax(axis=1)


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by at most ``depth`` bytes, and return the order and the starts and sizes of the groups still tied.

    Keys are eight bytes. Each iteration applies a three-way partition to all unsorted groups at once, and the
    partitions equal to their pivot advance to the next key.
    """
    keys = sliding_byte_windows(data, ">u8")
    order = np.arange(len(starts))
    groups = np.array([[0, len(starts), 0]])
    tied_groups = []
    while True:
        groups = groups[groups[:, 1] > 1]
        at_max_depth = groups[:, 2] + 8 > depth
        tied_groups.append(groups[at_max_depth, :2])
        group_starts, sizes, depths = groups[~at_max_depth].T
        if not len(group_starts):
            return order, *np.concatenate(tied_groups).T
        offsets = lengths_to_offsets(sizes)
        group_ids = offsets_to_parent_indices(offsets)
        members = order[concat_ranges(group_starts, sizes)]
        key = keys[starts[members] + depths[group_ids]].astype(np.uint64)
        pivot = key[offsets[:-1] + mix64(group_starts + sizes).view(np.int64) % sizes][
            group_ids
        ]

        partitions = []
        for mask, depth_increment in (
            (key < pivot, 0),
            (key == pivot, 8),
            (key > pivot, 0),
        ):
            counts = np.bincount(group_ids[mask], minlength=len(sizes))
            order[concat_ranges(group_starts, counts)] = members[mask]
            partitions.append(
                np.column_stack([group_starts, counts, depths + depth_increment])
            )
            group_starts = group_starts + counts
        groups = np.concatenate(partitions)


def _blind_trie_order(strings: list[bytes]) -> list[int]:
    """Return the sort order of equal-length strings, using a trie that stores only branching positions and bytes.

    An internal node is ``(position, {byte: child})``, and a leaf is a list of the indices of identical strings.
    """
    root = {None: [0]}
    for index, string in enumerate(strings[1:], 1):
        # The descent checks only branching positions, but still reaches a string with the longest common prefix.
        leaf = root[None]
        while isinstance(leaf, tuple):
            leaf = leaf[1].get(string[leaf[0]]) or next(iter(leaf[1].values()))
        nearest = strings[leaf[0]]
        if nearest == string:
            leaf.append(index)
            continue
        lcp = (
            len(string)
            - ((int.from_bytes(string) ^ int.from_bytes(nearest)).bit_length() + 7) // 8
        )

        parent, branch = root, None
        while isinstance(node := parent.get(branch), tuple) and node[0] <= lcp:
            parent, branch = node[1], string[node[0]]
        parent[branch] = (
            (lcp, {nearest[lcp]: node, string[lcp]: [index]}) if node else [index]
        )

    order, stack = [], [root[None]]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            order.extend(node)
    return order
