"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes within a single task.

Multikey quicksort is fast when suffixes differ early, so it only runs to a shallow depth. Groups still tied at that
depth have long common prefixes, and a blind trie sorts each of them with one full comparison per suffix.
"""

import numpy as np

from branchvoice.llm.arrays import positions_within_runs, find_runs

SHALLOW_DEPTH = 48
KEY_BYTES = 8


def sort_suffixes(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by bucket, then by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. The sort is stable. Returns the suffix array, as indices into
    ``starts``, and a mask of the entries that differ from their predecessor.
    """
    order = np.argsort(buckets, kind="stable")
    is_group_start = np.zeros(len(starts), bool)
    is_group_start[find_runs(buckets[order])[0]] = True
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % KEY_BYTES)
    _multikey_quicksort(data, starts, order, is_group_start, shallow_depth)
    _sort_tied_groups(data, starts, order, is_group_start, shallow_depth, depth)
    return order, is_group_start


def _sort_tied_groups(
    data: bytes,
    starts: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
    shallow_depth: int,
    depth: int,
) -> None:
    """Sort the groups that are still tied at ``shallow_depth``, in place.

    Most are duplicates, pairs or already sorted, and one vectorised comparison of adjacent suffixes resolves all of
    those. The rest are sorted with a blind trie.
    """
    tied = np.flatnonzero(~is_group_start)
    signs = _compare(
        data, starts[order[tied - 1]], starts[order[tied]], shallow_depth, depth
    )
    bounds = np.append(np.flatnonzero(is_group_start), len(order))
    unsorted_groups = np.unique(np.searchsorted(bounds, tied[signs < 0]))
    group_starts = bounds[unsorted_groups - 1]
    sizes = bounds[unsorted_groups] - bounds[unsorted_groups - 1]
    is_group_start[tied] = signs != 0
    pair_starts = group_starts[sizes == 2]
    order[pair_starts], order[pair_starts + 1] = (
        order[pair_starts + 1],
        order[pair_starts],
    )

    group_starts = group_starts[sizes > 2]
    sizes = sizes[sizes > 2]
    deep_positions = np.repeat(group_starts, sizes) + positions_within_runs(sizes)
    members = order[deep_positions].tolist()
    key_starts = (starts[order[deep_positions]] + shallow_depth).tolist()
    sorted_members, subgroup_starts, offset = [], [], 0
    for size in sizes.tolist():
        keys = [
            int.from_bytes(data[start : start + depth - shallow_depth])
            for start in key_starts[offset : offset + size]
        ]
        for subgroup in _blind_trie(keys, members[offset : offset + size]):
            subgroup_starts.append(len(sorted_members))
            sorted_members += subgroup
        offset += size
    order[deep_positions], is_group_start[deep_positions] = sorted_members, False
    is_group_start[deep_positions[subgroup_starts]] = True


def _compare(
    data: bytes, firsts: np.ndarray, seconds: np.ndarray, shallow_depth: int, depth: int
) -> np.ndarray:
    """Compare suffix pairs tied at ``shallow_depth``, returning 1, 0 or -1 if the second is greater, equal or less."""
    sort_keys = _build_sort_keys(data)
    signs = np.zeros(len(firsts), np.int8)
    tied = np.arange(len(firsts))
    for offset in range(shallow_depth, depth, KEY_BYTES):
        keys = sort_keys[min(offset, depth - KEY_BYTES) :]
        first = keys[firsts[tied]].astype(np.uint64)
        second = keys[seconds[tied]].astype(np.uint64)
        signs[tied[second > first]], signs[tied[second < first]] = 1, -1
        tied = tied[second == first]
    return signs


def _build_sort_keys(data: bytes) -> np.ndarray:
    """View the 8 bytes at each position as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(max(0, len(data) - KEY_BYTES + 1), ">u8", data, strides=(1,))


def _multikey_quicksort(
    data: bytes,
    starts: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
    limit: int,
) -> None:
    """Sort all groups at once, in place, up to a depth of ``limit`` bytes.

    Each group is partitioned three ways around a pivot, and the partition equal to the pivot advances to the next key.
    """
    sort_keys = _build_sort_keys(data)
    positions = np.arange(len(order))
    depths = np.zeros(len(order), np.int64)
    rng = np.random.default_rng(0)
    while True:
        is_singleton = is_group_start[positions] & np.append(
            is_group_start[positions[1:]], True
        )
        is_active = ~is_singleton & (depths < limit)
        positions = positions[is_active]
        depths = depths[is_active]
        if not len(positions):
            return
        group_starts = np.flatnonzero(is_group_start[positions])
        sizes = np.diff(group_starts, append=len(positions))
        members = order[positions]
        keys = sort_keys[starts[members] + depths].astype(np.uint64)
        pivots = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        partition_ids = (
            np.repeat(3 * group_starts, sizes) + (keys >= pivots) + (keys > pivots)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], depths = (
            members[permutation],
            (depths + KEY_BYTES * (keys == pivots))[permutation],
        )
        is_group_start[positions[find_runs(partition_ids[permutation])[0]]] = True


def _blind_trie(keys: list[int], members: list[int]) -> list[list[int]]:
    """Group ``members`` by key and return the groups in key order.

    An internal node is a list [bit, child for 0, child for 1] that tests only that bit. A leaf is a tuple (key, members).
    """
    sentinel = [None, (keys[0], [])]
    for key, member in zip(keys, members):
        leaf = sentinel[1]
        while type(leaf) is list:
            leaf = leaf[1 + (key >> leaf[0] & 1)]
        bit = (key ^ leaf[0]).bit_length() - 1
        if bit < 0:
            leaf[1].append(member)
            continue
        parent, child_index = sentinel, 1
        while type(child := parent[child_index]) is list and child[0] > bit:
            parent = child
            child_index = 1 + (key >> child[0] & 1)
        parent[child_index] = (
            [bit, child, (key, [member])]
            if key >> bit & 1
            else [bit, (key, [member]), child]
        )

    groups, stack = [], [sentinel[1]]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack += node[2], node[1]
        else:
            groups.append(node[1])
    return groups
