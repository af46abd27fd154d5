"""Sorting and factorizing a task's 64-bit hashes using NumPy's `sort`, which is several times faster than `argsort`."""

import numpy as np


def find_run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_first = np.ones(len(sorted_keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Each key's index is packed into its low bits before sorting. The few hashes that differ only in those bits are
    reordered by a merge sort, which takes about one pass over nearly sorted keys.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        exact_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys[exact_order], order[exact_order]
    return sorted_keys, order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    sorted_keys, order = sort_with_indices(keys)
    starts = find_run_starts(sorted_keys)
    increments = np.zeros(len(keys), np.int64)
    increments[starts[1:]] = 1
    codes = np.empty_like(increments)
    codes[order] = np.cumsum(increments, out=increments)
    return sorted_keys[starts], codes
