"""Multikey quicksort (Bentley and Sedgewick, SODA 1997), vectorized across the subproblems at each recursion level."""

from collections.abc import Sequence

import numpy as np

from micspark.llm.arrays import sizes_to_offsets, spread

_KEY_BYTES = 8


def sort_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and each sorted string's longest common prefix (LCP) with its predecessor, in bytes."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    width = (int(lengths.max(initial=0)) // _KEY_BYTES + 2) * _KEY_BYTES
    padded_bytes = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    keys = padded_bytes.view(">u8").astype(np.uint64)
    # Padding is indistinguishable from zero bytes, so break ties by length to sort a prefix before longer strings.
    keys[:, -1] = lengths
    order = _quicksort(keys)

    padded_bytes = padded_bytes[order]
    lengths = lengths[order]
    mismatches = padded_bytes[1:] != padded_bytes[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(strings), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return order, lcp


def _quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the sort indices using three-way partitioning. Only rows equal to the pivot advance to the next key."""
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        range_idx, positions = spread(starts, sizes)
        rows = order[positions]
        key = keys[rows, depths[range_idx]]
        pivot = key[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][range_idx]
        partition_ids = 3 * range_idx + (key >= pivot) + (key > pivot)
        order[positions] = np.sort(partition_ids << 32 | rows) & 0xFFFFFFFF

        sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
