"""Compact windows: the min-hashes of all subsequences of a text in linear space (Feng and Deng, SIGMOD 2021).

In the Cartesian tree of a text's token hashes, the root is the minimum hash and its subtrees are built from the
tokens to its left and right. If a node's subtree spans ``left`` to ``right``, every subsequence within that span
that contains the node's ``centre`` has the node's hash as its min-hash. Each such triple is a compact window.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from micspark.llm.arrays import find_run_starts, sliding_window_min


class CompactWindows(NamedTuple):
    """Parallel arrays of inclusive token positions, sorted by ``centre``."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last start positions of each window's subsequences of length ``width``."""
        return np.maximum(self.left, self.centre - width + 1), np.minimum(
            self.centre, self.right - width + 1
        )


def build_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> CompactWindows:
    """Return the nodes spanning at least ``width`` tokens in the Cartesian tree of each text ``hashes[start:end]``.

    Tokens are ordered by the upper 32 bits of their uint64 hash, then by position. Texts must have at least
    ``width`` tokens. These nodes form the top of each tree, so their spans can be computed without the other nodes.
    """
    sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minima = sliding_window_min(sort_keys, width)
    run_starts = _sorted_union([find_run_starts(minima), starts])
    text_idx = starts.searchsorted(run_starts, "right") - 1
    in_bounds = (text_idx >= 0) & (run_starts + width <= ends[text_idx])
    nodes = minima[run_starts[in_bounds]]
    text_idx = text_idx[in_bounds]
    centre = (nodes & 0xFFFFFFFF).astype(np.int64)
    prev_smaller = np.append(centre, -1)[_previous_smaller_indices(nodes)]
    next_smaller = np.append(centre[::-1], len(hashes))[
        _previous_smaller_indices(nodes[::-1])
    ][::-1]
    return CompactWindows(
        np.maximum(prev_smaller + 1, starts[text_idx]),
        centre,
        np.minimum(next_smaller, ends[text_idx]) - 1,
    )


def join_windows(
    trees: Sequence[CompactWindows], width: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Interval-join the compact windows of several hash functions over the same texts.

    For each run of subsequences of length ``width`` that share all min-hashes, return its first and last start
    positions and the position of the min-hash token under each hash function.
    """
    intervals = [tree.starts(width) for tree in trees]
    first = _sorted_union([starts for starts, _ in intervals])
    window_indices = [
        starts.searchsorted(first, "right") - 1 for starts, _ in intervals
    ]
    last = np.min(
        [ends[idx] for (_, ends), idx in zip(intervals, window_indices)], axis=0
    )
    return first, last, [tree.centre[idx] for tree, idx in zip(trees, window_indices)]


def _sorted_union(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Merge sorted arrays into one sorted array of distinct values."""
    merged = np.sort(np.concatenate(arrays), kind="stable")
    return merged[find_run_starts(merged)]


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1 if there is none, using pointer jumping."""
    nearest = np.arange(len(values)) - 1
    pending = np.arange(1, len(values))
    while len(
        pending := pending[
            (nearest[pending] >= 0) & (values[nearest[pending]] > values[pending])
        ]
    ):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
