"""Connected components for a bounded set of outbreak cases; the executor-side part of ``outbreaks``."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 256
_FIRST_BLOCK, _LARGEST_BLOCK = 64, 2048


@dataclass(frozen=True)
class LinkRule:
    """Criteria for linking two isolates.

    They must be at most ``max_days`` apart, have at least ``min_common`` drugs in common, and differ by at
    most ``max_steps`` dilutions on every shared drug.
    """

    max_days: int = 14
    min_common: int = 5
    max_steps: int = 1


def build_cluster_edges(cases: pa.Table, rule: LinkRule) -> pa.Table:
    """Return edges ``a, b`` from each linked case (``node, day, levels``) to the lowest node in its cluster.

    Active cases are compared against successive blocks of increasing size. Cases in the dominant cluster are
    pruned from the active set: any link that still matters has an endpoint outside it and is found from there.
    """
    cases = cases.sort_by("node")
    profiles = _EncodedProfiles(cases, rule)
    roots = np.arange(len(cases))
    active = np.arange(len(cases))
    dominant_root = None
    pending = np.random.default_rng(0).permutation(len(cases))
    block_size = _FIRST_BLOCK
    while len(pending) and len(active):
        roots = _union_components(
            roots, *profiles.new_links(active, pending[:block_size], roots)
        )
        pending = pending[block_size:]
        block_size = min(2 * block_size, _LARGEST_BLOCK)
        if block_size == _LARGEST_BLOCK:
            dominant_root = (
                np.bincount(roots).argmax() if dominant_root is None else dominant_root
            )
            active = active[roots[active] != roots[dominant_root]]

    node_ids = cases["node"].to_numpy()
    is_non_root = roots != np.arange(len(cases))
    return pa.table({"a": node_ids[is_non_root], "b": node_ids[roots[is_non_root]]})


class _EncodedProfiles:
    """Dictionary-encoded case days and readings, with one code per distinct (drug, level)."""

    def __init__(self, cases: pa.Table, rule: LinkRule):
        levels = cases["levels"].combine_chunks()
        drugs, values = levels.flatten().flatten()
        drug = drugs.dictionary_encode().indices.to_numpy()
        level = values.to_numpy()
        _, first_idx, codes = np.unique(
            drug.astype(np.int64) * 2**32 + level,
            return_index=True,
            return_inverse=True,
        )

        self.rule = rule
        self.drug = drug[first_idx]
        self.level = level[first_idx]
        self.days, self.day = np.unique(cases["day"], return_inverse=True)
        self.codes = np.append(codes, -1)
        self.offsets = np.append(0, np.cumsum(levels.value_lengths()))

    def new_links(
        self, active: np.ndarray, block: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Return cross-cluster links from ``active`` to ``block``. Sets of block cases are stored as bitmaps."""
        match_bitmaps, conflict_bitmaps = self._verdicts(block)
        in_window = _pack_bitmaps(
            np.abs(self.days[:, None] - self.days[self.day[block]])
            <= self.rule.max_days
        )
        clusters = np.append(np.unique(roots[block]), -1)
        in_other_cluster = _pack_bitmaps(clusters[:, None] != roots[block])
        cluster_row = np.full(len(roots), -1)
        cluster_row[clusters[:-1]] = np.arange(len(clusters) - 1)

        edge_batches = []
        for rows in np.split(active, range(_BATCH_ROWS, len(active), _BATCH_ROWS)):
            # matched_at_least[k] holds the block cases that match a row on at least k of the drugs processed so far.
            matched_at_least = np.zeros(
                (self.rule.min_common + 1, len(rows), in_window.shape[1]),
                dtype=np.uint8,
            )
            matched_at_least[0] = (
                in_window[self.day[rows]] & in_other_cluster[cluster_row[roots[rows]]]
            )
            conflicts = np.zeros_like(matched_at_least[0])
            for code in self._codes_of(rows).T:
                matched_at_least[1:] |= matched_at_least[:-1] & match_bitmaps[code]
                conflicts |= conflict_bitmaps[code]
            linked = matched_at_least[-1] & ~conflicts
            row_idx, byte_idx = np.nonzero(linked)
            match_idx, bit_idx = np.nonzero(
                np.unpackbits(linked[row_idx, byte_idx][:, None], axis=1)
            )
            edge_batches.append(
                [rows[row_idx[match_idx]], block[8 * byte_idx[match_idx] + bit_idx]]
            )
        return np.concatenate(edge_batches, axis=1)

    def _codes_of(self, cases: np.ndarray) -> np.ndarray:
        """Return one row of codes per case, padding shorter rows with -1."""
        start = self.offsets[cases, None]
        stop = self.offsets[cases + 1, None]
        indices = start + np.arange((stop - start).max())
        return self.codes[np.where(indices < stop, indices, -1)]

    def _verdicts(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return bitmaps of the block cases that match and conflict with each code. The last row is for padding."""
        codes = self._codes_of(block)
        case_idx = np.nonzero(codes >= 0)[0]
        valid_codes = codes[codes >= 0]
        levels = np.full((self.drug.max() + 1, len(block)), np.nan, dtype=np.float32)
        levels[self.drug[valid_codes], case_idx] = self.level[valid_codes]
        steps = np.abs(
            levels[np.append(self.drug, 0)]
            - np.append(self.level, np.nan).astype(np.float32)[:, None]
        )
        return _pack_bitmaps(steps <= self.rule.max_steps), _pack_bitmaps(
            steps > self.rule.max_steps
        )


def _pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    return np.packbits(mask, axis=1)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return union-find roots after adding edges ``src, dst``. ``roots[i]`` is the lowest node in i's component."""
    roots = roots.copy()
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
