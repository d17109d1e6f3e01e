"""A balanced kd-tree over a bounded set of low-dimensional points."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from micspark.llm.arrays import find_run_starts, spread
from micspark.llm.products import InnerProductFn, batch_inner_products


@dataclass(frozen=True)
class KdSplits:
    """Internal nodes of a complete binary tree in level order: node i has children 2i + 1 and 2i + 2."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> "KdSplits":
        """Split each node at the median of its highest-variance axis until there are at least ``min_leaves`` leaves."""
        num_splits = 2 ** max(min_leaves - 1, 0).bit_length() - 1
        axes = np.zeros(num_splits, np.int64)
        cuts = np.zeros(num_splits)
        points_by_node = {0: points}
        for node in range(num_splits):
            if len(node_points := points_by_node.pop(node)):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > cuts[node]
            points_by_node[2 * node + 1], points_by_node[2 * node + 2] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, cuts)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.cuts).bit_length()):
            node = (
                2 * node
                + 1
                + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
            )
        return node - len(self.cuts)


class KdTree:
    """A kd-tree with a bounding box for each leaf. ``order`` holds the point indices sorted by leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64):
        self.splits = KdSplits.fit(points, len(points) // leaf_size)
        leaf_ids = self.splits.leaf_of(points)
        self.order = np.argsort(leaf_ids, kind="stable")
        leaf_starts = find_run_starts(leaf_ids[self.order])
        self._members = np.split(self.order, leaf_starts[1:])
        self._leaf_size = leaf_size
        self._lows, self._highs = (
            ufunc.reduceat(points[self.order], leaf_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        self._terms = np.column_stack(
            [points, np.square(points).sum(axis=1), np.ones(len(points))]
        )
        # Duplicate points share a slot so that rounding errors cannot give them different distances.
        sorted_idx = np.lexsort((points[:, 0], leaf_ids))
        run_starts = find_run_starts(*points[sorted_idx].T)
        self._slots = np.empty_like(sorted_idx)
        self._slots[sorted_idx], _ = spread(
            run_starts, np.diff(run_starts, append=len(points))
        )

    def distances_from(self, queries: np.ndarray) -> Iterator[InnerProductFn]:
        """Yield a squared-distance function for each query, computed as the inner product -2 p.q + p.p + q.q."""
        augmented_queries = np.column_stack(
            [-2 * queries, np.ones(len(queries)), np.square(queries).sum(axis=1)]
        )
        return batch_inner_products(self._terms, self._slots, augmented_queries)

    def nearest_first(
        self, query: np.ndarray, distance_fn: InnerProductFn | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and squared distances of all points, nearest first, in batches of increasing size.

        Leaves are visited lazily in order of bounding-box distance. To share distance computations across
        queries, pass each query's function from ``distances_from`` as ``distance_fn``.
        """
        distance_fn = distance_fn or next(self.distances_from(query[None]))
        box_distances = squared_box_distances(query, self._lows, self._highs)
        leaves = box_distances.argsort().tolist()
        candidates = self.order[:0]
        num_visited = 0
        batch_size = self._leaf_size
        while num_visited < len(leaves):
            next_leaves, num_visited = (
                leaves[num_visited : 2 * num_visited + 8],
                2 * num_visited + 8,
            )
            candidates = np.concatenate(
                [candidates, *[self._members[leaf] for leaf in next_leaves]]
            )
            distances = distance_fn(candidates)
            within_bound = distances <= (
                box_distances[leaves[num_visited]]
                if num_visited < len(leaves)
                else np.inf
            )
            ready_idx = np.flatnonzero(within_bound)
            ready_idx = ready_idx[distances[ready_idx].argsort()]
            while len(ready_idx):
                yield candidates[ready_idx[:batch_size]], distances[
                    ready_idx[:batch_size]
                ]
                ready_idx = ready_idx[batch_size:]
                batch_size = min(2 * batch_size, 16 * self._leaf_size)
            candidates = candidates[np.flatnonzero(~within_bound)]


def squared_box_distances(
    point: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Return the squared distance from a point to each bounding box."""
    offsets = point.clip(lower_bounds, upper_bounds) - point
    return np.einsum("ij,ij->i", offsets, offsets)
