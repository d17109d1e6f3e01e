"""Batched inner products, computed lazily for only the rows that the queries access."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

# Maps row indices to the inner products of one query with those rows.
InnerProductFn = Callable[[np.ndarray], np.ndarray]

_QUERY_BATCH_SIZE = 32
_BLOCK_ROWS = 256


def batch_inner_products(
    rows: np.ndarray, slots: np.ndarray, queries: np.ndarray
) -> Iterator[InnerProductFn]:
    """Yield an ``InnerProductFn`` for each query, in order.

    ``slots`` assigns each row a dense, zero-based index such that rows accessed together are close to each other.
    Identical rows may share a slot. On first access to a row, its whole block is multiplied by a batch of
    consecutive queries and cached, which is much faster than gathering the rows again for each query.
    """
    _, slot_to_row = np.unique(slots, return_index=True)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = _QueryBatch(
            rows, slots, slot_to_row, queries[start : start + _QUERY_BATCH_SIZE]
        )
        yield from (
            partial(batch.products, query_index)
            for query_index in range(len(batch.queries))
        )


class _QueryBatch:
    def __init__(
        self,
        rows: np.ndarray,
        slots: np.ndarray,
        slot_to_row: np.ndarray,
        queries: np.ndarray,
    ):
        self._rows = rows
        self._slots = slots
        self._in_slot = slot_to_row
        self.queries = queries
        self._table = np.empty((len(queries), len(slot_to_row)))
        self._missing = np.ones(-(-len(slot_to_row) // _BLOCK_ROWS), bool)

    def products(self, query_index: int, indices: np.ndarray) -> np.ndarray:
        slots = self._slots[indices]
        if self._missing.any():
            blocks = slots // _BLOCK_ROWS
            for block in set(blocks[self._missing[blocks]].tolist()):
                block_slice = slice(block * _BLOCK_ROWS, (block + 1) * _BLOCK_ROWS)
                self._table[:, block_slice] = (
                    self.queries @ self._rows.take(self._in_slot[block_slice], axis=0).T
                )
                self._missing[block] = False
        return self._table[query_index][slots]
