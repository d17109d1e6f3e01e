"""Compute pairwise moments of sparse integer vectors with matrix products, without exploding rows into pairs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from micspark.schemas import LONG, TEXT, struct

SUM_COLUMNS = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")

# Rows are multiplied in blocks with at most this many distinct names to bound memory use per task.
_MAX_BLOCK_WIDTH = 256


def compute_co_moments(
    df: DataFrame, keys: Sequence[str], names: Column, values: Column
) -> DataFrame:
    """Compute exact ``SUM_COLUMNS`` per group and name pair ``a <= b``, over rows that contain both names.

    Each row is a sparse vector: an array of distinct ``names`` and an array of their integer ``values``.
    Each batch is pre-aggregated to one row per pair, so shuffle size depends on pairs rather than input rows.
    """
    keys = list(keys)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in (
                batch.select(keys)
                .to_pandas()
                .groupby(keys, dropna=False)
                .indices.values()
            ):
                group = batch.take(row_idx)
                for sums in _compute_block_sums(group["names"], group["values"]):
                    key_columns = {
                        key: pa.repeat(group[key][0], len(sums["n"])) for key in keys
                    }
                    yield pa.record_batch({**key_columns, **sums})

    schema = struct(
        df.select(*keys).schema, a=TEXT, b=TEXT, **dict.fromkeys(SUM_COLUMNS, LONG)
    )
    return (
        df.select(*keys, names.alias("names"), values.alias("values"))
        .sortWithinPartitions(*keys)
        .mapInArrow(aggregate_batches, schema)
        .groupBy(*keys, "a", "b")
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
    )


def correlation() -> Column:
    """Return the Pearson correlation for a ``compute_co_moments`` row, or null if either variable is constant."""
    n, a, b, aa, bb, ab = (col(name).cast("decimal(18, 0)") for name in SUM_COLUMNS)
    denominator = sqrt(
        (n * aa - a * a).cast("double") * (n * bb - b * b).cast("double")
    )
    return try_divide((n * ab - a * b).cast("double"), denominator)


def _compute_block_sums(names: pa.ListArray, values: pa.ListArray) -> Iterator[dict]:
    vocabulary = names.flatten().unique().sort()
    if len(vocabulary) > _MAX_BLOCK_WIDTH and (midpoint := len(names) // 2):
        yield from _compute_block_sums(names[:midpoint], values[:midpoint])
        yield from _compute_block_sums(names[midpoint:], values[midpoint:])
        return

    row_idx = np.repeat(np.arange(len(names)), names.value_lengths())
    col_idx = pc.index_in(names.flatten(), vocabulary).to_numpy()
    mask, matrix = np.zeros((2, len(names), len(vocabulary)))
    mask[row_idx, col_idx] = 1
    matrix[row_idx, col_idx] = values.flatten()

    count = mask.T @ mask
    sum_x = matrix.T @ mask
    sum_xx = (matrix**2).T @ mask
    sum_xy = matrix.T @ matrix
    a, b = np.nonzero(np.triu(count))
    sums = (
        count[a, b],
        sum_x[a, b],
        sum_x[b, a],
        sum_xx[a, b],
        sum_xx[b, a],
        sum_xy[a, b],
    )
    yield {
        "a": vocabulary.take(a),
        "b": vocabulary.take(b),
        **dict(zip(SUM_COLUMNS, np.array(sums, dtype=np.int64))),
    }
