"""Partitioning a table into tiles of bounded size, so that every group fits in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    zip_with,
)

from micspark.scratch import materialize

_UNBOUNDED = 2**30


def with_tiles(
    df: DataFrame, order_cols: Sequence[Column | str], tile_size: int
) -> DataFrame:
    """Sort by ``order_cols``, then add a unique ``row_id`` and a ``tile`` ID for up to ``tile_size`` adjacent rows.

    ``order_cols`` must uniquely identify each row, so that the IDs are deterministic across task retries.
    """
    numbered = df.orderBy(*order_cols).withColumn(
        "row_id", monotonically_increasing_id()
    )
    return materialize(
        numbered.withColumn("tile", expr(f"row_id div {tile_size}")), "tiles"
    )


def bounding_box(vector_col: str) -> tuple[Column, Column]:
    """Return the aggregates ``low`` and ``high``: the element-wise min and max of a tile's integer vectors.

    A null coordinate is unknown, so it makes the box unbounded in that dimension.
    """
    vectors = collect_list(vector_col)

    def compute_bound(reducer: Callable[..., Column], null_default: int) -> Column:
        def update_bound(bound: Column, value: Column) -> Column:
            return reducer(bound, coalesce(value, lit(null_default)))

        return aggregate(
            vectors, vectors[0], lambda acc, vector: zip_with(acc, vector, update_bound)
        )

    return compute_bound(least, -_UNBOUNDED).alias("low"), compute_bound(
        greatest, _UNBOUNDED
    ).alias("high")
