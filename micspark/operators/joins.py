"""Helpers for broadcasting and collecting small tables, with size checks."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = 8 * 1024 * 1024
LOOKUP_ROWS = 100_000


class LookupTooLarge(ValueError):
    """Raised when a lookup table exceeds its row limit."""


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes. Very large if the size is unknown."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a file-backed table is small enough to broadcast."""
    return estimate_size_in_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is known to be small; otherwise leave it to a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def as_struct_array(lookup_df: DataFrame) -> Column:
    """Return a small lookup table, such as the pathogen list, as a single array of structs."""
    size_error = raise_error(
        lit(f"A list of settings has more than {LOOKUP_ROWS} rows")
    )
    rows = when(count("*") > LOOKUP_ROWS, size_error).otherwise(
        collect_list(struct("*"))
    )
    return lookup_df.limit(LOOKUP_ROWS + 1).agg(rows).scalar()


def collect_small(df: DataFrame, max_rows: int = LOOKUP_ROWS) -> list[Row]:
    """Collect a table that does not grow with record volume. Raise ``LookupTooLarge`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise LookupTooLarge(
            f"Expected at most {max_rows} rows of {', '.join(df.columns)}"
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so the optimizer knows its size and no Python task runs."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
    )
