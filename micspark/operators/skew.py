"""Hot key detection and salted joins for skewed data that cannot be pre-aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from micspark.operators.joins import broadcast_if_small, is_broadcastable
from micspark.scratch import materialize

HOT_KEY_ROWS = 200_000
# A key outside the 10,000 most frequent cannot account for more than 0.01% of a table's rows.
_MAX_SALTED_KEYS = 10_000


def hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the ``keys`` values with more than ``max_rows`` rows, or None if there are none."""
    hot_keys_df = materialize(
        df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys),
        "hot_keys",
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``keys_df`` and rows that do not."""
    lookup = broadcast_if_small(keys_df)
    return df.join(lookup, keys_df.columns, "left_semi"), df.join(
        lookup, keys_df.columns, "left_anti"
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a computed lookup table to a DataFrame whose join keys may be skewed.

    The lookup is materialized first, then broadcast if it is small enough. Otherwise hot keys are salted.
    """
    lookup_df = materialize(lookup, "lookup")
    return (
        df.join(broadcast(lookup_df), list(keys), how)
        if is_broadcastable(lookup_df)
        else join_skewed(df, lookup_df, keys, how)
    )


def build_salt_plan(
    df: DataFrame, keys: Sequence[str], max_rows: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Compute how many salt buckets (``parts``) each hot key, including null, needs for ``max_rows`` per bucket.

    Keys are identified by ``key_hash``, so the plan's size is bounded. Returns None if no key needs salting.
    """
    return build_salt_plan_from_counts(df.groupBy(*keys).count(), keys, max_rows)


def build_salt_plan_from_counts(
    counts: DataFrame, keys: Sequence[str], max_rows: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Build the same plan as ``build_salt_plan`` from a precomputed ``count`` per key."""
    hot_keys_df = counts.filter(col("count") > max_rows).select(
        xxhash64(*keys).alias("key_hash"), ceil(col("count") / max_rows).alias("parts")
    )
    if not (
        salt_counts := dict(hot_keys_df.orderBy(desc("parts")).take(_MAX_SALTED_KEYS))
    ):
        return None
    entries = arrays_zip(lit(list(salt_counts)), lit(list(salt_counts.values())))
    return counts.sparkSession.range(1).select(
        inline(entries.cast("array<struct<key_hash: long, parts: long>>"))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_plan: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Run ``df.join(lookup, keys, how)`` with a plan from ``build_salt_plan``. Supports inner and all left joins.

    Rows with a hot key are salted, and matching lookup rows are replicated for each salt. The salt is a hash of
    the row's values and partition ID, so it also distributes exact duplicates and is stable across task retries.
    """
    if salt_plan is None:
        return df.join(lookup, list(keys), how)

    def with_salt_counts(side: DataFrame) -> DataFrame:
        broadcast_plan = broadcast(salt_plan.toDF("_key_hash", "_parts"))
        return side.join(broadcast_plan, xxhash64(*keys) == col("_key_hash"), "left")

    num_salts = coalesce("_parts", lit(1))
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    row_salt = when(
        num_salts > 1, pmod(xxhash64(spark_partition_id(), *hash_cols), num_salts)
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df = with_salt_counts(df).select(*df.columns, row_salt.alias("_part"))
    replicated_lookup = with_salt_counts(lookup).select(
        *lookup.columns, all_salts.alias("_part")
    )
    return salted_df.join(replicated_lookup, [*keys, "_part"], how).drop("_part")


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Detect hot keys, then run ``salted_join``. ``df`` is read twice, so it should be cheap to compute."""
    return salted_join(df, lookup, keys, build_salt_plan(df, keys, max_rows), how)
