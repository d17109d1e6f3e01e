"""Per-group ranking that avoids sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from micspark.operators.joins import broadcast_if_small
from micspark.operators.tally import COPIES, tally
from micspark.session import get_shuffle_partitions

_MAX_SALTS = 1024
_BUCKET_BITS = 14


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_cols``. Strings compare by code point and nulls sort lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], limit: Column
) -> DataFrame:
    """Return a tally of each group's first ``limit`` rows by ``order_cols``, ascending with nulls last.

    A row in a group's top N is also in the top N of any subset containing it, so the limit is applied
    per salt bucket first and then per group. ``limit`` may depend on the keys.
    """
    sort_order = [asc_nulls_last(name) for name in order_cols]

    def apply_limit(counts: DataFrame, *salt: Column) -> DataFrame:
        cumulative_count = F.sum(COPIES).over(
            Window.partitionBy(*keys, *salt).orderBy(*sort_order)
        )
        remaining = limit - (cumulative_count - col(COPIES))
        return counts.withColumn(COPIES, least(col(COPIES), remaining)).filter(
            col(COPIES) > 0
        )

    num_salts = min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    return apply_limit(
        apply_limit(
            tally(df, *keys, *order_cols), pmod(xxhash64(*order_cols), lit(num_salts))
        )
    )


def assign_random_ranks(
    df: DataFrame, keys: Sequence[str], item_col: str, seed: int = 0
) -> DataFrame:
    """Rank each group's distinct items in seeded random order, adding a 1-based ``rank`` and ``group_size``.

    Items are ordered by a hash and bucketed by its leading bits. Buckets are ranked in parallel, then
    offset by the total size of the preceding buckets. The number of buckets per group is fixed. ``df`` is
    read twice.
    """
    item_hash = xxhash64(lit(seed).cast("long"), *keys, item_col)
    bucketed = df.withColumns(
        {"draw": item_hash, "bucket": shiftright(item_hash, 64 - _BUCKET_BITS)}
    )
    window = Window.partitionBy(*keys)
    offsets = tally(bucketed.select(*keys, "bucket"), *keys, "bucket").select(
        *keys,
        "bucket",
        (F.sum(COPIES).over(window.orderBy("bucket")) - col(COPIES)).alias("offset"),
        F.sum(COPIES).over(window).alias("group_size"),
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*keys, "bucket").orderBy("draw", item_col)
    )
    return (
        bucketed.join(broadcast_if_small(offsets), [*keys, "bucket"])
        .withColumn("rank", col("offset") + rank_in_bucket)
        .drop("draw", "bucket", "offset")
    )
