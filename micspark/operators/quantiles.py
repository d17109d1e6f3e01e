"""Exact medians, quantiles and rank statistics computed from histograms (per-group value counts)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    log1p,
    rint,
    signum,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from micspark.operators.joins import estimate_input_bytes
from micspark.operators.tally import COPIES, tally

ONE_TASK_BYTES = 128 * 1024 * 1024

_FINEST_VALUE = 1e-6
_BUCKETS_PER_LOG_UNIT = 1024


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n``, the group's non-null count, and ``upto``, the cumulative count up to and including this value.

    Levels and years are low-cardinality integers. Concentrations should also be limited to a few dozen
    dilutions, but a source could report millions of distinct values. Unless the input fits in one task, doubles
    are bucketed into narrow log-scale bands, so the group-wide window only processes the band totals.
    """
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(COPIES)).otherwise(0))
    if (
        histogram.schema[value_col].dataType != DoubleType()
        or estimate_input_bytes(histogram) <= ONE_TASK_BYTES
    ):
        window = Window.partitionBy(*keys)
        return histogram.withColumns(
            {
                "upto": non_null_count.over(window.orderBy(value_col)),
                "n": non_null_count.over(window),
            }
        )

    band_index = signum(value_col) * rint(
        log1p(F.abs(value_col) / _FINEST_VALUE) * _BUCKETS_PER_LOG_UNIT
    )
    # Struct equality is null-safe for fields, so groups with a null key are preserved by the join.
    banded = histogram.withColumn("band", struct(*keys, band_index.alias("step")))
    window = Window.partitionBy(*(col("band")[key] for key in keys))
    band_counts = banded.groupBy("band").agg(non_null_count.alias("size"))
    offsets = band_counts.select(
        "band",
        (F.sum("size").over(window.orderBy("band.step")) - col("size")).alias("below"),
        F.sum("size").over(window).alias("n"),
    )
    cumulative_count = col("below") + non_null_count.over(
        Window.partitionBy("band").orderBy(value_col)
    )
    return (
        banded.join(offsets, "band")
        .withColumn("upto", cumulative_count)
        .drop("band", "below")
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the value at a 1-based sorted position."""
    return F.min(when(col("upto") >= position, col(value_col)))


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the value at position ``ceil(n * numerator / denominator)``."""
    return value_at(
        value_col, expr(f"(n * {numerator} + {denominator - 1}) div {denominator}")
    )


def describe(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's row count (``rows``) and the exact ``n, min, median, max, mean`` of its non-null values.

    For an even count, the median is the mean of the two middle values. Spark prunes unused columns.
    """
    histogram = tally(df, *keys, value_col)
    middle_sum = quantile(value_col, 1, 2) + value_at(value_col, expr("n div 2 + 1"))
    return (
        with_cumulative_counts(histogram, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum(COPIES).alias("rows"),
            F.max("n").alias("n"),
            F.min(value_col).alias("min"),
            (middle_sum / 2).alias("median"),
            F.max(value_col).alias("max"),
            try_divide(F.sum(col(value_col) * col(COPIES)), F.max("n")).alias("mean"),
        )
    )


def with_pairwise_wins(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    left_col: str,
    right_col: str,
) -> DataFrame:
    """Compare two samples whose counts per distinct value are in ``left_col`` and ``right_col``.

    Adds ``wins``: the number of (left, right) pairs in which the left observation has this value and is greater,
    with ties counting as half. Its sum is the Mann-Whitney U statistic, computed without a cross join.
    """
    cumulative_count = F.sum(right_col).over(
        Window.partitionBy(*keys).orderBy(value_col)
    )
    return histogram.withColumn(
        "wins", col(left_col) * (cumulative_count - col(right_col) / 2)
    )
