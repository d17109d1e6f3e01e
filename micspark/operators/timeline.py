"""Skew-tolerant ``lag``, ``lead`` and ``row_number`` over time series of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number, struct

from micspark.operators.skew import join_lookup, split_by_keys
from micspark.scratch import materialize


def with_adjacent_events(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    period: Column,
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Add each event's ``position`` in its series, and the ``previous`` and ``next`` event as structs.

    A series is identified by non-null ``keys`` and has one row per ``time_col`` value. Series in
    ``hot_keys_df`` (see ``skew.hot_keys``) are partitioned by ``period`` and windowed in parallel;
    ``period`` must be non-decreasing over time. A second window over one summary row per period
    supplies the position offsets and the adjacent events across period boundaries.
    """
    events = df.select(*keys, time_col, *value_cols)
    event = struct(time_col, *value_cols)
    if hot_keys_df is None:
        return _with_lag_and_lead(events, keys, time_col, event)

    long_series, short_series = split_by_keys(
        materialize(events, "events"), hot_keys_df
    )
    long_series = long_series.withColumn("period", period)
    period_window = Window.partitionBy(*keys).orderBy("period")
    boundaries = (
        long_series.groupBy(*keys, "period")
        .agg(
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            count("*").alias("events"),
        )
        .select(
            *keys,
            "period",
            lag("last").over(period_window).alias("before"),
            lead("first").over(period_window).alias("after"),
            (F.sum("events").over(period_window) - col("events")).alias("earlier"),
        )
    )
    joined = join_lookup(
        _with_lag_and_lead(long_series, [*keys, "period"], time_col, event),
        boundaries,
        [*keys, "period"],
    ).select(
        *events.columns,
        (col("earlier") + col("position")).alias("position"),
        coalesce("previous", "before").alias("previous"),
        coalesce("next", "after").alias("next"),
    )
    return _with_lag_and_lead(short_series, keys, time_col, event).unionByName(joined)


def _with_lag_and_lead(
    events: DataFrame, keys: Sequence[str], time_col: str, event: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(time_col)
    return events.select(
        "*",
        row_number().over(window).cast("long").alias("position"),
        lag(event).over(window).alias("previous"),
        lead(event).over(window).alias("next"),
    )
