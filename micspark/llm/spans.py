"""Utilities for half-open spans ``[start, end)`` of positions in a document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans per key. All spans for a key must belong to the same document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans.withColumn("opens", col("start") > max_previous_end)
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("run")
    )


def collect_spans_per_row(spans: DataFrame) -> DataFrame:
    """Return ``row, spans``, with each document's spans merged into a sorted array of disjoint spans."""
    sorted_spans = sort_array(collect_list(struct("start", "end"))).cast(SPANS_TYPE)
    return merge_spans(spans, ["row"]).groupBy("row").agg(sorted_spans.alias("spans"))


def spans_or_empty(spans_column: str) -> Column:
    """Return the array of spans, replacing null with an empty array."""
    return coalesce(spans_column, array().cast(SPANS_TYPE))


def total_length(spans_column: str) -> Column:
    """Return the number of positions covered by an array of disjoint spans."""
    return aggregate(
        spans_column,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
