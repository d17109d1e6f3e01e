"""Detect and remove training documents that contain passages from benchmark items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    monotonically_increasing_id,
    sort_array,
)

from micspark.llm.arrays import sizes_to_offsets, spread, iter_text_blocks
from micspark.llm.inverted_index import PositionalIndex, tokenize_for_index
from micspark.llm.rows import number_rows, encode_utf8
from micspark.llm.spans import spans_or_empty, collect_spans_per_row, total_length
from micspark.operators.skew import join_skewed
from micspark.scratch import delete_materialized, materialize

WINDOW_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, matched ``spans``, matched word count ``n_hit``, and ``item_ids``.

    ``benchmark`` has columns ``item_id, text``. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. A word matches if it lies within an occurrence of a window, which may contain up to
    ``slop`` extra words. Null texts have no words. Duplicate documents each get an output row, while duplicate items
    count once. Items with a null id still produce matches but are omitted from ``item_ids``.
    """
    numbered = number_rows(docs, id_column, text_column)
    index = PositionalIndex.build(numbered.texts())
    windows = materialize(_build_benchmark_windows(benchmark, window_words), "windows")
    phrases = _deduplicate_phrases(windows)
    matches = index.search(phrases, slop)
    phrase_items = (
        join_skewed(windows, phrases, ["words"])
        .select("phrase_id", "item_id")
        .distinct()
    )
    doc_items = (
        join_skewed(matches, phrase_items, ["phrase_id"])
        .groupBy("row")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    report = (
        index.word_counts()
        .join(collect_spans_per_row(matches), "row", "left")
        .join(doc_items, "row", "left")
    )
    return numbered.with_id(
        report.withColumn("spans", spans_or_empty("spans")), "row", "id"
    ).select(
        col("id").alias(id_column),
        "n_words",
        "spans",
        total_length("spans").alias("n_hit"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents for which ``find_contamination`` finds no match, preserving all input columns."""
    numbered = number_rows(docs, id_column, text_column)
    index = PositionalIndex.build(numbered.texts())
    matches = index.search(
        _deduplicate_phrases(_build_benchmark_windows(benchmark, window_words)), slop
    )
    contaminated = materialize(matches.select("row").distinct(), "contaminated")
    delete_materialized(index.postings)
    return numbered.table.join(contaminated, "row", "left_anti").select("original.*")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one ``item_id, words`` row per sliding window of each benchmark item."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches):
            words, offsets = tokenize_for_index(texts)
            word_counts = np.diff(offsets)
            widths = np.minimum(word_counts, window_words)
            item_idx, starts = spread(
                offsets[:-1], np.minimum(word_counts - widths + 1, word_counts)
            )
            flat_words = words.take(
                spread(starts, widths[item_idx])[1]
            ).dictionary_decode()
            windows = pa.ListArray.from_arrays(
                sizes_to_offsets(widths[item_idx]), flat_words
            )
            yield pa.record_batch(
                {"item_id": block["item_id"].take(item_idx), "words": windows}
            )

    items = benchmark.select("item_id", encode_utf8("text").alias("text"))
    return items.mapInArrow(
        generate_windows, f"item_id {items.dtypes[0][1]}, words array<binary>"
    )


def _deduplicate_phrases(windows: DataFrame) -> DataFrame:
    phrases = windows.select("words").distinct()
    return materialize(
        phrases.withColumn("phrase_id", monotonically_increasing_id()), "phrases"
    )
