"""Exact substring deduplication with a sparse, range-partitioned suffix array.

A *window* is any ``min_bytes`` consecutive bytes of a document. Sorting one suffix per window would shuffle
``min_bytes`` times the corpus size, so the suffix array is sparse, but it still finds every duplicate:

1. Each window's *anchor* is the position of its lowest hash (its minimizer). This depends only on content, so equal
   windows have their anchor at the same offset, and on the order of a hundred consecutive windows share one.
2. Only suffixes starting at anchors are sorted, and only if their prefix also occurs at another anchor. Each
   includes the bytes that its windows cover before and after the anchor.
3. Sampled splitters range-partition the suffixes by prefix. If one prefix exceeds a bucket, the full suffix and
   then its position break ties, so a very common passage does not cause skew.
4. Each bucket sorts its suffixes and their reversed left contexts by multikey quicksort. Two windows are equal if
   they fall in the same common-prefix group in both sort orders, at their lengths on either side of the anchor.
5. A window that matches its bucket's splitter may have a duplicate across that boundary. Each bucket emits one
   representative of each distinct boundary window, and these are compared by SHA-256 digest.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from micspark.llm.arrays import find_run_starts, iter_text_blocks, sliding_window_min
from micspark.llm.multikey_quicksort import sort_strings
from micspark.llm.rows import COMPACT_PARQUET_OPTIONS, number_rows, encode_utf8
from micspark.llm.spans import spans_or_empty, collect_spans_per_row, total_length
from micspark.operators.skew import build_salt_plan_from_counts, salted_join
from micspark.scratch import delete_materialized, materialize, release_shuffles

MIN_BYTES = 400
SUFFIXES_PER_BUCKET = 40_000

_SAMPLES_PER_BUCKET = 32
_WINDOW_BATCH_SIZE = 2**16
_ANCHORS_SCHEMA = pa.schema(
    {"row": pa.int64(), "lead": pa.int64()}
    | dict.fromkeys(["at", "first", "last", "again"], pa.int32())
)
_SUFFIXES_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "at": pa.int32(),
        "again": pa.int32(),
        "before": pa.binary(),
        "suffix": pa.binary(),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {"row": pa.int64(), "start": pa.int64(), "end": pa.int64(), "digest": pa.binary()}
)

# Either a prefix, or a full suffix with its row and position. Compared as tuples.
_Splitter = tuple[bytes] | tuple[bytes, int, int]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_bytes``, removed ``spans``, their total size ``n_removed``, and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a ``min_bytes`` window that also occurs at another position in
    any document. All occurrences are removed, including the first of duplicate rows. A span boundary may split a
    multibyte character, so ``kept`` is binary. Null text is treated as empty.

    Each task sorts about ``bucket_suffixes`` suffixes, using roughly ``10 * min_bytes`` bytes of memory per suffix.
    The driver holds one splitter per bucket.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    numbered = number_rows(docs, id_column, text_column)
    suffixes = _find_candidate_suffixes(numbered.texts(), min_bytes)
    matches = materialize(
        _compare_in_buckets(suffixes, min_bytes, bucket_suffixes), "findings"
    )
    delete_materialized(suffixes)
    release_shuffles(docs.sparkSession)
    cross_bucket_matches = _keep_duplicate_keys(
        matches.where(col("digest").isNotNull()), "digest"
    )
    spans = collect_spans_per_row(
        matches.where(isnull("digest")).unionByName(cross_bucket_matches).drop("digest")
    )

    text = encode_utf8("value")
    return (
        numbered.table.join(
            materialize(spans, "spans").hint("shuffle_hash"), "row", "left"
        )
        .withColumn("spans", spans_or_empty("spans"))
        .select(
            col("id").alias(id_column),
            length(text).cast("long").alias("n_bytes"),
            "spans",
            total_length("spans").alias("n_removed"),
            arrow_udf(_remove_spans, "binary")(text, "spans").alias("kept"),
        )
    )


def _prefix_length(min_bytes: int) -> int:
    """Return the minimum number of bytes from a window's anchor to its end."""
    return max(1, min_bytes // 4)


def _keep_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs more than once."""
    duplicate_keys = materialize(
        df.groupBy(key).count().where(col("count") > 1), "shared_keys"
    )
    return salted_join(
        df,
        duplicate_keys.select(key).hint("shuffle_hash"),
        [key],
        build_salt_plan_from_counts(duplicate_keys, [key]),
    )


def _find_candidate_suffixes(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Extract the suffixes at anchors that may belong to a repeated substring."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, contents in iter_text_blocks(batches):
            rows = block["row"].to_pylist()
            if records := [
                (row, *anchor)
                for row, text in zip(rows, contents)
                for anchor in _find_anchors(text, min_bytes)
            ]:
                yield pa.record_batch(list(zip(*records)), schema=_ANCHORS_SCHEMA)

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, contents in iter_text_blocks(batches):
            records = [
                (
                    row,
                    position,
                    repeat_offset,
                    text[first:position][::-1],
                    text[position : last + min_bytes],
                )
                for row, text, doc_anchors in zip(
                    block["row"].to_pylist(), contents, block["anchors"].to_pylist()
                )
                for position, first, last, repeat_offset in doc_anchors
            ]
            yield pa.record_batch(list(zip(*records)), schema=_SUFFIXES_SCHEMA)

    anchors = materialize(
        texts.mapInArrow(extract_anchors, from_arrow_schema(_ANCHORS_SCHEMA)),
        "anchors",
        COMPACT_PARQUET_OPTIONS,
    )
    candidates = (
        _keep_duplicate_keys(anchors, "lead")
        .where("again = 0")
        .unionByName(anchors.where("again > 0"))
    )
    anchors_by_row = candidates.groupBy("row").agg(
        collect_list(array("at", "first", "last", "again")).alias("anchors")
    )
    texts_with_anchors = texts.join(anchors_by_row.hint("shuffle_hash"), "row")
    suffixes = materialize(
        texts_with_anchors.mapInArrow(
            extract_suffixes, from_arrow_schema(_SUFFIXES_SCHEMA)
        ),
        "suffixes",
        COMPACT_PARQUET_OPTIONS,
    )
    delete_materialized(anchors)
    release_shuffles(texts.sparkSession)
    return suffixes


def _find_anchors(text: bytes, min_bytes: int) -> list[list[int]]:
    """Return ``lead, at, first, last, again``: windows starting from ``first`` to ``last`` share the anchor ``at``.

    ``lead`` is a hash of the suffix's prefix. In periodic text, consecutive repetitions of the same windows are
    collapsed into one record, and ``again`` is the distance in bytes to the last repetition.
    """
    prefix_length = _prefix_length(min_bytes)
    anchors = []
    previous = None
    for position, first, last in _iter_minimizer_runs(text, min_bytes):
        current = (position - first, text[first : last + min_bytes])
        if current == previous:
            anchors[-1][4] = position - anchors[-1][1]
        else:
            anchors.append(
                [
                    xxhash.xxh3_64_intdigest(text[position : position + prefix_length])
                    >> 1,
                    position,
                    first,
                    last,
                    0,
                ]
            )
        previous = current
    return anchors


def _iter_minimizer_runs(text: bytes, min_bytes: int) -> Iterator[tuple[int, int, int]]:
    """Yield each minimizer's position (leftmost on ties) and the starts of the first and last windows sharing it."""
    prefix_length = _prefix_length(min_bytes)
    ngram_mask = np.uint64(2 ** (8 * min(prefix_length, 8)) - 1)
    for base in range(0, len(text) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        chunk = text[base : base + _WINDOW_BATCH_SIZE + min_bytes - 1]
        num_ngrams = len(chunk) - prefix_length + 1
        ngrams = np.ndarray(num_ngrams, "<u8", chunk + bytes(8), strides=1) & ngram_mask
        sort_keys = ngrams * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32 | np.arange(
            base, base + num_ngrams, dtype=np.uint64
        )
        minimizers = sliding_window_min(sort_keys, min_bytes - prefix_length + 1)
        starts = find_run_starts(minimizers)
        ends = np.append(starts[1:], len(minimizers))
        yield from zip(
            (minimizers[starts] & 0xFFFFFFFF).tolist(),
            (base + starts).tolist(),
            (base + ends - 1).tolist(),
        )


def _sample_splitters(
    suffixes: DataFrame, min_bytes: int, bucket_suffixes: int
) -> list[_Splitter]:
    sample_stride = max(1, bucket_suffixes // _SAMPLES_PER_BUCKET)
    sample = suffixes.where(
        pmod(xxhash64("row", "at"), lit(sample_stride)) == 0
    ).select("suffix", "row", "at")
    ranked = sample.orderBy(*sample.columns).withColumn(
        "rank", monotonically_increasing_id() + 1
    )
    splitters = sorted(
        map(
            tuple,
            ranked.where(col("rank") % (bucket_suffixes // sample_stride) == 0)
            .drop("rank")
            .collect(),
        )
    )
    prefixes = [suffix[: _prefix_length(min_bytes)] for suffix, _, _ in splitters]
    prefix_counts = Counter(prefixes)
    return [
        splitter if prefix_counts[prefix] > 1 else (prefix,)
        for prefix, splitter in zip(prefixes, splitters)
    ]


def _compare_in_buckets(
    suffixes: DataFrame, min_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Return ``row, start, end, digest`` for duplicate spans (null digest) and boundary windows (non-null digest)."""
    splitters = suffixes.sparkSession.sparkContext.broadcast(
        _sample_splitters(suffixes, min_bytes, bucket_suffixes)
    )

    @arrow_udf("int")
    def assign_bucket(suffix: pa.Array, row: pa.Array, position: pa.Array) -> pa.Array:
        keys = zip(suffix.to_pylist(), row.to_pylist(), position.to_pylist())
        return pa.array(
            [bisect_right(splitters.value, key) for key in keys], pa.int32()
        )

    def find_matches(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["bucket"][0].as_py()
        bounds = splitters.value
        lower_bound, upper_bound = (
            bounds[index][0] if 0 <= index < len(bounds) else b""
            for index in (bucket_id - 1, bucket_id)
        )
        return _compare_windows(bucket, lower_bound, upper_bound, min_bytes)

    return (
        suffixes.withColumn("bucket", assign_bucket("suffix", "row", "at"))
        .repartitionById(len(splitters.value) + 1, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_matches, from_arrow_schema(_MATCHES_SCHEMA))
    )


def _compare_windows(
    bucket: pa.Table, lower_bound: bytes, upper_bound: bytes, min_bytes: int
) -> pa.Table:
    """Find the duplicate spans and boundary windows in the bucket between two splitters."""
    suffixes = bucket["suffix"].to_pylist()
    left_contexts = bucket["before"].to_pylist()
    rows, anchors, repeat_offsets = (
        bucket[name].to_numpy() for name in ("row", "at", "again")
    )
    suffix_lengths, left_lengths = (
        np.fromiter(map(len, strings), np.int64)
        for strings in (suffixes, left_contexts)
    )
    (suffix_order, suffix_lcp), (left_order, left_lcp) = sort_strings(
        suffixes
    ), sort_strings(left_contexts)
    suffix_ranks = suffix_order.argsort()
    left_ranks = left_order.argsort()
    lower_lcp = len(commonprefix([lower_bound, suffixes[suffix_order[0]]]))
    upper_lcp = len(commonprefix([upper_bound, suffixes[suffix_order[-1]]]))

    # All windows of a suffix contain its anchor, so the duplicates merge into one span given by a min and max offset.
    is_periodic = repeat_offsets > 0
    min_offsets = np.where(is_periodic, min_bytes - suffix_lengths, min_bytes)
    max_offsets = np.where(is_periodic, left_lengths, -1)
    boundary_records = []
    for offset in range(left_lengths.max() + 1):
        depth = min_bytes - offset
        candidates = np.flatnonzero(
            (left_lengths >= offset) & (suffix_lengths >= depth)
        )
        group_ids = np.cumsum(suffix_lcp < depth)
        suffix_groups = group_ids[suffix_ranks[candidates]]
        left_groups = np.cumsum(left_lcp < offset)[left_ranks[candidates]]
        _, first_indices, inverse, counts = np.unique_all(
            suffix_groups << 32 | left_groups
        )
        duplicates = candidates[counts[inverse] > 1]
        min_offsets[duplicates], max_offsets[duplicates] = np.minimum(
            min_offsets[duplicates], offset
        ), np.maximum(max_offsets[duplicates], offset)

        at_boundary = (suffix_groups == group_ids[0]) & (depth <= lower_lcp) | (
            suffix_groups == group_ids[-1]
        ) & (depth <= upper_lcp)
        for index in candidates[first_indices[at_boundary[first_indices]]]:
            digest = sha256(
                left_contexts[index][:offset][::-1] + suffixes[index][:depth]
            ).digest()
            boundary_records.append(
                (rows[index], anchors[index] - offset, anchors[index] + depth, digest)
            )

    spans = [
        rows,
        anchors - max_offsets,
        anchors - min_offsets + min_bytes + repeat_offsets,
        pa.nulls(len(rows), pa.binary()),
    ]
    boundary_windows = (
        pa.table(list(zip(*boundary_records)), schema=_MATCHES_SCHEMA)
        if boundary_records
        else _MATCHES_SCHEMA.empty_table()
    )
    return pa.concat_tables(
        [
            pa.table(spans, schema=_MATCHES_SCHEMA).filter(max_offsets >= 0),
            boundary_windows,
        ]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, doc_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    return pa.array(
        [
            remove_from_text(text.as_py(), doc_spans)
            for text, doc_spans in zip(texts, spans.to_pylist())
        ],
        pa.binary(),
    )
