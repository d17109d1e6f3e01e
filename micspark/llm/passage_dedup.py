"""Near-duplicate passage removal, within and across documents.

1. A passage is any ``min_words`` consecutive words. Cartesian trees over a text's shingle hashes encode the
   min-hashes of all its passages as a few compact windows.
2. An interval join of the windows of ``band_hashes`` hash functions gives the runs of passages that share all those
   min-hashes, their *signature*. There are ``bands`` such signatures, so passages of similarity s share one with
   probability ``1 - (1 - s ** band_hashes) ** bands``: by default 0.95 at 0.8, and 0.99 at 0.9.
3. Runs are sorted by signature and position, and each is linked to its predecessor. A passage shared by a third of
   the corpus thus produces a chain rather than all pairs, and range partitioning spreads that chain over many tasks.
4. Linked runs are aligned at their min-hash, and every passage in them is verified by exact Jaccard similarity.
5. A dissimilar passage can separate two duplicates in a chain. The passages on both sides of such a break are
   chained again by a hash of all their words, so that no exact duplicate is missed.
6. Each remaining unmatched passage is checked against all earlier runs of its signature, stopping at the first match.
   Identical runs are deduplicated, hot signatures are split into blocks, and prefix filtering limits comparisons to
   runs that contain one of the passage's rarest shingles, as any match must. Hot signatures are searched in two
   passes, starting with one band, so that a passage with many near-duplicates is matched once rather than in every
   band and block. For these signatures, exact duplicates of an earlier run are matched without a search, and
   resolved runs are compared only with runs that still have unmatched passages.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from micspark.llm.arrays import (
    WHITESPACE,
    to_binary_array,
    sizes_to_offsets,
    splitmix64,
    find_run_starts,
    split_words,
    spread,
    stable_argsort,
    iter_text_blocks,
)
from micspark.llm.compact_windows import build_compact_windows, join_windows
from micspark.llm.rows import COMPACT_PARQUET_OPTIONS, NumberedTable, number_rows
from micspark.llm.run_chains import (
    BUNDLES_SCHEMA,
    RUNS_SCHEMA,
    SMALL_ROW_GROUP_OPTIONS,
    bundle,
    chain_runs,
    links,
)
from micspark.llm.spans import (
    merge_spans,
    spans_or_empty,
    collect_spans_per_row,
    total_length,
)
from micspark.operators.joins import broadcast_if_small
from micspark.operators.skew import (
    build_salt_plan_from_counts,
    salted_join,
    split_by_keys,
)
from micspark.scratch import delete_materialized, materialize, release_shuffles

_RANGE_FIELDS = {"row": pa.int64(), "first": pa.int32(), "count": pa.int32()}
_MATCH_FIELDS = {"source": pa.int64(), "similarity": pa.float64()} | dict.fromkeys(
    ["shift", "cut_from", "cut_to"], pa.int32()
)
_MATCH_RESULTS_SCHEMA = pa.schema(_RANGE_FIELDS | _MATCH_FIELDS)
_COMPARISON_SCHEMA = pa.schema([*_MATCH_RESULTS_SCHEMA, *BUNDLES_SCHEMA])
_NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_RE = re.compile(r"\S+\s*", re.ASCII)
_BLOCK_BYTES = 1024 * 1024
_PASSAGE_BATCH_SIZE = 100_000
# A signature's runs are hashed into buckets of about this size, and the buckets are searched pairwise.
_PART_RUNS = 10_000
# With more runs than this, most passages of a signature have a match in every band.
_HOT_SIGNATURE_THRESHOLD = 500
# Number of (passage, run) pairs held in memory during prefiltering and exact comparison, respectively.
_PREFILTER_BATCH_SIZE = 65_536
_COMPARISON_BATCH_SIZE = 1024
_SKETCH_BITS = 512


@dataclass(frozen=True)
class PassageMatchRule:
    """Passages match if the Jaccard similarity of their shingle sets is at least ``min_similarity``.

    Words are split on ASCII whitespace, with A to Z lowercased. Overlapping passages never match.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 3
    band_hashes: int = 2

    @property
    def shingles(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


def find_duplicate_passages(
    docs: DataFrame,
    rule: PassageMatchRule = PassageMatchRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return verified matches: the id, ``start, end`` (word positions), ``source_id, source_start`` and ``similarity``.

    Every passage in the span matches its counterpart in the earlier source with at least that similarity.
    """
    numbered = number_rows(docs, id_column, text_column)
    matches = numbered.with_id(
        numbered.with_id(_find_matches(numbered, rule), "row", "id"),
        "source",
        "source_id",
    )
    return matches.select(
        col("id").alias(id_column),
        "start",
        "end",
        "source_id",
        "source_start",
        "similarity",
    )


def remove_duplicate_passages(
    docs: DataFrame,
    rule: PassageMatchRule = PassageMatchRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, removed word ``spans``, their length ``n_removed`` and ``source_ids, repeated, text``.

    The first occurrence of a passage is kept; ``repeated`` flags its document as well as those of the duplicates. A
    duplicate is removed from the first to the last shingle it shares with the source, including each word's trailing
    whitespace. Null and short texts are unchanged, and a duplicate row counts as a later occurrence.
    """
    numbered = number_rows(docs, id_column, text_column)
    matches = _find_matches(numbered, rule)
    duplicates = numbered.with_id(matches, "source", "source_id").select(
        "row", "source_id"
    )
    matched_rows = duplicates.unionByName(
        matches.select(col("source").alias("row")), allowMissingColumns=True
    )
    matched_rows = matched_rows.groupBy("row").agg(
        sort_array(collect_set("source_id")).alias("source_ids")
    )
    removal_spans = matches.select("row", "cut_from", "cut_to").toDF(
        "row", "start", "end"
    )
    match_summary = materialize(
        matched_rows.join(collect_spans_per_row(removal_spans), "row", "left"), "spans"
    )
    return (
        numbered.table.join(match_summary.hint("shuffle_hash"), "row", "left")
        .withColumn("spans", spans_or_empty("spans"))
        .select(
            col("id").alias(id_column),
            "spans",
            total_length("spans").alias("n_removed"),
            coalesce("source_ids", array()).alias("source_ids"),
            col("source_ids").isNotNull().alias("repeated"),
            arrow_udf(_remove_word_spans, "string")("value", "spans").alias("text"),
        )
    )


def _find_matches(docs: NumberedTable, rule: PassageMatchRule) -> DataFrame:
    texts = docs.texts()
    runs = texts.mapInArrow(
        lambda batches: map(bundle, _compute_signature_runs(batches, rule)),
        from_arrow_schema(BUNDLES_SCHEMA),
    )
    runs = materialize(runs, "runs", SMALL_ROW_GROUP_OPTIONS)
    chains = chain_runs(runs)
    delete_materialized(runs)
    comparisons = _verify_candidates(texts, _generate_candidates(chains, rule), rule)
    signature_matches = _select_matches(comparisons)
    exact_chains = chain_runs(comparisons.where("size > 0"))
    candidates = _generate_candidates(exact_chains, rule)
    delete_materialized(exact_chains)
    exact_matches = _verify_exact_candidates(
        texts,
        materialize(
            _filter_unmatched_candidates(candidates, signature_matches), "candidates"
        ),
        rule,
    )
    chain_matches = materialize(signature_matches.unionByName(exact_matches), "matches")
    delete_materialized(comparisons, candidates)
    unresolved_runs = _find_unresolved_runs(chains, chain_matches, rule)
    delete_materialized(chains)
    search_matches = _search_signatures(texts, unresolved_runs, rule)
    return chain_matches.unionByName(search_matches).select(
        "row",
        col("first").alias("start"),
        (col("first") + col("count") - 1 + rule.min_words).alias("end"),
        "source",
        (col("first") + col("shift")).alias("source_start"),
        "similarity",
        "cut_from",
        "cut_to",
    )


def _filter_unmatched_candidates(
    candidates: DataFrame, matches: DataFrame
) -> DataFrame:
    matched_ranges = matches.selectExpr(
        "row AS own",
        "source AS other",
        "shift AS moved",
        "first",
        "first + count AS last",
    )
    is_covered = expr(
        "row = own AND source = other AND shift = moved AND first <= start AND end <= last"
    )
    return candidates.join(matched_ranges, is_covered, "left_anti")


def _select_matches(comparisons: DataFrame) -> DataFrame:
    return comparisons.where(col("source").isNotNull()).select(
        *_MATCH_RESULTS_SCHEMA.names
    )


def _verify_exact_candidates(
    texts: DataFrame, candidates: DataFrame, rule: PassageMatchRule
) -> DataFrame:
    """Return the matches among candidates linked by a hash of all their words.

    These are identical unless the source was shifted back by whole periods to avoid an overlap, so only candidates
    that may have been shifted are compared.
    """
    maybe_shifted = (col("row") == col("source")) & (col("shift") > -2 * rule.min_words)
    periodic = materialize(candidates.where(maybe_shifted), "candidates")
    periodic_texts = texts.join(
        broadcast_if_small(periodic.select("row")), "row", "left_semi"
    )
    return _mark_exact_matches(candidates.where(~maybe_shifted), rule).unionByName(
        _select_matches(_verify_candidates(periodic_texts, periodic, rule))
    )


def _mark_exact_matches(candidates: DataFrame, rule: PassageMatchRule) -> DataFrame:
    """Build match results for candidates whose passages are known to be identical to their source."""
    return candidates.select(
        "row",
        col("start").alias("first"),
        (col("end") - col("start")).alias("count"),
        "source",
        lit(1.0).alias("similarity"),
        "shift",
        col("start").alias("cut_from"),
        (col("end") + rule.min_words - 1).alias("cut_to"),
    )


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a nonzero uint32 hash of each word, and the word offsets that delimit the texts."""
    words, bounds = split_words(texts, WHITESPACE, lower=True)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        "<u4",
    )
    return np.maximum(vocab_hashes, 1)[words.indices.to_numpy()], bounds


def _hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Compute a uint64 hash of every n-gram of ``size`` words, in O(log size) passes."""
    hashes, width = words.astype(np.uint64), 1
    for bit in f"{size:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(_NGRAM_HASH_MULTIPLIER, width, 2**64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_NGRAM_HASH_MULTIPLIER) + words[width:]
            width += 1
    return splitmix64(hashes, size)


def _compute_signature_runs(
    batches: Iterator[pa.RecordBatch], rule: PassageMatchRule
) -> Iterator[pa.RecordBatch]:
    """Yield the signature runs of the texts. Signatures are even in the first band and odd in all others."""
    multipliers = (
        splitmix64(
            np.arange(rule.bands * rule.band_hashes, dtype=np.uint64), 0
        ).reshape(rule.bands, -1)
        | 1
    )
    for block, texts in iter_text_blocks(batches, _BLOCK_BYTES):
        words, bounds = _hash_words(texts)
        if not (long_enough := np.diff(bounds) >= rule.min_words).any():
            continue
        shingles, rows = (
            _hash_ngrams(words, rule.shingle_words),
            block["row"].to_numpy()[long_enough],
        )
        starts, ends = (
            bounds[:-1][long_enough],
            bounds[1:][long_enough] - rule.shingle_words + 1,
        )
        for band, band_multipliers in enumerate(multipliers):
            windows = [
                build_compact_windows(
                    shingles * multiplier, starts, ends, rule.shingles
                )
                for multiplier in band_multipliers
            ]
            first, last, minhash_positions = join_windows(windows, rule.shingles)
            signature = np.zeros(len(first), np.uint64)
            for positions in minhash_positions:
                signature = splitmix64(signature ^ shingles[positions], band)
            signature = signature >> 1 << 1 | min(band, 1)
            text_idx = starts.searchsorted(first, "right") - 1
            columns = [
                signature.view(np.int64),
                rows[text_idx],
                first - starts[text_idx],
                last - first + 1,
                minhash_positions[0] - first,
            ]
            yield pa.record_batch(columns, schema=RUNS_SCHEMA)


def _generate_candidates(chains: DataFrame, rule: PassageMatchRule) -> DataFrame:
    """Return ``row, source, shift, start, end``: ranges of passage starts to compare at source offset ``shift``."""
    same_row = col("row") == col("source_row")
    distance = col("first") + col("lead") - col("source_first") - col("source_lead")
    # Text that repeats with a short period is compared with its nearest non-overlapping repetition.
    period = greatest(distance, lit(1))
    shift = (
        -when(same_row, period * ceil(rule.min_words / period))
        .otherwise(distance)
        .cast("int")
    )
    source_first = col("source_first") - shift
    ranges = links(chains).select(
        "row",
        col("source_row").alias("source"),
        shift.alias("shift"),
        least("first", source_first).alias("start"),
        greatest(col("first") + col("count"), source_first + col("source_count")).alias(
            "end"
        ),
    )
    candidates = (
        merge_spans(ranges, ["row", "source", "shift"])
        .withColumn(
            "start",
            explode(sequence("start", col("end") - 1, lit(_PASSAGE_BATCH_SIZE))),
        )
        .withColumn("end", least("end", col("start") + _PASSAGE_BATCH_SIZE))
    )
    return materialize(candidates, "candidates")


def _attach_excerpts(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``text`` to each request: the hashes of ``size`` words starting at position ``from`` in row ``holder``."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_texts in iter_text_blocks(batches, _BLOCK_BYTES):
            words, bounds = _hash_words(block_texts)
            block_requests, text_idx = (
                block["wanted"].flatten(),
                block["wanted"].value_parent_indices().to_numpy(),
            )
            requested_start, sizes = (
                bounds[text_idx] + block_requests.field("from").to_numpy(),
                block_requests.field("size").to_numpy(),
            )
            start, end = (
                position.clip(bounds[text_idx], bounds[text_idx + 1])
                for position in (requested_start, requested_start + sizes)
            )
            padded = np.zeros(sizes.sum(), "<u4")
            offsets = sizes_to_offsets(sizes)
            for dest, low, high in zip(
                (offsets[:-1] + start - requested_start).tolist(),
                start.tolist(),
                end.tolist(),
            ):
                padded[dest : dest + high - low] = words[low:high]
            excerpts = to_binary_array(padded, 4 * offsets)
            yield pa.record_batch({"wanted": block_requests, "text": excerpts})

    request_list = collect_list(struct(*requests.drop("holder").columns))
    requests_by_row = requests.groupBy("holder").agg(request_list).toDF("row", "wanted")
    schema = f"wanted {requests_by_row.schema['wanted'].dataType.elementType.simpleString()}, text binary"
    excerpts = texts.join(requests_by_row.hint("shuffle_hash"), "row").mapInArrow(
        extract_excerpts, schema
    )
    excerpts = materialize(
        excerpts.select("wanted.*", "text"), "excerpts", COMPACT_PARQUET_OPTIONS
    )
    release_shuffles(texts.sparkSession)
    return excerpts


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, rule: PassageMatchRule
) -> DataFrame:
    """Return runs of matching passages with their ``source``, and bundles of the single passages at chain breaks."""
    pair_key = ["source", "row", "shift", "start"]
    sides = candidates.select(
        "*", explode(array(lit(False), lit(True))).alias("is_source")
    )
    sides = sides.withColumns(
        {
            "holder": when(col("is_source"), col("source")).otherwise(col("row")),
            "from": col("start") + when(col("is_source"), col("shift")).otherwise(0),
            "size": col("end") - col("start") + rule.min_words - 1,
        }
    )
    excerpts = _attach_excerpts(
        texts, sides.select("holder", *pair_key, "is_source", "from", "size")
    )

    query_text, source_text = (
        F.max(when(col("is_source") == side, col("text"))) for side in (False, True)
    )
    pairs = (
        excerpts.repartition("source")
        .groupBy(*pair_key)
        .agg(query_text.alias("text"), source_text.alias("source_text"))
    )
    comparisons = pairs.mapInArrow(
        lambda batches: _compare_excerpts(batches, rule),
        from_arrow_schema(_COMPARISON_SCHEMA),
    )
    comparisons = materialize(comparisons, "verdicts", SMALL_ROW_GROUP_OPTIONS)
    delete_materialized(excerpts)
    release_shuffles(texts.sparkSession)
    return comparisons


def _compare_excerpts(
    batches: Iterator[pa.RecordBatch], rule: PassageMatchRule
) -> Iterator[pa.RecordBatch]:
    """Compare excerpts of word hashes passage by passage. Positions outside the text are zero-padded."""
    for block, excerpts in iter_text_blocks(batches, _BLOCK_BYTES):
        query_words, source_words = (
            np.frombuffer(b"".join(side), "<u4")
            for side in (excerpts, block["source_text"].to_pylist())
        )
        row, source, shift, start = (
            block[name].to_numpy() for name in ("row", "source", "shift", "start")
        )
        pair_idx, first = spread(
            start, np.array([len(excerpt) // 4 for excerpt in excerpts])
        )
        first_words, last_words = slice(len(query_words) - rule.min_words + 1), slice(
            rule.min_words - 1, None
        )
        in_one_excerpt = pair_idx[first_words] == pair_idx[last_words]
        in_query, in_source = (
            in_one_excerpt & (side[first_words] > 0) & (side[last_words] > 0)
            for side in (query_words, source_words)
        )

        shingles = [
            _hash_ngrams(side, rule.shingle_words)
            for side in (query_words, source_words)
        ]
        similarity, shared = _sliding_jaccard(*shingles, pair_idx, rule.shingles)
        is_match = in_query & in_source & (similarity >= rule.min_similarity)
        if len(positions := np.flatnonzero(is_match)):
            run_starts = find_run_starts(
                positions - np.arange(len(positions)), pair_idx[positions]
            )
            run_similarity = np.minimum.reduceat(similarity[positions], run_starts)
            counts = np.diff(run_starts, append=len(positions))
            positions = positions[run_starts]
            first_shared = shared[shared.searchsorted(positions)]
            last_shared = shared[
                shared.searchsorted(positions + counts - 1 + rule.shingles) - 1
            ]
            yield _make_record_batch(
                _COMPARISON_SCHEMA,
                row=row[pair_idx[positions]],
                first=first[positions],
                count=counts,
                source=source[pair_idx[positions]],
                similarity=run_similarity,
                shift=shift[pair_idx[positions]],
                cut_from=first[first_shared],
                cut_to=first[last_shared] + rule.shingle_words,
            )

        query_hash, source_hash = (
            _hash_ngrams(side, rule.min_words).view(np.int64)
            for side in (query_words, source_words)
        )
        positions = np.flatnonzero(in_query & ~is_match)
        yield _deduplicate_single_passages(
            query_hash[positions], row[pair_idx[positions]], first[positions]
        )
        positions = np.flatnonzero(in_source & (query_hash != source_hash))
        yield _deduplicate_single_passages(
            source_hash[positions],
            source[pair_idx[positions]],
            first[positions] + shift[pair_idx[positions]],
        )


def _find_unresolved_runs(
    chains: DataFrame, matches: DataFrame, rule: PassageMatchRule
) -> DataFrame:
    """Return ``signature, row, first, count, unmatched`` for signatures in which a passage has unchecked sources.

    ``unmatched`` lists the passages without a match, as offsets from the run's first passage.
    """
    linked_runs = _with_unmatched_offsets(
        links(chains), sequence(lit(0), col("count") - 1), matches
    )
    predecessor_columns = ["source_row", "source_first"]
    linked_runs = materialize(
        linked_runs.select(
            "signature", *_RANGE_FIELDS, "unmatched", *predecessor_columns
        ),
        "linked_runs",
        COMPACT_PARQUET_OPTIONS,
    )

    last_row = F.max(when(F.size("unmatched") > 0, col("row")))
    distance = F.max(col("first") + array_max("unmatched")) - F.min("source_first")
    # Repeated words give a signature many runs that all overlap, and so cannot match each other.
    has_disjoint_passages = (last_row > F.min("source_row")) | (
        distance >= rule.min_words
    )
    aggregates = (
        F.count("*").alias("count"),
        last_row.alias("last_row"),
        has_disjoint_passages.alias("apart"),
    )
    # A signature with a single link has only two runs, which have already been compared.
    signatures = (
        linked_runs.groupBy("signature").agg(*aggregates).where("count > 1 AND apart")
    )
    signatures = materialize(signatures.drop("apart"), "signatures")
    salt_plan = build_salt_plan_from_counts(signatures, ["signature"], _PART_RUNS)
    source_columns = (col(f"source_{name}").alias(name) for name in _RANGE_FIELDS)
    chain_heads = (
        links(chains)
        .where("opens")
        .select("signature", *source_columns, array().cast("array<int>"))
    )
    runs = linked_runs.drop(*predecessor_columns).union(chain_heads)
    runs = salted_join(
        runs, signatures.drop("count").hint("shuffle_hash"), ["signature"], salt_plan
    )
    runs = materialize(
        runs.where("row <= last_row").drop("last_row"),
        "unsettled_runs",
        COMPACT_PARQUET_OPTIONS,
    )
    delete_materialized(linked_runs, signatures)
    release_shuffles(chains.sparkSession)
    return runs


def _with_unmatched_offsets(
    runs: DataFrame, offsets: Column, matches: DataFrame
) -> DataFrame:
    """Set ``unmatched`` to the ``offsets`` (relative to each run's first passage) that no match covers."""

    def is_covered(start: Column, count: Column | int) -> Column:
        return exists(
            spans_or_empty("spans"),
            lambda span: (span["start"] <= start) & (start + count <= span["end"]),
        )

    matched_spans = collect_spans_per_row(
        matches.selectExpr("row", "first AS start", "first + count AS end")
    )
    empty_if_covered = when(
        is_covered(col("first"), col("count")), array().cast("array<int>")
    )
    unmatched = empty_if_covered.otherwise(
        F.filter(offsets, lambda offset: ~is_covered(col("first") + offset, 1))
    )
    return (
        runs.join(matched_spans.hint("shuffle_hash"), "row", "left")
        .withColumn("unmatched", unmatched)
        .drop("spans")
    )


def _search_signatures(
    texts: DataFrame, runs: DataFrame, rule: PassageMatchRule
) -> DataFrame:
    """Match the ``unmatched`` passages against all earlier passages with the same signature."""
    request_columns = {
        "holder": col("row"),
        "from": col("first"),
        "size": col("count") + rule.min_words - 1,
    }
    excerpts = _attach_excerpts(texts, runs.withColumns(request_columns))
    delete_materialized(runs)
    # Deduplicate identical runs: the first is the source for all; others are kept only if they have unmatched passages.
    has_unmatched = F.size("unmatched") > 0
    resolved_groups = excerpts.where(~has_unmatched).groupBy(
        "signature", "text", "unmatched"
    )
    sources = resolved_groups.agg(F.min(struct(*_RANGE_FIELDS)).alias("place")).select(
        "signature", "text", "unmatched", "place.*"
    )
    sources = materialize(sources, "distinct_runs", COMPACT_PARQUET_OPTIONS)
    distinct_runs = (
        excerpts.where(has_unmatched).select(*sources.columns).union(sources)
    )

    hot_signatures = (
        distinct_runs.groupBy("signature")
        .count()
        .where(col("count") > min(_HOT_SIGNATURE_THRESHOLD, _PART_RUNS))
    )
    hot_signatures = materialize(hot_signatures.select("signature"), "signatures")
    release_shuffles(texts.sparkSession)
    hot_runs, cold_runs = split_by_keys(distinct_runs, hot_signatures)
    matches = _search_blocks(cold_runs, xxhash64("signature"), rule)
    if not hot_signatures.isEmpty():
        exact_matches, remaining_runs = _match_duplicate_runs(hot_runs, rule)
        matches = matches.union(exact_matches).union(
            _search_hot_signatures(remaining_runs, rule)
        )
        delete_materialized(remaining_runs)
    delete_materialized(excerpts, sources)
    return matches


def _match_duplicate_runs(
    runs: DataFrame, rule: PassageMatchRule
) -> tuple[DataFrame, DataFrame]:
    """Return the matches for exact duplicates of an earlier non-overlapping run, and the remaining runs."""
    join_keys = ["signature", "text"]
    first_occurrence = F.min(struct("row", "first")).alias("original")
    duplicate_groups = materialize(
        runs.groupBy(*join_keys)
        .agg(first_occurrence, F.count("*").alias("count"))
        .where("count > 1"),
        "equal_runs",
    )
    runs = salted_join(
        runs,
        duplicate_groups.drop("count").hint("shuffle_hash"),
        join_keys,
        build_salt_plan_from_counts(duplicate_groups, join_keys),
        "left",
    )
    runs = runs.withColumns(
        {"source": col("original.row"), "shift": col("original.first") - col("first")}
    )
    is_duplicate = (
        (col("source") != col("row")) | (col("shift") <= -rule.min_words)
    ).eqNullSafe(True)

    passages = runs.where(is_duplicate).withColumn("offset", explode("unmatched"))
    passages = passages.selectExpr(
        "row", "source", "shift", "first + offset AS start", "first + offset + 1 AS end"
    )
    matches = materialize(
        _mark_exact_matches(merge_spans(passages, ["row", "source", "shift"]), rule),
        "verdicts",
        COMPACT_PARQUET_OPTIONS,
    )
    remaining_runs = materialize(
        runs.where(~is_duplicate).drop("original", "source", "shift"),
        "distinct_runs",
        COMPACT_PARQUET_OPTIONS,
    )
    delete_materialized(duplicate_groups)
    return matches, remaining_runs


def _search_hot_signatures(runs: DataFrame, rule: PassageMatchRule) -> DataFrame:
    """Search hot signatures in two passes: within each first-band bucket, then across all runs for unmatched passages.

    The second pass buckets unresolved and resolved runs separately, and never pairs two resolved buckets.
    """
    has_unmatched = F.size("unmatched") > 0
    position_hash = xxhash64("row", "first")

    def with_bucket_counts(df: DataFrame, **run_counts: Column) -> DataFrame:
        bucket_counts = df.groupBy("signature").agg(
            *(ceil(size / _PART_RUNS).alias(name) for name, size in run_counts.items())
        )
        return df.join(
            broadcast_if_small(materialize(bucket_counts, "signatures")), "signature"
        )

    first_band = with_bucket_counts(
        runs.where(col("signature") % 2 == 0), parts=F.count("*")
    )
    first_pass_matches = _search_blocks(
        first_band, xxhash64("signature", pmod(position_hash, col("parts"))), rule
    )

    updated_runs = materialize(
        _with_unmatched_offsets(runs, col("unmatched"), first_pass_matches),
        "distinct_runs",
        COMPACT_PARQUET_OPTIONS,
    )
    bucketed_runs = with_bucket_counts(
        updated_runs,
        seeking_parts=count_if(has_unmatched),
        settled_parts=count_if(~has_unmatched),
    )
    n_unresolved_buckets = col("seeking_parts")
    n_resolved_buckets = col("settled_parts")
    n_buckets = n_unresolved_buckets + n_resolved_buckets
    bucket = when(has_unmatched, pmod(position_hash, n_unresolved_buckets)).otherwise(
        n_unresolved_buckets + pmod(position_hash, n_resolved_buckets)
    )
    paired_buckets = sequence(
        lit(0), when(has_unmatched, n_buckets).otherwise(n_unresolved_buckets) - 1
    )
    bucketed_runs = (
        bucketed_runs.where(n_unresolved_buckets > 0)
        .withColumn("part", bucket)
        .withColumn("other", explode(paired_buckets))
    )
    bucket_pair_key = xxhash64(
        "signature", least("part", "other"), greatest("part", "other")
    )
    second_pass_matches = _search_blocks(
        bucketed_runs.where((n_buckets == 1) | (col("part") != col("other"))),
        bucket_pair_key,
        rule,
    )
    delete_materialized(updated_runs)
    return first_pass_matches.union(second_pass_matches)


def _search_blocks(runs: DataFrame, block: Column, rule: PassageMatchRule) -> DataFrame:
    """Match the ``unmatched`` passages against earlier runs in the same block."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_block(batches):
            yield _RunIndex(batch, rule).matches()

    blocks = runs.select(block.alias("block"), "row", "first", "unmatched", "text")
    blocks = blocks.repartition("block").sortWithinPartitions("block", "row", "first")
    matches = materialize(
        blocks.mapInArrow(
            search_partition, from_arrow_schema(_MATCH_RESULTS_SCHEMA)
        ).distinct(),
        "verdicts",
        COMPACT_PARQUET_OPTIONS,
    )
    release_shuffles(runs.sparkSession)
    return matches


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no ``block`` spans two batches."""
    pending = []
    for batch in batches:
        blocks = batch["block"].to_numpy()
        last_block_start = find_run_starts(blocks)[-1]
        if (
            last_block_start
            or pending
            and pending[-1]["block"][-1].as_py() != blocks[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_block_start]])
            pending = []
        pending.append(batch[last_block_start:])
    if pending:
        yield pa.concat_batches(pending)


class _RunIndex:
    """Inverted shingle index over runs sorted by block, row and start.

    Positions are word offsets into the runs' concatenated excerpts; ``at`` holds passage start positions.
    """

    def __init__(self, runs: pa.RecordBatch, rule: PassageMatchRule):
        self.rule = rule
        self.unmatched = runs["unmatched"]
        self.rows = runs["row"].to_numpy()
        self.firsts = runs["first"].to_numpy()
        excerpts = runs["text"].to_pylist()
        width = rule.shingles
        sizes = np.array([len(excerpt) // 4 for excerpt in excerpts])
        self.bounds = sizes_to_offsets(sizes)
        self.counts = sizes - rule.min_words + 1
        shingles = _hash_ngrams(
            np.frombuffer(b"".join(excerpts), "<u4"), rule.shingle_words
        )
        self.run = np.repeat(np.arange(len(runs), dtype=np.int32), sizes)[
            : len(shingles)
        ]
        shingles += runs["block"].to_numpy().view(np.uint64)[self.run]
        self.bits = (shingles % _SKETCH_BITS).astype(np.int16)
        self.absent = ~_build_sketches(self.run, self.bits, len(runs))

        # The shingle at position p has id ``heads[p]`` and occurs ``earlier[p]`` times before p.
        order, starts = stable_argsort(shingles)
        shingle_ids = np.repeat(starts, np.diff(starts, append=len(order)))
        self.heads, self.earlier, self.reach = (
            np.empty(len(order), np.int32) for _ in range(3)
        )
        self.heads[order], self.earlier[order] = (
            shingle_ids,
            np.arange(len(order)) - shingle_ids,
        )

        # Position p is that shingle's first occurrence in passages that start at most ``reach[p]`` before p.
        gaps = np.diff(order, prepend=0)
        gaps[starts] = width
        self.reach[order] = np.minimum(np.minimum(gaps, width) - 1, order)
        self.distinct = _count_range_coverage(
            np.arange(len(order)), self.reach, len(order)
        )
        passage_starts = spread(self.bounds[:-1], self.counts)[1]
        self.fewest = np.minimum.reduceat(
            self.distinct[passage_starts], sizes_to_offsets(self.counts)[:-1]
        )

        # Two posting lists per shingle: all runs that contain it, and the subset that repeat a shingle in a passage.
        run_ids = self.run[order]
        is_first_in_run = np.zeros(len(order), bool)
        is_first_in_run[find_run_starts(shingle_ids, run_ids)] = True
        is_repetitive = is_first_in_run & (self.fewest < width)[run_ids]
        self.holders = np.concatenate(
            [run_ids[is_first_in_run], run_ids[is_repetitive]]
        )
        self.listed = sizes_to_offsets(np.concatenate([is_first_in_run, is_repetitive]))
        self.checksums = sizes_to_offsets(
            splitmix64(np.arange(len(runs), dtype=np.uint64), 0).view(np.int64)[
                self.holders
            ]
        )

    def matches(self) -> pa.RecordBatch:
        """Return match results for the unmatched passages that have a source in their block.

        All runs advance in lockstep, one passage at a time. A passage reuses its predecessor's source if possible.
        """
        candidates = self._hopeful()
        offsets = candidates - self.bounds[self.run[candidates]]
        match_positions = np.full(len(self.run), -1)
        similarity = np.zeros(len(self.run))
        extends_previous = np.zeros(len(self.run), bool)
        for offset in np.unique(offsets):
            at = candidates[offsets == offset]
            extendable = at[match_positions[at - 1] >= 0]
            start = match_positions[extendable - 1] + 1
            in_bounds = start < self._end(extendable, self.run[start - 1])
            extendable = extendable[in_bounds]
            start = start[in_bounds]
            matched, positions, scores = self._first_matches(
                extendable, start, start + 1
            )
            match_positions[matched], similarity[matched], extends_previous[matched] = (
                positions,
                scores,
                True,
            )
            for matched, positions, scores in self._search(at[~extends_previous[at]]):
                match_positions[matched], similarity[matched] = positions, scores
        if not len(at := np.flatnonzero(match_positions >= 0)):
            return pa.RecordBatch.from_pylist([], schema=_MATCH_RESULTS_SCHEMA)

        first_shared, last_shared = self._shared_ends(at, match_positions[at])
        span_starts = np.flatnonzero(~extends_previous[at])
        query = at[span_starts]
        source = match_positions[at[span_starts]]
        return _make_record_batch(
            _MATCH_RESULTS_SCHEMA,
            row=self.rows[self.run[query]],
            first=self._start(query),
            count=np.diff(span_starts, append=len(at)),
            source=self.rows[self.run[source]],
            similarity=np.minimum.reduceat(similarity[at], span_starts),
            shift=self._start(source) - self._start(query),
            cut_from=np.minimum.reduceat(self._start(at) + first_shared, span_starts),
            cut_to=np.maximum.reduceat(self._start(at) + last_shared, span_starts)
            + self.rule.shingle_words,
        )

    def _hopeful(self) -> np.ndarray:
        """Return the positions of unmatched passages with enough shingles seen earlier in their block to match."""
        at = (
            self.bounds[self.unmatched.value_parent_indices().to_numpy()]
            + self.unmatched.flatten().to_numpy()
        )
        cumulative_seen = sizes_to_offsets(self.earlier > 0)
        return at[
            cumulative_seen[at + self.rule.shingles] - cumulative_seen[at]
            >= self._needed(self.distinct[at], 1)
        ]

    def _search(
        self, at: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Probe each passage's posting lists in growing batches, rarest shingle first, until a run matches."""
        if not len(at):
            return
        passage_idx, list_starts, sizes = self._holder_lists(at)
        list_offsets = sizes_to_offsets(sizes)
        first_lists = find_run_starts(passage_idx)
        at = at[passage_idx[first_lists]]
        cursor = list_offsets[first_lists]
        end = np.append(list_offsets[first_lists], list_offsets[-1])[1:]
        active, step = np.arange(len(at)), 2
        sketches = _build_sketches(
            active[:, None], self._passages(self.bits, at), len(at)
        )
        while len(active):
            probe_counts = np.minimum(
                end[active] - cursor[active],
                min(step, _PREFILTER_BATCH_SIZE // len(active) + 1),
            )
            query_idx, posting_idx = spread(cursor[active], probe_counts)
            query_idx = active[query_idx]
            list_idx = list_offsets.searchsorted(posting_idx, "right") - 1
            query = at[query_idx]
            source = self.holders[
                list_starts[list_idx] + posting_idx - list_offsets[list_idx]
            ]
            n_missing = np.bitwise_count(
                sketches.take(query_idx, 0) & self.absent.take(source, 0)
            ).sum(1, np.int16)
            passes_prefilter = self.distinct[query] - n_missing >= self._needed(
                self.distinct[query], self.fewest[source]
            )
            query = query[passes_prefilter]
            source = source[passes_prefilter]
            start = self.bounds[source]
            stop = self._end(query, source)
            is_eligible = (source != self.run[query]) & (start < stop)
            matches = self._first_matches(
                query[is_eligible], start[is_eligible], stop[is_eligible]
            )
            yield matches
            cursor[active] += probe_counts
            end[at.searchsorted(matches[0])] = 0
            active = active[cursor[active] < end[active]]
            step = min(4 * step, _PREFILTER_BATCH_SIZE)

    def _holder_lists(
        self, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the posting lists in ``holders`` that must contain any match, as passage index, start and size.

        A run with fewer distinct shingles needs less overlap, so it is also looked up under more frequent shingles.
        """
        width = self.rule.shingles
        n_distinct = self.distinct[at, None]
        n_remaining = np.arange(width, 0, -1)
        n_remaining = n_remaining[n_remaining >= self._needed(n_distinct.min(), 1)]
        ranks = np.sort(
            self._passages(self.earlier, at).astype(np.int64) * width + np.arange(width)
        )
        positions = at[:, None] + ranks[:, : len(n_remaining)] % width
        list_keys = self.heads[positions] + len(self.run) * (
            n_remaining < self._needed(n_distinct, width)
        )
        starts = self.listed[list_keys]
        ends = self.listed[list_keys + self.earlier[positions]]
        should_probe = (n_remaining >= self._needed(n_distinct, 1)) & (starts < ends)
        # Adjacent shingles usually have identical posting lists, which only need to be probed once.
        checksums = self.checksums[ends] - self.checksums[starts]
        should_probe[:, 1:] &= checksums[:, 1:] != checksums[:, :-1]
        return (
            np.nonzero(should_probe)[0],
            starts[should_probe],
            (ends - starts)[should_probe],
        )

    def _first_matches(
        self, at: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage that matches, with the position and similarity from its first matching range."""
        positions = np.zeros(len(at), np.int64)
        similarity = np.zeros(len(at))
        for batch in _iter_batch_slices(len(at)):
            positions[batch], similarity[batch] = self._closest(
                at[batch], start[batch], end[batch]
            )
        match_idx = np.flatnonzero(similarity >= self.rule.min_similarity)
        first = match_idx[find_run_starts(at[match_idx])]
        return at[first], positions[first], similarity[first]

    def _closest(
        self, at: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each passage, return the position and similarity of the most similar passage starting in its range."""
        pair_idx, positions = spread(start, end - start + self.rule.shingles - 1)
        shared_idx = np.flatnonzero(self._held(at, pair_idx, positions))
        reach = np.minimum(
            self.reach[positions[shared_idx]],
            positions[shared_idx] - start[pair_idx[shared_idx]],
        )
        is_start = positions < end[pair_idx]
        n_shared = _count_range_coverage(shared_idx, reach, len(pair_idx))[is_start]
        pair_idx = pair_idx[is_start]
        positions = positions[is_start]
        similarity = n_shared / (
            self.distinct[at[pair_idx]] + self.distinct[positions] - n_shared
        )
        max_similarity = np.maximum.reduceat(similarity, find_run_starts(pair_idx))
        best_idx = np.flatnonzero(similarity == max_similarity[pair_idx])
        return positions[best_idx[find_run_starts(pair_idx[best_idx])]], max_similarity

    def _shared_ends(
        self, at: np.ndarray, source_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets within each passage of the first and last shingle it shares with its source."""
        first_shared = np.empty_like(at)
        last_shared = np.empty_like(at)
        width = self.rule.shingles
        for batch in _iter_batch_slices(len(at)):
            is_shared = self._held(
                source_positions[batch],
                *spread(at[batch], np.full(len(at[batch]), width)),
            ).reshape(-1, width)
            first_shared[batch], last_shared[batch] = is_shared.argmax(
                1
            ), width - 1 - is_shared[:, ::-1].argmax(1)
        return first_shared, last_shared

    def _held(
        self, at: np.ndarray, pair_idx: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return whether the shingle at each position occurs in the passage ``at[pair_idx]``."""
        passage_shingles = (
            self._passages(self.heads, at) + (np.arange(len(at)) << 32)[:, None]
        )
        is_shared = pc.is_in(
            pa.array(self.heads[positions] + (pair_idx << 32)),
            pa.array(passage_shingles.ravel()),
        )
        return is_shared.to_numpy(zero_copy_only=False)

    def _end(self, at: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Return the exclusive end of the passage starts in run ``source`` that do not overlap the passage ``at``."""
        n_preceding = self._start(at) - self.rule.min_words - self.firsts[source] + 1
        same_row = self.rows[source] == self.rows[self.run[at]]
        counts = self.counts[source]
        return self.bounds[source] + np.where(
            same_row, np.minimum(n_preceding, counts), counts
        )

    def _needed(
        self, size: np.ndarray | int, other_size: np.ndarray | int
    ) -> np.ndarray | float:
        """Return the minimum overlap for a set of ``size`` shingles to match one of at least ``other_size``."""
        threshold = self.rule.min_similarity
        return (
            np.maximum((size + other_size) / (1 + threshold), size) * threshold - 1e-9
        )

    def _passages(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(values, self.rule.shingles)[at]

    def _start(self, at: np.ndarray) -> np.ndarray:
        return self.firsts[self.run[at]] + at - self.bounds[self.run[at]]


def _iter_batch_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _COMPARISON_BATCH_SIZE)
        for start in range(0, length, _COMPARISON_BATCH_SIZE)
    )


def _build_sketches(sketch_ids: np.ndarray, bits: np.ndarray, count: int) -> np.ndarray:
    """Build one bitset per sketch id. Each bit set in one sketch but not another implies an unshared shingle."""
    flags = np.zeros((count, _SKETCH_BITS), bool)
    flags[sketch_ids, bits] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def _count_range_coverage(
    last: np.ndarray, reach: np.ndarray, length: int
) -> np.ndarray:
    """Count the inclusive ranges ``[last - reach, last]`` that cover each position."""
    deltas = np.bincount(last - reach, minlength=length + 1)
    deltas[last + 1] -= 1
    return deltas.cumsum()[:length]


def _deduplicate_single_passages(
    hashes: np.ndarray, rows: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    """Deduplicate passages by row and start, since candidates that share a source emit the same passage repeatedly."""
    order = np.lexsort((starts, rows))
    unique_idx = order[find_run_starts(rows[order], starts[order])]
    ones = np.ones_like(unique_idx)
    runs = pa.record_batch(
        [hashes[unique_idx], rows[unique_idx], starts[unique_idx], ones, 0 * ones],
        schema=RUNS_SCHEMA,
    )
    return _make_record_batch(
        _COMPARISON_SCHEMA, **dict(zip(BUNDLES_SCHEMA.names, bundle(runs).columns))
    )


def _make_record_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch, filling missing columns with nulls."""
    nulls = pa.nulls(max(map(len, columns.values())))
    return pa.record_batch(
        [columns.get(name, nulls) for name in schema.names], schema=schema
    )


def _sliding_jaccard(
    query: np.ndarray, source: np.ndarray, pair_idx: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Jaccard similarity of each excerpt pair over a sliding window of ``width`` shingles.

    Also returns the positions of the query shingles that occur in the pair's source excerpt. A shingle that both
    sides have at the same position is sorted only once.
    """
    length, is_equal = len(query), query == source
    flat_idx = np.flatnonzero(np.stack([np.ones(length, bool), ~is_equal], axis=1))
    values = np.stack([query, source], axis=1).ravel()[flat_idx] + pair_idx[
        flat_idx >> 1
    ].astype(np.uint64)
    order, starts = stable_argsort(values)
    shingle_ids = np.repeat(starts, np.diff(starts, append=len(order)))
    flat_idx = flat_idx[order]
    positions = flat_idx >> 1
    in_query = flat_idx & 1 == 0
    in_source = ~in_query | is_equal[positions]

    sides = (slice(None), in_query, in_source)
    union_size, *sizes = (
        _count_distinct_per_passage(shingle_ids[side], positions[side], length, width)
        for side in sides
    )
    source_has_shingle = np.zeros(len(order), bool)
    is_shared = np.zeros(length, bool)
    source_has_shingle[shingle_ids[in_source]] = True
    is_shared[positions[in_query & source_has_shingle[shingle_ids]]] = True
    return (sum(sizes) - union_size) / union_size, np.flatnonzero(is_shared)


def _count_distinct_per_passage(
    shingle_ids: np.ndarray, positions: np.ndarray, length: int, width: int
) -> np.ndarray:
    """Count the distinct shingles in each window of ``width`` positions. Input must be sorted by id and position.

    An occurrence counts for the passages that contain it but not the previous occurrence of the same shingle.
    """
    first_passage = np.maximum(positions - width + 1, 0)
    previous_idx = np.flatnonzero(shingle_ids[1:] == shingle_ids[:-1])
    first_passage[previous_idx + 1] = np.maximum(
        first_passage[previous_idx + 1], positions[previous_idx] + 1
    )
    deltas = np.bincount(first_passage, minlength=length + 1) - np.bincount(
        positions + 1, minlength=length + 1
    )
    return deltas.cumsum()[: length - width + 1]


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: str | None, row_spans: list[dict[str, int]]) -> str | None:
        if not row_spans:
            return text
        words = _WORD_RE.findall(text)
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(words)]
        return text[: _WORD_RE.search(text).start()] + "".join(
            "".join(words[start:end]) for start, end in zip(starts, ends)
        )

    return pa.array(
        (
            remove_spans(text.as_py(), row_spans)
            for text, row_spans in zip(texts, spans.to_pylist())
        ),
        pa.string(),
    )
