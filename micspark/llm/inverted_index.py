"""Positional inverted index with exact phrase and proximity search.

The index is partitioned by document into *segments* of a few megabytes of text. Each term has one posting list
per segment, so frequent words cause no skew and building the index needs no shuffle. A search semi-joins the
posting lists with the query terms, groups them by segment, and intersects them within each segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    explode,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from micspark.llm.arrays import (
    NON_ALPHANUMERIC,
    to_binary_array,
    sizes_to_offsets,
    find_run_starts,
    split_words,
    spread,
    iter_text_blocks,
)
from micspark.llm.rows import COMPACT_PARQUET_OPTIONS
from micspark.operators.joins import broadcast_if_small
from micspark.scratch import materialize
from micspark.session import get_shuffle_partitions

PHRASE_BLOCK_BYTES = 128 * 1024 * 1024

_CANDIDATE_BATCH_SIZE = 500_000
_POSTINGS_SCHEMA = "segment long, term binary, count long, postings binary"
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(["row", "phrase_id", "start", "end"], pa.int64())
)
# Words are never empty, so the empty term stores a segment's document offsets as int64 (row, start position) pairs.
_DOCUMENTS_SENTINEL = b""


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index backed by ``postings``, a ``segment, term, count, postings`` table that can be saved and reloaded.

    Each posting list stores a term's word positions within the segment, delta-encoded as little-endian uint32.
    """

    postings: DataFrame

    @classmethod
    def build(cls, texts: DataFrame) -> "PositionalIndex":
        """Index every word in a ``row, text`` DataFrame, as returned by ``Numbered.texts``."""
        return cls(
            materialize(
                texts.mapInArrow(_build_postings, _POSTINGS_SCHEMA),
                "postings",
                COMPACT_PARQUET_OPTIONS,
            )
        )

    def word_counts(self) -> DataFrame:
        """Return ``row, n_words`` for every document."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in (
                segment for batch in batches for segment in batch.to_pylist()
            ):
                row_ids, doc_starts = _unpack_document_offsets(segment["postings"])
                yield pa.record_batch(
                    {
                        "row": row_ids,
                        "n_words": np.diff(doc_starts, append=segment["count"]),
                    }
                )

        segments = self.postings.where(col("term") == _DOCUMENTS_SENTINEL).select(
            "count", "postings"
        )
        return segments.mapInArrow(count_words, "row long, n_words long")

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = PHRASE_BLOCK_BYTES
    ) -> DataFrame:
        """Return ``row, phrase_id, start, end`` (word positions) for every match of the ``phrase_id, words`` phrases.

        A match contains the phrase's words in order within one document, with at most ``slop`` intervening words
        in total. Only the shortest match is returned for each start position. Empty phrases never match.
        Phrases are broadcast in blocks of about ``block_bytes``, and each block requires its own scan of the index.
        """
        phrases = phrases.select("phrase_id", "words").where(size("words") > 0)
        phrase_bytes = aggregate(
            "words", lit(12), lambda acc, word: acc + length(word) + 4
        )
        num_blocks = (
            phrases.agg(F.sum(phrase_bytes)).first()[0] or 0
        ) // block_bytes + 1
        block_id = pmod(xxhash64("phrase_id"), lit(num_blocks))
        block_matches = [
            self._search_block(phrases.where(block_id == i), slop)
            for i in range(num_blocks)
        ]
        return reduce(DataFrame.unionByName, block_matches)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        spark = phrases.sparkSession
        terms = phrases.select(
            explode(array_append("words", lit(_DOCUMENTS_SENTINEL))).alias("term")
        ).distinct()
        # Broadcast only the fields: class definitions are not serialized, and executors may not have this package.
        phrases_broadcast = spark.sparkContext.broadcast(
            vars(_Phrases.of(phrases.toArrow()))
        )

        def search(lists: pa.Table) -> pa.Table:
            return _search_segment(lists, _Phrases(**phrases_broadcast.value), slop)

        matches = (
            self.postings.join(
                broadcast_if_small(materialize(terms, "terms")), "term", "left_semi"
            )
            .repartition(get_shuffle_partitions(spark), "segment")
            .groupBy("segment")
            .applyInArrow(search, from_arrow_schema(_MATCHES_SCHEMA))
        )
        matches = materialize(matches, "matches")
        phrases_broadcast.destroy()
        return matches


def tokenize_for_index(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into index terms: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    return split_words(texts, NON_ALPHANUMERIC, lower=True)


@dataclass(frozen=True)
class _Phrases:
    """Dictionary-encoded phrases. Phrase i consists of the ``vocabulary`` entries ``terms[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> "_Phrases":
        words = table["words"].combine_chunks()
        encoded = words.flatten().dictionary_encode()
        bounds = sizes_to_offsets(words.value_lengths().to_numpy())
        return cls(
            table["phrase_id"].to_numpy(),
            bounds,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(batches):
        row_ids = block["row"].to_numpy()
        words, doc_offsets = tokenize_for_index(texts)
        term_ids = words.indices.to_numpy().astype(np.int64)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
        term_counts = np.bincount(term_ids)
        list_offsets = sizes_to_offsets(term_counts)
        deltas = np.diff(positions, prepend=positions[:1])
        deltas[list_offsets[:-1]] = positions[list_offsets[:-1]]
        packed_doc_offsets = (
            np.stack([row_ids, doc_offsets[:-1]], axis=1).astype("<i8").tobytes()
        )
        yield pa.record_batch(
            {
                "segment": np.full(len(term_counts) + 1, row_ids[0]),
                "term": pa.concat_arrays(
                    [pa.array([_DOCUMENTS_SENTINEL]), words.dictionary]
                ),
                "count": np.concatenate([[len(term_ids)], term_counts]),
                "postings": pa.concat_arrays(
                    [
                        pa.array([packed_doc_offsets]),
                        to_binary_array(deltas, 4 * list_offsets),
                    ]
                ),
            }
        )


def _unpack_document_offsets(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    row_ids, doc_starts = np.frombuffer(packed, "<i8").reshape(-1, 2).T
    return row_ids.copy(), doc_starts.copy()


class _PostingLists:
    """A segment's posting lists, decoded into one sorted array of ``list_id << 32 | position``."""

    def __init__(self, lists: pa.Table):
        self.sizes = lists["count"].to_numpy()
        self._starts = sizes_to_offsets(self.sizes)[:-1]
        deltas = np.frombuffer(b"".join(lists["postings"].to_pylist()), "<u4")
        prefix_sums = sizes_to_offsets(deltas)
        shifts = (np.arange(len(self.sizes)) << 32) - prefix_sums[self._starts]
        self._postings = np.append(
            prefix_sums[1:] + np.repeat(shifts, self.sizes), np.iinfo(np.int64).max
        )

    def positions(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all positions in the given posting lists, and the index into ``lists`` that each came from."""
        list_idx, posting_idx = spread(self._starts[lists], self.sizes[lists])
        return self._postings[posting_idx] & 0xFFFFFFFF, list_idx

    def next_from(self, lists: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given position, or a value >= 2**32 if there is none."""
        return self._postings[
            self._postings.searchsorted((lists << 32) + positions)
        ] - (lists << 32)


def _search_segment(lists: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    """Search one segment for all phrases, in vectorized batches with a bounded number of candidates."""
    is_sentinel = pc.field("term") == _DOCUMENTS_SENTINEL
    row_ids, doc_starts = _unpack_document_offsets(
        lists.filter(is_sentinel)["postings"][0].as_py()
    )
    lists = lists.filter(~is_sentinel)
    postings = _PostingLists(lists)
    all_list_ids = (
        pc.index_in(phrases.vocabulary, lists["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[phrases.terms]
    )
    min_term_counts = np.minimum.reduceat(
        np.append(postings.sizes, 0)[all_list_ids], phrases.bounds[:-1]
    )
    candidate_phrases = np.flatnonzero(min_term_counts)
    matches = [_MATCHES_SCHEMA.empty_table()]
    for batch in np.split(
        candidate_phrases,
        find_run_starts(
            min_term_counts[candidate_phrases].cumsum()
            * (slop + 1)
            // _CANDIDATE_BATCH_SIZE
        ),
    )[1:]:
        lengths = np.diff(phrases.bounds)[batch]
        list_ids = all_list_ids[spread(phrases.bounds[batch], lengths)[1]]
        phrase_idx, starts = _find_candidate_starts(postings, list_ids, lengths, slop)
        phrase_idx, starts, ends = _find_shortest_matches(
            postings, list_ids, lengths, phrase_idx, starts, slop
        )
        doc_idx = doc_starts.searchsorted(starts, "right") - 1
        columns = [
            row_ids[doc_idx],
            phrases.ids[batch[phrase_idx]],
            starts - doc_starts[doc_idx],
            ends - doc_starts[doc_idx],
        ]
        matches.append(
            pa.table(columns, schema=_MATCHES_SCHEMA).filter(
                doc_idx == doc_starts.searchsorted(ends) - 1
            )
        )
    return pa.concat_tables(matches)


def _find_candidate_starts(
    postings: _PostingLists, list_ids: np.ndarray, lengths: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Intersect each phrase's posting lists, rarest word first, after subtracting each word's offset in the phrase.

    ``list_ids`` holds each word's posting list ID, concatenated by phrase. Returns phrase indices and start positions.
    """
    phrase_offsets = sizes_to_offsets(lengths)[:-1]
    word_to_phrase, word_offsets = spread(np.zeros_like(lengths), lengths)
    frequency_order = np.argsort(word_to_phrase << 32 | postings.sizes[list_ids])
    positions, phrase_idx = postings.positions(
        list_ids[frequency_order[phrase_offsets]]
    )
    starts = (positions - word_offsets[frequency_order[phrase_offsets]][phrase_idx])[
        :, None
    ] - np.arange(slop + 1)
    phrase_idx, starts = np.divmod(
        np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0]), 2**32
    )
    for rank in range(1, lengths.max()):
        word_idx = frequency_order[
            phrase_offsets[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
        ]
        expected_positions = starts + word_offsets[word_idx]
        within_slop = (
            postings.next_from(list_ids[word_idx], expected_positions)
            <= expected_positions + slop
        )
        phrase_idx = phrase_idx[within_slop]
        starts = starts[within_slop]
    return phrase_idx, starts


def _find_shortest_matches(
    postings: _PostingLists,
    list_ids: np.ndarray,
    lengths: np.ndarray,
    phrase_idx: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index, start and earliest end of each candidate whose words occur in order within ``slop``."""
    phrase_offsets = sizes_to_offsets(lengths)[:-1]
    ends = starts.copy()
    for offset in range(lengths.max()):
        is_active = offset < lengths[phrase_idx]
        ends[is_active] = (
            postings.next_from(
                list_ids[phrase_offsets[phrase_idx[is_active]] + offset],
                ends[is_active],
            )
            + 1
        )
        within_slop = ends <= starts + offset + 1 + (slop if offset else 0)
        phrase_idx = phrase_idx[within_slop]
        starts = starts[within_slop]
        ends = ends[within_slop]
    return phrase_idx, starts, ends
