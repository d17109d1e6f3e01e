import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from micspark.llm import queries
from micspark.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)
from micspark.llm.tokenization import tokenize_into_chunks
from tests.llm.corpus import documents, sort_rows, edge_case_rows

# Synthetic texts for which per-word tokenization might differ from tokenizing the whole text.
EDGE_CASE_TEXTS = [
    "It's  ΟΔΟΣ İstanbul x y\x1cz\x85 é ́a 12,5%",
    "a<|endoftext|>b <|startoftext|> \x00 😀😀 'll' ''s\r\n",
    "  　",
]


def expected_pieces(rows, tokenizer_file, chunk_size):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), chunk_size)):
            yield doc_id, piece_index, start, len(
                token_ids[start : start + chunk_size]
            ), token_ids[start : start + chunk_size].tobytes()


def count_gapless_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_data_packs_into_minimum_number_of_sequences(
    spark, data_dir, sample_rows, tokenizer_dir
):
    packed_rows = queries.packed_pieces(spark, data_dir).collect()
    expected = expected_pieces(
        sample_rows("documents", "doc_id", "text"),
        f"{tokenizer_dir}/word_bpe_49k.json",
        4096,
    )
    assert sorted(piece[:5] for piece in packed_rows) == sorted(
        (*piece, zlib.crc32(token_ids)) for *piece, token_ids in expected
    )
    assert count_gapless_sequences(packed_rows, 4096) == -(
        -sum(piece.length for piece in packed_rows) // 4096
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_token_ids_match_reference_tokenizer(
    spark, tokenizer_dir, name, by_word
):
    rows = [*edge_case_rows(), *enumerate(EDGE_CASE_TEXTS, 10)]
    tokenizer_file = f"{tokenizer_dir}/{name}"
    pieces_df = tokenize_into_chunks(
        documents(spark, rows), tokenizer_file, 512, 1, by_word
    )
    assert sort_rows(pieces_df.collect()) == sort_rows(
        expected_pieces(rows, tokenizer_file, 512)
    )


def test_assembled_sequences_contain_piece_token_ids(spark, tokenizer_dir):
    docs_df = documents(
        spark, [None, *EDGE_CASE_TEXTS, "one two three " * 30, "a b c " * 21]
    )
    packed_df = pack_pieces(
        tokenize_into_chunks(
            docs_df, f"{tokenizer_dir}/word_bpe_49k.json", 64, 1, by_word=True
        ),
        64,
    )
    sequences = {
        sequence.sequence_id: sequence
        for sequence in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_swaps_use_one_fewer_bin_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    initial_assignments = best_fit_decreasing(lengths, 10)
    assert (
        len(set(initial_assignments)),
        len(set(improve_by_swaps(lengths, initial_assignments, 10))),
    ) == (3, 2)


def test_swaps_reduce_bin_count_when_best_fit_packs_poorly():
    lengths = np.random.default_rng(0).integers(1000, 1700, 1500)
    initial_assignments = best_fit_decreasing(lengths, 4096)
    assert len(set(improve_by_swaps(lengths, initial_assignments, 4096))) < 0.98 * len(
        set(initial_assignments)
    )


@given(st.lists(st.integers(1, 30), min_size=1, max_size=25))
@settings(deadline=None)
def test_swap_search_converges_to_local_optimum(sizes):
    lengths = np.array(sizes)
    assignments = improve_by_swaps(lengths, np.arange(len(sizes)), 30)
    bins = [lengths[assignments == bin_id].tolist() for bin_id in set(assignments)]
    assert max(map(sum, bins)) <= 30
    if len(bins) > -(-sum(sizes) // 30):
        for a, b in ((a, b) for a in bins for b in bins if a is not b):
            for delta in (
                incoming - sum(outgoing)
                for incoming in b
                for size in range(3)
                for outgoing in combinations(a, size)
            ):
                loads = sum(a) + delta, sum(b) - delta
                assert (
                    max(loads) > 30
                    or loads[0] ** 2 + loads[1] ** 2 <= sum(a) ** 2 + sum(b) ** 2
                )


def test_packing_across_many_groups_is_near_optimal(spark):
    pieces_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id % 40 + 1) AS length", "'x' AS offset", "1 AS item"
    )
    packed_rows = pack_pieces(pieces_df, 100, group_pieces=200).collect()
    assert len(packed_rows) == 3000
    assert (
        count_gapless_sequences(packed_rows, 100)
        <= sum(piece.length for piece in packed_rows) / 100 + 4
    )


def test_empty_tables_and_invalid_lengths(spark):
    assert (
        pack_pieces(queries.tokenize_documents(documents(spark, [])), 4096).collect()
        == []
    )
    assert [
        piece.length
        for piece in queries.tokenize_documents(documents(spark, [None])).collect()
    ] == [1]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (None,), (11,), (10,)], "length long"), 10
        )
