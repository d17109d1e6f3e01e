import cProfile
import pstats
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from micspark.llm import passage_dedup, queries
from micspark.llm.compact_windows import build_compact_windows
from micspark.llm.passage_dedup import (
    PassageMatchRule,
    find_duplicate_passages,
    remove_duplicate_passages,
)
from tests.llm.corpus import documents, edited, sort_rows, edge_case_rows, random_text


def jaccard(a, b):
    a, b = (
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        for words in (a, b)
    )
    return len(a & b) / len(a | b)


def iter_cartesian_tree_nodes(values, left, right):
    if left <= right:
        centre = min(range(left, right + 1), key=values.__getitem__)
        yield from iter_cartesian_tree_nodes(values, left, centre - 1)
        yield left, centre, right
        yield from iter_cartesian_tree_nodes(values, centre + 1, right)


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=4, max_size=30), min_size=1, max_size=4
    ),
    st.integers(1, 4),
)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(texts, min_width):
    values = [value for text in texts for value in [0, *text]]
    ends = np.cumsum([len(text) + 1 for text in texts])
    starts = ends - [len(text) for text in texts]
    nodes = [
        node
        for start, end in zip(starts, ends)
        for node in iter_cartesian_tree_nodes(values, start, end - 1)
    ]
    windows = build_compact_windows(
        np.array(values, np.uint64) << 32, starts, ends, min_width
    )
    assert list(zip(*windows)) == [
        node for node in nodes if node[2] - node[0] + 1 >= min_width
    ]


def test_removes_all_exact_duplicate_passages_in_sample(spark, data_dir, sample_rows):
    result = {
        row.doc_id: row
        for row in queries.near_duplicate_passages(spark, data_dir).collect()
    }
    seen, duplicate_count = {}, 0
    for doc_id, text in sorted(sample_rows("documents", "doc_id", "text")):
        words, row = text.encode().lower().split(), result[doc_id]
        removed = {
            position for start, end in row.spans for position in range(start, end)
        }
        assert row.text.encode().lower().split() == [
            word for i, word in enumerate(words) if i not in removed
        ]
        for start in range(len(words) - 49):
            first_doc, first_start = seen.setdefault(
                hash(tuple(words[start : start + 50])), (doc_id, start)
            )
            if first_doc != doc_id:
                duplicate_count += 1
                assert (
                    {start, start + 49} <= removed
                    and row.repeated
                    and result[first_doc].repeated
                )
    assert duplicate_count > 1000


def test_sample_matches_meet_threshold_and_reference_earlier_passages(
    spark, data_dir, sample_rows
):
    words = {
        doc_id: text.encode().lower().split()
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    for match in find_duplicate_passages(
        queries.read_table(spark, data_dir, "documents")
    ).collect():
        span, source = (
            words[match.doc_id][match.start : match.end],
            words[match.source_id][match.source_start :],
        )
        min_similarity = min(
            jaccard(span[start : start + 50], source[start : start + 50])
            for start in range(len(span) - 49)
        )
        assert min_similarity == match.similarity >= 0.8
        assert (match.source_id, match.source_start + 50) <= (match.doc_id, match.start)


def test_recall_at_similarity_threshold(spark):
    passages = [random_text(n, 50) for n in range(200)]
    copies = [
        f"{random_text(-n - 1, 20)} {edited(passage, 25)} {random_text(n + 500, 20)}"
        for n, passage in enumerate(passages)
    ]
    actual = {
        (match.doc_id, match.source_id)
        for match in find_duplicate_passages(
            documents(spark, passages + copies)
        ).collect()
    }
    assert actual <= {(n + 200, n) for n in range(200)} and len(actual) >= 180


def test_matches_duplicates_separated_by_dissimilar_passage(spark):
    passages = [random_text(n, 50) for n in range(100)]
    texts = [
        text
        for passage in passages
        for text in (passage, edited(passage, 12, 36), passage)
    ]
    matches = find_duplicate_passages(
        documents(spark, texts), PassageMatchRule(bands=1)
    ).collect()
    assert {(match.doc_id, match.source_id) for match in matches} == {
        (3 * n + 2, 3 * n) for n in range(100)
    }


@pytest.mark.parametrize("part_runs", [10_000, 8])
def test_matches_near_duplicates_separated_by_many_dissimilar_variants(
    spark, monkeypatch, part_runs
):
    # The passages and their edits are synthetic.
    monkeypatch.setattr(passage_dedup, "_PART_RUNS", part_runs, raising=False)
    passages = [random_text(n, 50) for n in range(30)]
    pairs = [
        (100 * n + offset, text)
        for n, p in enumerate(passages)
        for offset, text in ((0, p), (99, edited(p, 25)))
    ]
    variants = [
        (100 * n + i, edited(p, 12, 36, word=f"v{i}"))
        for n, p in enumerate(passages)
        for i in range(1, 41)
    ]
    actual = {
        (match.doc_id, match.source_id)
        for match in find_duplicate_passages(
            documents(spark, pairs + variants)
        ).collect()
    }

    signatures = defaultdict(set)
    texts = pa.record_batch(
        {"row": [row for row, _ in pairs], "text": [text.encode() for _, text in pairs]}
    )
    for batch in passage_dedup._compute_signature_runs([texts], PassageMatchRule()):
        for run in batch.to_pylist():
            signatures[run["row"]].add(run["signature"])
    expected = {
        (row + 99, row)
        for row in range(0, 3000, 100)
        if signatures[row] & signatures[row + 99]
    }
    assert actual == expected and len(actual) >= 27


def make_edited_passages(count, vocab_size):
    """Generate overlapping, lightly edited excerpts of a synthetic word-hash sequence, three per document."""
    rng, runs = random.Random(vocab_size), []
    word_hashes = [rng.randint(1, vocab_size) for _ in range(70)]
    for i in range(count):
        start, passage_count = rng.randrange(8), rng.randint(1, 8)
        words = [
            word if rng.random() > 0.04 else 1
            for word in word_hashes[start : start + passage_count + 49]
        ]
        location = {"block": 0, "row": i // 3, "first": i % 3 * 45 + start}
        runs.append(
            location
            | {
                "unmatched": list(range(passage_count)),
                "text": np.array(words, "<u4").tobytes(),
            }
        )
    return runs


@pytest.mark.parametrize("vocabulary", [2, 3, 10**6])
def test_signature_search_matches_brute_force(vocabulary):
    runs, earlier_passages, expected = make_edited_passages(45, vocabulary), [], set()
    for run in runs:
        words = np.frombuffer(run["text"], "<u4").tolist()
        passages = [
            (run["row"], run["first"] + offset, words[offset : offset + 50])
            for offset in run["unmatched"]
        ]
        for row, start, passage in passages:
            if any(
                (source, pos + 50) <= (row, start) and jaccard(passage, other) >= 0.8
                for source, pos, other in earlier_passages
            ):
                expected.add((row, start))
        earlier_passages += passages
    matches = (
        passage_dedup._RunIndex(pa.RecordBatch.from_pylist(runs), PassageMatchRule())
        .matches()
        .to_pylist()
    )
    assert (
        {
            (match["row"], match["first"] + i)
            for match in matches
            for i in range(match["count"])
        }
        == expected
        != set()
    )


def test_signature_search_avoids_per_passage_python_calls():
    def count_calls(run_count):
        with cProfile.Profile() as profile:
            passage_dedup._RunIndex(runs[:run_count], PassageMatchRule()).matches()
        return pstats.Stats(profile).total_calls

    runs = pa.RecordBatch.from_pylist(make_edited_passages(2000, 10**6))
    assert count_calls(2000) < 3 * count_calls(200)


def test_frequent_passage_is_deduplicated_with_bounded_match_count(spark):
    passage = random_text("hot", 60)
    rng = random.Random(0)
    docs_df = documents(
        spark,
        [
            f"{random_text(n, rng.randint(60, 90))} {n} {passage} {n} {random_text(-n - 1, 60)}"
            for n in range(300)
        ],
    )
    span_lengths = defaultdict(list)
    for match in find_duplicate_passages(docs_df).collect():
        span_lengths[match.doc_id].append(match.end - match.start)
    assert sorted(span_lengths) == list(range(1, 300))
    assert all(60 <= max(lengths) <= 72 for lengths in span_lengths.values())
    assert sum(map(len, span_lengths.values())) < 2 * 300
    assert sorted(
        row.n_removed for row in remove_duplicate_passages(docs_df).collect()
    ) == [0, *[60] * 299]


def test_large_near_duplicate_group_has_bounded_match_count(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_PART_RUNS", 100)
    passage = random_text("group", 50)
    rng = random.Random(0)
    copies = [
        edited(passage, rng.choice([0, 1, 10, 20, 30, 40, 48, 49]), word=f"v{n}")
        for n in range(1000)
    ]
    texts = [passage, *copies]
    runs_by_signature = defaultdict(list)
    matches = find_duplicate_passages(documents(spark, texts)).collect()

    batch = pa.record_batch(
        {"row": range(len(texts)), "text": [text.encode() for text in texts]}
    )
    for run in pa.Table.from_batches(
        passage_dedup._compute_signature_runs([batch], PassageMatchRule())
    ).to_pylist():
        runs_by_signature[run["signature"]].append(
            (run["row"], texts[run["row"]].split())
        )
    expected = {
        row
        for runs in runs_by_signature.values()
        for i, (row, words) in enumerate(runs)
        if any(jaccard(words, earlier_words) >= 0.8 for _, earlier_words in runs[:i])
    }
    assert {match.doc_id for match in matches} == expected and len(expected) > 950
    assert len(matches) < 2 * len(copies)


@pytest.fixture
def searched(monkeypatch):
    """Record the number of input runs for each search, with signature groups split into small partitions."""
    counts = []
    search_blocks = passage_dedup._search_blocks

    def search_blocks_spy(runs_df, *args):
        counts.append(runs_df.count())
        return search_blocks(runs_df, *args)

    monkeypatch.setattr(passage_dedup, "_PART_RUNS", 100)
    monkeypatch.setattr(passage_dedup, "_search_blocks", search_blocks_spy)
    return counts


def test_duplicates_of_repeating_phrase_are_matched_without_search(spark, searched):
    result = remove_duplicate_passages(
        documents(spark, ["tick tock " * 60] * 40)
    ).collect()
    assert sorted((row.doc_id, row.text) for row in result) == list(
        enumerate(["tick tock " * 25, *[""] * 39])
    )
    assert sum(searched) < 300


def test_skips_search_when_all_runs_overlap(spark, searched):
    result = remove_duplicate_passages(
        documents(spark, [f"w{n} " * 99 for n in range(20)])
    ).collect()
    assert [row.n_removed for row in result] == [0] * 20
    assert sum(searched) == 0


def test_matched_near_duplicates_are_not_searched_together_again(spark, searched):
    passage = random_text("settled", 50)
    copies = [edited(passage, 49, word=f"v{n}") for n in range(2000)]
    texts = copies + [
        edited(passage, pos, pos + 5, word=f"unlike{pos}") for pos in range(5, 40, 5)
    ]
    assert {
        match.doc_id
        for match in find_duplicate_passages(documents(spark, texts)).collect()
    } == set(range(1, 2000))
    assert sum(searched) < 5 * len(texts)


def test_handles_edge_cases_and_intra_document_duplicates(spark):
    passage = random_text("inner", 50)
    short_text = random_text("short", 49)
    rows = [
        *edge_case_rows(),
        (7, f" {passage}\n{passage.upper().replace('É', 'é')}"),
        (8, "ha " * 500),
        (9, short_text),
        (10, short_text),
    ]
    result = remove_duplicate_passages(documents(spark, rows)).collect()
    changed = [
        (row.doc_id, row.text, row.source_ids) for row in result if row.n_removed
    ]
    assert sorted(changed) == [
        (4, "", [4]),
        (7, f" {passage}\n", [7]),
        (8, "ha " * 50, [8]),
    ]
    unchanged = [(row.doc_id, row.text) for row in result if not row.n_removed]
    assert sort_rows(unchanged) == sort_rows(
        {row for row in rows if row[0] not in (7, 8)}
    )
    assert remove_duplicate_passages(documents(spark, [])).collect() == []
