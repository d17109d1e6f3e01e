import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from micspark.llm import queries
from micspark.llm.multikey_quicksort import sort_strings
from micspark.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text


def brute_force_remove_duplicates(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        removed = np.zeros(len(text), bool)
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            removed[start : start + min_length] = True
        span_count = int((np.diff(removed, prepend=0) == 1).sum())
        yield doc_id, len(text), int(removed.sum()), span_count, np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = remove_repeated_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    summary = [
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for row in actual
    ]
    assert sort_rows(summary) == sort_rows(
        brute_force_remove_duplicates(rows, min_length)
    )


def test_sample_matches_brute_force(spark, data_dir, sample_rows):
    reference_rows = brute_force_remove_duplicates(
        sample_rows("documents", "doc_id", "text"), 400
    )
    expected = [
        (*fields, hashlib.sha256(retained_bytes).hexdigest())
        for *fields, retained_bytes in reference_rows
    ]
    assert sorted(queries.repeated_substrings(spark, data_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "size, letters, bucket_suffixes",
    [(1, "abcdefgh", 500), (9, "ab\0é", 100), (20, "aaaaab", 150)],
)
def test_random_strings_across_many_buckets(spark, size, letters, bucket_suffixes):
    rng = random.Random(size)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 200))) for _ in range(60)]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "z"])), size, bucket_suffixes=bucket_suffixes
    )


def test_frequent_passage_is_compared_across_bucket_boundaries(spark):
    passage = random_text("passage", 40)
    rng = random.Random(0)
    texts = [
        random_text(rng.randrange(120), 9)
        + passage[rng.randrange(9) :][:70]
        + random_text(rng.randrange(3), 9)
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 120, bucket_suffixes=24)


def test_handles_edge_cases_periodic_text_and_min_length_boundary(spark):
    ascii_text = random_text("exact", 200).replace("é", "e")
    rows = [
        (10, f"1{ascii_text[:400]}2"),
        (11, f"3{ascii_text[:400]}4"),
        (12, f"5{ascii_text[500:899]}6{ascii_text[500:899]}7"),
        (13, "x" * 400),
        (14, "y" * 401),
        (15, "<" + "abc" * 50_000 + ">"),
        (16, "(" + random_text("period", 30) * 9 + ")"),
        (17, random_text("long", 60_000)[63_000:66_000]),
        *edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_null_and_short_input(spark, rows):
    assert_matches_brute_force(spark, rows, 400)


@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaa"]), max_size=6).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_multikey_quicksort(strings):
    order, lcp_lengths = sort_strings(strings)
    assert [strings[index] for index in order] == (ordered := sorted(strings))
    assert lcp_lengths[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]
