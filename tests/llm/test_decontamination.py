import hashlib
import random
import re
from collections import defaultdict

import pytest

from micspark.llm import queries
from micspark.llm.decontamination import drop_contaminated, find_contamination
from micspark.llm.inverted_index import PositionalIndex
from micspark.llm.rows import number_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_overlap(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def benchmark(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_sample_data_matches_brute_force(spark, data_dir, sample_rows):
    overlap = brute_force_overlap(
        sample_rows("documents", "doc_id", "text"),
        sample_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in overlap
    ]
    assert sorted(queries.benchmark_overlap(spark, data_dir).collect()) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


def test_edge_case_rows_and_items_match_brute_force(spark):
    leaked_words = random_text("leak", 14).split()
    long_doc_suffix = " ".join(random_text("long", 60_000).split()[-12:])
    items = [
        (1, " ".join(leaked_words)),
        (1, " ".join(leaked_words)),
        (10, "La la"),
        (9, "la, LA!"),
        (2, None),
        (3, "..."),
        (4, long_doc_suffix),
    ]
    items += [(None, random_text("twice", 11)), (5, "É")]
    rows = [
        (20, "start " + "-".join(leaked_words[:12]).title().replace("É", "é")),
        (21, " ".join(leaked_words[:9])),
        (22, " ".join(leaked_words[9:]) + " la"),
        (23, "la_la la é É"),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    expected = list(brute_force_overlap(rows, items))
    contamination_df = find_contamination(docs_df, benchmark(spark, items)).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert sort_rows(contamination_df.collect()) == sort_rows(expected)
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        row for row, overlap in zip(rows, expected) if not overlap[2]
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_regex(spark, slop):
    rng = random.Random(slop)
    texts = ["".join(rng.choices("aaabbcd", k=rng.randint(0, 40))) for _ in range(40)]
    phrases = ["d", "aa", "dcd", "abab", "cdaab", "ax"]
    expected = []
    for row, text in enumerate(texts):
        for phrase_id, phrase in enumerate(phrases):
            matches = re.finditer(f"(?=({'.*?'.join(phrase)}))", text)
            expected += [
                (row, phrase_id, *match.span(1))
                for match in matches
                if len(match[1]) <= len(phrase) + slop
            ]
    index = PositionalIndex.build(
        number_rows(
            documents(spark, [" ".join(text) for text in texts]), "doc_id", "text"
        ).texts()
    )
    phrase_rows = [
        (phrase_id, [letter.encode() for letter in phrase])
        for phrase_id, phrase in enumerate([*phrases, ""])
    ]
    matches_df = index.search(
        spark.createDataFrame(phrase_rows, "phrase_id long, words array<binary>"),
        slop,
        block_bytes=60,
    )
    assert sorted(matches_df.collect()) == sorted(expected)


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "word")])
        ).collect()
        == []
    )
    assert find_contamination(
        documents(spark, ["word"]), benchmark(spark, [])
    ).collect() == [(0, 1, [], 0, [])]
    assert find_contamination(
        documents(spark, [None]), benchmark(spark, [(1, "")])
    ).collect() == [(0, 0, [], 0, [])]
