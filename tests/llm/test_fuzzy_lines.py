import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
import regex

from micspark.llm import fuzzy_lines, queries
from micspark.llm.fuzzy_lines import deduplicate_lines
from tests.llm.corpus import (
    documents,
    edited,
    sort_rows,
    find_component_labels,
    edge_case_rows,
    random_text,
    uses_python_udf,
)


def edit_distance(a, b):
    previous_row = list(range(len(b) + 1))
    for i, a_word in enumerate(a, 1):
        row = [i]
        for j, b_word in enumerate(b):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (a_word != b_word),
                )
            )
        previous_row = row
    return previous_row[-1]


def find_similar_pairs(normalized_lines):
    """Yield all pairs with edit similarity >= 0.8, which requires sharing at least 80% of the longer line's words."""
    inverted_index = defaultdict(list)
    for a, words in enumerate(normalized_lines):
        overlap_counts = Counter()
        for word, count in Counter(words).items():
            for occurrence in range(count):
                overlap_counts.update(inverted_index[word, occurrence])
                inverted_index[word, occurrence].append(a)
        for b, count in overlap_counts.items():
            max_length = max(len(words), len(normalized_lines[b]))
            if (
                5 * count >= 4 * max_length
                and 5 * edit_distance(words, normalized_lines[b]) <= max_length
            ):
                yield a, b


def brute_force_deduplicate(rows):
    """Yield each document's ID and deduplicated text. Rows must be sorted by ID."""

    def normalize(line):
        return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))

    normalized_lines = list(
        {normalize(line) for _, text in rows for line in text.split("\n")} - {()}
    )
    edges = list(find_similar_pairs(normalized_lines))
    cluster_by_line = dict(
        zip(normalized_lines, find_component_labels(len(normalized_lines), edges))
    )
    seen_clusters = set()
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            if (
                not normalize(line)
                or cluster_by_line[normalize(line)] not in seen_clusters
            ):
                retained_lines.append(line)
                seen_clusters.add(cluster_by_line.get(normalize(line)))
        yield doc_id, "\n".join(retained_lines)


def collect_deduplicated(docs_df, **options):
    return (
        deduplicate_lines(docs_df, **options)
        .select("original.doc_id", "text")
        .collect()
    )


def test_sample_data_matches_brute_force(spark, data_dir, sample_rows):
    actual = (
        queries.deduplicated_lines(spark, data_dir).select("doc_id", "text").collect()
    )
    assert sorted(actual) == list(
        brute_force_deduplicate(sorted(sample_rows("documents", "doc_id", "text")))
    )


def test_oversized_buckets_do_not_miss_duplicates(spark, monkeypatch):
    """Permuted lines share the same words but are not similar, so each permutation must remain a separate cluster."""
    monkeypatch.setattr(fuzzy_lines, "_PART_MEMBERS", 20)
    rng = random.Random(0)
    words = random_text("crowd", 40).split()
    permutations = [" ".join(rng.sample(words, len(words))) for _ in range(4)]
    lines = [
        edited(rng.choice(permutations), rng.randrange(40), word=str(i))
        for i in range(160)
    ]
    rows = list(
        enumerate("\n".join(lines[start : start + 4]) for start in range(0, 160, 4))
    )
    expected = list(brute_force_deduplicate(rows))
    assert sorted(collect_deduplicated(documents(spark, rows))) == expected != rows


def test_edge_case_rows_and_normalization(spark):
    rows = [
        *edge_case_rows(),
        (7, "Accept COOKIES!\r\n\n---\nÉté 1\n---\naccept,  cookies\n"),
        (8, "été 2\nÉTÉ 1."),
    ]
    result_df = deduplicate_lines(documents(spark, rows))
    assert not uses_python_udf(result_df)
    actual = result_df.collect()
    changed = [
        (row.original.doc_id, row.text, row.n_lines, row.n_removed)
        for row in actual
        if row.n_removed
    ]
    assert sorted(changed) == [
        (4, "", 1, 1),
        (7, "Accept COOKIES!\r\n\n---\nÉté 1\n---\n", 7, 1),
        (8, "été 2", 2, 1),
    ]
    unchanged = [(row.original.doc_id, row.text) for row in actual if not row.n_removed]
    assert sort_rows(unchanged) == sort_rows(set(edge_case_rows()))
    assert collect_deduplicated(documents(spark, [])) == []


def test_removes_near_duplicates_of_very_long_line(spark):
    line = random_text("very long", 200_000)
    assert sorted(
        collect_deduplicated(
            documents(spark, [line, edited(line, 5, 150_000), "Preface: " + line])
        )
    ) == [
        (0, line),
        (1, ""),
        (2, ""),
    ]


def test_removes_lines_only_within_max_edit_distance(spark):
    rows, expected = [], []
    for size in (5, 10, 23, 50, 120):
        for extra_edits in (0, 1):
            words = [f"w{size}x{extra_edits}x{position}" for position in range(size)]
            edit_positions = range(0, 4 * (size // 5 + extra_edits), 4)
            line = " ".join(words)
            edited_line = " ".join(
                word * (1 + (position in edit_positions))
                for position, word in enumerate(words)
            )
            rows += [line, edited_line]
            expected += [line, edited_line if extra_edits else ""]
    assert sorted(collect_deduplicated(documents(spark, rows))) == list(
        enumerate(expected)
    )


def test_finds_near_duplicates_sharing_only_boilerplate_keys(spark):
    """The only blocking keys come from the phrase's long words, which many dissimilar lines also contain."""
    phrase = " ".join(f"boilerplate{position}" for position in range(14))
    lines = [f"{phrase} a{n} b{n} c{n} d{n} e{n} f{n}" for n in range(60)]
    near_duplicates = [f"{phrase} a{n} x{n} c{n} y{n} e{n} z{n}" for n in range(60)]
    assert sorted(
        collect_deduplicated(documents(spark, lines + near_duplicates))
    ) == list(enumerate(lines + [""] * 60))


@pytest.mark.parametrize("percent", [30, 50, 60, 70, 80])
def test_similar_lines_share_an_ngram_key(spark, percent):
    normalized_lines = [
        list(words)
        for size in range(1, 8)
        for words in product(["a", "bbb"], repeat=size)
    ]
    lines_df = spark.createDataFrame(
        [(words,) for words in normalized_lines], "words array<string>"
    )
    keyed_rows = lines_df.select(
        "words", fuzzy_lines._ngram_keys("words", percent / 100)
    ).collect()
    for (a, a_keys), (b, b_keys) in combinations(keyed_rows, 2):
        assert set(a_keys) & set(b_keys) or 100 * edit_distance(a, b) > (
            100 - percent
        ) * max(len(a), len(b))


@pytest.mark.parametrize("percent", [30, 60, 70, 80])
def test_similar_lines_share_a_rarest_ngram_bucket(spark, percent):
    rng, normalized_lines = random.Random(percent), set()
    for i in range(120):
        words = random_text(i, rng.randint(1, 16)).split()
        for _ in range(3):
            normalized_lines.add(tuple(words))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = [f"x{i}"] * rng.randint(
                1, 2
            )
    normalized_lines = sorted(
        normalized_lines
        | set(product(["a", "bbb"], repeat=4))
        | set(product(["a", "bbb"], repeat=5))
    )
    rows = [
        (node, " ".join(words), len(words))
        for node, words in enumerate(normalized_lines)
    ]
    lines_df = spark.createDataFrame(rows, "node long, form string, size int")
    keys_by_node = defaultdict(set)
    for member in fuzzy_lines._build_candidate_buckets(
        lines_df, percent / 100
    ).collect():
        keys_by_node[member.node].add(member.key)
    for (a, a_words), (b, b_words) in combinations(enumerate(normalized_lines), 2):
        if set(a_words) & set(b_words) and not keys_by_node[a] & keys_by_node[b]:
            assert 100 * edit_distance(a_words, b_words) > (100 - percent) * max(
                len(a_words), len(b_words)
            )


def test_dissimilar_lines_with_common_phrase_are_not_compared(spark, monkeypatch):
    candidate_counts = []
    original_verify = fuzzy_lines._verified

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(fuzzy_lines, "_verified", count_and_verify)
    phrase = "subscribe immediately regarding newsletter preferences"
    lines = [
        " ".join([phrase, *(f"w{i}x{position}" for position in range(35))])
        for i in range(100)
    ]
    assert sorted(collect_deduplicated(documents(spark, lines))) == list(
        enumerate(lines)
    )
    assert candidate_counts == [0, 0]


def test_near_duplicates_quoted_in_longer_lines_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = fuzzy_lines._verified

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(fuzzy_lines, "_verified", count_and_verify)
    passage = random_text("quoted", 50)
    quoting_lines = [
        f"{random_text(i, 15)} {passage} {random_text(-i - 1, 15)}" for i in range(900)
    ]
    near_duplicates = [f"a{i} {passage} z{i}" for i in range(100)]
    assert sorted(
        collect_deduplicated(documents(spark, quoting_lines + near_duplicates))
    ) == list(enumerate(quoting_lines + near_duplicates[:1] + [""] * 99))
    assert sum(candidate_counts) < 5 * len(quoting_lines + near_duplicates)


def test_lines_reusing_common_passage_words_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = fuzzy_lines._verified

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(fuzzy_lines, "_verified", count_and_verify)
    passage = random_text("reused", 50)
    rng = random.Random(0)
    lines = [
        " ".join([passage, random_text(i, 10), *rng.sample(passage.split(), 10)])
        for i in range(300)
    ]
    near_duplicates = [
        edited(line, *range(0, 56, 4), word=f"x{i}")
        for i, line in enumerate(lines[:20])
    ]
    rows = list(enumerate(lines + near_duplicates))
    assert (
        sorted(collect_deduplicated(documents(spark, rows)))
        == list(brute_force_deduplicate(rows))
        != rows
    )
    assert sum(candidate_counts) < 5 * len(rows)


def test_documents_are_scanned_once_each_for_ids_normalization_and_output(spark):
    rows = [(0, "one line\n\nanother"), (1, "One line!\n--\na third")]
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_count.add(1)
        return row

    docs_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 1).map(count_read),
        "doc_id long, text string",
    )
    assert sorted(collect_deduplicated(docs_df)) == [rows[0], (1, "--\na third")]
    assert read_count.value == 3 * len(rows)


def test_filtering_result_does_not_recompute_split_per_line(spark):
    deduplicated_df = deduplicate_lines(documents(spark, ["a\nb", "b\n \nc", "a\n"]))
    result_df = deduplicated_df.filter("n_removed > 0 AND text RLIKE 'c'")
    assert (
        "lambdafunction(split("
        not in result_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert result_df.select("text", "n_lines", "n_removed").collect() == [
        (" \nc", 3, 1)
    ]
