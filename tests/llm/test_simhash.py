import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from micspark.llm import queries, simhash
from tests.llm.corpus import (
    documents,
    edited,
    sort_rows,
    find_component_labels,
    edge_case_rows,
    random_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )


def brute_force_groups(rows):
    """Return (ID, fingerprint, first ID in the connected component) for each row. Rows must be sorted by ID."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (rows[i][0], fingerprints[i], rows[root][0])
        for i, root in enumerate(find_component_labels(len(rows), edges))
    ]


def test_sample_matches_brute_force(spark, data_dir, sample_rows):
    expected = brute_force_groups(sorted(sample_rows("documents", "doc_id", "text")))
    actual = queries.simhash_groups(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [0, 2**63, 2**64 - 1, rng.getrandbits(64)]
    bit_positions = [0, 1, 2, 3, 17, 40, 62, 63]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(bit_positions, size))
        for centre in centres
        for size in [*range(5)] * 8
    }
    df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in values], "fingerprint long"
    )
    actual = [
        sorted(value % 2**64 for value in pair)
        for pair in simhash.find_hamming_pairs(df, max_distance).collect()
    ]
    assert sorted(actual) == [
        [a, b]
        for a, b in combinations(sorted(values), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def test_finds_each_pair_once_with_skewed_anchor_and_null_fingerprint(spark):
    cluster = {
        0,
        *(1 << bit for bit in range(64)),
        *(1 << a | 1 << b for a, b in combinations(range(0, 64, 3), 2)),
    }
    values = sorted(value - (value >> 63 << 64) for value in cluster)
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "fingerprint long"
    )
    expected = [
        [a, b] for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    assert sorted(map(sorted, simhash.find_hamming_pairs(df).collect())) == expected


def test_shuffle_fanout_and_task_size_are_bounded(spark, settings, monkeypatch):
    def count_shuffled_rows(plan):
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            count_shuffled_rows(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    settings({"spark.sql.adaptive.enabled": "false"})
    fingerprints_df = spark.range(2000).selectExpr("xxhash64(id) AS fingerprint")
    pairs_df = simhash.find_hamming_pairs(fingerprints_df)
    assert pairs_df.collect() == []
    assert (
        2000
        < count_shuffled_rows(pairs_df._jdf.queryExecution().executedPlan())
        <= 2000 * 34
    )
    monkeypatch.setattr(simhash, "_VISITS_PER_TASK", 2000)
    assert simhash.find_hamming_pairs(fingerprints_df).rdd.getNumPartitions() == 33


def test_edge_cases_match_brute_force(spark):
    rows = [(-3, "Two WORDS"), (-2, "two\vwords"), (-1, "É é \x1c"), *edge_case_rows()]
    actual = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert sort_rows(unsigned_rows) == sort_rows(brute_force_groups(rows))
    assert sum(row.is_first for row in actual) == 8


def test_fingerprint_matches_reference_across_shingle_batches():
    text = random_text(0, 70_000)
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_keeps_one_document_per_group(spark):
    original = random_text(1, 1500)
    rows = list(
        enumerate(
            [
                random_text(2, 300),
                original,
                *(edited(original, pos) for pos in range(40)),
                *[original] * 40,
            ]
        )
    )
    docs_df = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {component_id for _, _, component_id in brute_force_groups(rows)}
    )
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
