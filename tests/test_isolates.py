"""Tests for isolate-level analyses that have no SQL equivalent or have separate code paths for large inputs."""

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc

from micspark.analytics import antibiograms, outbreaks, publications, sampling
from micspark.analytics.case_links import LinkRule, build_cluster_edges
from micspark.analytics.outbreaks import find_outbreak_clusters
from micspark.plans.archive import Archive
from micspark.plans.dashboard.queries import saved_cohort_kpis
from micspark.plans.estimates import queries as estimates
from micspark.plans.statements import load_statements
from micspark.sources.store import Store
from tests.awkward_archive import DRUGS
from tests.brute_force import find_components
from tests.builders import (
    KP,
    SA,
    make_fact,
    make_facts_df,
    genome,
    genomes,
    collect_rows,
    collect_sorted_rows,
)
from tests.compare import assert_matches_sql, connect


@pytest.mark.parametrize("tile_size", [1, 7, 2048])
def test_outbreak_clusters_match_brute_force(spark, tile_size):
    rng = random.Random(0)
    isolates = {}
    for i in range(260):
        levels = {
            drug: rng.choice([-1, 0, 1, 2, 6])
            for drug in rng.sample("abcdefg", rng.randint(4, 7))
        }
        isolates[f"g{i}"] = (
            rng.choice(["Kenya"] * 5 + ["Ghana"]),
            rng.randrange(-25, 25),
            levels,
        )
    clone_levels = dict.fromkeys("abcde", 9)
    isolates |= {f"clone{i}": ("Kenya", 0, clone_levels) for i in range(100)}
    isolates |= {
        f"chain{day}": ("Kenya", day, clone_levels) for day in (14, 28, 42, 57)
    }
    isolates |= {f"twin{i}": ("Chad", 0, clone_levels) for i in range(2)}

    def is_linked(a, b):
        common_drugs = a[2].keys() & b[2].keys()
        is_nearby = a[0] == b[0] and abs(a[1] - b[1]) <= 14
        return (
            is_nearby
            and len(common_drugs) >= 5
            and all(abs(a[2][drug] - b[2][drug]) <= 1 for drug in common_drugs)
        )

    links = [
        (a, b)
        for a, b in itertools.combinations(isolates, 2)
        if is_linked(isolates[a], isolates[b])
    ]
    expected = sorted(
        (node, cluster[0], len(cluster))
        for cluster in find_components(links)
        for node in cluster
    )

    records = [
        make_fact(name, *reading)
        for name, (_, _, levels) in isolates.items()
        for reading in levels.items()
    ]
    metadata = [
        genome(name, country, collection_date=str(date(1970, 1, 1) + timedelta(day)))
        for name, (country, day, _) in isolates.items()
    ]
    clusters = find_outbreak_clusters(
        make_facts_df(spark, records), genomes(spark, metadata * 2), tile_size=tile_size
    )
    assert (
        collect_sorted_rows(clusters, "genome_id", "cluster_id", "cluster_size")
        == expected
    )


def test_comparisons_scale_near_linearly_for_dense_location_with_sparse_panels(
    spark, monkeypatch
):
    case_counts = []
    original_spanning_edges = outbreaks._spanning_edges

    def spanning_edges_spy(cases, rule):
        case_counts[-1] += cases.count()
        return original_spanning_edges(cases, rule)

    monkeypatch.setattr(outbreaks, "_spanning_edges", spanning_edges_spy)
    for size in (600, 2400):
        rng = np.random.default_rng(0)
        levels = np.where(
            rng.random((size, 12)).argsort() < 9,
            np.rint(rng.normal(0, 0.8, (size, 12))),
            np.nan,
        )
        mismatch_masks = (np.abs(levels[:i] - levels[i]) > 1 for i in range(size))
        links = [
            (i, j)
            for i, mask in enumerate(mismatch_masks)
            for j in np.flatnonzero(~mask.any(axis=1))
        ]
        records = [
            make_fact(f"{i:04}", str(drug), levels[i, drug])
            for i, drug in np.argwhere(~np.isnan(levels))
        ]
        metadata = [
            genome(f"{i:04}", "Kenya", collection_date="2020-01-01")
            for i in range(size)
        ]
        case_counts.append(0)
        clusters = find_outbreak_clusters(
            make_facts_df(spark, records), genomes(spark, metadata), tile_size=100
        )
        expected = [
            (f"{i:04}", len(cluster))
            for cluster in find_components(links)
            for i in cluster
        ]
        assert collect_sorted_rows(clusters, "genome_id", "cluster_size") == sorted(
            expected
        )
    assert case_counts[1] < 6 * case_counts[0]


@pytest.mark.parametrize(
    "rule", [LinkRule(), LinkRule(max_days=3, min_common=6, max_steps=2)]
)
def test_early_termination_preserves_connected_components(rule):
    rng = np.random.default_rng(0)
    lineage = rng.choice([0, 20, 40], (6000, 1), p=[0.6, 0.3, 0.1])
    levels = np.where(
        rng.random((6000, 9)) < 0.8, lineage + rng.integers(0, 7, (6000, 9)), np.nan
    )
    days = rng.integers(0, 30, 6000)
    links = []
    for i, (profile, day) in enumerate(zip(levels, days)):
        steps = np.abs(levels[:i] - profile)
        is_match = ((steps <= rule.max_steps).sum(axis=1) >= rule.min_common) & ~(
            steps > rule.max_steps
        ).any(axis=1)
        links += [
            (i, j)
            for j in np.flatnonzero(
                is_match & (np.abs(days[:i] - day) <= rule.max_days)
            )
        ]

    readings = [
        [
            {"antibiotic": drug, "level": int(level)}
            for drug, level in zip("abcdefghi", profile)
            if level >= 0
        ]
        for profile in levels
    ]
    edges = build_cluster_edges(
        pa.table({"node": range(6000), "day": days, "levels": readings}), rule
    )
    expected = {
        node: cluster[0] for cluster in find_components(links) for node in cluster[1:]
    }
    assert dict(zip(edges["a"].to_pylist(), edges["b"].to_pylist())) == expected
    assert 1000 < len(expected) < 5900


def test_similar_isolates_use_only_complete_profiles_and_max_levels(spark, heatmap):
    records = [
        make_fact(name, drug, level)
        for name, level in (("a", 0), ("b", 1), ("c", 3))
        for drug in DRUGS
    ]
    records += [
        make_fact("a", "amikacin", 1),
        make_fact("a", "off panel", 9),
        *(make_fact("partial", drug) for drug in DRUGS[1:]),
    ]
    neighbours = antibiograms.find_similar_isolates(
        make_facts_df(spark, records * 2), heatmap.union(heatmap)
    )
    assert collect_sorted_rows(neighbours.drop("organism")) == [
        ("a", 1, "b", 5),
        ("a", 2, "c", 17),
        ("b", 1, "a", 5),
        ("b", 2, "c", 12),
        ("c", 1, "b", 12),
        ("c", 2, "a", 17),
    ]


def test_drug_set_at_min_support_is_frequent(spark):
    elevated_counts = {"a": 7, "b": 7, "c": 6}
    records = [
        make_fact(f"g{n}", drug, 5 * (n < count))
        for n in range(140)
        for drug, count in elevated_counts.items()
    ]
    assert collect_rows(
        antibiograms.find_frequent_elevated_drug_sets(make_facts_df(spark, records))
    ) == [(KP, "a;b", 2, 7, 0.05)]


def test_study_families_match_sql_using_only_graph_contraction(spark, data_dir):
    families = publications.study_families(Archive(spark, data_dir).records())
    assert_matches_sql(families, connect(data_dir), load_statements()["study_families"])


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    rows = [make_fact(f"{n:05}") for n in range(6001)] + [
        make_fact(str(n), organism=SA) for n in range(30)
    ]
    records = make_facts_df(
        spark,
        [*rows, *rows[:1000] * 5, make_fact(None), make_fact("x", organism="Unknown")],
    )

    def collect_sample(df, seed):
        return collect_sorted_rows(
            sampling.sample_isolates(df, seed=seed).filter("sampled"),
            "organism",
            "genome_id",
        )

    sample = collect_sample(records, 1)
    assert Counter(organism for organism, _ in sample) == {KP: 601, SA: 3, "Unknown": 1}
    bucket_counts = Counter(
        int(genome_id) // 1000 for organism, genome_id in sample if organism == KP
    )
    assert all(70 <= bucket_counts[bucket] <= 130 for bucket in range(6))
    assert (
        sample
        == collect_sample(records.orderBy(desc("genome_id")), 1)
        != collect_sample(records, 2)
    )


def test_floating_point_error_does_not_increase_sample_size(spark):
    records = make_facts_df(spark, [make_fact(str(n)) for n in range(100)])
    assert sampling.sample_isolates(records, share=0.07).filter("sampled").count() == 7


def test_sampled_store_contains_all_records_of_sampled_isolates(
    spark, data_dir, tmp_path
):
    isolates = estimates.sample_whole_isolates(
        spark, data_dir, str(tmp_path), share=0.25
    )
    stored_counts = (
        Store(spark, str(tmp_path))
        .records.read()
        .groupBy("organism", "genome_id")
        .count()
    )
    assert collect_sorted_rows(stored_counts) == collect_sorted_rows(
        isolates.filter("sampled").drop("sampled")
    )
    stratum_sizes = isolates.groupBy("organism").agg(F.count("*"), count_if("sampled"))
    assert all(
        sampled == math.ceil(total / 4)
        for _, total, sampled in collect_rows(stratum_sizes)
    )


def test_approx_isolate_counts_are_within_tolerance(spark, data_dir):
    exact = collect_sorted_rows(
        saved_cohort_kpis(spark, data_dir).filter("NOT refused").drop("refused")
    )
    estimated = collect_sorted_rows(estimates.approx_cohort_isolates(spark, data_dir))
    assert estimated == [
        (*row[:2], pytest.approx(row[2], rel=0.03, abs=1)) for row in exact
    ]
