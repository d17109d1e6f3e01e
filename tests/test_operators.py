"""Test the generic operators against brute-force results, lowering thresholds to exercise their large-input paths."""

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
)

from micspark.operators import joins
from micspark.operators.chains import traverse_chains
from micspark.operators.components import connected_components
from micspark.operators.moments import compute_co_moments
from micspark.operators.neighbors import find_nearest_neighbors
from micspark.operators.projection import union_batches
from micspark.operators.quantiles import describe
from micspark.operators.ranking import (
    get_max_row_per_key,
    get_top_n_per_group,
    assign_random_ranks,
)
from micspark.operators.skew import hot_keys
from micspark.operators.tally import tally
from micspark.operators.timeline import with_adjacent_events
from tests.brute_force import find_components
from tests.builders import make_df, nulls_last, collect_rows, collect_sorted_rows


@pytest.mark.parametrize("one_task_bytes", [0, 2**30])
def test_describe_is_exact_for_raw_and_preaggregated_rows(
    spark, monkeypatch, one_task_bytes
):
    monkeypatch.setattr("micspark.operators.quantiles.ONE_TASK_BYTES", one_task_bytes)
    rng = random.Random(0)
    rows = [
        (group, rng.choice([None, -1.0, 0.5, 2.0, 64.0]))
        for group in range(40)
        for _ in range(group)
    ]
    rows += [
        (None, None),
        *(
            (-1, rng.choice([rng.gauss(0, 1e-6), rng.gauss(4, 0.01)]))
            for _ in range(3000)
        ),
    ]
    rows += [(-2, value) for value in (-1e-12, -0.0, 0.0, 1e-12, 1e300, float("inf"))]
    values_df = make_df(spark, "g int, v double", rows)
    for source_df in (values_df, tally(values_df, "g", "v")):
        for group, *stats in collect_rows(describe(source_df, ["g"], "v")):
            group_values = [v for g, v in rows if g == group]
            non_null = [v for v in group_values if v is not None]
            summary = [
                f(non_null) if non_null else None
                for f in (min, statistics.median, max, statistics.mean)
            ]
            assert stats == pytest.approx([len(group_values), len(non_null), *summary])


def test_max_row_per_key_returns_whole_rows_and_ranks_nulls_lowest(spark):
    rows = [
        ("k", 1, "z"),
        ("k", 2, None),
        ("t", 1, None),
        ("t", 1, "～"),
        ("t", 1, "\U0001f9a0"),
    ]
    max_rows_df = get_max_row_per_key(
        make_df(spark, "k string, a int, b string", rows), ["k"], ["a", "b"]
    )
    assert collect_sorted_rows(max_rows_df) == [("k", 2, None), ("t", 1, "\U0001f9a0")]


@pytest.mark.parametrize("limit", [0, 1, 250, 10_000])
def test_top_n_per_group(spark, limit):
    rng = random.Random(limit)
    rows = [
        (rng.choice("aab"), rng.choice([None, 5, rng.randrange(400)]))
        for _ in range(1500)
    ]
    expected = Counter()
    for key in "ab":
        expected.update(
            sorted((row for row in rows if row[0] == key), key=nulls_last)[:limit]
        )
    top_n_df = get_top_n_per_group(
        make_df(spark, "k string, v int", rows), ["k"], ["v"], lit(limit)
    )
    assert {(k, v): count for k, v, count in collect_rows(top_n_df)} == expected


def test_random_ranks_are_consecutive_per_group_and_independent_of_row_order(spark):
    items_df = spark.range(60_000).select((col("id") < 100).alias("small"), "id")
    ranked = collect_sorted_rows(
        assign_random_ranks(items_df, ["small"], "id"),
        "small",
        "rank",
        "group_size",
        "id",
    )
    assert [row[:3] for row in ranked] == [
        (is_small, rank, size)
        for is_small, size in ((False, 59_900), (True, 100))
        for rank in range(1, size + 1)
    ]
    reranked_df = assign_random_ranks(items_df.repartition(5), ["small"], "id")
    assert (
        collect_sorted_rows(reranked_df, "small", "rank", "group_size", "id") == ranked
    )


@pytest.mark.parametrize("hot_rows", [0, 50, 1000])
def test_adjacent_events_match_window_functions(spark, hot_rows):
    rng = random.Random(0)
    key_times = {
        (rng.choice([0, rng.randrange(60)]), rng.randrange(900)) for _ in range(500)
    }
    df = make_df(
        spark,
        "k int, t int, v int",
        [(k, t, rng.choice([None, 1, 2])) for k, t in key_times],
    )
    window = Window.partitionBy("k").orderBy("t")
    event = struct("t", "v")
    expected_df = df.select(
        "*", *(f.over(window) for f in (row_number(), lag(event), lead(event)))
    )
    actual_df = with_adjacent_events(
        df, ["k"], "t", ["v"], expr("t div 10"), hot_keys(df, ["k"], hot_rows)
    )
    assert collect_rows(actual_df.orderBy("k", "t")) == collect_rows(
        expected_df.orderBy("k", "t")
    )


@pytest.mark.parametrize("short_chain", [0, 6, 1000])
def test_traverse_chains(spark, short_chain):
    rng = random.Random(0)
    chains = [{"unreached": "*"}]
    for length in [*range(1, 10), 16, 17, 70] * 4:
        nodes = ["*", *map(str, range(1, length))]
        tail_successor = rng.choice([None, "missing", nodes[-1], rng.choice(nodes)])
        chains.append(
            dict(zip(nodes, [*nodes[1:], tail_successor]))
            | {"stray": rng.choice(nodes)}
        )

    expected = []
    for chain_id, successors in enumerate(chains):
        path = ["*"]
        while successors.get(path[-1]) not in (None, *path):
            path.append(successors[path[-1]])
        expected += [(chain_id, step, node) for step, node in enumerate(path)]

    rows = [
        (chain_id, *edge)
        for chain_id, successors in enumerate(chains)
        for edge in successors.items()
    ]
    actual_df = traverse_chains(
        make_df(spark, "chain int, node string, next string", rows),
        ["chain"],
        "*",
        short_chain,
    )
    assert collect_sorted_rows(actual_df, "chain", "step", "node") == expected


@pytest.mark.parametrize("hot_rows", [20, 10**6])
def test_connected_components(spark, hot_rows):
    rng = random.Random(0)
    path = list(itertools.pairwise(rng.sample(range(300), 300)))
    star = [(1000, leaf) for leaf in range(1000, 1200)]
    sparse = [(rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(180)]
    edges = path + star + sparse + sparse[:20] + [(5000, 5000)]
    labels_df = connected_components(make_df(spark, "a long, b long", edges), hot_rows)
    actual = collect_rows(
        labels_df.groupBy("component").agg(
            sort_array(collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert sorted(nodes for (nodes,) in actual) == [
        nodes for nodes in find_components(edges) if len(nodes) > 1
    ]


@pytest.mark.parametrize("tile_size", [3, 40, 5000])
def test_nearest_neighbors_are_exact(spark, tile_size):
    rng = np.random.default_rng(0)
    groups = {
        "spread": [
            *rng.integers(-5, 6, (250, 4)).tolist(),
            *[[0, 0, 0, 0]] * 120,
            [90, -90, 0, 3],
        ],
        "line": [[position] for position in range(130)],
        "copies across tile edges": [[position // 7] for position in range(210)],
        "few": [[1], [1], [7]],
        "alone": [[2, 2]],
    }
    rows = [
        (group, str(i), vector)
        for group, vectors in groups.items()
        for i, vector in enumerate(vectors)
    ]
    points_df = make_df(spark, "group string, id string, vector array<int>", rows)
    actual = collect_sorted_rows(find_nearest_neighbors(points_df, 5, tile_size))
    for group, point_id, vector in rows:
        distances = dict(
            enumerate(np.abs(np.array(groups[group]) - vector).sum(axis=1))
        )
        del distances[int(point_id)]
        neighbors = [row[2:] for row in actual if row[:2] == (group, point_id)]
        assert [(rank, distance) for rank, _, distance in neighbors] == list(
            enumerate(sorted(distances.values())[:5], 1)
        )
        assert all(
            distances.pop(int(neighbor_id)) == distance
            for _, neighbor_id, distance in neighbors
        )


def test_co_moments_when_feature_count_exceeds_block_size(spark):
    rng = random.Random(0)
    vectors = [
        (
            rng.choice("xy"),
            {
                name: rng.randint(-9, 9)
                for name in [*rng.sample("abcdé", 3), f"rare{i}"]
            },
        )
        for i in range(900)
    ] + [("x", {}), ("bare", {})]
    expected = {}
    for group, vector in vectors:
        for (a, x), (b, y) in itertools.combinations_with_replacement(
            sorted(vector.items()), 2
        ):
            expected[group, a, b] = expected.get((group, a, b), 0) + np.array(
                [1, x, y, x * x, y * y, x * y]
            )
    rows = [(group, list(vector), list(vector.values())) for group, vector in vectors]
    sparse_df = make_df(
        spark, "g string, k array<string>, v array<int>", rows
    ).coalesce(1)
    moments = collect_rows(compute_co_moments(sparse_df, ["g"], col("k"), col("v")))
    assert {row[:3]: row[3:] for row in moments} == {
        key: tuple(sums) for key, sums in expected.items()
    }


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, "a int, b int", [(1, 2)])
    second_df = make_df(spark, "c int, a int", [(3, 1)])
    assert collect_sorted_rows(union_batches(first_df, second_df, first_df)) == [
        (1, 2, None),
        (1, 2, None),
        (1, None, 3),
    ]


def test_only_tables_known_to_be_small_are_broadcast_or_collected(spark, pathogens):
    large_df = spark.range(10**9)
    assert joins.estimate_size_in_bytes(pathogens) <= joins.BROADCAST_BYTES
    assert joins.broadcast_if_small(large_df) is large_df
    with pytest.raises(joins.LookupTooLarge):
        joins.collect_small(large_df, max_rows=10)
    with pytest.raises(Exception, match="more than"):
        spark.range(1).select(joins.as_struct_array(large_df)).collect()
