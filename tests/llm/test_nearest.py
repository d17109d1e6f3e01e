from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from micspark.llm import nearest, queries
from micspark.llm.kd_tree import KdTree
from micspark.llm.nearest import (
    ProjectionIndex,
    chi_square_quantile,
    find_nearest_neighbours,
)
from micspark.llm.products import batch_inner_products
from tests.llm.corpus import with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def compute_recall(neighbours, ids, vectors, k, query_stride):
    """Return recall@k against exact search. Also check the scores, order and number of results."""
    results_by_query = defaultdict(list)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    for row in sorted(neighbours):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == sorted(
        vec_id for vec_id in ids if vec_id % query_stride == 0
    )
    hits = 0
    for query_id, rows in results_by_query.items():
        exact_scores = (vectors * vectors[index_by_id[query_id]]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [exact_scores[index_by_id[row.vec_id]] for row in rows], abs=1e-12
        )
        top_k_ids = [
            ids[i] for i in np.lexsort((ids, -exact_scores)) if ids[i] != query_id
        ][:k]
        hits += len({row.vec_id for row in rows} & set(top_k_ids))
    return hits / (k * len(results_by_query))


def test_recall_on_sample_data(spark, data_dir, sample_rows):
    ids, vectors = zip(*sample_rows("embeddings", "vec_id", "embedding"))
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, data_dir).collect(),
            ids,
            np.array(vectors),
            20,
            20,
        )
        >= 0.95
    )


def test_recall_across_cells_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 24))
    vectors = centroids[np.arange(3000) % 12] + rng.standard_normal((3000, 24)) / 2
    vectors *= rng.uniform(0.5, 1, (3000, 1))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    neighbours = find_nearest_neighbours(
        embeddings_df, lambda vec_id: vec_id % 50 == 0, 10, cell_rows=200
    ).collect()
    assert compute_recall(neighbours, list(range(3000)), vectors, 10, 50) >= 0.95


def test_lower_confidence_stops_search_earlier(spark, data_dir, sample_rows):
    ids, vectors = zip(*sample_rows("embeddings", "vec_id", "embedding"))
    embeddings_df = queries.read_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        embeddings_df, lambda vec_id: vec_id % 20 == 0, 20, confidence=0.5
    ).collect()
    assert 0.5 <= compute_recall(neighbours, ids, np.array(vectors), 20, 20) < 0.9


def test_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 5.0]),
        (3, [2.0]),
        (3, [2.0]),
        (None, [2.0, 1.0]),
        (9, [-1.0, 0.0, 4.0]),
    ]
    embeddings_df = embeddings(
        spark,
        [
            *valid_rows,
            *((10 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    neighbours = find_nearest_neighbours(
        embeddings_df, lambda vec_id: vec_id % 10 == 0, 20
    ).collect()
    assert sorted(neighbours) == [
        (0, 1, 3, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 7, 2.0),
        (0, 4, None, 2.0),
        (0, 5, 9, -1.0),
    ]
    assert (
        find_nearest_neighbours(
            embeddings(spark, []), lambda vec_id: vec_id == 0, 20
        ).collect()
        == []
    )


def test_float_vectors_keep_their_type_and_are_scored_in_double_precision(spark):
    valid_rows = [
        (0, [0.1, 0.7]),
        (3, [0.3]),
        (3, [0.3]),
        (None, [0.2, 0.9]),
        (4, [0.6, -0.1, 0.3]),
    ]
    floats_df = spark.createDataFrame(
        [*valid_rows, (5, None), (6, []), (7, [1.0, None])],
        "row long, vector array<float>",
    )
    assert (
        dict(ProjectionIndex.build(floats_df.dropna()).points.dtypes)["vector"]
        == "array<float>"
    )
    neighbours = find_nearest_neighbours(
        floats_df, lambda row: row == 0, 20, id_column="row", vector_column="vector"
    ).collect()
    a, b, c, d, e, f = np.float32([0.1, 0.7, 0.3, 0.2, 0.9, 0.6]).tolist()
    assert sorted(neighbours) == [
        (0, 1, None, a * d + b * e),
        (0, 2, 3, a * c),
        (0, 3, 3, a * c),
        (0, 4, 4, a * f - b * a),
    ]


def test_pruning_scores_fewer_rows_individually_without_changing_results(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((4000, 64))[rng.integers(0, 4000, 8000)]
    projection = nearest._RandomProjection(
        rng.standard_normal((65, 12)), np.linalg.norm(vectors, axis=1).max()
    )
    list_columns = {
        "vector": nearest._to_list_array(vectors),
        "projection": nearest._to_list_array(projection.of_rows(vectors)),
    }
    points = pa.table({"row": np.arange(8000), **list_columns})
    query_table = pa.table(
        {
            "query": np.arange(40),
            "vector": list_columns["vector"][:40],
            "floor": np.full(40, -np.inf),
        }
    )

    def search():
        scored_counts, einsum = [], np.einsum
        with monkeypatch.context() as patch:
            patch.setattr(
                np,
                "einsum",
                lambda subscripts, rows, other: scored_counts.append(len(rows))
                or einsum(subscripts, rows, other),
            )
            return nearest._search_shard(
                points, query_table, projection, 10, chi_square_quantile(0.95, 12)
            ), sum(scored_counts)

    pruned_result, n_scored_pruned = search()
    monkeypatch.setattr(nearest, "_FEW_ROWS", len(vectors))
    unpruned_result, n_scored_unpruned = search()
    assert (
        len(pruned_result) == 400
        and pruned_result.equals(unpruned_result)
        and n_scored_pruned < n_scored_unpruned / 4
    )


def test_batch_inner_products_reads_only_requested_blocks_once_per_group():
    class CountingRows(np.ndarray):
        def take(self, indices, axis):
            read_indices.extend(indices)
            return np.asarray(self).take(indices, axis)

    rng = np.random.default_rng(3)
    read_indices = []
    requested_indices = np.array([4999, 7, 8])
    vectors = rng.standard_normal((5000, 8))
    query_vectors = rng.standard_normal((20, 8))
    actual = [
        get_products(requested_indices)
        for get_products in batch_inner_products(
            vectors.view(CountingRows), np.arange(5000), query_vectors
        )
    ]
    assert np.array(actual) == pytest.approx(
        query_vectors @ vectors[requested_indices].T
    )
    assert len(read_indices) == len(set(read_indices)) < 600


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(1).integers(0, 9, (5000, 3)).astype(float)
    query = np.array([1.5, 4.0, 20.0])
    order, distances = map(
        np.concatenate, zip(*KdTree(points, leaf_size=8).nearest_first(query))
    )
    assert sorted(order) == list(range(5000))
    assert (
        distances.tolist()
        == sorted(distances)
        == np.square(points[order] - query).sum(axis=1).tolist()
    )


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*args)
        for args in ((0.95, 1), (0.95, 12), (0.5, 7), (0.99, 30))
    ]
    assert actual == pytest.approx([3.841, 21.026, 6.346, 50.892], abs=1e-3)
