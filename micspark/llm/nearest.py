"""Approximate maximum inner product search with a tiny index: SRS (Sun et al., VLDB 2014).

An extra coordinate maps all vectors onto the unit sphere, where maximizing inner product minimizes distance.
They are then projected onto a few Gaussian directions. The Gaussian is 2-stable, so a squared projected distance
is the true squared distance times a chi-square variable. Each query scans its projected neighbours in a kd-tree,
nearest first, and rescores them with the exact inner product. It stops at the projected radius that would contain
any row better than its current k-th result with probability ``confidence``, which bounds the expected recall.

The upper tree levels partition the table into *cells*, which tasks search using the lower levels. Each query
searches its own cell first, then only the cells whose bounding boxes intersect its search radius. Pruning depends on
the data: it skips nearly everything if neighbours are much closer than other rows, and about half on uniform noise.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from micspark.llm.kd_tree import KdSplits, KdTree, squared_box_distances
from micspark.llm.products import batch_inner_products
from micspark.llm.rows import number_rows
from micspark.scratch import delete_materialized, materialize
from micspark.session import get_shuffle_partitions

NUM_PROJECTIONS = 12
CONFIDENCE = 0.95
CELL_ROWS = 16_384
SAMPLE_ROWS = 500_000

_SAMPLES_PER_CELL = 8
_QUERIES_PER_TASK = 512
# Summation order changes an inner product by less than this fraction of the maximum possible score.
_ROUNDING_TOLERANCE = 1e-9
# Batches up to this size skip the matrix product prefilter, whose overhead outweighs the gain on short searches.
_FEW_ROWS = 256
_HITS_SCHEMA = pa.schema(
    {"query": pa.int64(), "row": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class _RandomProjection:
    """Gaussian projection of vectors with norm <= ``radius``. The last ``directions`` row is for the extra coordinate."""

    directions: np.ndarray
    radius: float

    def dense(self, vectors: pa.Array) -> np.ndarray:
        """Convert the vectors to a dense matrix, zero-padding missing components."""
        matrix = np.zeros((len(vectors), len(self.directions) - 1))
        matrix[
            np.arange(matrix.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return matrix

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]) @ self.directions

    def of_queries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's projection and maximum possible score."""
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        return vectors / norms[:, None] @ self.directions[:-1], norms * self.radius


@dataclass(frozen=True)
class ProjectionIndex:
    """SRS index of valid vectors: ``points`` has ``row, vector, projection, cell``; ``cells`` has shard counts and bounds."""

    points: DataFrame
    cells: pa.Table
    projection: _RandomProjection
    splits: KdSplits

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_projections: int = NUM_PROJECTIONS,
        cell_rows: int = CELL_ROWS,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 0,
    ) -> "ProjectionIndex":
        """Index all valid ``row, vector`` records, fitting the cells to at most ``sample_rows`` projected vectors.

        Cells that still exceed ``cell_rows``, for example because of duplicate vectors, are searched in shards.
        """
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        # Store and shuffle floats in single precision. Tasks upcast them to double, which is lossless.
        vector_type = (
            "array<float>"
            if dict(vectors.dtypes)["vector"] == "array<float>"
            else "array<double>"
        )
        typed_vectors = vectors.select("row", col("vector").cast(vector_type))
        with_norms = materialize(typed_vectors.withColumn("length", norm), "vectors")
        valid_vectors = with_norms.where(
            (col("length") > 0) & (col("length") < float("inf"))
        )
        num_rows, max_dim, radius = valid_vectors.agg(
            count("*"), F.max(size("vector")), F.max("length")
        ).first()
        directions = np.random.default_rng(seed).standard_normal(
            ((max_dim or 0) + 1, num_projections)
        )
        projection = _RandomProjection(directions, radius or 1.0)

        project = arrow_udf(
            lambda batch: _to_list_array(projection.of_rows(projection.dense(batch))),
            "array<double>",
        )
        min_leaves = max(
            min(-(-num_rows // cell_rows), sample_rows // _SAMPLES_PER_CELL), 1
        )
        sample = valid_vectors.where(
            pmod(
                xxhash64("row"), lit(num_rows // min(sample_rows, 256 * min_leaves) + 1)
            )
            == 0
        )
        sample = (
            sample.select(project("vector"))
            .limit(sample_rows)
            .toArrow()[0]
            .combine_chunks()
        )
        splits = KdSplits.fit(_to_matrix(sample, num_projections), min_leaves)

        assign_cell = arrow_udf(
            lambda batch: pa.array(splits.leaf_of(_to_matrix(batch, num_projections))),
            "long",
        )
        points = valid_vectors.select(
            "row", "vector", project("vector").alias("projection")
        )
        points = materialize(
            points.withColumn("cell", assign_cell("projection")), "points"
        )
        delete_materialized(with_norms)
        coordinates = [col("projection")[axis] for axis in range(num_projections)]
        cells = points.groupBy("cell").agg(
            ceil(count("*") / cell_rows).alias("shards"),
            array(*map(F.min, coordinates)).alias("lows"),
            array(*map(F.max, coordinates)).alias("highs"),
        )
        return cls(points, cells.toArrow(), projection, splits)

    def search(
        self, queries: DataFrame, k: int, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return the top k ``query, rank, row, score`` hits for each valid ``row, vector`` query, excluding itself."""
        projection = self.projection
        splits = self.splits
        cell_ids = self.cells["cell"].to_numpy()
        num_projections = projection.directions.shape[1]
        lower_bounds, upper_bounds = (
            _to_matrix(self.cells[name].combine_chunks(), num_projections)
            for name in ("lows", "highs")
        )
        quantile = chi_square_quantile(confidence, num_projections)

        @arrow_udf("long")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                splits.leaf_of(projection.of_queries(projection.dense(vectors))[0])
            )

        @arrow_udf("array<long>")
        def find_candidate_cells(vectors: pa.Array, score_floors: pa.Array) -> pa.Array:
            points, max_scores = projection.of_queries(projection.dense(vectors))
            sq_radii = _squared_search_radius(
                score_floors.to_numpy(), max_scores, quantile
            )
            candidates = [
                cell_ids[
                    squared_box_distances(point, lower_bounds, upper_bounds)
                    <= sq_radius
                ]
                for point, sq_radius in zip(points, sq_radii)
            ]
            return pa.array(candidates, pa.list_(pa.int64()))

        query_cells = queries.select(
            col("row").alias("query"), "vector", assign_cell("vector").alias("cell")
        )
        query_cells = materialize(query_cells, "queries")
        neg_inf = lit(float("-inf"))
        own_cell_hits = materialize(
            _select_top_k(
                self._visit(query_cells.withColumn("floor", neg_inf), k, quantile), k
            ),
            "hits",
        )
        kth_scores = own_cell_hits.where(col("rank") == k).select("query", "score")
        probes = query_cells.join(kth_scores, "query", "left").withColumn(
            "floor", coalesce("score", neg_inf)
        )
        probes = probes.withColumn(
            "cell", array_remove(find_candidate_cells("vector", "floor"), col("cell"))
        )
        other_cell_hits = self._visit(
            materialize(probes, "routes").withColumn("cell", explode("cell")),
            k,
            quantile,
        )
        return _select_top_k(own_cell_hits.drop("rank").unionByName(other_cell_hits), k)

    def _visit(self, probes: DataFrame, k: int, quantile: float) -> DataFrame:
        """Run each ``query, vector, cell, floor`` probe. A task searches one shard of a cell for one block of queries."""
        spark = probes.sparkSession
        projection = self.projection
        block_counts = probes.groupBy("cell").agg(
            ceil(count("*") / _QUERIES_PER_TASK).alias("blocks")
        )
        grid = materialize(
            block_counts.join(
                spark.createDataFrame(self.cells.select(["cell", "shards"])), "cell"
            ),
            "grid",
        )

        def salt_and_group(
            df: DataFrame, key: str, salt_column: str, replica_column: str
        ) -> GroupedData:
            salted = df.toDF(*df.columns).join(
                broadcast(grid.toDF(*grid.columns)), "cell"
            )
            salted = salted.withColumn(
                salt_column, pmod(xxhash64(key), col(f"{salt_column}s"))
            )
            salted = salted.withColumn(
                replica_column, explode(sequence(lit(0), col(f"{replica_column}s") - 1))
            )
            return salted.repartition(
                get_shuffle_partitions(spark), "cell", "shard", "block"
            ).groupBy("cell", "shard", "block")

        def search(points: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_shard(points, queries, projection, k, quantile)

        query_blocks = salt_and_group(
            probes.select("query", "vector", "cell", "floor"), "query", "block", "shard"
        )
        shards = salt_and_group(self.points, "row", "shard", "block")
        return shards.cogroup(query_blocks).applyInArrow(
            search, from_arrow_schema(_HITS_SCHEMA)
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Callable[[Column], Column],
    k: int,
    confidence: float = CONFIDENCE,
    cell_rows: int = CELL_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank``, neighbour ID and ``score`` of the top k hits per row whose ID satisfies ``is_query``.

    The score is the exact double-precision inner product, with ties broken by ascending ID. Self-matches are
    excluded, but duplicate rows can match each other. Null vectors, zero vectors and vectors with a null or
    non-finite component are ignored. Shorter vectors are zero-padded.
    """
    numbered = number_rows(embeddings, id_column, vector_column)
    index = ProjectionIndex.build(
        numbered.table.select("row", col("value").alias("vector")), cell_rows=cell_rows
    )
    queries = numbered.with_id(index.points.select("row", "vector"), "row", "id").where(
        is_query(col("id"))
    )
    hits = numbered.with_id(
        numbered.with_id(index.search(queries, k, confidence), "query", "query_id"),
        "row",
        "id",
    )
    return hits.select("query_id", "rank", col("id").alias(id_column), "score")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    if not 0 < probability < 1:
        raise ValueError("The probability must lie between 0 and 1")

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            exp(power * log(value / 2) - value / 2 - lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _squared_search_radius(
    floor: np.ndarray | float, max_score: np.ndarray | float, quantile: float
) -> np.ndarray | float:
    """Return the squared projected distance at which to stop. Rows scoring ``floor`` are unlikely to lie beyond it."""
    return quantile * (2 - 2 * floor / max_score) + 1e-9


def _search_shard(
    points: pa.Table,
    queries: pa.Table,
    projection: _RandomProjection,
    k: int,
    quantile: float,
) -> pa.Table:
    if not len(points) or not len(queries):
        return _HITS_SCHEMA.empty_table()
    points = points.sort_by("row")
    row_ids = points["row"].to_numpy()
    vectors = projection.dense(points["vector"].combine_chunks())
    tree = KdTree(
        _to_matrix(
            points["projection"].combine_chunks(), projection.directions.shape[1]
        )
    )
    query_vectors = projection.dense(queries["vector"].combine_chunks())
    projected, max_scores = projection.of_queries(query_vectors)
    # Process queries in leaf order, since queries in the same leaf access the same rows.
    query_order = tree.splits.leaf_of(projected).argsort()
    query_ids = queries["query"].to_numpy()
    score_floors = queries["floor"].to_numpy()
    hits = []
    for query_idx, distance_fn, inner_product_fn in zip(
        query_order,
        tree.distances_from(projected[query_order]),
        batch_inner_products(vectors, tree.order.argsort(), query_vectors[query_order]),
    ):
        query_id = query_ids[query_idx]
        score_floor = score_floors[query_idx]
        max_score = max_scores[query_idx]
        neighbours, scores = row_ids[:0], np.empty(0)
        for batch, distances in tree.nearest_first(projected[query_idx], distance_fn):
            in_radius = batch[
                distances <= _squared_search_radius(score_floor, max_score, quantile)
            ]
            # Matrix product rounding depends on row position, so use it only to prefilter, then rescore row by row.
            candidates = (
                in_radius[
                    inner_product_fn(in_radius)
                    >= score_floor - _ROUNDING_TOLERANCE * max_score
                ]
                if len(in_radius) > _FEW_ROWS
                else in_radius
            )
            exact_scores = np.einsum(
                "ij,j->i", vectors.take(candidates, axis=0), query_vectors[query_idx]
            )
            if (
                is_hit := (exact_scores >= score_floor)
                & (row_ids[candidates] != query_id)
            ).any():
                neighbours = np.append(neighbours, row_ids[candidates[is_hit]])
                scores = np.append(scores, exact_scores[is_hit])
                top_k = np.lexsort((neighbours, -scores))[:k]
                neighbours = neighbours[top_k]
                scores = scores[top_k]
                score_floor = scores[-1] if len(top_k) == k else score_floor
            if len(in_radius) < len(batch):
                break
        hits.append((np.full(len(neighbours), query_id), neighbours, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "row"))
    return hits.withColumn("rank", rank).where(col("rank") <= k)


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
