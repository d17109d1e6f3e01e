"""Exact k-nearest-neighbour search for low-dimensional integer vectors using L1 distance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    sort_array,
    transform,
)

from micspark.operators.skew import join_lookup
from micspark.operators.tiles import bounding_box, with_tiles
from micspark.scratch import materialize
from micspark.session import get_shuffle_partitions

TILE_SIZE = 2048

_FAN_OUT = 8
_QUERY_BATCH_SIZE = 1024
_CANDIDATES_SCHEMA = "group string, tile long, vector array<int>, found array<struct<distance: int, neighbor: string>>"


def find_nearest_neighbors(
    points: DataFrame, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the ``k`` nearest same-group neighbours of each ``group, id, vector`` as ``rank, neighbor, distance``.

    A point is never its own neighbour. Duplicate vectors are queried once and capped at ``k + 1``
    representatives, so the search scales with the number of distinct vectors. Vectors are partitioned into
    tiles along a Z-order curve. Each query searches its own tile first, then only tiles whose bounding box is
    closer than its worst match so far, which keeps the result exact. A bounding box tree locates those tiles
    with a logarithmic number of box checks instead of a full scan.
    """
    points = materialize(points.select("group", "id", "vector"), "points")
    duplicate_rank = row_number().over(
        Window.partitionBy("group", "vector").orderBy("id")
    )
    representatives = points.withColumn("copy_no", duplicate_rank).filter(
        col("copy_no") <= k + 1
    )
    tiles = with_tiles(representatives, ["group", *_z_order("vector"), "id"], tile_size)

    local_matches = materialize(
        _search(tiles.filter(col("copy_no") == 1), tiles, k + 1), "home_matches"
    )
    cross_tile_matches = _search(
        _find_candidate_tiles(local_matches, tiles, k + 1), tiles, k + 1
    )
    nearest = F.slice(sort_array(flatten(collect_list("found"))), 1, k + 1)
    matches = (
        local_matches.unionByName(cross_tile_matches)
        .groupBy("group", "vector")
        .agg(nearest.alias("found"))
    )

    neighbors = F.slice(
        F.filter("found", lambda match: match["neighbor"] != col("id")), 1, k
    )
    return (
        join_lookup(points, matches, ["group", "vector"])
        .select("group", "id", posexplode(neighbors).alias("place", "match"))
        .select(
            "group",
            "id",
            (col("place") + 1).alias("rank"),
            "match.neighbor",
            "match.distance",
        )
    )


def _z_order(vector: str) -> list[Column]:
    """Return Z-order sort keys. Sorting by successively finer grid cells is equivalent to interleaving bits."""
    return [
        expr(f"transform({vector}, x -> shiftright(x, {bits}))")
        for bits in (3, 2, 1, 0)
    ]


def _find_candidate_tiles(
    local_matches: DataFrame, tiles: DataFrame, wanted: int
) -> DataFrame:
    radius = coalesce(get("found", wanted - 1)["distance"], lit(2**31 - 1))
    probes = (
        local_matches.select(
            "group",
            "vector",
            col("tile").alias("home"),
            radius.alias("radius"),
            lit(0).alias("box"),
        )
        .filter(col("radius") > 0)
        .repartition(get_shuffle_partitions(tiles.sparkSession), "group", "vector")
    )
    axis_distances = transform(
        "vector", lambda x, i: greatest(col("low")[i] - x, x - col("high")[i], lit(0))
    )
    within_radius = aggregate(axis_distances, lit(0), lambda acc, x: acc + x) < col(
        "radius"
    )
    for boxes in _build_bounding_box_tree(tiles):
        probes = probes.select(
            "group", "vector", "home", "radius", col("box").cast("long").alias("parent")
        )
        probes = join_lookup(probes, boxes, ["group", "parent"]).filter(within_radius)
    return probes.filter(col("tile") != col("home"))


def _build_bounding_box_tree(tiles: DataFrame) -> list[DataFrame]:
    """Return each group's bounding box tree as levels of ``group, parent, box, low, high``, from root to tiles."""
    box_id = row_number().over(Window.partitionBy("group").orderBy("tile")) - 1
    leaves = materialize(
        tiles.groupBy("group", "tile")
        .agg(*bounding_box("vector"))
        .withColumn("box", box_id),
        "boxes",
    )
    parent = expr(f"box div {_FAN_OUT}")
    levels = [leaves.withColumn("parent", parent)]
    max_box_id = leaves.agg(F.max("box")).first()[0] or 0
    while max_box_id := max_box_id // _FAN_OUT:
        corners = levels[0].selectExpr(
            "group", "parent AS box", "explode(array(low, high)) AS corner"
        )
        levels.insert(
            0,
            corners.groupBy("group", "box")
            .agg(*bounding_box("corner"))
            .withColumn("parent", parent),
        )
    return levels


def _search(probes: DataFrame, tiles: DataFrame, wanted: int) -> DataFrame:
    """Find the ``wanted`` nearest points within the tile for each ``group, tile, vector`` in ``probes``."""

    def scan_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        count = min(wanted, len(candidates))
        distances, indices = _find_k_nearest(
            _to_matrix(queries["vector"]), _to_matrix(candidates["point"]), count
        )
        neighbors = candidates["id"].combine_chunks().take(indices.ravel())
        matches = pa.StructArray.from_arrays(
            [distances.ravel(), neighbors], ["distance", "neighbor"]
        )
        offsets = np.arange(len(queries) + 1, dtype=np.int32) * count
        return queries.append_column(
            "found", pa.ListArray.from_arrays(offsets, matches)
        )

    queries = probes.select("group", "tile", "vector").groupBy("group", "tile")
    candidates = tiles.select("group", "tile", "id", "vector").toDF(
        "of_group", "of_tile", "id", "point"
    )
    return queries.cogroup(candidates.groupBy("of_group", "of_tile")).applyInArrow(
        scan_tile, _CANDIDATES_SCHEMA
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances and indices of each query's ``count`` nearest points, sorted by distance, then index."""
    top_keys = np.empty((len(queries), count), dtype=np.int64)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        distances = sum(
            np.abs(q[:, None] - p) for q, p in zip(queries[batch].T, points.T)
        )
        sort_keys = distances.astype(np.int64) * len(points) + np.arange(len(points))
        top_keys[batch] = np.sort(np.partition(sort_keys, count - 1)[:, :count])
    return (top_keys // len(points)).astype(np.int32), top_keys % len(points)
