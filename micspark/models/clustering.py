"""Cluster each organism's MIC profiles with k-means.

Isolates are aggregated into distinct profiles with counts; weighted k-means on those is equivalent to k-means on the
isolates. Each initialisation step and Lloyd iteration is one Spark aggregation covering all organisms and restarts.
Only the centroids, whose size is bounded by the panel, are kept on the driver between steps.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from micspark.analytics.levels import build_panel_profiles
from micspark.analytics.lookups import get_panel_drugs
from micspark.operators.joins import collect_small, create_small_df
from micspark.operators.tally import COPIES, tally
from micspark.schemas import ISOLATE_KEY
from micspark.scratch import materialize

_RESTARTS = 8
_MAX_LLOYD_ITERATIONS = 30
# Stop when no organism's best sum of squares improves by more than this fraction in an iteration.
_TOLERANCE = 0.002

# Identifies one k-means run: (organism, restart index).
_RunKey = tuple[str, int]


class Clustering(NamedTuple):
    """``members``: each isolate's ``cluster`` and ``distance`` to its centroid. ``clusters``: sizes and means."""

    members: DataFrame
    clusters: DataFrame


class _KMeansSolution(NamedTuple):
    """Statistics of the non-empty clusters formed by assigning each profile to the nearest of ``centres``."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    squares: float


def cluster_profiles(
    records: DataFrame, panel: DataFrame, k: int = 4, seed: int = 0
) -> Clustering:
    """Cluster the isolates tested on their full panel. Cluster 1 is each organism's most susceptible."""
    spark = records.sparkSession
    profiles = materialize(build_panel_profiles(records, panel), "profiles")
    profile_counts = materialize(
        tally(profiles, "organism", "profile"), "distinct_profiles"
    )
    best = _run_kmeans(profile_counts, _init_centroids(profile_counts, k, seed))

    cluster_rows = [
        (
            organism,
            int(index),
            cluster_id,
            int(solution.sizes[index]),
            solution.means[index].tolist(),
        )
        for organism, solution in best.items()
        for cluster_id, index in enumerate(
            solution.means.sum(axis=1).argsort(kind="stable"), 1
        )
    ]
    clusters = create_small_df(
        spark,
        cluster_rows,
        "organism string, nearest int, cluster int, isolates long, mean_profile array<double>",
    )
    assignments = _with_nearest_centroid(
        profiles,
        {(organism, 0): solution.centres for organism, solution in best.items()},
    )
    distance = sqrt(_squared_distance(col("mean_profile"))).alias("distance")
    clusters_with_drugs = clusters.join(get_panel_drugs(panel), "organism")
    return Clustering(
        assignments.join(broadcast(clusters), ["organism", "nearest"]).select(
            *ISOLATE_KEY, "cluster", distance
        ),
        clusters_with_drugs.select(
            "organism", "cluster", "isolates", "drugs", "mean_profile"
        ),
    )


def _init_centroids(
    profile_counts: DataFrame, k: int, seed: int
) -> dict[_RunKey, np.ndarray]:
    """Initialise centroids with k-means++, using exponential keys to sample by count times squared distance."""
    organisms = [
        row.organism
        for row in collect_small(profile_counts.select("organism").distinct())
    ]
    centroids = {
        (organism, restart): []
        for organism in organisms
        for restart in range(_RESTARTS)
    }
    for index in range(k):
        uniform = (
            pmod(xxhash64(lit(seed), lit(index), "restart", "profile"), lit(2**52))
            + 0.5
        ) / 2**52
        sampling_weight = col(COPIES) * coalesce("squared", lit(1.0))
        sampled_profiles = (
            _with_nearest_centroid(profile_counts, centroids)
            .filter(sampling_weight > 0)
            .groupBy("organism", "restart")
            .agg(min_by("profile", -log(uniform) / sampling_weight))
        )
        for organism, restart, profile in collect_small(sampled_profiles):
            centroids[organism, restart].append(profile)
    return {run: np.array(points, float) for run, points in centroids.items()}


def _run_kmeans(
    profile_counts: DataFrame, centroids: dict[_RunKey, np.ndarray]
) -> dict[str, _KMeansSolution]:
    """Return each organism's best solution from Lloyd's algorithm. A run stops on convergence or an empty cluster."""
    best: dict[str, _KMeansSolution] = {}
    for _ in range(_MAX_LLOYD_ITERATIONS):
        prev_best, solutions = dict(best), _compute_cluster_stats(
            profile_counts, centroids
        )
        for (organism, _), solution in sorted(solutions.items()):
            if organism not in best or solution.squares < best[organism].squares:
                best[organism] = solution
        centroids = {
            run: solution.means
            for run, solution in solutions.items()
            if not np.array_equal(solution.means, solution.centres)
        }
        improved = (
            best[organism].squares < (1 - _TOLERANCE) * prev.squares
            for organism, prev in prev_best.items()
        )
        if not centroids or (prev_best and not any(improved)):
            break
    return best


def _compute_cluster_stats(
    profile_counts: DataFrame, centroids: dict[_RunKey, np.ndarray]
) -> dict[_RunKey, _KMeansSolution]:
    """Compute each run's cluster statistics. The sums are integers, so the result does not depend on row order."""
    moment_aggs = [
        F.sum(col(COPIES) * power)
        for power in (1, col("level"), col("level") * col("level"))
    ]
    moments_df = (
        _with_nearest_centroid(profile_counts, centroids)
        .select(
            "organism",
            "restart",
            "nearest",
            COPIES,
            posexplode("profile").alias("drug", "level"),
        )
        .groupBy("organism", "restart", "nearest", "drug")
        .agg(*moment_aggs)
    )
    moments_by_run = defaultdict(list)
    for organism, restart, _, _, *moments in sorted(collect_small(moments_df)):
        moments_by_run[organism, restart].append(moments)
    solutions = {}
    for run in (
        run for run, rows in moments_by_run.items() if len(rows) == centroids[run].size
    ):
        counts, sums, sums_sq = np.array(moments_by_run[run], float).T.reshape(
            3, *centroids[run].shape
        )
        solutions[run] = _KMeansSolution(
            centroids[run],
            counts[:, 0],
            sums / counts,
            (sums_sq - sums**2 / counts).sum(),
        )
    return solutions


def _with_nearest_centroid(
    profiles: DataFrame, centroids: dict[_RunKey, np.ndarray | list]
) -> DataFrame:
    """Repeat each row per ``restart`` of its organism, adding its ``nearest`` centroid and ``squared`` distance."""
    rows = [
        (*run, np.array(points, float).tolist()) for run, points in centroids.items()
    ]
    centroids_df = create_small_df(
        profiles.sparkSession,
        rows,
        "organism string, restart int, centres array<array<double>>",
    )
    return (
        profiles.join(broadcast(centroids_df), "organism")
        .withColumn("distances", transform("centres", _squared_distance))
        .withColumn("squared", array_min("distances"))
        .withColumn("nearest", array_position("distances", col("squared")) - 1)
    )


def _squared_distance(centre: Column) -> Column:
    squared_diffs = zip_with(
        "profile", centre, lambda level, mean: (level - mean) * (level - mean)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
