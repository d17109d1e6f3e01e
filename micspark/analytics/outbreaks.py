"""Detect possible outbreaks: clusters of isolates linked by country, close collection dates and matching MICs.

Pairwise links are never materialized because their number is quadratic in the size of a clonal outbreak.
Isolates with the same country, day and profile are deduplicated into one case. Cases are partitioned into
tiles by country, time and their levels for the most tested drugs, and tile pairs whose bounds rule out a
link are pruned. Each comparison emits at most one edge per case, which is enough to preserve connectivity.

When one country and period spans many tiles, a first pass compares only adjacent tiles. The large clusters it
finds (cores) get their own tiles, and tiles of the same core need not be compared. A second pass compares the
remaining tile pairs.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from micspark.analytics.case_links import LinkRule, build_cluster_edges
from micspark.analytics.levels import build_isolate_profiles
from micspark.functions.dates import iso_date
from micspark.operators.components import connected_components
from micspark.operators.skew import join_lookup
from micspark.operators.tally import COPIES, tally
from micspark.operators.tiles import bounding_box, with_tiles
from micspark.schemas import COUNTRY, ISOLATE_KEY, PAIR_KEY
from micspark.scratch import materialize
from micspark.session import get_shuffle_partitions

DEFAULT_RULE = LinkRule()
TILE_SIZE = 65_536

_CASE_KEYS = ["organism", COUNTRY, "day", "levels"]
_PERIOD_KEYS = ["organism", COUNTRY, "period"]
_TILE_KEYS = [*_PERIOD_KEYS, "tile"]
_NUM_MARKER_DRUGS = 8


def find_outbreak_clusters(
    records: DataFrame,
    genomes: DataFrame,
    rule: LinkRule = DEFAULT_RULE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each linked isolate with its cluster's ID (the minimum ``genome_id``) and size.

    Only isolates whose metadata rows agree on one country and one full collection date are included.
    """
    profiles = build_isolate_profiles(records).filter(
        array_size("levels") >= rule.min_common
    )
    isolates = materialize(
        profiles.join(_get_consistent_origins(genomes), "genome_id"), "dated_isolates"
    )
    cases = _retile_by_core(
        _assign_case_tiles(isolates, rule, tile_size), rule, tile_size
    )
    same_core = col("a.core").isNotNull() & col("a.core").eqNullSafe(col("b.core"))
    components = connected_components(
        _spanning_edges(_replicate_cases_for_comparison(cases, rule, ~same_core), rule)
    )

    linked_cases = (
        join_lookup(cases, components, ["node"], "left")
        .filter(coalesce("component", "core").isNotNull() | (col(COPIES) > 1))
        .select(*_CASE_KEYS, coalesce("component", "node").alias("component"))
    )
    members = join_lookup(isolates, linked_cases, _CASE_KEYS).select(
        *ISOLATE_KEY, COUNTRY, "component"
    )
    members = materialize(members, "cluster_members")
    clusters = members.groupBy("component").agg(
        F.min("genome_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, ["component"]).drop("component")


def _get_consistent_origins(genomes: DataFrame) -> DataFrame:
    origin = struct(COUNTRY, "collection_date")
    day = unix_date(iso_date(col("lowest.collection_date")))
    return (
        genomes.groupBy("genome_id")
        .agg(F.min(origin).alias("lowest"), F.max(origin).alias("highest"))
        .filter(col("lowest") == col("highest"))
        .select("genome_id", f"lowest.{COUNTRY}", day.alias("day"))
        .dropna()
    )


def _assign_case_tiles(
    isolates: DataFrame, rule: LinkRule, tile_size: int
) -> DataFrame:
    """Deduplicate isolates into cases and add each case's ``period``, marker drug levels and tile."""
    tested_drugs = isolates.select(
        "organism", explode("levels.antibiotic").alias("antibiotic")
    )
    drug_rank = row_number().over(
        Window.partitionBy("organism").orderBy(desc(COPIES), "antibiotic")
    )
    markers = (
        tally(tested_drugs, *PAIR_KEY)
        .withColumn("place", drug_rank)
        .filter(col("place") <= _NUM_MARKER_DRUGS)
        .groupBy("organism")
        .agg(
            sort_array(collect_list(struct("place", "antibiotic")))["antibiotic"].alias(
                "markers"
            )
        )
    )
    cases = (
        join_lookup(tally(isolates, *_CASE_KEYS), markers, ["organism"])
        .withColumn("period", floor(col("day") / (rule.max_days + 1)))
        .withColumn("markers", transform("markers", _level_for_drug))
    )
    return with_tiles(cases, [*_PERIOD_KEYS, "markers", "levels", "day"], tile_size)


def _retile_by_core(cases: DataFrame, rule: LinkRule, tile_size: int) -> DataFrame:
    """Reassign tiles by ``core``, a cluster of more than ``tile_size`` cases found by comparing adjacent tiles.

    Each core is contracted to one graph ``node``. Every other case has a null ``core`` and is its own node.
    """
    cases = cases.withColumns({"node": col("row_id"), "core": lit(None).cast("long")})
    is_adjacent = col("a.tile") + 1 == col("b.tile")
    labels = materialize(
        connected_components(
            _spanning_edges(
                _replicate_cases_for_comparison(cases, rule, is_adjacent), rule
            )
        ),
        "labels",
    )
    large_components = (
        labels.groupBy("component").count().filter(col("count") > tile_size)
    )
    cores = join_lookup(labels, large_components, ["component"]).select(
        "node", col("component").alias("core")
    )
    cases = (
        cases.drop("core")
        .join(cores, "node", "left")
        .withColumn("node", coalesce("core", "node"))
    )
    return with_tiles(cases, [*_PERIOD_KEYS, "core", "row_id"], tile_size)


def _level_for_drug(drug: Column) -> Column:
    return get("levels", array_position("levels.antibiotic", drug).cast("int") - 1)[
        "level"
    ]


def _replicate_cases_for_comparison(
    cases: DataFrame, rule: LinkRule, wanted: Column
) -> DataFrame:
    """Replicate each case per ``comparison``: a tile pair ``a``, ``b`` that matches ``wanted`` and may have a link."""
    shared_core = when(
        (count("core") == count("*")) & (F.min("core") == F.max("core")), F.min("core")
    )
    bounds = cases.groupBy(*_TILE_KEYS).agg(
        F.min("row_id").alias("id"),
        count("*").alias("cases"),
        shared_core.alias("core"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        *bounding_box("markers"),
    )
    # Linked cases must be in the same period or in consecutive periods.
    candidate_period = explode(array("period", col("period") + 1)).alias("period")
    left_tiles = bounds.select(
        "organism", COUNTRY, candidate_period, struct("*").alias("a")
    )
    right_tiles = bounds.select(*_PERIOD_KEYS, struct("*").alias("b"))

    def is_within_max_steps(lower: str, upper: str) -> Column:
        gaps = zip_with(
            f"{upper}.low", f"{lower}.high", lambda low, high: low - high.cast("long")
        )
        return array_max(gaps) <= rule.max_steps

    candidate_pairs = left_tiles.join(right_tiles, _PERIOD_KEYS).filter(
        wanted
        & (
            (col("a.id") < col("b.id"))
            | ((col("a.id") == col("b.id")) & (col("a.cases") > 1))
        )
        & (col("b.first_day") - col("a.last_day") <= rule.max_days)
        & is_within_max_steps("a", "b")
        & is_within_max_steps("b", "a")
    )
    comparison_tiles = candidate_pairs.select(
        struct(col("a.id").alias("a"), col("b.id").alias("b")).alias("comparison"),
        explode(array_distinct(array("a", "b"))).alias("part"),
    ).select("comparison", *(f"part.{name}" for name in _TILE_KEYS))
    return join_lookup(cases, comparison_tiles, _TILE_KEYS).select(
        "comparison", "node", "day", "levels"
    )


def _spanning_edges(compared: DataFrame, rule: LinkRule) -> DataFrame:
    def build_edges(cases: pa.Table) -> pa.Table:
        return build_cluster_edges(cases, rule)

    repartitioned = compared.repartition(
        get_shuffle_partitions(compared.sparkSession), "comparison"
    )
    return repartitioned.groupBy("comparison").applyInArrow(
        build_edges, "a long, b long"
    )
