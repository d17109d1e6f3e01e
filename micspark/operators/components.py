"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from micspark.operators.skew import HOT_KEY_ROWS, salted_join, build_salt_plan
from micspark.scratch import delete_materialized, materialize

_EDGES_PER_TASK = 100_000
_PASSES_PER_HASH = 4


def connected_components(
    edges: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return ``node, component`` for every node connected to another by the bigint edges ``a, b``.

    Each component is identified by one of its nodes. Each pass merges every node into its lowest-hash
    neighbour, shrinking the graph by a constant fraction, so even a long chain takes O(log n) passes.
    Reusing the hash seed for a few consecutive passes quickly collapses stars and dense subgraphs. Nodes
    with more than ``hot_key_rows`` edges are salted to spread their joins across tasks.
    """
    graph = materialize(_normalize_edges(edges), "edges")
    passes = []
    while edge_count := graph.count():
        skew_threshold = hot_key_rows if edge_count > hot_key_rows else None
        num_partitions = edge_count // _EDGES_PER_TASK + 1
        seed = len(passes) // _PASSES_PER_HASH
        mapping = materialize(
            _find_min_neighbours(graph, seed).coalesce(num_partitions), "merges"
        )
        passes.append((mapping, skew_threshold))
        contracted = _relabel(
            _relabel(graph, "a", mapping, skew_threshold), "b", mapping, skew_threshold
        )
        graph, previous_graph = (
            materialize(_normalize_edges(contracted).coalesce(num_partitions), "edges"),
            graph,
        )
        delete_materialized(previous_graph)

    labels = passes.pop()[0] if passes else graph.toDF("node", "component")
    for mapping, skew_threshold in reversed(passes):
        labels = _relabel(mapping, "component", labels, skew_threshold)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _find_min_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), column), col(column).alias("end"))
            for column in "ab"
        )
    )
    return (
        graph.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["end"].alias("component"))
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, skew_threshold: int | None
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    salt_plan = (
        build_salt_plan(df, [column], skew_threshold) if skew_threshold else None
    )
    joined = salted_join(df, labels.toDF(column, "label"), [column], salt_plan, "left")
    return joined.withColumn(column, coalesce("label", column)).select(*df.columns)
