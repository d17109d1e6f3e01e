"""Traverse linked lists stored as one link per row."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    element_at,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_element_at,
    when,
)

from micspark.operators.joins import broadcast_if_small
from micspark.operators.skew import hot_keys, split_by_keys
from micspark.scratch import delete_materialized, materialize
from micspark.session import run_concurrently

MAX_SHORT_CHAIN_LENGTH = 1024


def traverse_chains(
    links: DataFrame,
    keys: Sequence[str],
    start: str,
    max_short_length: int = MAX_SHORT_CHAIN_LENGTH,
) -> DataFrame:
    """Return the nodes reachable from ``start`` in each chain as ``keys, node, step``, with zero-based steps.

    ``links`` must have non-null ``keys`` and one row per ``node`` with its ``next`` pointer. Traversal stops
    before a null or an already visited node, or at a node with no row, which is still returned.

    Chains of at most ``max_short_length`` links are traversed within a single row. Longer chains stay
    distributed and are resolved by pointer doubling. ``links`` is read several times.
    """
    links = links.select(*keys, "node", "next")
    long_chain_keys = hot_keys(links, keys, max_short_length)
    if long_chain_keys is None:
        return _traverse_short_chains(links, keys, start)

    long_links, short_links = split_by_keys(links, long_chain_keys)
    heads = long_chain_keys.withColumns({"node": lit(start), "step": lit(0)})
    return _traverse_short_chains(short_links, keys, start).unionByName(
        _traverse_by_pointer_doubling(heads, long_links, keys)
    )


def _traverse_short_chains(
    links: DataFrame, keys: Sequence[str], start: str
) -> DataFrame:
    def extend_path(path: Column, _: Column) -> Column:
        next_node = try_element_at("successor", element_at(path, -1))
        return when(
            ~array_contains(path, next_node), array_append(path, next_node)
        ).otherwise(path)

    successor_map = map_from_entries(collect_list(struct("node", "next"))).alias(
        "successor"
    )
    path = aggregate(map_keys("successor"), array(lit(start)), extend_path)
    return (
        links.groupBy(*keys)
        .agg(successor_map)
        .select(*keys, posexplode(path).alias("step", "node"))
    )


def _traverse_by_pointer_doubling(
    reached: DataFrame, links: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Traverse chains by extending the reached nodes ``stride`` steps and doubling the stride each iteration."""
    jumps, stride = links, 1
    while True:
        jobs = {
            "reach": partial(_extend_reached_nodes, reached, jumps, keys, stride),
            "jump": partial(_double_jumps, jumps, keys),
        }
        stale_dfs = (reached, jumps) if stride > 1 else ()
        reached, jumps = run_concurrently(links.sparkSession, jobs).values()
        delete_materialized(*stale_dfs)
        stride *= 2
        if reached.filter(col("step") == stride - 1).isEmpty():
            return reached


def _extend_reached_nodes(
    reached: DataFrame, jumps: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    outgoing = (
        broadcast_if_small(reached)
        .join(jumps, [*keys, "node"])
        .filter(col("next").isNotNull())
    )
    next_nodes = outgoing.select(
        *keys, col("next").alias("node"), (col("step") + stride).alias("step")
    )
    first_visits = (
        reached.unionByName(next_nodes)
        .groupBy(*keys, "node")
        .agg(F.min("step").alias("step"))
    )
    return materialize(first_visits, "reached")


def _double_jumps(jumps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Double each jump's length. Null targets and self-loops are dropped because they reach no new nodes."""
    first_hops = jumps.select(
        *keys, col("node").alias("origin"), col("next").alias("node")
    )
    doubled = first_hops.join(jumps, [*keys, "node"]).select(
        *keys, col("origin").alias("node"), "next"
    )
    return materialize(doubled.filter(col("next") != col("node")), "jumps")
