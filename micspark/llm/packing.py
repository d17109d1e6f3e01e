"""Bin-pack document chunks into as few training sequences as possible, without splitting them further.

Best-fit decreasing produces an initial packing. A local search then moves and swaps chunks between underfull bins
while the sum of squared bin loads increases, which eliminates lightly loaded bins by consolidating them into fuller
ones (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002).
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from micspark.llm.arrays import sizes_to_offsets
from micspark.llm.rows import COMPACT_PARQUET_OPTIONS
from micspark.scratch import materialize
from micspark.session import get_shuffle_partitions

PIECES_PER_GROUP = 20_000


def pack_pieces(
    chunks: DataFrame, capacity: int, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk, whose ``length`` must be between 1 and ``capacity``.

    Every row, including duplicates, is assigned exactly once, and sequences are filled contiguously from offset 0.
    A null or out-of-range length raises ValueError. Existing ``sequence_id`` and ``offset`` columns are overwritten.

    Chunks are hash-partitioned into groups of about ``group_pieces`` with the same length distribution, and the
    groups are packed in parallel. The chunks in each group's least-loaded bin are then combined and repacked.
    """
    numbered = chunks.select(
        monotonically_increasing_id().alias("item"), struct("*").alias("piece")
    )
    numbered = materialize(numbered, "pieces", COMPACT_PARQUET_OPTIONS)
    items = numbered.select("item", col("piece.length").cast("long").alias("length"))
    num_items, num_valid = items.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if num_valid < num_items:
        raise ValueError(
            f"{num_items - num_valid} pieces have no length between 1 and {capacity}"
        )

    packed = materialize(
        _pack_groups(items, -(-num_items // group_pieces), capacity), "packed"
    )
    items_to_repack = packed.filter("in_emptiest").select("item", "length")
    repacked = _pack_groups(
        items_to_repack, -(-items_to_repack.count() // group_pieces), capacity
    )
    assignments = packed.filter(~col("in_emptiest")).unionByName(repacked)
    assigned_chunk = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        numbered.join(assignments.hint("shuffle_hash"), "item")
        .select(assigned_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate packed ``tokenize_into_chunks`` output into ``length, ids, offsets, doc_ids`` for each sequence.

    ``offsets`` and ``doc_ids`` have one entry per chunk. The offsets are the boundaries needed for an attention mask.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", col(id_column).alias("id"), "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
            ).alias("ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.id").alias("doc_ids"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, assigning items longest first to the fullest bin with enough free space."""
    bin_ids = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if (best_fit_idx := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids


def improve_by_swaps(
    lengths: np.ndarray, bin_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap items between underfull bins until no swap increases the sum of squared bin loads.

    Each swap exchanges one item for zero, one or two items from another bin. The search stops early once the
    number of bins reaches the lower bound implied by the total length.
    """
    bin_ids = bin_ids.copy()
    loads = np.bincount(bin_ids, lengths).astype(np.int64)
    min_bins = -(-lengths.sum() // capacity)
    improved = True
    while improved and np.count_nonzero(loads) > min_bins:
        improved = False
        movable_items = np.flatnonzero(loads[bin_ids] < capacity)
        sizes = lengths[movable_items]
        bins = bin_ids[movable_items]
        for target in sorted(set(bins.tolist()), key=lambda bin_id: -loads[bin_id]):
            while 0 < loads[target] < capacity and (
                swap := _find_best_swap(target, sizes, bins, loads, capacity)
            ):
                incoming_item, outgoing_items = swap
                source = bins[incoming_item]
                load_delta = sizes[incoming_item] - sizes[outgoing_items].sum()
                bins[incoming_item], bins[outgoing_items] = target, source
                loads[[target, source]] += load_delta, -load_delta
                improved = True
        bin_ids[movable_items] = bins
    return bin_ids


def _find_best_swap(
    target: int, sizes: np.ndarray, bins: np.ndarray, loads: np.ndarray, capacity: int
) -> tuple[int, list[int]] | None:
    """Return the item to move into the target bin and the items to move out, or None if no swap improves the packing."""
    subsets = _subsets_by_total_length(np.flatnonzero(bins == target).tolist(), sizes)
    subset_totals = np.array(sorted(subsets))
    target_slack = capacity - loads[target]
    source_slack = capacity - loads[bins]
    # The gain is convex in the transferred length, so only check the feasible subsets with the min and max totals.
    extreme_idx = np.stack(
        [
            subset_totals.searchsorted(sizes - target_slack),
            subset_totals.searchsorted(sizes + source_slack, "right") - 1,
        ]
    )
    outgoing_totals = subset_totals[extreme_idx.clip(0, len(subset_totals) - 1)]
    load_delta = sizes - outgoing_totals
    is_feasible = (
        (load_delta <= target_slack) & (-load_delta <= source_slack) & (bins != target)
    )
    gain = np.where(
        is_feasible, load_delta * (source_slack - target_slack + load_delta), 0
    )
    best_idx = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (best_idx[1], subsets[outgoing_totals[best_idx]])
        if gain[best_idx] > 0
        else None
    )


def _subsets_by_total_length(
    items: Sequence[int], sizes: np.ndarray
) -> dict[int, list[int]]:
    """Map each total length achievable with at most two items to one subset with that total."""
    items_by_size: dict[int, list[int]] = {}
    for item in items:
        items_by_size.setdefault(int(sizes[item]), []).append(item)
    return (
        {
            a + b: [items_by_size[a][0], items_by_size[b][0]]
            for a, b in combinations(items_by_size, 2)
        }
        | {
            2 * size: group[:2]
            for size, group in items_by_size.items()
            if len(group) > 1
        }
        | {size: group[:1] for size, group in items_by_size.items()}
        | {0: []}
    )


def _pack_groups(items: DataFrame, num_groups: int, capacity: int) -> DataFrame:
    """Hash-partition items into groups and pack each independently. A sequence's ID is the ID of its first item."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        lengths = group["length"].to_numpy()
        bin_ids = improve_by_swaps(
            lengths, best_fit_decreasing(lengths, capacity), capacity
        )
        order = np.argsort(bin_ids, kind="stable")
        item_ids = group["item"].to_numpy()[order]
        lengths = lengths[order]
        _, bin_starts, bin_ids = np.unique(
            bin_ids[order], return_index=True, return_inverse=True
        )
        offsets = sizes_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "item": item_ids,
                "length": lengths,
                "sequence_id": item_ids[bin_starts[bin_ids]],
                "offset": offsets - offsets[bin_starts[bin_ids]],
                "in_emptiest": bin_ids == np.bincount(bin_ids, lengths).argmin(),
            }
        )

    return (
        items.withColumn("group", pmod(xxhash64("item"), lit(max(num_groups, 1))))
        .repartition(get_shuffle_partitions(items.sparkSession), "group")
        .groupBy("group")
        .applyInArrow(
            pack_group,
            "item long, length long, sequence_id long, offset long, in_emptiest boolean",
        )
    )
