"""SimHash near-duplicate detection, using the anchor points of a covering code to generate candidate pairs.

Pairing follows the anchor-points algorithm of Afrati et al., "Fuzzy Joins Using MapReduce" (ICDE 2012). The anchors
are the codewords of the perfect Hamming code on bits 1 to 63, with bit 0 unconstrained. The covering radius is 1:
each 64-bit word has a unique nearest anchor at most one bit away. Two close fingerprints have a midpoint, and are
paired at the anchor nearest to it. It is therefore enough to replicate each fingerprint to the anchors within
``ceil(max_distance / 2) + 1`` bits. Only 2,081 words lie within two bits of an anchor, regardless of the corpus, so
the work is linear in the number of distinct fingerprints and no anchor can become a hot key.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from math import ceil, comb
from operator import or_, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    shiftleft,
    try_subtract,
    xxhash64,
)

from micspark.llm.arrays import iter_text_blocks
from micspark.llm.rows import NumberedTable, number_rows
from micspark.operators.components import connected_components
from micspark.operators.skew import join_skewed
from micspark.scratch import delete_materialized, materialize, release_shuffles
from micspark.session import get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_COVERING_CODE_RADIUS = 1
_SHINGLE_BATCH_SIZE = 65_535
_VISITS_PER_TASK = 100_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` (bigint), ``component_id`` and ``is_first``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the id of the first
    document in the connected component, and ``is_first`` flags only that row. Identical rows count as duplicates.
    Texts with no words, including nulls, have fingerprint zero and are matched like any other.
    """
    numbered = number_rows(docs, id_column, text_column)
    groups = numbered.with_id(
        _cluster_documents(numbered, shingle_words, max_distance),
        "first_row",
        "component_id",
    )
    return numbered.with_id(groups, "row", "id").select(
        col("id").alias(id_column),
        "fingerprint",
        "component_id",
        (col("row") == col("first_row")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the first document of each group (see ``find_near_duplicate_groups``), with all its columns."""
    numbered = number_rows(docs, id_column, text_column)
    duplicates = _cluster_documents(numbered, shingle_words, max_distance).filter(
        col("row") != col("first_row")
    )
    return numbered.table.join(
        materialize(duplicates.select("row"), "copies"), "row", "left_anti"
    ).select("original.*")


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Given distinct bigint ``fingerprint`` values, return all pairs ``a, b`` within ``max_distance`` bits.

    Each fingerprint is replicated to 33 anchors on average for distance 1 or 2, and to 683 for the maximum distance
    of 3. Fingerprints are counted first, so that the number of rows per task stays bounded at any input size.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    spark = fingerprints.sparkSession
    radius = _COVERING_CODE_RADIUS + (max_distance + 1) // 2
    replication_factor = sum(comb(64, num_bits) for num_bits in range(radius + 1)) / 64
    num_partitions = max(
        get_shuffle_partitions(spark),
        ceil(fingerprints.count() * replication_factor / _VISITS_PER_TASK),
    )
    fingerprint_col = col("fingerprint")
    replicated = (
        fingerprints.select(
            fingerprint_col, _syndrome(fingerprint_col).alias("syndrome")
        )
        .repartition(get_shuffle_partitions(spark), xxhash64("fingerprint"))
        .join(broadcast(_build_syndrome_table(spark, radius)), "syndrome")
        .select(
            fingerprint_col.bitwiseXOR(col("flips")).alias("anchor"),
            fingerprint_col.alias("a"),
        )
        .repartition(num_partitions, "anchor")
    )
    return (
        replicated.withColumn(
            "present", collect_list("a").over(Window.partitionBy("anchor"))
        )
        .withColumn("b", explode("present"))
        .filter((col("a") < col("b")) & (_hamming_distance("a", "b") <= max_distance))
        # A pair may share several anchors. Deduplicate by keeping one that is guaranteed to receive both fingerprints.
        .filter(col("anchor") == _nearest_anchor(_flip_lowest_differing_bit("a", "b")))
        .select("a", "b")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text under ``shingle_words`` is one shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int(
        np.packbits(
            2 * bit_counts > len(words) - shingle_size + 1, bitorder="little"
        ).view("<i8")[0]
    )


def _cluster_documents(
    docs: NumberedTable, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``row, fingerprint, first_row`` for each document. Fingerprints are deduplicated before pairing."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches):
            values = pa.array(
                [fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch({"row": block["row"], "fingerprint": values})

    fingerprints = materialize(
        docs.texts().mapInArrow(compute_fingerprints, "row long, fingerprint long"),
        "fingerprints",
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("row")),
        "distinct_fingerprints",
    )
    # Materialize first, so that no task holds both its sorted anchor rows and a hash table of edges in memory.
    pairs = materialize(
        find_hamming_pairs(distinct_fingerprints, max_distance), "pairs"
    )
    components = connected_components(pairs).toDF("fingerprint", "component")
    delete_materialized(pairs)
    release_shuffles(fingerprints.sparkSession)
    labelled = distinct_fingerprints.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint")),
        "components",
    )
    first_rows = labelled.groupBy("component").agg(F.min("row").alias("first_row"))
    groups = join_skewed(labelled, first_rows, ["component"]).select(
        "fingerprint", "first_row"
    )
    return join_skewed(fingerprints, groups, ["fingerprint"])


def _hamming_distance(a: str, b: str) -> Column:
    return bit_count(col(a).bitwiseXOR(col(b)))


def _flip_lowest_differing_bit(a: str, b: str) -> Column:
    """Flip the lowest bit of ``a`` that differs from ``b``, moving it one bit closer to ``b``."""
    diff_mask = col(a).bitwiseXOR(col(b))
    # Negation overflows only if the sign bit alone differs.
    lowest_bit = coalesce(
        diff_mask.bitwiseAND(try_subtract(lit(0), diff_mask)), diff_mask
    )
    return col(a).bitwiseXOR(lowest_bit)


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the positions of all set bits. It is zero for anchors."""

    def compute_parity(check_bit: int) -> Column:
        parity_mask = (
            sum(1 << position for position in range(64) if position >> check_bit & 1)
            - 2**64
        )
        return shiftleft(
            bit_count(word.bitwiseAND(lit(parity_mask).cast("long"))) % 2, check_bit
        )

    return sum(compute_parity(check_bit) for check_bit in range(6))


def _nearest_anchor(word: Column) -> Column:
    """Find the nearest anchor by syndrome decoding: a nonzero syndrome is the position of the bit to flip."""
    flip_mask = call_function("shiftleft", lit(1).cast("long"), _syndrome(word))
    return word.bitwiseXOR(flip_mask.bitwiseAND(~1))


def _build_syndrome_table(spark: SparkSession, reach: int) -> DataFrame:
    """Build a ``syndrome, flips`` lookup table: each mask of at most ``reach`` set bits and the syndrome it cancels."""
    bit_combinations = [
        positions
        for num_bits in range(reach + 1)
        for positions in combinations(range(64), num_bits)
    ]
    syndromes = np.array(
        [reduce(xor, positions, 0) for positions in bit_combinations], np.int32
    )
    masks = np.array(
        [
            reduce(or_, (1 << bit for bit in positions), 0)
            for positions in bit_combinations
        ],
        np.uint64,
    )
    return spark.createDataFrame(
        pa.table({"syndrome": syndromes, "flips": masks.view(np.int64)})
    )
