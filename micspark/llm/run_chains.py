"""Link each run of passages to its predecessor: the nearest earlier run with the same signature.

A corpus has about one run per three words, and each run is only 28 bytes. Runs are therefore packed into *bundles*,
many per row, and are expanded into individual rows only if they have a link.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnull, lag, spark_partition_id, struct
from pyspark.sql.pandas.types import from_arrow_schema

from micspark.llm.arrays import to_binary_array, find_run_starts, iter_text_blocks
from micspark.llm.rows import COMPACT_PARQUET_OPTIONS
from micspark.scratch import materialize, release_shuffles

# A run is ``count`` passages starting at ``first``; ``lead`` is the word offset from there to their first min-hash.
_POSITION_FIELDS = {
    "row": pa.int64(),
    "first": pa.int32(),
    "count": pa.int32(),
    "lead": pa.int32(),
}
RUNS_SCHEMA = pa.schema({"signature": pa.int64()} | _POSITION_FIELDS)
BUNDLES_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "sample": pa.list_(pa.struct(RUNS_SCHEMA)),
        "runs": pa.binary(),
    }
)
# Parquet options for bundles. Row groups are kept small because each is read in full.
SMALL_ROW_GROUP_OPTIONS = COMPACT_PARQUET_OPTIONS | {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 8 * 1024 * 1024,
}

_LINKS_SCHEMA = pa.schema(
    [
        *RUNS_SCHEMA,
        *((f"source_{name}", dtype) for name, dtype in _POSITION_FIELDS.items()),
        ("opens", pa.bool_()),
    ]
)
_RUN_DTYPE = np.dtype(
    [(field.name, f"<i{field.type.byte_width}") for field in RUNS_SCHEMA]
)
_SAMPLE_STRIDE = 1000
_RUNS_PER_RANGE = 250_000
_PARTITION_BUFFER_BYTES = 16 * 1024 * 1024


def bundle(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Pack a batch of ``RUNS_SCHEMA`` records into a single ``BUNDLES_SCHEMA`` row."""
    records = np.rec.fromarrays(
        [column.to_numpy() for column in runs.columns], _RUN_DTYPE
    )
    sample = runs.take(np.arange(0, len(runs), _SAMPLE_STRIDE)).to_pylist()
    return pa.record_batch(
        [[len(runs)], [sample], [records.tobytes()]], schema=BUNDLES_SCHEMA
    )


def chain_runs(bundles: DataFrame) -> DataFrame:
    """Build and materialize the run chains consumed by ``links``. ``bundles`` is scanned several times.

    Runs are range-partitioned by signature and position, so a hot signature is spread across many tasks.
    """
    bounds = _compute_range_bounds(bundles)
    partitioned = bundles.select(col("runs").alias("text"))
    partitioned = partitioned.mapInArrow(
        lambda batches: _partition_by_range(batches, bounds), "range long, runs binary"
    )
    chains = materialize(
        partitioned.groupBy("range").applyInArrow(
            _link_range, from_arrow_schema(_LINKS_SCHEMA)
        ),
        "links",
        COMPACT_PARQUET_OPTIONS,
    )
    release_shuffles(bundles.sparkSession)
    return chains


def links(chains: DataFrame) -> DataFrame:
    """Pair every run except the first of its signature with its predecessor, including across range boundaries.

    A link's source is also the run of another link, unless ``opens`` marks the start of the signature within a range.
    """
    signature_window = Window.partitionBy("signature").orderBy("row", "first")
    boundary_links = chains.where(isnull("source_row")).withColumns(
        {
            f"source_{name}": lag(name).over(signature_window)
            for name in _POSITION_FIELDS
        }
    )
    return chains.unionByName(boundary_links.where("opens")).where(
        "row != source_row OR first != source_first"
    )


def _compute_range_bounds(bundles: DataFrame) -> np.ndarray:
    """Return the lower bound of each range. Sampling affects only how balanced the ranges are."""
    num_runs = bundles.agg(F.sum("size")).first()[0] or 0
    num_ranges = max(
        bundles.sparkSession.sparkContext.defaultParallelism,
        num_runs // _RUNS_PER_RANGE,
    )
    sample = bundles.select(inline("sample")).repartitionByRange(
        num_ranges, "signature", "row", "first"
    )
    lower_bounds = sample.groupBy(spark_partition_id()).agg(
        F.min(struct(*RUNS_SCHEMA.names))
    )
    return np.array(sorted(tuple(run) for _, run in lower_bounds.collect()), _RUN_DTYPE)


def _partition_by_range(
    batches: Iterator[pa.RecordBatch], bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Repack the runs into bundles keyed by range id."""
    for _, bundles in iter_text_blocks(batches, _PARTITION_BUFFER_BYTES):
        runs = np.frombuffer(b"".join(bundles), _RUN_DTYPE)
        range_ids = bounds["signature"].searchsorted(runs["signature"])
        tie_indices = np.flatnonzero(
            bounds["signature"].take(range_ids, mode="clip") == runs["signature"]
        )
        range_ids[tie_indices] = bounds.searchsorted(runs.take(tie_indices), "right")
        order = range_ids.astype(np.min_scalar_type(len(bounds))).argsort(kind="stable")
        starts = find_run_starts(range_ids[order])
        packed_runs = to_binary_array(
            runs.take(order).view(np.uint8),
            _RUN_DTYPE.itemsize * np.append(starts, len(runs)),
        )
        yield pa.record_batch({"range": range_ids[order[starts]], "runs": packed_runs})


def _link_range(bundles: pa.Table) -> pa.Table:
    """Link runs within a range. Also emit its first and last runs with a null source, for linking across ranges."""
    runs = np.frombuffer(b"".join(bundles["runs"].to_pylist()), _RUN_DTYPE)
    order = runs["signature"].argsort()
    signatures = runs["signature"][order]
    is_duplicate = signatures[1:] == signatures[:-1]
    runs = runs.take(
        order[np.append(True, is_duplicate) | np.append(is_duplicate, True)]
    )
    runs = runs.take(np.lexsort((runs["first"], runs["row"], runs["signature"])))
    runs = runs.take(find_run_starts(runs["signature"], runs["row"], runs["first"]))

    is_chain_start = np.append(True, runs["signature"][1:] != runs["signature"][:-1])
    successors = np.flatnonzero(~is_chain_start)
    table = pa.table({name: runs[name].copy() for name in RUNS_SCHEMA.names})
    link_columns = [
        *table.take(successors).columns,
        *table.take(successors - 1).columns[1:],
        is_chain_start[successors - 1],
    ]
    boundary_columns = [
        *table.take([0, len(table) - 1]).columns,
        *(pa.nulls(2, dtype) for dtype in _POSITION_FIELDS.values()),
        [True, False],
    ]
    return pa.concat_tables(
        [
            pa.table(link_columns, schema=_LINKS_SCHEMA),
            pa.table(boundary_columns, schema=_LINKS_SCHEMA)[: len(table)],
        ]
    )
