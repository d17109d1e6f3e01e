"""A Parquet table that supports upserts and stores the latest version of each key."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, pmod, xxhash64
from pyspark.sql.types import MapType, StructType

from micspark import filesystem
from micspark.operators.joins import create_small_df
from micspark.operators.ranking import get_max_row_per_key
from micspark.schemas import INT, LONG, struct
from micspark.scratch import delete_materialized, materialize
from micspark.sources.tables import Table, create_empty_df, write_dataset

ROWS_PER_PARTITION = 1_000_000

_MANIFEST_SCHEMA = struct(parts=INT, rows=LONG, slots=MapType(INT, INT))


class _PartitionLayout(NamedTuple):
    """Keys are hashed into ``parts`` partitions. ``slots`` maps each non-empty partition to its active folder."""

    parts: int
    rows: int
    slots: dict[int, int]


class KeyedTable:
    """A table with one row per key, holding the highest version merged so far.

    The first column of ``schema`` is the key, and versions are ordered by the remaining columns from left to right.
    Taking the maximum is order-independent and idempotent, so a merge can be replayed at any time.

    Rows are hash-partitioned by key, with at most about ``part_rows`` per partition. The partition count doubles as
    the table grows. Each partition has two folders (slots). A merge rewrites only the affected partitions, each to
    its inactive slot, and then commits them together by updating the manifest. Reads are plain scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part_rows: int = ROWS_PER_PARTITION,
    ):
        self.key, *self._order = schema.names
        self._spark = spark
        self._schema = schema
        self._part_rows = part_rows
        self._data = f"{path}/parts"
        self._manifest = Table(spark, f"{path}/manifest", _MANIFEST_SCHEMA)

    def read(self) -> DataFrame:
        """Return the latest version of each key."""
        layout = self._layout()
        return self._scan(layout, layout.slots)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows from the partitions that could contain the given keys, pruning the other partitions."""
        layout = self._layout()
        return self._scan(layout, self._parts_of(keys_df, layout.parts))

    def merge(self, updates_df: DataFrame, more_follow: bool = False) -> None:
        """Upsert rows, keeping the highest version of each key. Null keys are ignored.

        If ``more_follow`` is set and the table is empty, the deduplicated rows are written as one partition regardless
        of size. The next merge has to shuffle them anyway, so partitioning is deferred until then.
        """
        layout, metrics = self._layout(), Observation()
        updates_df = (
            updates_df.select(*self._schema.names)
            .to(self._schema)
            .dropna(subset=[self.key])
        )
        latest_df = get_max_row_per_key(updates_df, [self.key], self._order).observe(
            metrics,
            count("*").alias("rows"),
            collect_set(self._part(layout.parts)).alias("parts"),
        )
        if more_follow and not layout.slots:
            write_dataset(latest_df, self._data, "part=0/slot=0")
            self._publish(
                _PartitionLayout(
                    1, metrics.get["rows"], dict.fromkeys(metrics.get["parts"], 0)
                )
            )
            return
        changes_df = materialize(latest_df, "changes")
        if num_changes := metrics.get["rows"]:
            self._rewrite(layout, changes_df, num_changes, set(metrics.get["parts"]))
        delete_materialized(changes_df)

    def _rewrite(
        self,
        layout: _PartitionLayout,
        changes_df: DataFrame,
        num_changes: int,
        changed_parts: set[int],
    ) -> None:
        num_parts = max(
            layout.parts,
            2 ** ((layout.rows + num_changes - 1) // self._part_rows).bit_length(),
        )
        affected_parts = (
            changed_parts if num_parts == layout.parts else set(layout.slots)
        )
        existing_df = self._scan(layout, affected_parts)
        union_df = (
            existing_df.unionByName(changes_df)
            .withColumn("part", self._part(num_parts))
            .repartitionById(num_parts, "part")
        )
        slot_zero_parts = [
            part
            for part, slot in layout.slots.items()
            if slot == 0 and part in affected_parts
        ]
        union_df = union_df.withColumn(
            "slot", col("part").isin(slot_zero_parts).cast("int")
        )
        write_metrics = Observation()
        (
            # Group by the partition columns first so that the output is already in the order the writer requires.
            get_max_row_per_key(union_df, ["part", "slot", self.key], self._order)
            .observe(
                write_metrics,
                count("*").alias("rows"),
                collect_set("part").alias("parts"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part", "slot")
            .parquet(self._data)
        )
        slots = {
            part: slot
            for part, slot in layout.slots.items()
            if part not in affected_parts
        }
        unaffected_row_count = layout.rows - existing_df.count() if slots else 0
        slots |= {
            part: 1 - layout.slots.get(part, 1) for part in write_metrics.get["parts"]
        }
        self._publish(
            _PartitionLayout(
                num_parts, unaffected_row_count + write_metrics.get["rows"], slots
            )
        )

    def _publish(self, layout: _PartitionLayout) -> None:
        self._manifest.replace(create_small_df(self._spark, [layout], _MANIFEST_SCHEMA))

    def _layout(self) -> _PartitionLayout:
        return (
            _PartitionLayout(*self._manifest.read().first())
            if self._manifest.exists()
            else _PartitionLayout(1, 0, {})
        )

    def _part(self, num_parts: int) -> Column:
        return pmod(xxhash64(self.key), lit(num_parts)).cast("int")

    def _parts_of(self, keys_df: DataFrame, num_parts: int) -> set[int]:
        return {
            part
            for (part,) in keys_df.select(self._part(num_parts)).distinct().collect()
        }

    def _scan(self, layout: _PartitionLayout, parts: Iterable[int]) -> DataFrame:
        root = filesystem.escape_glob(self._data)
        folders = [
            f"{root}/part={part}/slot={layout.slots[part]}"
            for part in parts
            if part in layout.slots
        ]
        if not folders:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)
