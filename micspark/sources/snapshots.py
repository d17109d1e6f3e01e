"""Dated raw snapshots of the record service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    replace,
)

from micspark import filesystem
from micspark.functions.dates import utc_day
from micspark.operators.joins import broadcast_if_small, collect_small
from micspark.operators.ranking import get_max_row_per_key
from micspark.schemas import INT, LONG, TEXT, struct
from micspark.scratch import materialize
from micspark.session import get_shuffle_partitions
from micspark.sources.page_log import DOWNLOAD_KEY, PageLog
from micspark.sources.tables import Table, create_empty_df, write_dataset

SNAPSHOT_KEY = ["folder", "short_name", "day"]

_SNAPSHOT_KEY_SCHEMA = struct(folder=TEXT, short_name=TEXT, day=TEXT)
_MANIFEST_SCHEMA = struct(
    _SNAPSHOT_KEY_SCHEMA, run_id=LONG, status=TEXT, pages=LONG, batch=INT
)
_LINES_SCHEMA = struct(struct(record_json=TEXT), _SNAPSHOT_KEY_SCHEMA)

# Snapshots are written in chunks of this many pages to distribute large ones across tasks.
_PAGES_PER_PART = 32


class SnapshotStore:
    """Stores raw JSON records as Parquet under ``batches``, sorted by folder, pathogen and day, with a manifest.

    Each save writes one batch. Its snapshots share files, so the file count does not grow with the snapshot count.
    The manifest is then updated to map each snapshot to its batch, atomically replacing earlier snapshots with the
    same key. Batches that the manifest no longer references are overwritten by later saves.

    Legacy snapshots have no batch id and are read from JSON Lines files under ``records``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._batches = f"{root}/batches"
        self._lines = f"{root}/records"
        self._manifest = Table(spark, f"{root}/manifest", _MANIFEST_SCHEMA)

    def is_empty(self) -> bool:
        """Return True if no snapshot has been saved. A snapshot with no records still counts as saved."""
        return self._manifest.row_count() == 0

    def save(self, log: PageLog, pathogens: DataFrame) -> DataFrame:
        """Save each pathogen download, including failed and empty ones, under its UTC end date.

        Incoming and existing downloads are deduplicated by snapshot key, keeping the highest ``run_id``.
        Returns the newly saved downloads.
        """
        manifest = self._manifest.read_or_empty()
        incoming = materialize(
            _select_latest_downloads(log, pathogens, manifest), "snapshots"
        )

        pages = log.pages().join(
            broadcast_if_small(incoming.select(*DOWNLOAD_KEY, "short_name", "day")),
            DOWNLOAD_KEY,
        )
        chunk_id = expr(f"page_no div {_PAGES_PER_PART}")
        records = (
            pages.repartition(
                get_shuffle_partitions(self.spark), *SNAPSHOT_KEY, chunk_id
            )
            .sortWithinPartitions(*SNAPSHOT_KEY, "page_no")
            .select(explode("items").alias("record_json"), *SNAPSHOT_KEY)
        )
        active_batch_ids = _collect_batch_ids(manifest)
        batch_id = min(set(range(len(active_batch_ids) + 1)) - active_batch_ids)
        write_dataset(records, self._batches, f"batch={batch_id}")

        unchanged_entries = manifest.join(incoming, SNAPSHOT_KEY, "left_anti")
        new_entries = incoming.withColumn("batch", lit(batch_id)).select(
            *_MANIFEST_SCHEMA.names
        )
        self._manifest.replace(unchanged_entries.unionByName(new_entries))
        return incoming

    def records(self) -> DataFrame:
        """Return all stored records with columns ``record_json, folder, short_name, day``."""
        manifest = self._manifest.read_or_empty()
        records = create_empty_df(self.spark, _LINES_SCHEMA)
        active_batch_ids = _collect_batch_ids(manifest)
        if batch_ids := sorted(active_batch_ids - {None}):
            batch_df = self.spark.read.schema(struct(_LINES_SCHEMA, batch=INT)).parquet(
                self._batches
            )
            batch_df = batch_df.filter(col("batch").isin(batch_ids))
            records = batch_df.join(
                broadcast_if_small(manifest), [*SNAPSHOT_KEY, "batch"], "left_semi"
            ).select(*_LINES_SCHEMA.names)
        if None in active_batch_ids and filesystem.exists(self.spark, self._lines):
            legacy_df = self.spark.read.schema(_LINES_SCHEMA).text(self._lines)
            legacy_df = legacy_df.filter(col("record_json") != "").fillna(
                "", ["folder"]
            )
            records = records.unionByName(
                legacy_df.join(
                    manifest.filter(isnull("batch")), SNAPSHOT_KEY, "left_semi"
                )
            )
        return records

    def names(self) -> DataFrame:
        """Return the stored snapshot names in a ``snapshot`` column."""
        return self._manifest.read().select(snapshot_name().alias("snapshot"))

    def listing(self) -> DataFrame:
        """Return each snapshot's name, manifest entry and record count (``records``), computed from its files."""
        record_counts = (
            self.records().groupBy(*SNAPSHOT_KEY).agg(count("*").alias("records"))
        )
        snapshots = (
            self._manifest.read()
            .drop("batch")
            .join(record_counts, SNAPSHOT_KEY, "left")
            .fillna(0, ["records"])
        )
        return snapshots.select(snapshot_name().alias("snapshot"), "*")


def snapshot_name() -> Column:
    """Format the snapshot key as ``<folder>/<short name>_amr_<day>``."""
    return format_string("%s/%s_amr_%s", *SNAPSHOT_KEY)


def _collect_batch_ids(manifest: DataFrame) -> set[int | None]:
    return {
        batch_id for (batch_id,) in collect_small(manifest.select("batch").distinct())
    }


def _select_latest_downloads(
    log: PageLog, pathogens: DataFrame, manifest: DataFrame
) -> DataFrame:
    day = replace(utc_day("ended_at").cast("string"), lit("-"))
    downloads = (
        log.downloads()
        .join(broadcast_if_small(pathogens), "taxon_id")
        .withColumn("day", day)
    )
    return (
        get_max_row_per_key(
            downloads, SNAPSHOT_KEY, ["run_id", "taxon_id", "status", "pages"]
        )
        .join(
            manifest.select(*SNAPSHOT_KEY, col("run_id").alias("stored_run")),
            SNAPSHOT_KEY,
            "left",
        )
        .filter(col("stored_run").isNull() | (col("run_id") >= col("stored_run")))
        .drop("stored_run")
    )
