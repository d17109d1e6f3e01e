"""Streaming ingestion into record-level tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from micspark import filesystem, schemas
from micspark.analytics.cleaning import normalize_records, parse_fields, with_organism
from micspark.domain import LAB_EVIDENCE
from micspark.jobs.upsert import CurrentGenomes, CurrentRecords
from micspark.operators.joins import create_small_df
from micspark.operators.skew import HOT_KEY_ROWS, join_skewed
from micspark.schemas import TIMESTAMP, TEXT, struct
from micspark.sources.raw_files import (
    filter_snapshot_files,
    stream_raw_folder,
    list_files_skipped_by_stream,
    with_parsed_objects,
)
from micspark.sources.tables import Table, create_empty_df
from micspark.streaming import runner

_LANDED_SCHEMA = struct(schemas.RECORDS, source_file=TEXT, status=TEXT)
_WATCHED_FOLDER_SCHEMA = struct(folder=TEXT)
_INCOMING_RECORDS_SCHEMA = struct(schemas.RECORDS, fetched_at=TIMESTAMP)


@dataclass(frozen=True)
class LandedFileIngestion:
    """Appends laboratory records from snapshot files to a fact table and quarantines malformed files.

    Records and quarantined paths are two partitions of the same file sink, so each file is parsed once and
    its result is committed exactly once.
    """

    spark: SparkSession
    folder: str

    def start(
        self, files: DataFrame, pathogens: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a streaming DataFrame of files. Use ``watch`` to ingest from a folder."""
        status = (
            when(col("objects").isNull(), "quarantined")
            .otherwise("loaded")
            .alias("status")
        )
        raw_records = (
            with_parsed_objects(filter_snapshot_files(files))
            .select(
                col("file_path").alias("source_file"), status, inline_outer("objects")
            )
            .filter(
                (col("status") == "quarantined") | (col("evidence") == LAB_EVIDENCE)
            )
        )
        records = parse_fields(with_organism(raw_records, pathogens)).select(
            *_LANDED_SCHEMA.names
        )
        writer = (
            records.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", f"{self.folder}/landed")
        )
        return runner.start(writer, self.folder, "landed", interval)

    def watch(
        self, raw_folder: str, pathogens: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting files moved into ``raw_folder``. ``quarantine`` then also lists files the stream skips."""
        files = stream_raw_folder(self.spark, raw_folder)
        self._watched().replace(
            create_small_df(
                self.spark,
                [(filesystem.qualify_path(self.spark, raw_folder),)],
                _WATCHED_FOLDER_SCHEMA,
            )
        )
        return self.start(files, pathogens, interval)

    def read(self) -> DataFrame:
        """Read the fact table, including each record's ``source_file``."""
        return self._with_status("loaded")

    def quarantine(self) -> DataFrame:
        """Return the ``source_file`` of each file that is hidden or is not a single complete JSON array of objects."""
        malformed = self._with_status("quarantined").select("source_file")
        if not self._watched().exists():
            return malformed
        return malformed.union(
            list_files_skipped_by_stream(
                self.spark, self._watched().read().first().folder
            )
        ).distinct()

    def _watched(self) -> Table:
        return Table(self.spark, f"{self.folder}/watched", _WATCHED_FOLDER_SCHEMA)

    def _with_status(self, status: str) -> DataFrame:
        df = _read_sink(self.spark, f"{self.folder}/landed", _LANDED_SCHEMA)
        return df.filter(col("status") == status).drop("status")


@dataclass(frozen=True)
class RecordUpserts:
    """Upserts a stream into ``CurrentRecords``. Merges are idempotent, so replaying a micro-batch is safe."""

    spark: SparkSession
    folder: str

    def start(
        self, raw_records: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting raw records of any evidence type, versioned by ``fetched_at``."""

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            CurrentRecords(batch_df.sparkSession, self.folder).merge_records(batch_df)

        updates = raw_records.select(
            "id",
            "fetched_at",
            "evidence",
            "genome_id",
            "antibiotic",
            "measurement_value",
        )
        return runner.start(
            updates.writeStream.foreachBatch(upsert_batch),
            self.folder,
            "current_records",
            interval,
        )

    def read(self) -> DataFrame:
        """Read the current laboratory records as of the last completed micro-batch."""
        return CurrentRecords(self.spark, self.folder).read()


@dataclass(frozen=True)
class LateMetadataEnrichment:
    """Enriches records with genome metadata that may arrive early, arrive late or be corrected afterwards.

    One stream appends records and another upserts each genome's latest metadata. The tables are joined at
    read time, so records are visible immediately, and correcting a control strain's country rewrites one row
    instead of a third of the records.
    """

    spark: SparkSession
    folder: str

    def start_records(
        self, raw_records: DataFrame, pathogens: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start appending laboratory records from a raw stream."""
        records = normalize_records(raw_records, pathogens, keep=["fetched_at"])
        writer = records.writeStream.format("parquet").option(
            "path", f"{self.folder}/arrived_records"
        )
        return runner.start(writer, self.folder, "arrived_records", interval)

    def start_genomes(
        self, genomes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting a stream of genome metadata, versioned by ``fetched_at``."""

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            CurrentGenomes(batch_df.sparkSession, self.folder).merge_genomes(batch_df)

        updates = genomes.select(*schemas.METADATA.names, "fetched_at")
        return runner.start(
            updates.writeStream.foreachBatch(upsert_batch),
            self.folder,
            "current_genomes",
            interval,
        )

    def read(self, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
        """Return one row per record, with the latest genome metadata and its fetch time (``metadata_at``)."""
        genomes = (
            CurrentGenomes(self.spark, self.folder)
            .read()
            .withColumnRenamed("version_at", "metadata_at")
        )
        records = _read_sink(
            self.spark, f"{self.folder}/arrived_records", _INCOMING_RECORDS_SCHEMA
        )
        return join_skewed(records, genomes, ["genome_id"], "left", hot_rows)


def _read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file sink's committed rows, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if filesystem.exists(spark, path)
        else create_empty_df(spark, schema)
    )
