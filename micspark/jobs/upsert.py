"""Upsert tables that hold the latest version of each record and genome across overlapping or corrected batches.

The latest version replaces the whole row. Ties are broken by the remaining columns in descending order, nulls last.
Merges are therefore order-independent and idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from micspark import schemas
from micspark.analytics.cleaning import filter_lab_records
from micspark.analytics.raw_audits import find_malformed_files, summarize_parsed_files
from micspark.functions.parsing import mic_value
from micspark.operators.joins import broadcast_if_small
from micspark.schemas import DOUBLE, TIMESTAMP, TEXT, struct
from micspark.scratch import delete_materialized, materialize
from micspark.sources import lookup_log
from micspark.sources.keyed_table import KeyedTable
from micspark.sources.raw_files import parsed_files

_UPSERT_FIELDS = struct(
    id=TEXT, evidence=TEXT, genome_id=TEXT, antibiotic=TEXT, measurement_value=TEXT
)

_RECORD_VERSION_SCHEMA = struct(
    record_id=TEXT,
    version_at=TIMESTAMP,
    evidence=TEXT,
    genome_id=TEXT,
    antibiotic=TEXT,
    measurement_value=DOUBLE,
)
_GENOME_VERSION_SCHEMA = struct(
    struct(genome_id=TEXT, version_at=TIMESTAMP), schemas.METADATA[1:]
)


class CurrentRecords:
    """Table with one row per record id whose latest version is a laboratory result.

    Reclassified records stay in storage and are filtered out on read, so a late-arriving older version cannot
    restore them. Records missing from a later batch are not deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, f"{folder}/current_records", _RECORD_VERSION_SCHEMA
        )

    def merge_records(
        self,
        raw_records: DataFrame,
        timed_by: str = "fetched_at",
        more_follow: bool = False,
    ) -> None:
        """Upsert raw records of any evidence type, ignoring those without an id.

        Set ``more_follow`` when another merge comes next, to save one shuffle and one write on the initial load.
        """
        typed_columns = {
            "record_id": col("id"),
            "version_at": col(timed_by),
            "measurement_value": mic_value("measurement_value"),
        }
        self._table.merge(raw_records.withColumns(typed_columns), more_follow)

    def merge_files(self, files: DataFrame) -> DataFrame:
        """Upsert snapshot files, versioned by landing time. Return the malformed files, whose folders are skipped."""
        parsed = materialize(parsed_files(files, _UPSERT_FIELDS), "parsed_files")
        malformed = materialize(
            find_malformed_files(
                summarize_parsed_files(parsed.filter(~col("well_formed")))
            ),
            "refused_files",
        )
        self.merge_records(
            parsed.join(broadcast_if_small(malformed), "folder", "left_anti"),
            timed_by="landed_at",
        )
        delete_materialized(parsed)
        return malformed

    def read(self) -> DataFrame:
        """Return the current laboratory records with their version timestamps."""
        current = filter_lab_records(self._table.read())
        return current.select(
            "record_id", "genome_id", "antibiotic", "measurement_value", "version_at"
        )


class CurrentGenomes:
    """Table with one metadata row per genome. Newer nulls overwrite older values, and genomes are never deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, f"{folder}/current_genomes", _GENOME_VERSION_SCHEMA
        )

    def merge_genomes(self, genomes: DataFrame, timed_by: str = "fetched_at") -> None:
        """Upsert metadata rows, ignoring those without a genome id."""
        self._table.merge(genomes.withColumn("version_at", col(timed_by)))

    def merge_lookups(self, lookups: DataFrame) -> None:
        """Upsert the responses in a lookup log, ignoring failed requests and ids with no response."""
        self.merge_genomes(lookup_log.answers(lookups), timed_by="requested_at")

    def read(self) -> DataFrame:
        """Return the nine metadata columns and the version timestamp of every genome."""
        return self._table.read().select(*schemas.METADATA.names, "version_at")
