"""The surveillance store: a fact table, a metadata table and the view that joins them."""

import hashlib
import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from micspark import filesystem, schemas
from micspark.operators.skew import HOT_KEY_ROWS, build_salt_plan
from micspark.schemas import LONG, struct
from micspark.sources.tables import Table, create_empty_df, write_datasets

log = logging.getLogger(__name__)

RECORDS = "amr_records"
METADATA = "genome_metadata"
ENRICHED = "amr_enriched"
HOT_GENOMES = "hot_genomes"

_SALT_PLAN_SCHEMA = struct(key_hash=LONG, parts=LONG)

Audits = dict[str, DataFrame]


class Store:
    """Manages the tables under a root folder and their Spark catalog entries.

    The folder is the source of truth. Publishing the view registers both tables as external tables in
    ``database`` and defines ``amr_enriched`` over them, so it always reflects their current rows. With a
    metastore, catalog entries persist across sessions; without one, ``ensure_view`` recreates them at startup.
    The default database name is derived from the root, so two stores never share a view. A custom database
    name must be passed to every job that writes to the store.

    Records are partitioned by organism and sorted by year, the columns that cohorts filter on. The
    ``hot_genomes`` table lists the genomes, including null, with more than ``hot_rows`` records. The view salts
    these skewed join keys in the same way as ``skew.salted_join``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        hot_rows: int = HOT_KEY_ROWS,
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.database = (
            database or f"amr_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.database):
            raise ValueError(f"Not a database name: {self.database!r}")
        self.view_name = f"{self.database}.{ENRICHED}"
        self.records = Table(
            spark, f"{self.root}/{RECORDS}", schemas.RECORDS, partition_by=["organism"]
        )
        self.metadata = Table(spark, f"{self.root}/{METADATA}", schemas.METADATA)
        self._hot_genomes = Table(
            spark, f"{self.root}/{HOT_GENOMES}", _SALT_PLAN_SCHEMA
        )
        self._hot_rows = hot_rows

    def replace_records(
        self, records: DataFrame, expected_rows: int | None = None
    ) -> int:
        """Replace the fact table and return its verified row count."""
        row_count = self.records.replace(
            records.sortWithinPartitions("organism", "year_inserted"), expected_rows
        )
        self._follow(RECORDS, self.records)
        if self._hot_genomes.exists():
            self._find_hot_genomes()
        log.info("Published %d records at %s", row_count, self.records.path)
        return row_count

    def replace_metadata(self, metadata: DataFrame) -> int:
        """Replace the metadata table. Missing columns are stored as null and extra columns are dropped."""
        row_count = self.metadata.replace(metadata)
        self._follow(METADATA, self.metadata)
        return row_count

    def enriched(self) -> DataFrame:
        """Return the published view: records left-joined to their genome metadata, with one row per match."""
        return self.spark.table(self.view_name)

    def publish_view(self) -> None:
        """Create or replace the enriched view, and point the catalog entries at the current table versions."""
        self._follow(RECORDS, self.records)
        self._follow(METADATA, self.metadata)
        self._follow(HOT_GENOMES, self._hot_genomes)
        self._create_missing_tables()
        self._define_view("CREATE OR REPLACE VIEW")

    def ensure_view(self) -> None:
        """Create an empty metadata table and the view if they are missing, leaving existing ones unchanged."""
        self._create_missing_tables()
        self._define_view("CREATE VIEW IF NOT EXISTS")

    def save_audits(self, audits: Mapping[str, DataFrame]) -> Audits:
        """Write a job's audit results to ``audits/<name>`` and return DataFrames backed by the written files."""
        return write_datasets(self.spark, audits, f"{self.root}/audits")

    def _create_missing_tables(self) -> None:
        if not self.records.exists():
            raise FileNotFoundError(f"The store at {self.root} has no fact table yet")
        if not self.metadata.exists():
            self.metadata.replace(create_empty_df(self.spark, schemas.METADATA))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.root + '/catalog')}"
        )
        self._register(RECORDS, self.records)
        self._register(METADATA, self.metadata)
        self._find_hot_genomes()
        self._register(HOT_GENOMES, self._hot_genomes)

    def _find_hot_genomes(self) -> None:
        """Rebuild the salt plan for skewed genome ids if it is missing or older than the fact table."""
        plan_version = self._hot_genomes.edition()
        records_version = self.records.edition()
        if plan_version is None or plan_version.version < records_version.version:
            may_have_hot_keys = records_version.rows > self._hot_rows
            salt_plan = (
                build_salt_plan(self.records.read(), ["genome_id"], self._hot_rows)
                if may_have_hot_keys
                else None
            )
            self._hot_genomes.replace(
                salt_plan or create_empty_df(self.spark, _SALT_PLAN_SCHEMA),
                version=records_version.version,
            )
            self._follow(HOT_GENOMES, self._hot_genomes)

    def _define_view(self, create_clause: str) -> None:
        def add_salt(relation: str, salt_expr: str) -> str:
            return (
                f"(SELECT /*+ BROADCAST(hot) */ listed.*, {salt_expr} AS part FROM {relation} AS listed "
                f"LEFT JOIN {self.database}.{HOT_GENOMES} AS hot ON xxhash64(genome_id) = key_hash)"
            )

        indexed_records = f"(SELECT *, _metadata.row_index + _metadata.file_size AS place FROM {self.database}.{RECORDS})"
        salted_records = add_salt(indexed_records, "place % coalesce(parts, 1)")
        salted_metadata = add_salt(
            f"{self.database}.{METADATA}",
            "explode(sequence(0, coalesce(parts, 1) - 1))",
        )
        columns = ", ".join(
            schemas.ENRICHED_FROM_RECORD + schemas.ENRICHED_FROM_METADATA
        )
        self.spark.sql(
            f"{create_clause} {self.view_name} AS SELECT {columns} FROM {salted_records} LEFT JOIN {salted_metadata} USING (genome_id, part)"
        )

    def _register(self, name: str, table: Table) -> None:
        """Register an external table in the catalog unless the name already exists."""
        full_name = f"{self.database}.{name}"
        if self.spark.catalog.tableExists(full_name):
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {full_name} ({table.schema.toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {_quote_sql_string(table.edition().folder)}"
        )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(full_name)

    def _follow(self, name: str, table: Table) -> None:
        """Point the table's catalog entry, if it has one, at the current version."""
        full_name = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(full_name):
            return
        # Dropping an external table only removes its catalog entry. Dropping a managed table would delete its data.
        if self.spark.catalog.getTable(full_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{full_name} belongs to something other than a store; choose another database"
            )
        self.spark.sql(f"DROP TABLE {full_name}")
        if table.exists():
            self._register(name, table)


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
