"""A folder of input tables, each a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from micspark import domain, filesystem, schemas, scratch
from micspark.analytics.cleaning import (
    filter_lab_records,
    normalize_records,
    with_organism,
)
from micspark.analytics.lookups import get_panel_pairs, get_region_countries
from micspark.operators.joins import estimate_size_in_bytes
from micspark.sources.raw_files import ANY_FILE_AGE
from micspark.sources.store import Store

TABLE_SCHEMAS = {
    "ast_records": schemas.ARCHIVED_RECORDS,
    "genomes": schemas.GENOMES,
    "raw_files": schemas.RAW_FILES,
    "api_pages": schemas.PAGE_LOG,
    "lookup_responses": schemas.LOOKUP_LOG,
    "pathogens": schemas.PATHOGENS,
    "drug_panels": schemas.DRUG_PANELS,
    "region_countries": schemas.REGION_COUNTRIES,
    "cohorts": schemas.COHORTS,
}

# Built-in defaults for tables that are optional in an archive.
DEFAULT_TABLES = {
    "pathogens": domain.default_pathogens,
    "drug_panels": domain.default_drug_panels,
    "region_countries": domain.default_region_countries,
}

# Maximum input size per micro-batch, so that a large backlog is committed incrementally.
BATCH_BYTES = 2**40

_JSON_TABLES = ("raw_files", "api_pages", "lookup_responses")
_SPLIT_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Archive:
    """Reads the tables in a folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``TABLE_SCHEMAS``, using the built-in default if an optional table is missing."""
        if name in DEFAULT_TABLES and not filesystem.exists(
            self.spark, f"{self.folder}/{name}.parquet"
        ):
            return DEFAULT_TABLES[name](self.spark)
        return self._spread(name, self._scan(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream. The path is a glob pattern so that single-file tables also work."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            **ANY_FILE_AGE, maxBytesPerTrigger=BATCH_BYTES
        )
        return self._spread(name, reader.parquet(f"{self.folder}/{{{name}.parquet}}"))

    def lab_rows(self) -> DataFrame:
        """Return the raw laboratory records, for queries that need no cleaning."""
        return filter_lab_records(self.table("ast_records"))

    def labelled_rows(self) -> DataFrame:
        """Return the raw records of all evidence types, labelled with their organism."""
        return with_organism(self.table("ast_records"), self.table("pathogens"))

    def records(self) -> DataFrame:
        """Return the cleaned laboratory records. Only the columns that a query uses are read and cleaned."""
        return normalize_records(self.table("ast_records"), self.table("pathogens"))

    def record_stream(self) -> DataFrame:
        """Return the cleaned laboratory records as a stream, including ``fetched_at``."""
        return normalize_records(
            self.stream("ast_records"), self.table("pathogens"), keep=["fetched_at"]
        )

    def panel(self, name: str) -> DataFrame:
        """Return the organism-antibiotic pairs in the 'clinical' or 'heatmap' panel."""
        return get_panel_pairs(self.table("drug_panels"), name)

    def region(self, name: str) -> DataFrame:
        """Return the countries in a region."""
        return get_region_countries(self.table("region_countries"), name)

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a table of JSON payloads if it has too few input splits to parse on all cores."""
        if name not in _JSON_TABLES:
            return df
        source_df = self._scan(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        too_few_splits = (
            estimate_size_in_bytes(source_df) < num_cores * _SPLIT_BYTES
            and len(source_df.inputFiles()) < num_cores
        )
        return (
            df.repartition(num_cores, TABLE_SCHEMAS[name].names[0])
            if too_few_splits
            else df
        )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path in the cluster's shared scratch folder."""
    return out_dir or scratch.make_unique_path(spark, "output")


def get_output_store(spark: SparkSession, out_dir: str | None) -> Store:
    """Return a store rooted at the path from ``resolve_output_folder``."""
    return Store(spark, resolve_output_folder(spark, out_dir))
