"""Queries that ingest API logs and raw files into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from micspark.analytics import enrichment, raw_audits
from micspark.jobs import download, enrich, load, warehouse
from micspark.jobs.upsert import CurrentGenomes, CurrentRecords
from micspark.plans.archive import Archive, resolve_output_folder, get_output_store
from micspark.sources import lookup_log
from micspark.sources.page_log import PageLog
from micspark.sources.snapshots import SnapshotStore


def read_paged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record fetched by the logged downloads, with its page and position."""
    return PageLog(Archive(spark, data_dir).table("api_pages")).identified_records()


def download_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts per run and pathogen, with the resume cursor for each incomplete download."""
    archive = Archive(spark, data_dir)
    return PageLog(archive.table("api_pages")).summary(archive.table("pathogens"))


def download_raw_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the logged downloads as dated snapshots, and list the stored snapshots."""
    archive = Archive(spark, data_dir)
    snapshots = SnapshotStore(spark, resolve_output_folder(spark, out_dir))
    return download.download_snapshots(
        archive.table("api_pages"), archive.table("pathogens"), snapshots
    )["snapshots"]


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived records of all evidence types, per pathogen and in total."""
    archive = Archive(spark, data_dir)
    return raw_audits.summarize_ingestion(
        archive.table("ast_records"), archive.table("pathogens")
    )


def union_record_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived records, landed files and API pages into one raw batch."""
    archive = Archive(spark, data_dir)
    page_log = PageLog(archive.table("api_pages"))
    return raw_audits.combine_sources(
        archive.table("ast_records"), archive.table("raw_files"), page_log
    )


def load_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw snapshot files into a store, and return its fact table."""
    archive = Archive(spark, data_dir)
    store = get_output_store(spark, out_dir)
    load.load_raw_files(archive.table("raw_files"), archive.table("pathogens"), store)
    return store.records.read()


def normalize_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize the archived records, load them into a store, and return its fact table."""
    archive = Archive(spark, data_dir)
    store = get_output_store(spark, out_dir)
    load.load_archive(archive.table("ast_records"), archive.table("pathogens"), store)
    return store.records.read()


def distinct_genome_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of genomes that have a laboratory record and therefore need metadata."""
    return enrichment.distinct_genome_ids(Archive(spark, data_dir).lab_rows())


def plan_lookup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the tested genomes into metadata requests of 200 IDs."""
    return lookup_log.plan_batches(distinct_genome_ids(spark, data_dir))


def conform_lookup_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the logged lookup responses into the metadata table and return it. Failures go to an audit table."""
    store = get_output_store(spark, out_dir)
    enrich.load_lookup_log(Archive(spark, data_dir).table("lookup_responses"), store)
    return store.metadata.read()


def resume_metadata_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tested genomes that are still missing metadata, with the reason for each."""
    archive = Archive(spark, data_dir)
    return lookup_log.find_unresolved_ids(
        archive.lab_rows(), archive.table("genomes"), archive.table("lookup_responses")
    )


def enrich_genome_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived records and their genome metadata into a store, and return the enriched view."""
    archive = Archive(spark, data_dir)
    store = get_output_store(spark, out_dir)
    load.load_archive(archive.table("ast_records"), archive.table("pathogens"), store)
    enrich.enrich_store(store, enrichment.make_table_source(archive.table("genomes")))
    return store.enriched()


def build_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a complete store from the raw snapshot files, and summarize it per organism."""
    archive = Archive(spark, data_dir)
    store = get_output_store(spark, out_dir)
    metadata_source = enrichment.make_table_source(archive.table("genomes"))
    warehouse.build_warehouse(
        archive.table("raw_files"), archive.table("pathogens"), store, metadata_source
    )
    return warehouse.summarize_store(store)


def full_surveillance_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Download, load, enrich and export. Returns the per-organism report with counts of rows that have a country."""
    archive = Archive(spark, data_dir)
    store = get_output_store(spark, out_dir)
    reports = warehouse.run_full_refresh(
        archive.table("api_pages"),
        archive.table("pathogens"),
        enrichment.make_table_source(archive.table("genomes")),
        archive.panel("clinical"),
        SnapshotStore(spark, f"{store.root}/snapshots"),
        store,
        f"{store.root}/reports",
    )
    country_coverage = warehouse.summarize_store(store).select(
        "organism", "with_country"
    )
    return (
        reports["q1_records_by_organism"]
        .drop("line_no")
        .join(country_coverage, "organism")
    )


def upsert_landed_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest version of each archived record, upsert the landed files, and return the table."""
    archive = Archive(spark, data_dir)
    target = CurrentRecords(spark, resolve_output_folder(spark, out_dir))
    target.merge_records(archive.table("ast_records"), more_follow=True)
    target.merge_files(archive.table("raw_files"))
    return target.read()


def upsert_genome_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest metadata for each genome, upsert the lookup responses, and return the table."""
    archive = Archive(spark, data_dir)
    target = CurrentGenomes(spark, resolve_output_folder(spark, out_dir))
    target.merge_genomes(archive.table("genomes"))
    target.merge_lookups(archive.table("lookup_responses"))
    return target.read()
