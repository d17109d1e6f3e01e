"""Streaming queries that process all available archive data, then stop and return the output table.

Rerunning a query with the same ``out_dir`` processes only the files that arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from micspark.plans.archive import Archive, resolve_output_folder
from micspark.streaming.ingestion import (
    LandedFileIngestion,
    LateMetadataEnrichment,
    RecordUpserts,
)
from micspark.streaming.runner import await_all
from micspark.streaming.summaries import (
    ClinicalMedians,
    CountryCounts,
    MonthlyCoverage,
    NewHighAlerts,
)


def stream_landed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each snapshot file into the fact table once, quarantining malformed files."""
    archive = Archive(spark, data_dir)
    ingestion = LandedFileIngestion(spark, resolve_output_folder(spark, out_dir))
    await_all(ingestion.start(archive.stream("raw_files"), archive.table("pathogens")))
    return ingestion.read()


def stream_upsert_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert laboratory records and return the latest version of each."""
    upserts = RecordUpserts(spark, resolve_output_folder(spark, out_dir))
    await_all(upserts.start(Archive(spark, data_dir).stream("ast_records")))
    return upserts.read()


def stream_enrich_late_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each record with its genome's latest country, regardless of arrival order."""
    archive = Archive(spark, data_dir)
    enricher = LateMetadataEnrichment(spark, resolve_output_folder(spark, out_dir))
    await_all(
        enricher.start_records(
            archive.stream("ast_records"), archive.table("pathogens")
        ),
        enricher.start_genomes(archive.stream("genomes")),
    )
    return enricher.read().select(
        "record_id",
        "genome_id",
        "organism",
        "antibiotic",
        "fetched_at",
        "isolation_country",
        "metadata_at",
    )


def stream_monthly_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count total and late-arriving records per month and organism."""
    coverage = MonthlyCoverage(spark, resolve_output_folder(spark, out_dir))
    await_all(coverage.start(Archive(spark, data_dir).record_stream()))
    return coverage.read()


def stream_country_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count records and isolates per country and organism for the world map."""
    archive = Archive(spark, data_dir)
    counts = CountryCounts(spark, resolve_output_folder(spark, out_dir))
    await_all(counts.start(archive.record_stream(), archive.table("genomes")))
    return counts.read()


def stream_clinical_medians(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the exact MIC range and median of each clinically critical pair."""
    archive = Archive(spark, data_dir)
    medians = ClinicalMedians(spark, resolve_output_folder(spark, out_dir))
    await_all(medians.start(archive.record_stream(), archive.panel("clinical")))
    return medians.read()


def stream_new_high_mics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the downloads that set a country's new maximum MIC for a clinically critical pair."""
    archive = Archive(spark, data_dir)
    alerts = NewHighAlerts(spark, resolve_output_folder(spark, out_dir))
    await_all(
        alerts.start(
            archive.record_stream(), archive.table("genomes"), archive.panel("clinical")
        )
    )
    return alerts.read()
