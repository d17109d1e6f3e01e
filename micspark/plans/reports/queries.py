"""Queries for the six standard reports, their export, and country coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from micspark.analytics import enrichment, reports
from micspark.jobs import export
from micspark.operators.projection import union_batches
from micspark.operators.tally import tally
from micspark.plans.archive import Archive, resolve_output_folder
from micspark.schemas import LONG


def records_by_organism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count laboratory records per organism as a post-load sanity check."""
    return reports.records_by_organism(Archive(spark, data_dir).records())


def organism_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, distinct antibiotics and distinct isolates per organism."""
    return reports.organism_summary(Archive(spark, data_dir).records())


def top_antibiotics_per_organism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most tested antibiotics for each organism."""
    return reports.top_antibiotics_per_organism(Archive(spark, data_dir).records())


def top_pairs_mic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median MIC of the 15 most measured organism-antibiotic pairs."""
    return reports.top_pairs_mic(Archive(spark, data_dir).records())


def yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records added per organism in each year from 2010 to 2026."""
    return reports.yearly_coverage(Archive(spark, data_dir).records())


def typing_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each laboratory method is used, and for how many organisms."""
    return reports.typing_methods(Archive(spark, data_dir).records())


def clinical_pairs_mic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, median, maximum and mean MIC of the clinically critical pairs."""
    archive = Archive(spark, data_dir)
    return reports.clinical_pairs_mic(archive.records(), archive.panel("clinical"))


def export_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the six reports as TSV files, read them back, and return an index of their lines."""
    archive = Archive(spark, data_dir)
    exported = export.export_reports(
        archive.records(),
        archive.panel("clinical"),
        resolve_output_folder(spark, out_dir),
    )
    return union_batches(
        *(_build_line_index(name, report_df) for name, report_df in exported.items())
    )


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report country coverage in the metadata of tested genomes."""
    return enrichment.metadata_coverage(
        _get_tested_genome_metadata(Archive(spark, data_dir))
    )


def top_countries_by_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most metadata rows for tested genomes."""
    return enrichment.top_countries_by_genomes(
        _get_tested_genome_metadata(Archive(spark, data_dir))
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of enriched records that have a country."""
    return enrichment.enrichment_coverage(_get_enriched_tally(Archive(spark, data_dir)))


def top_countries_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 countries with the most enriched records."""
    return enrichment.top_countries_by_records(
        _get_enriched_tally(Archive(spark, data_dir))
    )


def _get_tested_genome_metadata(archive: Archive) -> DataFrame:
    country_counts_df = tally(
        archive.table("genomes"), "genome_id", "isolation_country"
    )
    return country_counts_df.join(
        enrichment.distinct_genome_ids(archive.lab_rows()), "genome_id"
    )


def _get_enriched_tally(archive: Archive) -> DataFrame:
    return enrichment.count_enriched_records(
        archive.lab_rows(), archive.table("genomes")
    )


def _build_line_index(report_name: str, report_df: DataFrame) -> DataFrame:
    """Return each line's pipe-delimited key and main count. In every report, key columns precede count columns."""
    count_index = [field.dataType for field in report_df.schema].index(LONG)
    key_cols = [
        coalesce(col(column).cast("string"), lit(""))
        for column in report_df.columns[:count_index]
    ]
    return report_df.select(
        lit(report_name).alias("report"),
        "line_no",
        concat_ws("|", *key_cols).alias("label"),
        col(report_df.columns[count_index]).alias("n"),
    )
