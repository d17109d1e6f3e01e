"""Surveillance coverage queries by country, organism, year and publication."""

from pyspark.sql import DataFrame, SparkSession

from micspark.analytics import coverage, publications
from micspark.analytics.cleaning import filter_lab_records, parse_fields
from micspark.plans.archive import Archive, resolve_output_folder
from micspark.sources.tables import write_dataset


def coverage_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the counts by organism, year and country, including all subtotals."""
    archive = Archive(spark, data_dir)
    cube = coverage.coverage_cube(archive.records(), archive.table("genomes"))
    return write_dataset(cube, resolve_output_folder(spark, out_dir), "coverage_cube")


def isolate_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly record counts, their change, and new and cumulative isolate counts per organism."""
    return coverage.isolate_growth(Archive(spark, data_dir).records())


def surveillance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify countries with missing or stale data for each pathogen."""
    archive = Archive(spark, data_dir)
    return coverage.surveillance_gaps(
        archive.records(),
        archive.table("genomes"),
        archive.table("pathogens"),
        archive.table("region_countries"),
    )


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the isolates tested against all clinically critical drugs, per country."""
    archive = Archive(spark, data_dir)
    return coverage.panel_completeness(
        archive.records(), archive.table("genomes"), archive.panel("clinical")
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in years between an isolate's collection and its first record, per country."""
    archive = Archive(spark, data_dir)
    return coverage.reporting_lag(
        parse_fields(archive.lab_rows()), archive.table("genomes")
    )


def publication_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data contributed by each cited publication."""
    archive = Archive(spark, data_dir)
    return publications.publication_summary(
        filter_lab_records(archive.labelled_rows()), archive.table("genomes")
    )


def study_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group publications by shared isolates, so that overlapping studies are not treated as independent."""
    return publications.study_families(Archive(spark, data_dir).lab_rows())
