"""Data quality audits for raw files, records and metadata."""

from pyspark.sql import DataFrame, SparkSession

from micspark.analytics import geography, quality, raw_audits
from micspark.plans.archive import Archive, resolve_output_folder
from micspark.sources.tables import write_dataset


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each snapshot file is well formed, with raw and laboratory record counts and totals."""
    return raw_audits.audit_file_load(
        raw_audits.file_counts(Archive(spark, data_dir).table("raw_files"))
    )


def raw_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in the snapshot files, their JSON types, and whether they are dropped on load."""
    return raw_audits.audit_schema_drift(Archive(spark, data_dir).table("raw_files"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or changed between consecutive snapshots."""
    return raw_audits.snapshot_diff(Archive(spark, data_dir).table("raw_files"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per column of the cleaned records."""
    return quality.null_profile(Archive(spark, data_dir).records())


def validate_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the records that lose data in cleaning or are excluded from the dashboard, with reasons."""
    archive = Archive(spark, data_dir)
    flagged_df = quality.flag_quality_issues(
        archive.table("ast_records"), archive.table("pathogens")
    )
    return write_dataset(
        flagged_df, resolve_output_folder(spark, out_dir), "flagged_records"
    )


def antibiotic_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug names differing only in case or surrounding spaces, which split counts and fail to match panels."""
    return quality.antibiotic_spelling_variants(Archive(spark, data_dir).lab_rows())


def snapshot_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates from overlapping downloads inflate each organism's record count."""
    archive = Archive(spark, data_dir)
    return quality.audit_duplicate_records(
        archive.table("ast_records"), archive.table("pathogens")
    )


def mixed_unit_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much disk diffusion zones and other units bias each clinical MIC summary."""
    archive = Archive(spark, data_dir)
    return quality.mixed_unit_bias(archive.records(), archive.panel("clinical"))


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the metadata join for missing geography and record fan-out."""
    archive = Archive(spark, data_dir)
    return quality.join_key_audit(archive.records(), archive.table("genomes"))


def unlisted_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names missing from the region lookup table and suggest corrections."""
    archive = Archive(spark, data_dir)
    region_countries_df = archive.table("region_countries")
    return geography.unlisted_country_names(
        archive.lab_rows(), archive.table("genomes"), region_countries_df
    )


def genome_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genome's country history with validity periods."""
    return geography.build_country_history(Archive(spark, data_dir).table("genomes"))
