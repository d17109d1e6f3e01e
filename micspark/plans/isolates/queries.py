"""Isolate-level MIC queries: distributions, agreement, profiles and clusters."""

from pyspark.sql import DataFrame, SparkSession

from micspark.analytics import agreement, antibiograms, distributions, outbreaks
from micspark.analytics.cleaning import parse_fields
from micspark.plans.archive import Archive


def mic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count isolates per doubling dilution for each organism and antibiotic."""
    return distributions.mic_distribution(Archive(spark, data_dir).records())


def mic50_mic90_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MIC50 and MIC90 for human, animal and environmental isolates."""
    archive = Archive(spark, data_dir)
    return distributions.mic50_mic90_by_host(
        archive.records(), archive.table("genomes")
    )


def mic_creep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual fold change in MIC for each organism-antibiotic pair."""
    return distributions.mic_creep(Archive(spark, data_dir).records())


def africa_vs_rest_mic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MICs in Africa with the rest of the world for each clinically critical organism-antibiotic pair."""
    archive = Archive(spark, data_dir)
    comparison = distributions.compare_region_to_rest(
        archive.records(),
        archive.table("genomes"),
        archive.panel("clinical"),
        archive.table("region_countries"),
    )
    return comparison.withColumnsRenamed(
        {
            "region_isolates": "africa_isolates",
            "region_geometric_mean": "africa_geometric_mean",
        }
    )


def lab_vs_predicted_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between computational predictions and laboratory MICs for the same isolates."""
    return agreement.compare_lab_to_predicted(
        parse_fields(Archive(spark, data_dir).labelled_rows())
    )


def typing_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How laboratory methods differ on isolates that more than one of them measured."""
    return agreement.typing_method_agreement(Archive(spark, data_dir).records())


def retest_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat tests whose MIC changed by more than one dilution."""
    return agreement.retest_discrepancies(
        parse_fields(Archive(spark, data_dir).lab_rows())
    )


def isolate_antibiograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each isolate's MIC profile and the number of drugs with an elevated MIC."""
    return antibiograms.isolate_antibiograms(Archive(spark, data_dir).records())


def drug_mic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MIC correlations between antibiotics across each organism's isolates."""
    return antibiograms.drug_mic_correlation(Archive(spark, data_dir).records())


def frequent_elevated_drug_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of antibiotics with elevated MICs in the same isolate."""
    return antibiograms.find_frequent_elevated_drug_sets(
        Archive(spark, data_dir).records()
    )


def similar_isolates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each isolate's five nearest neighbours by MIC profile on the heatmap panel."""
    archive = Archive(spark, data_dir)
    return antibiograms.find_similar_isolates(
        archive.records(), archive.panel("heatmap")
    )


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of isolates linked by a shared country, close collection times and matching MIC profiles."""
    archive = Archive(spark, data_dir)
    return outbreaks.find_outbreak_clusters(archive.records(), archive.table("genomes"))
