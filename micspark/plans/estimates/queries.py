"""Estimation and model queries. Their outputs are stored separately from the laboratory results."""

from pyspark.sql import DataFrame, SparkSession

from micspark.analytics import distributions, publications, sampling, saved_cohorts
from micspark.models import (
    classification,
    clustering,
    country_effects,
    distribution_fits,
    elevation_risk,
    forecasting,
    imputation,
    wild_type,
)
from micspark.plans.archive import Archive, resolve_output_folder, get_output_store
from micspark.sources.tables import write_dataset


def sample_whole_isolates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Sample isolates stratified by organism, write all their records as a fact table, and return the selection."""
    records = Archive(spark, data_dir).records()
    store = get_output_store(spark, out_dir)
    sample = store.save_audits(
        {"isolate_draw": sampling.sample_isolates(records, share, seed)}
    )["isolate_draw"]
    store.replace_records(sampling.get_sampled_records(records, sample))
    return sample


def approx_cohort_isolates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per organism and year, and use them to estimate each saved cohort's distinct isolate count."""
    archive = Archive(spark, data_dir)
    sketches = saved_cohorts.isolate_sketches(archive.records())
    stored_sketches = write_dataset(
        sketches, resolve_output_folder(spark, out_dir), "isolate_sketches"
    )
    return saved_cohorts.estimate_isolates(stored_sketches, archive.table("cohorts"))


def approx_mic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate MIC quantiles for each organism-antibiotic pair, per year and across all years."""
    return distributions.compute_mic_quantiles(Archive(spark, data_dir).records())


def approx_dominant_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the genomes and publications that contribute enough records to bias pooled statistics."""
    sources = publications.find_dominant_sources(Archive(spark, data_dir).lab_rows())
    return sources.withColumnRenamed("records", "records_estimate")


def median_mic_confidence(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the median MIC level of each pair in the heatmap panel."""
    archive = Archive(spark, data_dir)
    return distribution_fits.bootstrap_median_mic(
        archive.records(), archive.panel("heatmap"), seed=seed
    )


def censored_mic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the location and scale of each MIC distribution, treating '<' and '>' values as censored."""
    return distribution_fits.fit_censored_mic(Archive(spark, data_dir).records())


def mic_subpopulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each organism-antibiotic pair's isolates into low-MIC and high-MIC subpopulations."""
    return distribution_fits.fit_mic_subpopulations(Archive(spark, data_dir).records())


def wild_type_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper MIC cutoff of the wild-type population for each organism-antibiotic pair."""
    return wild_type.estimate_wild_type_cutoffs(Archive(spark, data_dir).records())


def country_adjusted_mic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate MICs per country, adjusted for the mix of organisms and antibiotics tested."""
    archive = Archive(spark, data_dir)
    return country_effects.estimate_country_adjusted_mic(
        archive.records(), archive.table("genomes")
    )


def impute_untested_mics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute each isolate's MIC level for every heatmap drug. Writes the estimates and their holdout error."""
    archive = Archive(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    estimates = imputation.impute_levels(archive.records(), archive.panel("heatmap"))
    estimates = write_dataset(estimates, folder, "imputed_levels")
    write_dataset(imputation.imputation_error(estimates), folder, "imputation_error")
    return estimates


def predict_elevated_mic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict elevated clinical MICs from country and host. Writes the predictions and their holdout metrics."""
    archive = Archive(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    predictions = elevation_risk.predict_elevated(
        archive.records(), archive.table("genomes"), archive.panel("clinical")
    )
    predictions = write_dataset(predictions, folder, "elevation_risks")
    write_dataset(
        elevation_risk.prediction_quality(predictions), folder, "prediction_quality"
    )
    return predictions.drop("baseline")


def cluster_antibiograms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each isolate to one of four MIC profile clusters. Writes each cluster's size and mean profile."""
    archive = Archive(spark, data_dir)
    assignments, clusters = clustering.cluster_profiles(
        archive.records(), archive.panel("heatmap")
    )
    write_dataset(clusters, resolve_output_folder(spark, out_dir), "typical_profiles")
    return assignments


def classify_unknown_organisms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each isolate's pathogen from its MIC profile. Writes the predictions and their holdout accuracy."""
    folder = resolve_output_folder(spark, out_dir)
    predictions = classification.classify_organisms(Archive(spark, data_dir).records())
    predictions = write_dataset(predictions, folder, "suggested_organisms")
    write_dataset(
        classification.classification_accuracy(predictions),
        folder,
        "classification_accuracy",
    )
    return predictions


def forecast_record_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's record count per organism, and flag whether the latest year was below expectations."""
    return forecasting.forecast_record_volume(Archive(spark, data_dir).records())
