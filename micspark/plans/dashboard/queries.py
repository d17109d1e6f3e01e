"""Dashboard queries. The default cohort covers all organisms and the years 2000 to 2026."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from micspark.analytics import cohorts, enrichment, geography, lookups, saved_cohorts
from micspark.analytics.cohorts import DEFAULT_COHORT, Cohort
from micspark.domain import AFRICA, DASHBOARD_YEARS
from micspark.jobs import dashboard
from micspark.operators.projection import union_batches
from micspark.operators.tally import total
from micspark.plans.archive import Archive, resolve_output_folder, get_output_store
from micspark.schemas import RECORDS

# The two pathogens most closely monitored for carbapenem resistance, over the standard extract's year range.
EXTRACT_COHORT = Cohort(
    ("Acinetobacter baumannii", "Klebsiella pneumoniae"), 2015, 2022
)

_COUNT_COLUMNS = {"total_records", "records", "n", "times_tested", "region_records"}


def dashboard_cold_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a lightweight store of 5,000 records per pathogen if none exists, and return its fact table."""
    archive = Archive(spark, data_dir)
    store = get_output_store(spark, out_dir)
    dashboard.cold_start(
        archive.table("ast_records"), archive.table("pathogens"), store
    )
    return store.records.read()


def refresh_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all ten dashboard datasets, and return the row count and underlying record count of each."""
    archive = Archive(spark, data_dir)
    datasets = dashboard.refresh_dashboard(
        archive.records(),
        archive.table("genomes"),
        archive.panel("heatmap"),
        archive.region(AFRICA),
        resolve_output_folder(spark, out_dir),
    )
    return union_batches(
        *(_summarize_dataset_size(name, dataset) for name, dataset in datasets.items())
    )


def cohort_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisms and year range available in the dashboard filters."""
    return cohorts.get_filter_options(Archive(spark, data_dir).records())


def cohort_extract(
    spark: SparkSession, data_dir: str, cohort: Cohort = EXTRACT_COHORT
) -> DataFrame:
    """Return a cohort's cleaned records."""
    return cohort.select(Archive(spark, data_dir).records())


def clinical_panel_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records used in the MIC statistics of clinically critical organism-antibiotic pairs."""
    archive = Archive(spark, data_dir)
    return lookups.filter_by_panel(archive.records(), archive.panel("clinical")).select(
        *RECORDS.names
    )


def africa_extract(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return a cohort's enriched records from African countries, as summarized by ``africa_spotlight``."""
    archive = Archive(spark, data_dir)
    african_genomes = lookups.filter_by_region(
        archive.table("genomes"), archive.region(AFRICA)
    )
    return enrichment.enrich_records(
        cohort.select(archive.records()), african_genomes
    ).dropna(subset=["isolation_country"])


def cohort_kpis(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Count a cohort's records and its distinct isolates, antibiotics and years."""
    return cohorts.compute_kpis(Archive(spark, data_dir).records(), cohort)


def cohort_by_organism(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Count a cohort's records per organism."""
    return cohorts.count_by_organism(Archive(spark, data_dir).records(), cohort)


def cohort_trend(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Count a cohort's records per insertion year and organism."""
    return cohorts.compute_yearly_trend(Archive(spark, data_dir).records(), cohort)


def panel_median_mic(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute a cohort's median MIC for each organism-antibiotic pair in the heatmap panel."""
    archive = Archive(spark, data_dir)
    return cohorts.panel_median_mic(archive.records(), archive.panel("heatmap"), cohort)


def mic_matrix(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Pivot a cohort's median MICs into an organism-by-antibiotic matrix."""
    return cohorts.mic_matrix(panel_median_mic(spark, data_dir, cohort))


def top_antibiotics_for_organism(
    spark: SparkSession,
    data_dir: str,
    organism: str | None = None,
    years: tuple[int, int] = DASHBOARD_YEARS,
) -> DataFrame:
    """Return an organism's 15 most tested antibiotics. Defaults to the first organism by name."""
    return cohorts.top_antibiotics(Archive(spark, data_dir).records(), organism, years)


def country_organism_counts(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Count a cohort's enriched records per country and organism, sorted by descending count."""
    return _count_by_country(Archive(spark, data_dir), cohort).orderBy(
        desc("records"), "isolation_country", "organism"
    )


def country_totals(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Count a cohort's enriched records per country for the choropleth map."""
    return geography.country_totals(_count_by_country(Archive(spark, data_dir), cohort))


def country_breakdown(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return each country's total record count with a per-organism breakdown for the map label."""
    return geography.country_breakdown(
        _count_by_country(Archive(spark, data_dir), cohort)
    )


def africa_spotlight(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return a cohort's record count and median MIC per African country and organism."""
    archive = Archive(spark, data_dir)
    return geography.summarize_region_by_country(
        archive.records(), archive.table("genomes"), archive.region(AFRICA), cohort
    )


def africa_share(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return Africa's record count, reporting countries and share of a cohort."""
    archive = Archive(spark, data_dir)
    return geography.compute_region_share(
        archive.records(), archive.table("genomes"), archive.region(AFRICA), cohort
    )


def saved_cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for every saved cohort."""
    archive = Archive(spark, data_dir)
    return saved_cohorts.compute_cohort_kpis(
        archive.records(), archive.table("cohorts")
    )


def saved_cohort_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heatmap cells for every saved cohort."""
    archive = Archive(spark, data_dir)
    return saved_cohorts.compute_cohort_heatmaps(
        archive.records(), archive.panel("heatmap"), archive.table("cohorts")
    )


def _count_by_country(archive: Archive, cohort: Cohort) -> DataFrame:
    return geography.country_organism_counts(
        archive.records(), archive.table("genomes"), cohort
    )


def _summarize_dataset_size(name: str, dataset: DataFrame) -> DataFrame:
    count_cols = _COUNT_COLUMNS.intersection(dataset.columns)
    record_count = total(count_cols.pop()) if count_cols else lit(None).cast("long")
    return dataset.agg(
        lit(name).alias("dataset"),
        count("*").alias("row_count"),
        record_count.alias("records"),
    )
