"""Jobs that initialize the dashboard's store and refresh its datasets."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from micspark.analytics import cohorts, geography
from micspark.analytics.cleaning import normalize_records
from micspark.analytics.cohorts import Cohort
from micspark.analytics.sampling import COLD_START_RECORDS, limit_per_taxon
from micspark.domain import DASHBOARD_YEARS
from micspark.operators.joins import collect_small
from micspark.operators.projection import union_batches
from micspark.operators.tally import COPIES, materialize_tallies
from micspark.sources.store import Store
from micspark.sources.tables import write_datasets

log = logging.getLogger(__name__)


def cold_start(
    raw_df: DataFrame,
    pathogens: DataFrame,
    store: Store,
    limit: int = COLD_START_RECORDS,
) -> int:
    """Initialize the dashboard's store if it does not exist, and return its record count.

    A new store contains the first ``limit`` laboratory records of each pathogen, without geographic
    metadata. An existing store keeps its tables and view.
    """
    if not store.records.exists():
        store.replace_records(
            limit_per_taxon(normalize_records(raw_df, pathogens), pathogens, limit)
        )
    store.ensure_view()
    row_count = store.records.row_count()
    log.info("The store at %s holds %d records", store.root, row_count)
    return row_count


def refresh_dashboard(
    records: DataFrame,
    metadata: DataFrame,
    heatmap_panel: DataFrame,
    african_countries: DataFrame,
    folder: str,
    organisms: Sequence[str] | None = None,
    years: tuple[int, int] | None = None,
    detail_organism: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the ten dashboard datasets under ``folder``, then read them back and return them by name.

    Unset filters default from the filter options: all organisms, their full year range, and the first
    selected organism for the antibiotic ranking. An empty list of organisms is rejected.
    """
    # Fail fast on invalid filters, before reading the records.
    selected_organisms = Cohort(organisms, *(years or DASHBOARD_YEARS)).organisms

    # Nine of the ten datasets can use these two pre-aggregated counts instead of the records.
    group_cols = ["organism", "year_inserted"]
    measurement_counts, isolate_counts = materialize_tallies(
        records,
        [*group_cols, "antibiotic", "measurement_value"],
        [*group_cols, "genome_id"],
    )
    filter_options = cohorts.get_filter_options(measurement_counts)
    cohort, detail_organism = _resolve_filter_defaults(
        collect_small(filter_options), selected_organisms, years, detail_organism
    )

    medians = cohorts.panel_median_mic(measurement_counts, heatmap_panel, cohort)
    top_antibiotics = cohorts.top_antibiotics(
        measurement_counts, detail_organism, (cohort.year_from, cohort.year_to)
    )
    country_counts = geography.country_organism_counts(isolate_counts, metadata, cohort)
    # Both aggregates cover every record, so zero out the counts in one to avoid double counting.
    combined_counts = union_batches(
        measurement_counts, isolate_counts.withColumn(COPIES, lit(0))
    )
    datasets = {
        "cohort_filter_options": filter_options,
        "cohort_kpis": cohorts.compute_kpis(combined_counts, cohort),
        "cohort_by_organism": cohorts.count_by_organism(measurement_counts, cohort),
        "cohort_trend": cohorts.compute_yearly_trend(measurement_counts, cohort),
        "panel_median_mic": medians,
        "mic_matrix": cohorts.mic_matrix(medians),
        "top_antibiotics_for_organism": top_antibiotics,
        "country_breakdown": geography.country_breakdown(country_counts),
        "africa_spotlight": geography.summarize_region_by_country(
            records, metadata, african_countries, cohort
        ),
        "africa_share": geography.compute_region_share(
            isolate_counts, metadata, african_countries, cohort
        ),
    }
    return write_datasets(records.sparkSession, datasets, folder)


def _resolve_filter_defaults(
    filter_options: list[Row],
    organisms: Sequence[str] | None,
    years: tuple[int, int] | None,
    detail_organism: str | None,
) -> tuple[Cohort, str | None]:
    """Return the cohort and detail organism, defaulting unset values from the filter options."""
    available_organisms = [row.organism for row in filter_options]
    if missing_organisms := {*(organisms or ()), detail_organism} - {
        None,
        *available_organisms,
    }:
        log.warning("There are no records of %s", ", ".join(sorted(missing_organisms)))
    if years is None:
        has_years = filter_options and filter_options[0].year_min is not None
        years = (
            (filter_options[0].year_min, filter_options[0].year_max)
            if has_years
            else DASHBOARD_YEARS
        )
    return Cohort(organisms, *years), detail_organism or next(
        iter(organisms or available_organisms), None
    )
