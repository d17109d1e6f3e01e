"""Dashboard metrics for a cohort of selected organisms and years.

Like the standard reports, these accept the fact table or a pre-aggregated tally of it, and ignore signs and units.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    explode,
    sort_array,
    when,
)

from micspark.analytics.lookups import filter_by_panel
from micspark.analytics.reports import compute_pair_mic_statistics
from micspark.domain import DASHBOARD_YEARS, HEATMAP_DRUGS
from micspark.operators.tally import COPIES, compute_marginal_tallies, row_count, total
from micspark.schemas import PAIR_KEY


@dataclass(frozen=True)
class Cohort:
    """A filter on organisms (None for all) and an inclusive range of insertion years."""

    organisms: Sequence[str] | None = None
    year_from: int = DASHBOARD_YEARS[0]
    year_to: int = DASHBOARD_YEARS[1]

    def __post_init__(self) -> None:
        if isinstance(self.organisms, str):
            raise TypeError("organisms is a list of names, not one name")
        if self.organisms is not None and len(self.organisms) == 0:
            raise ValueError("A cohort needs at least one organism")
        if self.year_from > self.year_to:
            raise ValueError(
                f"A cohort cannot run from {self.year_from} back to {self.year_to}"
            )

    def select(self, records: DataFrame) -> DataFrame:
        """Filter ``records`` to this cohort. Rows with a null year are always excluded."""
        in_range = records.filter(
            col("year_inserted").between(self.year_from, self.year_to)
        )
        return (
            in_range
            if self.organisms is None
            else in_range.filter(col("organism").isin(*self.organisms))
        )


DEFAULT_COHORT = Cohort()


def get_filter_options(
    records: DataFrame, years: tuple[int, int] = DASHBOARD_YEARS
) -> DataFrame:
    """Return all organisms in sorted order, each with the global minimum and maximum year within ``years``."""
    year = when(col("year_inserted").between(*years), col("year_inserted"))
    summary = (
        records.select("organism", "year_inserted")
        .distinct()
        .agg(
            sort_array(collect_set("organism")).alias("organisms"),
            F.min(year).alias("year_min"),
            F.max(year).alias("year_max"),
        )
    )
    return summary.select(
        explode("organisms").alias("organism"), "year_min", "year_max"
    )


def compute_kpis(records: DataFrame, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Return the cohort's four KPIs as a single row."""
    return aggregate_kpis(cohort.select(records))


def aggregate_kpis(records: DataFrame, *keys: str) -> DataFrame:
    """Count records and distinct isolates, antibiotics and years, overall or grouped by ``keys``."""
    marginal_counts = compute_marginal_tallies(
        records, keys, "genome_id", "antibiotic", "year_inserted"
    )
    return marginal_counts.groupBy(*keys).agg(
        total(COPIES).alias("total_records"),
        count("genome_id").alias("unique_isolates"),
        count("antibiotic").alias("antibiotics_tracked"),
        count("year_inserted").alias("years_covered"),
    )


def count_by_organism(records: DataFrame, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Count records per organism, sorted by descending count."""
    counts = (
        cohort.select(records)
        .groupBy("organism")
        .agg(row_count(records).alias("records"))
    )
    return counts.orderBy(desc("records"), "organism")


def compute_yearly_trend(
    records: DataFrame, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Count records per insertion year and organism, in chronological order."""
    keys = ["year_inserted", "organism"]
    return (
        cohort.select(records)
        .groupBy(*keys)
        .agg(row_count(records).alias("records"))
        .orderBy(*keys)
    )


def panel_median_mic(
    records: DataFrame,
    panel: DataFrame,
    cohort: Cohort = DEFAULT_COHORT,
    min_n: int = 10,
) -> DataFrame:
    """Compute the heatmap's median MIC for each organism-antibiotic pair in the panel with at least ``min_n`` MICs."""
    statistics = compute_pair_mic_statistics(
        filter_by_panel(cohort.select(records), panel), min_n
    )
    return statistics.select(*PAIR_KEY, col("mic_median").alias("median_mic"), "n")


def mic_matrix(
    medians: DataFrame, antibiotics: Sequence[str] = HEATMAP_DRUGS
) -> DataFrame:
    """Pivot ``panel_median_mic`` to one row per organism and one column per antibiotic, keeping all-null columns."""
    pivot_cols = [
        F.max(when(col("antibiotic") == drug, col("median_mic"))).alias(drug)
        for drug in antibiotics
    ]
    return medians.groupBy("organism").agg(*pivot_cols).orderBy("organism")


def top_antibiotics(
    records: DataFrame,
    organism: str | None = None,
    years: tuple[int, int] = DASHBOARD_YEARS,
    k: int = 15,
) -> DataFrame:
    """Return the ``k`` most tested antibiotics for ``organism`` (default: the first in ``records`` by name)."""
    selected_organism = (
        records.agg(F.min("organism")).scalar() if organism is None else organism
    )
    return (
        records.filter(
            (col("organism") == selected_organism)
            & col("year_inserted").between(*years)
        )
        .groupBy("antibiotic")
        .agg(row_count(records).alias("times_tested"))
        .orderBy(desc("times_tested"), asc_nulls_last("antibiotic"))
        .limit(k)
    )
