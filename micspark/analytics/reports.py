"""Standard surveillance reports, sorted for display.

Reports accept the fact table or a pre-aggregated tally of it. MIC statistics ignore signs and pool all units,
so '<=1' counts as 1; see ``quality.mixed_unit_bias`` and ``models.distribution_fits`` for the resulting bias.
Years refer to insertion by the source service, not sample collection. Ties are broken by name, nulls last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    row_number,
)

from micspark.analytics.lookups import filter_by_panel
from micspark.domain import REPORT_YEARS
from micspark.functions.rounding import round_mic
from micspark.operators.quantiles import describe
from micspark.operators.tally import COPIES, compute_marginal_tallies, row_count
from micspark.schemas import PAIR_KEY


def records_by_organism(records: DataFrame) -> DataFrame:
    """Count records per organism as ``n``, in descending order."""
    return (
        records.groupBy("organism")
        .agg(row_count(records).alias("n"))
        .orderBy(desc("n"), "organism")
    )


def organism_summary(records: DataFrame) -> DataFrame:
    """Count records, distinct antibiotics and distinct isolates per organism."""
    return (
        compute_marginal_tallies(records, ["organism"], "antibiotic", "genome_id")
        .groupBy("organism")
        .agg(
            F.sum(COPIES).alias("total_records"),
            count("antibiotic").alias("antibiotics_tested"),
            count("genome_id").alias("unique_isolates"),
        )
        .orderBy(desc("total_records"), "organism")
    )


def top_antibiotics_per_organism(records: DataFrame, k: int = 10) -> DataFrame:
    """Return each organism's ``k`` most tested antibiotics, with or without a MIC, by descending organism total."""
    organism_window = Window.partitionBy("organism")
    drug_rank = row_number().over(
        organism_window.orderBy(desc("times_tested"), asc_nulls_last("antibiotic"))
    )
    return (
        records.groupBy(*PAIR_KEY)
        .agg(row_count(records).alias("times_tested"))
        .withColumns(
            {
                "place": drug_rank,
                "organism_records": F.sum("times_tested").over(organism_window),
            }
        )
        .filter(col("place") <= k)
        .orderBy(desc("organism_records"), "organism", "place")
        .select(*PAIR_KEY, "times_tested")
    )


def top_pairs_mic(records: DataFrame, min_n: int = 50, k: int = 15) -> DataFrame:
    """Return the mean and median MIC of the ``k`` most measured pairs with at least ``min_n`` MICs."""
    return (
        describe(records, PAIR_KEY, "measurement_value")
        .filter(col("n") >= max(min_n, 1))
        .select(
            *PAIR_KEY,
            col("n").alias("times_tested"),
            col("n").alias("has_mic_value"),
            round_mic(col("mean")).alias("mean_mic"),
            round_mic(col("median")).alias("median_mic"),
        )
        .orderBy(desc("times_tested"), "organism", asc_nulls_last("antibiotic"))
        .limit(k)
    )


def yearly_coverage(
    records: DataFrame, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Count records by insertion year and organism. Years without records are omitted."""
    return (
        records.filter(col("year_inserted").between(*years))
        .groupBy("year_inserted", "organism")
        .agg(row_count(records).alias("records"))
        .orderBy("year_inserted", desc("records"), "organism")
    )


def typing_methods(records: DataFrame) -> DataFrame:
    """How often each laboratory method is used, and for how many organisms."""
    return (
        records.filter(col("laboratory_typing_method").isNotNull())
        .groupBy("laboratory_typing_method")
        .agg(
            row_count(records).alias("n"),
            count_distinct("organism").alias("organisms_covered"),
        )
        .orderBy(desc("n"), "laboratory_typing_method")
    )


def clinical_pairs_mic(
    records: DataFrame, panel: DataFrame, min_n: int = 10
) -> DataFrame:
    """Return the minimum, median, maximum and mean MIC of each panel pair with at least ``min_n`` MICs."""
    return compute_pair_mic_statistics(filter_by_panel(records, panel), min_n).orderBy(
        *PAIR_KEY
    )


def compute_pair_mic_statistics(records: DataFrame, min_n: int) -> DataFrame:
    """Return ``n`` and the rounded ``mic_min, mic_median, mic_max, mic_mean`` per pair, unsorted."""
    metric_cols = [
        round_mic(col(name)).alias(f"mic_{name}")
        for name in ("min", "median", "max", "mean")
    ]
    stats = describe(records, PAIR_KEY, "measurement_value")
    return stats.filter(col("n") >= max(min_n, 1)).select(*PAIR_KEY, "n", *metric_cols)
