"""Distributions of isolate MIC levels by drug, host, year and region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    try_divide,
    when,
)

from micspark.analytics.cohorts import DEFAULT_COHORT, Cohort
from micspark.analytics.enrichment import get_latest_metadata
from micspark.analytics.levels import (
    max_level,
    build_isolate_profiles,
    filter_valid_mics,
)
from micspark.analytics.lookups import filter_by_panel
from micspark.domain import (
    RIGHT_CENSORED_SIGNS,
    AFRICA,
    LEFT_CENSORED_SIGNS,
    REPORT_YEARS,
)
from micspark.functions.parsing import is_finite
from micspark.functions.rounding import level_to_mic
from micspark.operators.joins import broadcast_if_small
from micspark.operators.quantiles import (
    quantile,
    with_cumulative_counts,
    with_pairwise_wins,
)
from micspark.operators.tally import COPIES, tally
from micspark.schemas import ISOLATE_KEY, PAIR_KEY


def mic_distribution(records: DataFrame) -> DataFrame:
    """Count isolates per organism, antibiotic and level, with their share and the number of censored values."""
    censored_mic = when(
        col("measurement_sign").isin(*LEFT_CENSORED_SIGNS, *RIGHT_CENSORED_SIGNS),
        col("mic"),
    )
    histogram = (
        filter_valid_mics(records)
        .groupBy(*ISOLATE_KEY, "antibiotic")
        .agg(max_level(), (F.max(censored_mic) == F.max("mic")).alias("is_bound"))
        .groupBy(*PAIR_KEY, "level")
        .agg(count("*").alias(COPIES), count_if("is_bound").alias("censored"))
    )
    return with_cumulative_counts(histogram, PAIR_KEY, "level").select(
        *PAIR_KEY,
        "level",
        col(COPIES).alias("isolates"),
        "censored",
        (col(COPIES) / col("n")).alias("share"),
        (col("upto") / col("n")).alias("cumulative_share"),
    )


def mic50_mic90_by_host(
    records: DataFrame, genomes: DataFrame, min_isolates: int = 10
) -> DataFrame:
    """Compute the concentrations that inhibit 50% and 90% of isolates, per organism, antibiotic and host group."""
    keys = [*PAIR_KEY, "host_group"]
    levels = (
        build_isolate_profiles(records)
        .join(get_latest_metadata(genomes, "host_group"), "genome_id", "left")
        .select("organism", "host_group", inline("levels"))
    )
    return (
        with_cumulative_counts(tally(levels, *keys, "level"), keys, "level")
        .filter(col("n") >= min_isolates)
        .groupBy(*keys)
        .agg(
            F.max("n").alias("isolates"),
            level_to_mic(quantile("level", 1, 2)).alias("mic50"),
            level_to_mic(quantile("level", 9, 10)).alias("mic90"),
        )
    )


def mic_creep(
    records: DataFrame,
    years: tuple[int, int] = REPORT_YEARS,
    min_isolates: int = 10,
    min_years: int = 3,
) -> DataFrame:
    """Estimate the yearly MIC fold change per organism-antibiotic pair.

    Fits a linear regression of each isolate's MIC level on its first insertion year.
    """
    yearly_totals = (
        filter_valid_mics(records.filter(col("year_inserted").between(*years)))
        .groupBy(*ISOLATE_KEY, "antibiotic")
        .agg(max_level(), F.min("year_inserted").alias("year"))
        .groupBy(*PAIR_KEY, "year")
        .agg(count("*").alias("n"), F.sum("level").cast("double").alias("level_sum"))
    )
    x = (col("year") - years[0]).cast("double")
    n = F.sum("n")
    sum_x = F.sum(x * col("n"))
    sum_y = F.sum("level_sum")
    slope_numerator = n * F.sum(x * col("level_sum")) - sum_x * sum_y
    slope_denominator = n * F.sum(x * x * col("n")) - sum_x * sum_x
    return (
        yearly_totals.groupBy(*PAIR_KEY)
        .agg(
            n.alias("isolates"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            level_to_mic(sum_y / n).alias("geometric_mean_mic"),
            level_to_mic(try_divide(slope_numerator, slope_denominator)).alias(
                "yearly_fold"
            ),
            count("*").alias("years"),
        )
        .filter((col("isolates") >= min_isolates) & (col("years") >= min_years))
        .drop("years")
    )


def compare_region_to_rest(
    records: DataFrame,
    genomes: DataFrame,
    panel: DataFrame,
    region_countries: DataFrame,
    region: str = AFRICA,
) -> DataFrame:
    """Compare a region's MIC levels with the other listed countries, per organism-antibiotic pair in the panel.

    ``prob_higher`` is the probability that a regional isolate has the higher level, with ties counted as 0.5.
    """
    region_flags = region_countries.select(
        col("country").alias("isolation_country"),
        (col("region_name") == region).alias("inside"),
    )
    metadata = get_latest_metadata(genomes, "isolation_country").join(
        broadcast_if_small(region_flags), "isolation_country"
    )
    histogram = (
        build_isolate_profiles(filter_by_panel(records, panel))
        .join(metadata, "genome_id")
        .select("organism", "inside", inline("levels"))
        .groupBy(*PAIR_KEY, "level")
        .agg(count_if("inside").alias("region"), count_if(~col("inside")).alias("rest"))
    )

    def geometric_mean(count_col: str) -> Column:
        return level_to_mic(
            try_divide(F.sum(col(count_col) * col("level")), F.sum(count_col))
        )

    return (
        with_pairwise_wins(histogram, PAIR_KEY, "level", "region", "rest")
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("region").alias("region_isolates"),
            F.sum("rest").alias("rest_isolates"),
            geometric_mean("region").alias("region_geometric_mean"),
            geometric_mean("rest").alias("rest_geometric_mean"),
            try_divide(
                F.sum("wins"), F.sum("region").cast("double") * F.sum("rest")
            ).alias("prob_higher"),
        )
        .filter(col("prob_higher").isNotNull())
    )


def compute_mic_quantiles(
    records: DataFrame, cohort: Cohort = DEFAULT_COHORT, min_n: int = 10
) -> DataFrame:
    """Compute ``p25, p50, p90`` of finite record MICs per organism-antibiotic pair, by year and overall (null year).

    MICs have low cardinality, so a histogram is both smaller and faster than a quantile sketch,
    and gives exact results.
    """
    finite_mic = when(is_finite("measurement_value"), col("measurement_value")).alias(
        "mic"
    )
    keys = [*PAIR_KEY, "year_inserted"]
    yearly_counts = tally(
        cohort.select(records).filter(col("antibiotic").isNotNull()), *keys, finite_mic
    )
    counts_with_rollup = yearly_counts.withColumn(
        "year_inserted", explode(array("year_inserted", lit(None)))
    )
    return (
        with_cumulative_counts(counts_with_rollup, keys, "mic")
        .filter(col("n") >= max(min_n, 1))
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            *(quantile("mic", pct, 100).alias(f"p{pct}") for pct in (25, 50, 90)),
        )
    )
