"""Compute dashboard metrics for all saved cohorts (``schemas.COHORTS``) in one pass over the records.

A cohort is a union of (organism, year) cells, so records are pre-aggregated per cell before the join
replicates them for each matching cohort.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from micspark.analytics.cohorts import aggregate_kpis
from micspark.analytics.lookups import filter_by_panel
from micspark.functions.rounding import round_mic
from micspark.operators.joins import broadcast_if_small
from micspark.operators.quantiles import describe
from micspark.operators.tally import compute_marginal_tallies, row_count, tally
from micspark.schemas import PAIR_KEY

_CELL_KEYS = ["organism", "year_inserted"]

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_cohort_kpis(records: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute exact KPIs per cohort. Cohorts with no organisms are marked ``refused`` and have null KPIs."""
    cells = compute_marginal_tallies(records, _CELL_KEYS, "genome_id", "antibiotic")
    kpis = aggregate_kpis(_join_cohorts(cells, cohorts), "cohort_id")
    has_no_organisms = array_size("organisms") == 0
    kpi_cols = [
        when(~has_no_organisms, coalesce(name, lit(0))).alias(name)
        for name in kpis.columns[1:]
    ]
    return cohorts.join(kpis, "cohort_id", "left").select(
        "cohort_id", has_no_organisms.alias("refused"), *kpi_cols
    )


def compute_cohort_heatmaps(
    records: DataFrame, panel: DataFrame, cohorts: DataFrame, min_n: int = 10
) -> DataFrame:
    """Compute each cohort's exact median MIC for panel pairs with at least ``min_n`` MICs."""
    cells = tally(
        filter_by_panel(records, panel), *_CELL_KEYS, "antibiotic", "measurement_value"
    )
    keys = ["cohort_id", *PAIR_KEY]
    return (
        describe(_join_cohorts(cells, cohorts), keys, "measurement_value")
        .filter(col("n") >= max(min_n, 1))
        .select(*keys, round_mic(col("median")).alias("median_mic"), "n")
    )


def isolate_sketches(records: DataFrame) -> DataFrame:
    """Return the ``records`` count and a HyperLogLog sketch of ``isolates`` per organism and year."""
    # Hash IDs first because the sketch ignores empty strings.
    genome_hash = when(col("genome_id").isNotNull(), xxhash64("genome_id"))
    return records.groupBy(*_CELL_KEYS).agg(
        row_count(records).alias("records"),
        hll_sketch_agg(genome_hash, _SKETCH_PRECISION).alias("isolates"),
    )


def estimate_isolates(sketches: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Merge sketches into exact record counts and approximate distinct isolate counts per cohort with organisms."""
    metrics = (
        _join_cohorts(sketches, cohorts)
        .groupBy("cohort_id")
        .agg(
            F.sum("records").alias("total_records"),
            hll_sketch_estimate(hll_union_agg("isolates")).alias("isolates_estimate"),
        )
    )
    valid_cohorts = cohorts.filter(array_size("organisms") > 0).select("cohort_id")
    return valid_cohorts.join(metrics, "cohort_id", "left").fillna(0)


def _join_cohorts(cells: DataFrame, cohorts: DataFrame) -> DataFrame:
    organism = explode(array_distinct("organisms")).alias("organism")
    cohort_organisms = broadcast_if_small(
        cohorts.select("cohort_id", "year_from", "year_to", organism)
    )
    in_year_range = col("year_inserted").between(col("year_from"), col("year_to"))
    return cells.join(cohort_organisms, "organism").filter(in_year_range)
