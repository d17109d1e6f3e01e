"""Surveillance coverage by organism, year, country and drug.

Each genome's country comes from its latest metadata row to avoid join fan-out, so ``genomes`` must have
a ``fetched_at`` column.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    grouping_id,
    inline,
    lead,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from micspark.analytics.cohorts import DEFAULT_COHORT, Cohort
from micspark.analytics.enrichment import get_latest_metadata
from micspark.analytics.lookups import get_panel_drugs
from micspark.domain import DASHBOARD_YEARS, REPORT_YEARS
from micspark.operators.joins import as_struct_array, broadcast_if_small
from micspark.operators.quantiles import describe
from micspark.operators.tally import COPIES, row_count, tally
from micspark.schemas import COUNTRY, ISOLATE_KEY

_DIMENSIONS = ["organism", "year_inserted", COUNTRY]


def coverage_cube(records: DataFrame, genomes: DataFrame) -> DataFrame:
    """Compute exact record, isolate and antibiotic counts by organism, year and country, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for organism, 2 for year and 1 for country.
    """
    member_keys = ["footprint", "antibiotic"]
    return (
        _build_cube_members(records, genomes)
        .groupingSets(
            [[*member_keys, *subset] for subset in _powerset(_DIMENSIONS)],
            *member_keys,
            *_DIMENSIONS
        )
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("records").alias("records"),
            F.max("isolates").alias("isolates"),
        )
        .groupBy("rolled_up", *_DIMENSIONS)
        .agg(
            F.sum("records").alias("records"),
            F.sum("isolates").alias("isolates"),
            count("antibiotic").alias("antibiotics"),
        )
    )


def isolate_growth(
    records: DataFrame, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Compute record counts, their year-over-year change, and new and cumulative isolates per organism and year.

    Every year from an organism's first to its last is included.
    """
    year = col("year_inserted")
    is_new = col("genome_id").isNotNull() & (
        year == F.min(year).over(Window.partitionBy(*ISOLATE_KEY))
    )
    yearly_counts = (
        tally(records.filter(year.between(*years)), *ISOLATE_KEY, "year_inserted")
        .withColumn("is_new", is_new)
        .groupBy("organism", "year_inserted")
        .agg(F.sum(COPIES).alias("records"), count_if("is_new").alias("new_isolates"))
    )
    year_window = Window.partitionBy("organism").orderBy("year_inserted")
    return _fill_missing_years(yearly_counts, "records", "new_isolates").select(
        "organism",
        "year_inserted",
        "records",
        (col("records") - F.lag("records").over(year_window)).alias("records_change"),
        "new_isolates",
        F.sum("new_isolates").over(year_window).alias("cumulative_isolates"),
    )


def surveillance_gaps(
    records: DataFrame,
    genomes: DataFrame,
    pathogens: DataFrame,
    region_countries: DataFrame,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Return record and isolate counts (0 if no data) and the latest year for every listed country and pathogen."""
    reported = (
        cohort.select(records)
        .groupBy("genome_id", "taxon_id")
        .agg(
            row_count(records).alias("records"),
            F.max("year_inserted").alias("last_year"),
        )
        .join(get_latest_metadata(genomes, COUNTRY), "genome_id")
        .groupBy(col(COUNTRY).alias("country"), "taxon_id")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("isolates"),
            F.max("last_year").alias("last_year"),
        )
    )
    exploded_pathogens = inline(
        as_struct_array(pathogens.select("taxon_id", "organism"))
    )
    expected = region_countries.select("country", "region_name", exploded_pathogens)
    return expected.join(reported, ["country", "taxon_id"], "left").fillna(
        0, ["records", "isolates"]
    )


def panel_completeness(
    records: DataFrame, genomes: DataFrame, panel: DataFrame
) -> DataFrame:
    """Count isolates tested for all, and for none, of their organism's panel drugs, per organism and country."""
    panel_drug = when(array_contains("drugs", col("antibiotic")), col("antibiotic"))
    return (
        records.filter(col("genome_id").isNotNull())
        .join(broadcast_if_small(get_panel_drugs(panel)), "organism")
        .select(
            *ISOLATE_KEY,
            array_size("drugs").alias("panel_size"),
            panel_drug.alias("drug")
        )
        .groupBy(*ISOLATE_KEY, "panel_size")
        .agg(array_size(collect_set("drug")).alias("tested"))
        .join(get_latest_metadata(genomes, COUNTRY), "genome_id", "left")
        .groupBy("organism", COUNTRY)
        .agg(
            count("*").alias("isolates"),
            count_if(col("tested") == col("panel_size")).alias("complete_isolates"),
            count_if(col("tested") == 0).alias("untested_isolates"),
            avg("tested").alias("mean_panel_drugs"),
        )
    )


def reporting_lag(
    records: DataFrame, genomes: DataFrame, years: tuple[int, int] = DASHBOARD_YEARS
) -> DataFrame:
    """Summarize the lag in years between an isolate's collection and its first record, per country.

    Negative lags indicate date errors; they are counted but excluded from the median and maximum.
    """
    first_years = (
        records.filter(col("year_inserted").between(*years))
        .groupBy("genome_id")
        .agg(F.min("year_inserted").alias("first_year"))
    )
    dated_genomes = get_latest_metadata(genomes, COUNTRY, "collection_date").filter(
        col("collection_date").rlike(r"\A[0-9]{4}")
    )
    lag = col("first_year") - substring("collection_date", 1, 4).try_cast("int")
    lags = first_years.join(dated_genomes, "genome_id").select(
        COUNTRY, when(lag >= 0, lag).alias("lag")
    )
    return describe(lags, [COUNTRY], "lag").select(
        COUNTRY,
        col("rows").alias("isolates"),
        (col("rows") - col("n")).alias("negative_lags"),
        col("median").alias("median_lag"),
        col("max").alias("max_lag"),
    )


def _build_cube_members(records: DataFrame, genomes: DataFrame) -> DataFrame:
    """Return one row per ``antibiotic`` and one row of counts per ``footprint`` for each finest-grain cube cell.

    A genome's footprint is a hash of the cells it occurs in. Genomes with the same footprint contribute to the
    same subtotals, so they can be pre-aggregated and the cube expands footprints instead of individual genomes.
    """
    isolate_years = (
        records.groupBy(*ISOLATE_KEY, "year_inserted")
        .agg(
            row_count(records).alias("records"),
            collect_set("antibiotic").alias("drugs"),
        )
        .join(get_latest_metadata(genomes, COUNTRY), "genome_id", "left")
    )
    cells = sort_array(
        collect_list(struct(*_DIMENSIONS)).over(Window.partitionBy("genome_id"))
    )
    is_genome_row = col("antibiotic").isNull()
    return (
        isolate_years.withColumn("footprint", unhex(sha2(to_json(cells), 256)))
        .withColumn("antibiotic", explode(array_append("drugs", lit(None))))
        .groupBy(
            *_DIMENSIONS,
            when(is_genome_row, col("footprint")).alias("footprint"),
            "antibiotic"
        )
        .agg(
            F.sum(when(is_genome_row, col("records"))).alias("records"),
            count(when(is_genome_row, col("genome_id"))).alias("isolates"),
        )
    )


def _powerset(names: list[str]) -> list[tuple[str, ...]]:
    return [
        subset for size in range(len(names) + 1) for subset in combinations(names, size)
    ]


def _fill_missing_years(yearly_counts: DataFrame, *count_cols: str) -> DataFrame:
    """Add zero-filled rows for missing years between each organism's first and last year."""
    year = col("year_inserted")
    next_year = lead(year).over(Window.partitionBy("organism").orderBy(year))

    def zero_fill(name: str) -> Column:
        return when(col("each_year") == year, col(name)).otherwise(0).alias(name)

    return (
        yearly_counts.withColumn("until", coalesce(next_year - 1, year))
        .withColumn("each_year", explode(sequence(year, "until")))
        .select(
            "organism",
            *map(zero_fill, count_cols),
            col("each_year").alias("year_inserted")
        )
    )
