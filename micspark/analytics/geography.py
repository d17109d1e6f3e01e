"""Geographic analytics: world map aggregates, regional summaries and country change history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    format_number,
    format_string,
    levenshtein,
    lower,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from micspark.analytics.cohorts import DEFAULT_COHORT, Cohort
from micspark.analytics.enrichment import count_enriched_records
from micspark.analytics.lookups import filter_by_region
from micspark.functions.dates import epoch_hour
from micspark.functions.rounding import percent_of, round_mic
from micspark.operators.joins import as_struct_array
from micspark.operators.quantiles import describe
from micspark.operators.skew import HOT_KEY_ROWS, hot_keys
from micspark.operators.tally import COPIES, row_count, total
from micspark.operators.timeline import with_adjacent_events
from micspark.schemas import COUNTRY


def country_organism_counts(
    records: DataFrame, metadata: DataFrame, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Count the cohort's enriched records by country and organism, excluding null countries."""
    enriched = count_enriched_records(cohort.select(records), metadata, "organism")
    with_country = enriched.filter(col(COUNTRY).isNotNull())
    return with_country.groupBy(COUNTRY, "organism").agg(F.sum(COPIES).alias("records"))


def country_totals(counts: DataFrame) -> DataFrame:
    """Sum the output of ``country_organism_counts`` per country, sorted by country."""
    return (
        counts.groupBy(COUNTRY)
        .agg(F.sum("records").alias("total_records"))
        .orderBy(COUNTRY)
    )


def country_breakdown(counts: DataFrame) -> DataFrame:
    """Return each country's total and a map ``hover`` label listing its organisms by descending count.

    The label is HTML, and the country name is not escaped.
    """

    def format_hover_line(entry: Column) -> Column:
        return format_string(
            "  %s: %s", entry["organism"], format_number(entry["records"], 0)
        )

    ranked = sort_array(
        collect_list(struct((-col("records")).alias("order"), "organism", "records"))
    )
    hover = concat_ws(
        "<br>",
        format_string("<b>%s</b>", COUNTRY),
        transform(ranked, format_hover_line),
    )
    return counts.groupBy(COUNTRY).agg(
        F.sum("records").alias("total_records"), hover.alias("hover")
    )


def summarize_region_by_country(
    records: DataFrame,
    metadata: DataFrame,
    region: DataFrame,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Return a region's record counts (with or without a MIC) and all-drug median MIC by country and organism."""
    region_metadata = filter_by_region(metadata, region)
    enriched = count_enriched_records(
        cohort.select(records), region_metadata, "organism", "measurement_value"
    )
    keys = [COUNTRY, "organism"]
    return (
        describe(enriched.filter(col(COUNTRY).isNotNull()), keys, "measurement_value")
        .select(
            *keys,
            col("rows").alias("records"),
            round_mic(col("median")).alias("median_mic")
        )
        .orderBy(desc("records"), *keys)
    )


def compute_region_share(
    records: DataFrame,
    metadata: DataFrame,
    region: DataFrame,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Return a region's enriched record count, reporting country count and percentage of cohort records."""
    enriched = count_enriched_records(
        cohort.select(records), filter_by_region(metadata, region)
    )
    region_record_count = row_count(enriched, col(COUNTRY).isNotNull())
    return enriched.agg(
        region_record_count.alias("region_records"),
        count_distinct(COUNTRY).alias("region_countries"),
        percent_of(region_record_count, total("own_copies")).alias("pct_of_global"),
    )


def unlisted_country_names(
    records: DataFrame,
    metadata: DataFrame,
    region_countries: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Count records for country names in no region list, suggesting the closest match within ``max_edits``."""
    known_countries = region_countries.select(col("country").alias(COUNTRY))
    unmatched_counts = (
        count_enriched_records(
            records, metadata.join(known_countries, COUNTRY, "left_anti")
        )
        .filter(col(COUNTRY).isNotNull())
        .groupBy(COUNTRY)
        .agg(F.sum(COPIES).alias("records"), count("*").alias("isolates"))
    )

    def score_candidate(entry: Column) -> Column:
        distance = levenshtein(
            lower(trim(COUNTRY)), lower(trim(entry[COUNTRY])), max_edits
        )
        return when(
            distance >= 0,
            struct(distance.alias("edits"), entry[COUNTRY].alias("suggestion")),
        )

    return (
        unmatched_counts.withColumn("listed", as_struct_array(known_countries))
        .withColumn("nearest", array_min(transform("listed", score_candidate)))
        .select(COUNTRY, "records", "isolates", "nearest.suggestion", "nearest.edits")
    )


def build_country_history(
    genomes: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each genome's country so that earlier maps can be reproduced.

    ``valid_to`` is exclusive, and null for the current version. Ties on ``fetched_at`` resolve to the
    maximum country value. A null country is tracked like any other value.
    """
    skewed_keys = hot_keys(genomes, ["genome_id"], hot_rows)

    def with_adjacent_rows(df: DataFrame) -> DataFrame:
        return with_adjacent_events(
            df,
            ["genome_id"],
            "fetched_at",
            [COUNTRY],
            epoch_hour("fetched_at"),
            skewed_keys,
        )

    observations = genomes.groupBy("genome_id", "fetched_at").agg(
        F.max(COUNTRY).alias(COUNTRY)
    )
    has_changed = col("previous").isNull() | ~col("previous")[COUNTRY].eqNullSafe(
        col(COUNTRY)
    )
    changes = with_adjacent_rows(observations).filter(has_changed)
    return with_adjacent_rows(changes).select(
        "genome_id",
        col("position").cast("int").alias("version"),
        COUNTRY,
        col("fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
    )
