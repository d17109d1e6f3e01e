"""Data quality audits for values lost in cleaning, duplicate records and unmatched join keys."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    first,
    inline,
    isnan,
    lit,
    struct,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from micspark.analytics.cleaning import filter_lab_records, with_organism
from micspark.analytics.lookups import filter_by_panel
from micspark.domain import DASHBOARD_YEARS, MIC_UNIT, ZONE_UNIT
from micspark.functions.parsing import insertion_year, is_finite, mic_value
from micspark.operators.joins import broadcast_if_small
from micspark.operators.projection import with_column_evaluated_once
from micspark.operators.quantiles import describe
from micspark.operators.tally import COPIES, tally
from micspark.schemas import ISOLATE_KEY, PAIR_KEY


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name, null_count, row_count`` per column in one pass. NaN counts as null; '' does not."""

    def count_nulls(field: StructField) -> Column:
        value = col("`" + field.name.replace("`", "``") + "`")
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        is_missing = value.isNull() | isnan(value) if is_float else value.isNull()
        return struct(
            lit(field.name).alias("column_name"),
            count_if(is_missing).alias("null_count"),
        )

    counts = df.agg(
        array(*map(count_nulls, df.schema)).alias("columns"),
        count("*").alias("row_count"),
    )
    return counts.select(inline("columns"), "row_count")


def flag_quality_issues(
    raw: DataFrame, pathogens: DataFrame, years: tuple[int, int] = DASHBOARD_YEARS
) -> DataFrame:
    """Return raw lab records that lose data in cleaning or are excluded from the dashboard, with ``reasons``."""
    value, year = col("value"), col("year")
    rules = {
        "no_id": col("id").isNull(),
        "no_genome": col("genome_id").isNull(),
        "no_antibiotic": col("antibiotic").isNull(),
        "unknown_taxon": col("organism").isNull(),
        "unreadable_value": col("measurement_value").isNotNull() & value.isNull(),
        "impossible_value": (value <= 0) | ~is_finite(value),
        "no_year": year.isNull(),
        "year_out_of_range": ~year.between(*years),
    }
    parsed = (
        filter_lab_records(raw)
        .join(broadcast_if_small(pathogens), "taxon_id", "left")
        .withColumns(
            {
                "value": mic_value("measurement_value"),
                "year": insertion_year("date_inserted"),
            }
        )
    )
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    output_cols = [
        "genome_id",
        "taxon_id",
        "antibiotic",
        "measurement_value",
        "date_inserted",
        "fetched_at",
    ]
    flagged = with_column_evaluated_once(parsed, "reasons", reasons).filter(
        col("reasons") != ""
    )
    return flagged.select(col("id").alias("record_id"), *output_cols, "reasons")


def antibiotic_spelling_variants(records: DataFrame) -> DataFrame:
    """Find drug names that differ only in ASCII case or surrounding spaces, with their most common spelling."""
    name_window = Window.partitionBy("folded")
    normalized_name = translate(
        trim("antibiotic"), string.ascii_uppercase, string.ascii_lowercase
    )
    most_common_spelling = first("antibiotic").over(
        name_window.orderBy(desc(COPIES), "antibiotic")
    )
    return (
        tally(records.filter(col("antibiotic").isNotNull()), "antibiotic")
        .withColumn("folded", normalized_name)
        .withColumns(
            {
                "usual_spelling": most_common_spelling,
                "spellings": count("*").over(name_window),
            }
        )
        .filter(col("spellings") > 1)
        .select("antibiotic", "folded", "usual_spelling", col(COPIES).alias("records"))
    )


def audit_duplicate_records(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Count duplicate lab rows from overlapping downloads, and revised records, per organism."""
    has_id = col("id").isNotNull()
    # Wrap the value in a struct so that min and max compare nulls instead of ignoring them.
    value_struct = struct("measurement_value")
    per_record = (
        with_organism(filter_lab_records(raw), pathogens)
        .groupBy("organism", "id")
        .agg(
            count("*").alias("rows"),
            (F.min("fetched_at") != F.max("fetched_at")).alias("refetched"),
            (F.min(value_struct) != F.max(value_struct)).alias("revised"),
        )
    )
    return per_record.groupBy("organism").agg(
        F.sum("rows").alias("loaded_rows"),
        F.sum(when(has_id, 0).otherwise(col("rows"))).alias("rows_without_id"),
        count("id").alias("distinct_records"),
        F.sum(when(has_id, col("rows") - 1).otherwise(0)).alias("surplus_rows"),
        count_if(has_id & col("refetched")).alias("refetched_records"),
        count_if(has_id & col("revised")).alias("revised_records"),
    )


def join_key_audit(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count records by organism and metadata match: 'no_key', 'unmatched', 'single', 'repeated', 'conflicting'."""
    matches = (
        tally(metadata, "genome_id", "isolation_country")
        .groupBy("genome_id")
        .agg(F.sum(COPIES).alias("matches"), count("*").alias("countries"))
    )
    status = (
        when(col("genome_id").isNull(), "no_key")
        .when(col("matches").isNull(), "unmatched")
        .when(col("matches") == 1, "single")
        .when(col("countries") > 1, "conflicting")
        .otherwise("repeated")
    )
    return (
        tally(records, *ISOLATE_KEY)
        .join(matches, "genome_id", "left")
        .groupBy("organism", status.alias("match_status"))
        .agg(
            F.sum(COPIES).alias("fact_rows"),
            count("genome_id").alias("isolates"),
            F.sum(col(COPIES) * coalesce("matches", lit(1))).alias("view_rows"),
        )
    )


def mixed_unit_bias(records: DataFrame, panel: DataFrame, min_n: int = 10) -> DataFrame:
    """Compare each panel pair's median and mean across all units with those of its concentrations only."""
    unit = when(
        col("measurement_unit").isin(MIC_UNIT, ZONE_UNIT), col("measurement_unit")
    )
    finite_value = when(is_finite("measurement_value"), col("measurement_value"))
    histogram = tally(
        filter_by_panel(records, panel),
        *PAIR_KEY,
        unit.alias("unit"),
        finite_value.alias("value")
    )
    scoped = histogram.withColumn(
        "scope", explode(array_compact(array(lit("all"), "unit")))
    )

    def get_metric(name: str, scope: str) -> Column:
        return F.max(when(col("scope") == scope, col(name)))

    return (
        describe(scoped, [*PAIR_KEY, "scope"], "value")
        .groupBy(*PAIR_KEY)
        .agg(
            get_metric("n", "all").alias("n"),
            coalesce(get_metric("n", MIC_UNIT), lit(0)).alias("n_mg_l"),
            coalesce(get_metric("n", ZONE_UNIT), lit(0)).alias("n_mm"),
            get_metric("median", "all").alias("median_all"),
            get_metric("mean", "all").alias("mean_all"),
            get_metric("median", MIC_UNIT).alias("median_mg_l"),
            get_metric("mean", MIC_UNIT).alias("mean_mg_l"),
        )
        .filter(col("n") >= max(min_n, 1))
    )
