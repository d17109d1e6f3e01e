"""Enrich test records with genome metadata.

Metadata may contain several rows per genome. The standard view joins each record to every matching row, as do
the metrics derived from it. Analyses that must count each isolate once use ``get_latest_metadata``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from micspark import schemas
from micspark.functions.rounding import percent_of
from micspark.operators.ranking import get_max_row_per_key
from micspark.operators.skew import HOT_KEY_ROWS, join_lookup, join_skewed
from micspark.operators.tally import COPIES, row_count, tally

# Given a DataFrame of distinct ``genome_id`` values, returns their metadata.
MetadataSource = Callable[[DataFrame], DataFrame]


def distinct_genome_ids(records: DataFrame) -> DataFrame:
    """Return the distinct non-null genome ids in ``records``."""
    return records.select("genome_id").filter(col("genome_id").isNotNull()).distinct()


def make_table_source(genomes: DataFrame) -> MetadataSource:
    """Create a table-backed metadata source that returns all rows for each requested id."""
    return lambda genome_ids: join_lookup(
        genomes, genome_ids, ["genome_id"], "left_semi"
    )


def conform_metadata(df: DataFrame) -> DataFrame:
    """Select exactly the nine metadata columns as strings, filling missing columns with null."""
    return df.to(schemas.METADATA)


def fetch_tested_genome_metadata(
    records: DataFrame, source: MetadataSource
) -> DataFrame:
    """Fetch metadata for the tested genomes, requesting each id once."""
    return conform_metadata(source(distinct_genome_ids(records)))


def enrich_records(
    records: DataFrame, metadata: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build the enriched view for records and metadata that are not persisted in a store."""
    joined = join_skewed(
        records.select(*schemas.ENRICHED_FROM_RECORD),
        metadata,
        ["genome_id"],
        "left",
        hot_rows,
    )
    return joined.select(*schemas.ENRICHED_FROM_RECORD, *schemas.ENRICHED_FROM_METADATA)


def count_enriched_records(
    records: DataFrame, metadata: DataFrame, *columns: str
) -> DataFrame:
    """Count rows of the enriched view by ``genome_id``, ``isolation_country`` and the given record ``columns``."""
    return join_country_counts(tally(records, "genome_id", *columns), metadata)


def join_country_counts(record_counts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join record counts to each ``isolation_country`` of their genome, or null if there is no match.

    Both sides are pre-aggregated, so even a skewed genome with a third of the records or metadata adds only a
    few rows to the join. In the result, ``copies`` counts record-metadata pairs. ``own_copies`` holds the
    pre-join record count for one of a genome's countries and is 0 for the others.
    """
    is_first = (
        row_number().over(Window.partitionBy("genome_id").orderBy("isolation_country"))
        == 1
    )
    countries = tally(metadata, "genome_id", "isolation_country").select(
        "genome_id",
        "isolation_country",
        col(COPIES).alias("matches"),
        is_first.alias("is_first"),
    )
    count_cols = {
        COPIES: col(COPIES) * coalesce("matches", lit(1)),
        "own_copies": when(~col("is_first"), 0).otherwise(col(COPIES)),
    }
    return (
        record_counts.join(countries, "genome_id", "left")
        .withColumns(count_cols)
        .drop("matches", "is_first")
    )


def get_latest_metadata(genomes: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each genome's latest row by ``fetched_at``, breaking ties by the greatest values."""
    return get_max_row_per_key(genomes, ["genome_id"], ["fetched_at", *columns]).drop(
        "fetched_at"
    )


def metadata_coverage(metadata: DataFrame) -> DataFrame:
    """Count metadata rows, rows with a non-null country, and distinct countries."""
    return metadata.agg(
        row_count(metadata).alias("genomes"),
        row_count(metadata, col("isolation_country").isNotNull()).alias("with_country"),
        count_distinct("isolation_country").alias("unique_countries"),
    )


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """Return the total number of enriched rows, and the count and percentage with a non-null country."""
    counts = enriched.agg(
        row_count(enriched).alias("total_rows"),
        row_count(enriched, col("isolation_country").isNotNull()).alias("with_country"),
    )
    return counts.withColumn(
        "pct_with_country", percent_of(col("with_country"), col("total_rows"))
    )


def top_countries_by_genomes(metadata: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` countries with the most metadata rows."""
    return _top_countries(metadata, "genomes", k)


def top_countries_by_records(enriched: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` countries with the most enriched rows."""
    return _top_countries(enriched, "n", k)


def _top_countries(df: DataFrame, count_col: str, k: int) -> DataFrame:
    return (
        df.filter(col("isolation_country").isNotNull())
        .groupBy("isolation_country")
        .agg(row_count(df).alias(count_col))
        .orderBy(desc(count_col), "isolation_country")
        .limit(k)
    )
